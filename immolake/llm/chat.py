"""Turning chat transcripts into canonical turns.

Speakers are named in many ways, or not at all.  A hidden Markov model has the
roles as states; each utterance shows a speaker marker, if it has one, and the
form of its text.  Viterbi finds the likeliest roles of a whole conversation, and
each utterance is rendered in one format.  A role that a row states is taken as it
is, and only rows without one are searched for markers.

Conversations are laid out in order over range partitions, so a very long one is
spread over several.  Each partition first sums up what its parts of conversations
do to the states' scores (a small matrix); with these, partitions that share a
conversation decide on its roles exactly as one task would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.session import materialize, run_folder

ROLES = ["system", "user", "assistant"]
# What speakers call themselves, by role.
SPEAKER_NAMES = {
    "system": ["system", "instructions", "developer"],
    "user": ["user", "human", "customer", "question", "q", "prompter", "me"],
    "assistant": ["assistant", "ai", "bot", "gpt", "model", "agent", "answer", "a", "chatbot"],
}
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
# Share of markers in texts that name the right role.
MARKER_TRUST = 0.98
# Names that nobody writes before a colon but to name a speaker; the others count with a sign around them.
PLAIN_NAMES = ["system", "user", "human", "prompter", "assistant", "ai", "chatbot"]
# How instructions to an assistant begin, and the share of each role's utterances that do.
INSTRUCTION = (r"(?i)^\s*(you are|you will|you must|your (task|role|job|goal)|act as|always|never|do not|don't"
               r"|respond|reply|answer (only|in|with)|be (concise|helpful|polite|brief))\b")
INSTRUCTIONS = [0.6, 0.03, 0.01]
# Role to role, in the order of ROLES; the last row starts a conversation.
TRANSITIONS = np.log([[0.05, 0.90, 0.05], [0.02, 0.10, 0.88], [0.02, 0.88, 0.10], [0.30, 0.65, 0.05]])
FORMS = 6

_NAMES = "|".join(sorted((n for names in SPEAKER_NAMES.values() for n in names), key=len, reverse=True))
# A marker at the start of a line, such as "Human: ", "### Answer:" or "[me]:".
MARKER = rf"[ \t]*(?:[#*<\[|]+[ \t]*({_NAMES})|({'|'.join(PLAIN_NAMES)}))\b[*>\]|]*[ \t]*:[ \t]*"


def marked_role(name: Column) -> Column:
    """The role's number that a speaker's name stands for, or -1."""
    plain, role = F.lower(F.btrim(name)), F.lit(-1)
    for i, names in enumerate(SPEAKER_NAMES.values()):
        role = F.when(plain.isin(names), i).otherwise(role)
    return role


def utterances(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, part, marker, form, speaker, text)``: the utterances of each row.

    A row that states a role is one utterance.  Another one that begins with a
    speaker marker is split at each line that does; ``speaker`` has the marker and
    ``text`` all the rest.  ``marker`` is the role that the text names (0 to 2) or the
    row states (3 to 5), else -1; ``form`` tells the length class, question or not,
    and instruction or not.
    """
    stated, whole = F.coalesce(marked_role(F.col("role")), F.lit(-1)), F.coalesce("text", F.lit(""))
    transcript = (stated < 0) & whole.rlike(f"(?i)^{MARKER}")
    said = F.when(transcript, F.split(whole, rf"(?i)\n(?={MARKER})")).otherwise(F.array(whole))
    rows = conversations.select("conv_id", "turn", stated.alias("stated"), transcript.alias("transcript"),
                                F.posexplode(said).alias("part", "said"))
    part = lambda group: F.when(F.col("transcript"), F.regexp_extract("said", f"(?i)^{MARKER}", group)).otherwise("")
    rows = rows.withColumn("speaker", part(0)).withColumn("name", F.concat(part(1), part(2)))
    text = F.col("said").substr(F.length("speaker") + 1, F.length("said"))
    marker = F.when(F.col("stated") >= 0, F.col("stated") + len(ROLES)).when(
        F.col("name") != "", marked_role(F.col("name"))).otherwise(-1)
    form = F.when(F.length(text) < 80, 0).when(F.length(text) < 500, 1).otherwise(2) + F.when(
        F.rtrim(text).endswith("?"), 3).otherwise(0) + F.when(text.rlike(INSTRUCTION), FORMS).otherwise(0)
    return rows.select("conv_id", "turn", "part", marker.alias("marker"), form.alias("form"), "speaker", text.alias("text"))


def emissions(marked: DataFrame) -> np.ndarray:
    """Log-probability of ``(marker + 1, form)`` under each role; length and question are counted over all marked utterances."""
    n = len(ROLES)
    counts = np.ones((n, FORMS))
    for role, form, times in marked.filter("marker >= 0").groupBy(F.col("marker") % n, F.col("form") % FORMS).count().collect():
        counts[role, form] += times
    forms = np.log(counts / counts.sum(1, keepdims=True))
    share = np.array(INSTRUCTIONS)[:, None]
    forms = np.hstack([forms + np.log(1 - share), forms + np.log(share)])
    own = np.eye(n, dtype=bool)
    markers = np.hstack([np.zeros((n, 1)), np.log(np.where(own, MARKER_TRUST, (1 - MARKER_TRUST) / 2)), np.where(own, 0, -1e6)])
    return markers[:, :, None] + forms[:, None, :]


def through(seen: np.ndarray) -> np.ndarray:
    """Best score from each state before a stretch of utterances (last: none) to each state at its end.

    ``seen`` has each utterance's log-probability under each role.
    """
    best = TRANSITIONS + seen[0]
    for step in seen[1:]:
        best = (best[:, :, None] + TRANSITIONS[None, :-1]).max(1) + step
    return best


def viterbi(seen: np.ndarray, entry: np.ndarray, last: int | None = None) -> np.ndarray:
    """The likeliest roles, given the scores of the states before (last: none) and, if known, the final role."""
    scores, back = (entry[:, None] + TRANSITIONS).max(0) + seen[0], []
    for step in seen[1:]:
        ways = scores[:, None] + TRANSITIONS[:-1]
        back.append(ways.argmax(0))
        scores = ways.max(0) + step
    roles = [int(scores.argmax()) if last is None else last]
    for choice in reversed(back):
        roles.append(int(choice[roles[-1]]))
    return np.array(roles[::-1], np.int32)


NOTHING_BEFORE = np.array([-np.inf] * len(ROLES) + [0.0])


def link_partitions(summaries: list[dict]) -> dict[int, tuple[np.ndarray, int | None]]:
    """For each partition the scores before its first utterance and, if its last conversation goes on, its last role.

    ``summaries`` come in order, with the first and last conversation and their matrices.
    """
    entries, ends, goes_on = [], [], []
    scores, before = NOTHING_BEFORE, None
    for s in summaries:
        same = before is not None and s["first_conv"] == before["last_conv"]
        entries.append(scores if same else NOTHING_BEFORE)
        goes_on.append(same)
        alone = s["single"]
        entry, matrix = (entries[-1], s["first"]) if alone else (NOTHING_BEFORE, s["last"])
        ends.append((entry[:, None] + np.reshape(matrix, TRANSITIONS.shape)).max(0))
        scores, before = np.append(ends[-1], -np.inf), s
    last: list[int | None] = [None] * len(summaries)
    for i in range(len(summaries) - 2, -1, -1):
        if goes_on[i + 1]:
            matrix = np.reshape(summaries[i + 1]["first"], TRANSITIONS.shape)[:-1]
            ways = ends[i][:, None] + matrix
            following = last[i + 1] if summaries[i + 1]["single"] else None
            last[i] = int((ways.max(1) if following is None else ways[:, following]).argmax())
    return {s["place"]: (e, x) for s, e, x in zip(summaries, entries, last)}


def _stretches(table: pa.Table, scores: np.ndarray) -> Iterator[tuple[object, slice, np.ndarray]]:
    """``(conversation, rows, seen)`` of each conversation of a partition, its rows in order."""
    conversations = table["conv_id"].to_pylist()
    seen = scores[:, table["marker"].to_numpy() + 1, table["form"].to_numpy()].T
    first = 0
    for i in range(1, len(conversations) + 1):
        if i == len(conversations) or conversations[i] != conversations[first]:
            yield conversations[first], slice(first, i), seen[first:i]
            first = i


def canonical_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, part, role, text, rendered, speaker)``: one row per utterance, in the canonical format.

    Rows of one conversation are read by turn, ties by role and text, NULL turns
    first; rows without a conversation id are read as one conversation.  A row
    without a role whose text holds several marked utterances gives one per ``part``;
    ``speaker`` is the marker that was taken from the text, so no word is lost.  NULL
    texts are empty utterances; repeated rows are repeated utterances.  Other
    columns are not carried along.
    """
    folder = run_folder(conversations.sparkSession, "chat")
    order = ["conv_id", "turn", "marker", "text_hash", "part"]
    split = utterances(conversations).withColumn("text_hash", F.xxhash64("text"))
    names = ["conv_id", "turn", "part", "marker", "form", "speaker", "text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            numbers = np.arange(at, at + batch.num_rows)
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, place, np.int32)), pa.array(numbers), *(batch[c] for c in names)],
                ["place", "at", *names])

    fields = ", ".join(f"{n} {t}" for n, t in split.select(names).dtypes)
    laid_out = materialize(split.repartitionByRange(*order).sortWithinPartitions(*order).select(names).mapInArrow(
        number, f"place int, at long, {fields}"), f"{folder}/ordered")
    scores = emissions(laid_out)
    signs = laid_out.select("place", "at", "conv_id", "marker", "form")

    def summarise(rows: pa.Table) -> pa.Table:
        found = list(_stretches(rows.sort_by("at"), scores))
        (first, _, a), (last, _, b) = found[0], found[-1]
        return pa.table({"place": rows["place"][:1], "first_conv": pa.array([first], pa.int64()),
                         "last_conv": pa.array([last], pa.int64()), "single": [len(found) == 1],
                         "first": [through(a).ravel().tolist()], "last": [through(b).ravel().tolist()]})

    ordered = signs.withColumn("conv_id", F.col("conv_id").cast("long")).groupBy("place")
    summaries = ordered.applyInArrow(summarise, "place int, first_conv long, last_conv long, single boolean, "
                                                "first array<double>, last array<double>").orderBy("place").collect()
    links = link_partitions([r.asDict() for r in summaries])

    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        entry, last = links[rows["place"][0].as_py()]
        roles = [viterbi(seen, entry if where.start == 0 else NOTHING_BEFORE, last if where.stop == len(rows) else None)
                 for _, where, seen in _stretches(rows, scores)]
        return pa.table({"place": rows["place"], "at": rows["at"], "state": np.concatenate(roles)})

    decided = ordered.applyInArrow(decide, "place int, at long, state int")
    role = F.element_at(F.array(*map(F.lit, ROLES)), F.col("state") + 1)
    before, between, after = TEMPLATE.replace("{text}", "{role}").split("{role}")
    return laid_out.join(decided, ["place", "at"]).withColumn("role", role).select(
        "conv_id", "turn", "part", "role", "text",
        F.concat(F.lit(before), "role", F.lit(between), "text", F.lit(after)).alias("rendered"), "speaker")
