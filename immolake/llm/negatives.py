"""Hard negatives: the differently labelled rows that come close to an anchor's positives.

Scores are integer inner products.  Every row keeps its angles to a few reference
directions.  By the triangle inequality they confine the angle between an anchor
and a window of similar rows, and with the norms the score.  Only windows whose
score bounds overlap what the anchor still looks for are scored.  Anchors and rows
meet in blocks of bounded size, so no label or group of copies is gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolake.session import materialize, run_folder

SCALE = 256
# Directions that angles are stored for, picked from so many rows at most.
REFERENCES, SAMPLE = 16, 2000
# Rows and anchors that one task compares, and rows that share one score bound.
ROWS, ANCHORS, WINDOW_ROWS = 8192, 4096, 64
# Squared norms from here on would let a score or its percentages leave the range of a long.
LARGEST = 2.0 ** 56
ANGLE_ERROR = 1e-6
LOWEST, HIGHEST = np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max // 2


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of the sample that point away from each other, chosen one by one."""
    sample = sample[np.abs(sample).sum(1) > 0]
    unit = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [], np.full(len(unit), -np.inf)
    for _ in range(min(count, len(unit))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray,
                 shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with each window, from angle and norm ranges of the windows."""
    near = np.zeros((len(angles), len(least)))
    far = np.full_like(near, np.pi)
    for i in range(angles.shape[1]):
        own = angles[:, i, None]
        np.maximum(near, np.maximum(least[None, :, i] - own, own - most[None, :, i]), out=near)
        np.minimum(far, np.minimum(own + most[None, :, i], 2 * np.pi - own - least[None, :, i]), out=far)
    high, low = np.cos(np.maximum(near - ANGLE_ERROR, 0)), np.cos(np.minimum(far + ANGLE_ERROR, np.pi))
    size = norms[:, None]
    high = size * high * np.where(high > 0, longest, shortest)
    low = size * low * np.where(low > 0, shortest, longest)
    slack = 1 + 1e-9 * size * longest
    return low - slack, high + slack


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly while they are below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_block(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray,
                  k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """``(anchor, slot, row id, score)``: per anchor and slot the ``k`` best rows scored within ``[low, high]``.

    ``low`` and ``high`` have a column per slot; ties go to the smaller id.
    """
    nearest = rows["angles"].argmin(1) if rows["angles"].shape[1] else np.zeros(len(rows["id"]), int)
    order = np.lexsort((rows["angles"].min(1, initial=np.pi), nearest))
    rows = {name: values[order] for name, values in rows.items()}
    starts = np.arange(0, len(order), WINDOW_ROWS)
    least, most = np.minimum.reduceat(rows["angles"], starts), np.maximum.reduceat(rows["angles"], starts)
    lower, upper = score_bounds(anchors["angles"], anchors["norm"], least, most,
                                np.minimum.reduceat(rows["norm"], starts), np.maximum.reduceat(rows["norm"], starts))
    slots, floor = low.shape[1], low.copy()
    found, waiting = [np.zeros(0, np.int64)] * 4, []

    def settle() -> None:
        """Keep the k best of each slot; the worst of a full slot is what later rows must reach."""
        nonlocal found
        joined = [np.concatenate(part) for part in zip(found, *waiting)]
        waiting.clear()
        order = np.lexsort((joined[2], -joined[3], joined[0] * slots + joined[1]))
        joined = [part[order] for part in joined]
        key = joined[0] * slots + joined[1]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        place = np.arange(len(key)) - np.repeat(first, np.diff(first, append=len(key)))
        found = [part[place < k] for part in joined]
        last = np.flatnonzero(place == k - 1)
        floor[joined[0][last], joined[1][last]] = joined[3][last]

    for at, start in enumerate(starts):
        wanted = np.flatnonzero(((upper[:, at, None] >= floor) & (lower[:, at, None] <= high)).any(1))
        if not len(wanted):
            continue
        part = slice(start, start + WINDOW_ROWS)
        scores = exact_products(anchors["vector"][wanted], rows["vector"][part])
        fits = (anchors["label"][wanted, None] == rows["label"][part]) == same_label
        fits &= anchors["id"][wanted, None] != rows["id"][part]
        for slot in range(slots):
            who, what = np.nonzero(fits & (scores >= floor[wanted, slot, None]) & (scores <= high[wanted, slot, None]))
            waiting.append((wanted[who], np.full(len(who), slot), rows["id"][part][what], scores[who, what]))
        if sum(len(w[0]) for w in waiting) > 1 << 17 or at == 0:
            settle()
    settle()
    return tuple(found)


def scaled_rows(embeddings: DataFrame, vector: str, label: str, folder: str) -> DataFrame:
    """``(vec_id, label, vector, norm, angles)`` of the rows that take part, with integer components."""
    v = F.col("vector")
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col(label).cast("long").alias("label"),
                               F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & (F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x) * SCALE ** 2 < LARGEST))
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row"))
    whole = materialize(usable.select("vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * SCALE))
                                      .alias("vector")), f"{folder}/scaled")
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    directions = reference_directions(_matrix(sample["vector"], np.float64)) if sample.num_rows else np.zeros((0, 0))

    def measure(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], np.float64)
            angles = angles_to(directions, vectors) if len(directions) else np.zeros((len(vectors), 0))
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * angles.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.linalg.norm(vectors, axis=1)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))],
                ["vec_id", "label", "vector", "norm", "angles"])

    return materialize(whole.mapInArrow(measure, "vec_id long, label long, vector array<long>, norm double, angles array<double>"),
                       f"{folder}/measured")


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(), "norm": table["norm"].to_numpy(),
            "vector": _matrix(table["vector"], np.int64), "angles": _matrix(table["angles"], np.float64)}


def _best(anchors: DataFrame, rows: DataFrame, parts: int, crowds: int, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """``(anchor_id, slot, vec_id, score, rank)``: without ``percent`` the best rows of the anchor's label, with it
    the best of other labels for each of the anchor's positives (``targets``)."""
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if asked.num_rows and block.num_rows:
            who = _columns(asked)
            if percent is None:
                low, high = np.full((asked.num_rows, 1), LOWEST), np.full((asked.num_rows, 1), HIGHEST)
            else:
                targets = asked["targets"].to_pylist()
                low = np.full((asked.num_rows, max(map(len, targets))), HIGHEST)
                high = np.full_like(low, LOWEST)
                for i, scores in enumerate(targets):
                    positive = np.array(scores, np.int64)
                    low[i, : len(scores)] = -(-percent[0] * positive // 100)
                    high[i, : len(scores)] = percent[1] * positive // 100
            found = list(best_in_block(who, _columns(block), low, high, k, percent is None))
            found[0] = who["id"][found[0]]
        return pa.table(dict(zip(["anchor_id", "slot", "vec_id", "score"], map(pa.array, found))))

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("crowd", F.pmod(F.xxhash64("vec_id"), F.lit(crowds)).cast("int")).withColumn("part", blocks(parts))
    right = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("crowd", blocks(crowds))
    found = left.groupBy("part", "crowd").cogroup(right.groupBy("part", "crowd")).applyInArrow(
        search, "anchor_id long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``vec_id``.  An anchor's positives are the
    ``positives`` best scored other rows of its label.  For each of them come the
    ``negatives`` best scored rows of other labels whose score is between the two
    ``percent`` of the positive's, so none for a negative positive score.  Ties
    go to the smaller id.  A score is the inner product of the components times
    256, rounded down.

    NULL ids, labels and vectors, NULL or non-finite components, vectors of
    another length than most and vectors so long that their scores would not fit
    a long take no part.  A repeated id counts once, with its smallest label and vector.
    """
    folder = run_folder(embeddings.sparkSession, "negatives")
    rows = scaled_rows(embeddings, vector, label, folder)
    asked = embeddings.sparkSession.read.parquet(f"{folder}/measured").filter(anchors)
    parts, crowds = max(1, -(-rows.count() // ROWS)), max(1, -(-asked.count() // ANCHORS))
    friends = materialize(_best(asked, rows, parts, crowds, positives, None), f"{folder}/positives")
    targets = friends.filter("score >= 0").groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    aimed = asked.join(targets.select(F.col("anchor_id").alias("vec_id"), F.col("positives.score").alias("targets")), "vec_id")
    found = _best(aimed, rows, parts, crowds, negatives, percent)
    named = friends.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
