"""URL rules, licence digests, languages and chat roles against small tables built here."""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from immolake.llm import chat, language, licences, urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged(url):
    """The verdict by trying every rule."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in RULES:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_match_trying_each(spark):
    hosts = ["example.net", "WWW.Example.NET", "notexample.com", "a.b.example.com", "example.org", "net", "", "x..net"]
    tails = ["", "/", "/en/1", "/de/2?x=/en/", "/fr/#a", "/en", "?q=1", "#/fr/"]
    given = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "no scheme/en/", "a://b://net/", "http://x.net/é\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given + given)], "page_id long, url string, host string")
    got = urls.filter_urls(pages, spark.createDataFrame(RULES + [(None, "block")], "rule string, verdict string"))
    rows = {r["page_id"]: tuple(r)[1:] for r in got.collect()}
    assert len(rows) == 2 * len(given)
    assert all(rows[i] == judged(u) for i, u in enumerate(given + given))


def test_url_filter_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert urls.filter_urls(pages, none).first()["verdict"] == "allow"
    assert urls.filter_urls(pages.limit(0), spark.createDataFrame(RULES, none.schema)).count() == 0


def test_licences_survive_spelling_and_copyright_lines(spark):
    known = spark.createDataFrame([("X", "Licence X\n\nYou may sub-license this, freely.")], "licence string, text string")
    texts = ["LICENSE x\nCopyright (c) 2020 Somebody\nyou may sublicense this -- freely", "Licence X, but other words",
             None, "", "first line\nLicense X you may sublicense this freely!"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known)
    assert sorted((r["doc_id"], r["part"], r["line_no"]) for r in found.collect()) == [(0, "text", None), (4, "line", 2)]


def test_full_licence_texts_are_known(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
             "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = {name: (folder / file).read_text() for file, name in names.items()}
    filled = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Somebody")
    rows = [*texts.items(), ("Apache-2.0", filled), ("GPL-3.0", texts["GPL-3.0"].partition("How to Apply")[0])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.scan_licences(docs, licences.known_licences(spark)).filter("part = 'text'").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("half", F.col("doc_id") % 2)
    model = language.train(docs.filter("half = 0"))
    judged_docs = language.predict(docs.filter("half = 1"), model)
    assert judged_docs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "the cat and the dog"), (4, "the cat and the dog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    model = language.train(docs)
    got = [(r["lang_pred"], 0 <= r["score"] <= 1) for r in language.predict(docs, model).orderBy("doc_id").collect()]
    assert got == [("und", True)] * 3 + [("en", True)] * 2
    assert language.train(docs.limit(0)) is None
    assert language.predict(docs, None).filter("lang_pred <> 'und'").isEmpty()


# The conversations below are made up for these tests.
def test_chat_roles_are_recovered_and_markers_split(spark):
    rows = [(1, 1, "Human", "How are you?"), (1, 2, None, "Fine."), (1, 3, "user", "Good."), (1, 4, "???", None),
            (2, 1, None, "User: hello?\nAssistant: hi there\nUser: bye")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = [(r["role"], r["text"]) for r in turns.orderBy("conv_id", "turn", "part").collect()]
    assert got == [("user", "How are you?"), ("assistant", "Fine."), ("user", "Good."), ("assistant", ""),
                   ("user", "hello?"), ("assistant", "hi there"), ("user", "bye")]
    assert turns.filter("conv_id = 1 and turn = 1").first()["rendered"] == "<|user|>\nHow are you?<|end|>\n"


def test_chat_texts_and_stated_roles_stay(spark):
    said = [("user", "Model: X200\nUser: none"), ("user", "Agent: Smith called me"), ("assistant", "Answer: 4"),
            (None, "Model: X200"), (None, "My list\nUser: admin"), (None, "### Question: why?\n\n[bot]: because\nQ: x"),
            ("system", "Fine."), ("system", "Fine."), (None, None)]
    rows = [(None if i < 2 else 7, None if i == 8 else i, r, t, "x") for i, (r, t) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, speaker string")
    turns = chat.canonical_turns(table)
    got = turns.orderBy("conv_id", "turn", "part").collect()
    assert [(r["speaker"], r["text"]) for r in got if r["turn"] == 5] == [("### Question: ", "why?\n"), ("[bot]: ", "because\nQ: x")]
    assert {(r["turn"], r["text"]) for r in got if r["turn"] != 5} == {(r[1], r[3] or "") for r in rows if r[1] != 5}
    assert all(r["role"] == said[r["turn"]][0] for r in got if r["turn"] is not None and said[r["turn"]][0])
    assert turns.count() == len(rows) + 1 and chat.canonical_turns(table.limit(0)).isEmpty()


def test_chat_instructions_are_system_turns(spark):
    texts = ["You are a helpful travel guide.", "Where can I go in May?", "Fez is pleasant then.", "Thanks. And in June?", "Rabat."]
    rows = [(c, i, None, t) for c in range(3) for i, t in enumerate(texts[c % 2:])]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    roles = ["system", "user", "assistant", "user", "assistant"]
    assert [r["role"] for r in turns.orderBy("conv_id", "turn").collect()] == roles + roles[1:] + roles


def test_viterbi_finds_the_best_of_all_role_sequences():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 6):
        seen = np.log(rng.dirichlet(np.ones(3), n))
        score = lambda roles: sum(seen[i, r] + chat.TRANSITIONS[roles[i - 1] if i else 3, r] for i, r in enumerate(roles))
        assert tuple(chat.viterbi(seen, chat.NOTHING_BEFORE)) == max(product(range(3), repeat=n), key=score)


def test_split_conversations_get_the_roles_of_whole_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        seen = np.log(rng.dirichlet(np.ones(3), 30))
        cuts = [0, *sorted(rng.choice(np.arange(1, 30), 3, replace=False)), 30]
        parts = [seen[a:b] for a, b in zip(cuts, cuts[1:])]
        summaries = [{"place": i, "first_conv": 7, "last_conv": 7, "single": True, "first": chat.through(p),
                      "last": chat.through(p)} for i, p in enumerate(parts)]
        links = chat.link_partitions(summaries)
        joined = np.concatenate([chat.viterbi(p, *links[i]) for i, p in enumerate(parts)])
        assert (joined == chat.viterbi(seen, chat.NOTHING_BEFORE)).all()
