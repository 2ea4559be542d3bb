"""Grouping records that name the same thing: near-duplicate listings, district spellings.

Records that could match meet on exact keys; equal ones link to the smallest id
among them, different ones are compared, and only links that pass every test are
kept.  Connected components close the links transitively; labels are written to
the shared folder every round, so the lineage stays short.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions import strip_ws
from immolake.session import discard, materialize, run_folder

log = logging.getLogger("immolake.similarity")

# Lower-case Latin letters with diacritics; each folds to its base letter, the
# first character of its canonical decomposition.
ACCENTED = "àáâãäåāăąçćĉċčďèéêëēĕėęěĝğġģĥìíîïĩīĭįĵķĺļľñńņňòóôõöōŏőŕŗřśŝşšţťùúûüũūŭůűųŵýÿŷźżž"
UNACCENTED = "".join(unicodedata.normalize("NFD", ch)[0] for ch in ACCENTED)


def star_links(records: DataFrame, key_sets: Sequence[Sequence[Column]], node: str = "id") -> DataFrame:
    """Edges ``(src, dst)`` from each record to the smallest ``node`` sharing one of its block keys."""
    edges = None
    for i, keys in enumerate(key_sets):
        blocked = records.select(F.col(node).alias("src"), *[k.alias(f"_k{j}") for j, k in enumerate(keys)])
        names = [f"_k{j}" for j in range(len(keys))]
        blocked = blocked.dropna(subset=names)
        heads = blocked.groupBy(*names).agg(F.min("src").alias("dst"))
        e = blocked.join(heads, names).select("src", "dst").filter(F.col("src") != F.col("dst"))
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node of ``edges`` labelled with the smallest node it reaches.

    Each round gives every node the smallest label among itself and its
    neighbours, then lets it adopt its label's label, which shortens chains
    geometrically; rounds go on until no label changes.  Labels are written to
    the shared folder every round, which keeps each round's plan small and makes
    a round the unit of recomputation.
    """
    folder = run_folder(edges.sparkSession, "components")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct(), f"{folder}/edges")
    labels = materialize(both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_low")).select(
        "node", F.least("node", "_low").alias("label"), F.lit(True).alias("_changed")), f"{folder}/labels-0")
    neighbours = both.filter(F.col("src") != F.col("dst"))
    rounds = 0
    while not labels.filter("_changed").isEmpty():
        rounds += 1
        incoming = neighbours.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("_incoming"))
        lowered = materialize(labels.join(incoming, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", "_incoming").alias("label")),
            f"{folder}/lowered-{rounds}")
        targets = lowered.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        labels = materialize(lowered.join(targets, "label").select(
            "node", F.least("label", "_jump").alias("label"), (F.least("label", "_jump") < F.col("_old")).alias("_changed")),
            f"{folder}/labels-{rounds}")
        for done in (f"labels-{rounds - 1}", f"lowered-{rounds}"):
            discard(edges.sparkSession, f"{folder}/{done}")
    discard(edges.sparkSession, f"{folder}/edges")
    log.info("connected components settled after %d rounds", rounds)
    return labels.select("node", F.col("label").alias("component"))


def fold_name(c: Column | str) -> Column:
    """Lower-cased, accent-folded name with punctuation removed and spaces collapsed."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.translate(F.lower(strip_ws(c)), ACCENTED, UNACCENTED)
    folded = F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " ")
    return F.btrim(folded, F.lit(" "))


def near_duplicate_links(listings: DataFrame, max_price_gap: float = 0.05, max_surface_gap: int = 2,
                         min_title_overlap: float = 0.8) -> DataFrame:
    """Links between listings that look like one property posted twice.

    Linked listings share place, type, transaction and bedrooms; their prices
    are within ``max_price_gap`` (relative), surfaces within ``max_surface_gap``
    m², and title word sets overlap by at least ``min_title_overlap`` (Jaccard).

    Listings equal in all of this link to the smallest id among them.  The others
    meet in their place's grid cells of price and surface, which are as wide as the
    allowed gaps; one side also visits half of the neighbouring cells, so that each
    two meet once.  Only pairs that pass all tests come out.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col("titre"), F.lit(""))), r"[^\p{L}\p{N}]+"))
    place = ["ville", "quartier", "type_bien", "transaction", "nb_chambres"]
    rows = listings.select(
        F.col("annonce_id").alias("id"), F.struct(*place).alias("where"),
        F.col("prix_mad").cast("double").alias("p"), F.col("surface_m2").alias("s"), F.array_sort(words).alias("w"))
    alike = ["where", "p", "s", "w"]
    heads = rows.groupBy(*alike).agg(F.min("id").alias("id"))
    copies = rows.withColumnRenamed("id", "src").join(heads.withColumnRenamed("id", "dst"), alike).select(
        "src", "dst").filter(F.col("src") != F.col("dst"))

    cells = heads.withColumn("pc", F.floor(F.log("p") / F.log(F.lit(1 + max_price_gap)))).withColumn(
        "sc", F.floor(F.col("s") / max_surface_gap))
    steps = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(s).alias("s")) for p, s in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    visits = cells.withColumn("step", F.explode(steps)).withColumn("pc", F.col("pc") + F.col("step.p")).withColumn(
        "sc", F.col("sc") + F.col("step.s")).withColumn("home", (F.col("step.p") == 0) & (F.col("step.s") == 0))
    keys = ["where", "pc", "sc"]
    a = cells.select(*keys, *[F.col(c).alias(f"a_{c}") for c in ("id", "p", "s", "w")])
    b = visits.select(*keys, "home", *[F.col(c).alias(f"b_{c}") for c in ("id", "p", "s", "w")])
    overlap = F.size(F.array_intersect("a_w", "b_w")) / F.size(F.array_union("a_w", "b_w"))
    close = ((~F.col("home") | (F.col("b_id") < F.col("a_id")))
             & (F.abs(F.col("a_p") - F.col("b_p")) <= F.lit(max_price_gap) * F.least("a_p", "b_p"))
             & (F.abs(F.col("a_s") - F.col("b_s")) <= max_surface_gap) & (overlap >= min_title_overlap))
    pairs = a.join(b, keys).filter(close).select(
        F.greatest("a_id", "b_id").alias("src"), F.least("a_id", "b_id").alias("dst"))
    return copies.unionByName(pairs)


def district_spelling_clusters(spellings: DataFrame) -> DataFrame:
    """Clusters of district spellings within each city.

    ``spellings`` has ``ville``, ``quartier`` (a raw spelling) and ``rows``.
    Two spellings of a city are linked when their folded forms are equal, or
    equal once spaces are removed; clusters are the connected components.
    Each cluster is named by its most frequent label-normalised spelling.
    """
    from immolake.functions import normalize_label

    nodes = spellings.withColumn("id", F.to_json(F.struct("ville", "quartier")))
    folded = fold_name("quartier")
    links = star_links(nodes, [[F.col("ville"), folded], [F.col("ville"), F.regexp_replace(folded, " ", "")]])
    self_links = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    components = connected_components(links.unionByName(self_links))
    clustered = nodes.join(components.withColumnRenamed("node", "id"), "id")
    label = normalize_label("quartier")
    names = clustered.groupBy("component", label.alias("label")).agg(F.sum("rows").alias("_n")).groupBy(
        "component").agg(F.max_by("label", F.struct("_n", F.col("label"))).alias("district"),
                         F.countDistinct("label").alias("labels"))
    sizes = clustered.groupBy("component").agg(F.count(F.lit(1)).alias("spellings"),
                                              F.sum("rows").alias("cluster_rows"))
    return (clustered.join(names, "component").join(sizes, "component")
            .select("ville", F.col("quartier").alias("spelling"), "district", "rows", "spellings", "labels",
                    "cluster_rows"))
