"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint takes one bit per position from the majority of its
shingle hashes.  Equal fingerprints are one node.  A vantage-point tree, grown
from a bounded sample, deals the nodes out to shards by Hamming distance; nodes
near a boundary also visit the shards across it, so by the triangle inequality
every close pair meets in the home shard of one of the two.  Each shard searches
its pairs with a tree of its own and returns links to one node per local group,
never all pairs of a group; connected components close the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from immolake.operators.similarity import connected_components
from immolake.session import materialize, run_folder

SEED = 42
# The shared tree: fingerprints to choose vantage points from, and its largest number of shards.
TREE_SAMPLE = 8192
MAX_SHARDS = 4096
NODES_PER_SHARD = 50_000
# Shards compare all fingerprints of a block once it is this small.
BLOCK = 256
# Shingle hashes are turned into bits this many at a time.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    ASCII letters are lower-cased, words are runs of bytes other than ASCII
    white space, shingles of ``shingle`` words (repeats included) are hashed with
    XXH64; a bit is set when more than half of the hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(line, SEED)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1:].tolist(), len(line)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        pieces = [line[a:b] for a, b in zip(starts[at: at + HASHES_AT_ONCE], ends[at: at + HASHES_AT_ONCE])]
        hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and ``text``; only repeated rows share a key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text"))


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, row_key, fingerprint)``, the fingerprint's 64 bits as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(values)],
                                             ["doc_id", "row_key", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), row_key().alias("row_key"),
                             F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(of_batches, "doc_id long, row_key string, fingerprint long")


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that halves ``points`` best; None if all are at one distance."""
    best = None
    for vantage in points[rng.integers(0, len(points), 4)]:
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65).cumsum()
        radius = int(np.abs(counts - len(points) / 2).argmin())
        balance = min(counts[radius], len(points) - counts[radius])
        if balance and (best is None or balance > best[0]):
            best = (balance, vantage, radius)
    return best and best[1:]


def grow_tree(sample: np.ndarray, shards: int, seed: int = 0) -> list:
    """Nested ``[vantage, radius, inner, outer]`` with shard numbers as leaves, at most ``shards``."""
    rng = np.random.default_rng(seed)
    numbers = iter(range(2 * shards))

    def grow(points: np.ndarray, want: int):
        split = _split(points, rng) if want > 1 and len(points) > 8 else None
        if not split:
            return next(numbers)
        inside = np.bitwise_count(points ^ split[0]) <= split[1]
        return [*split, grow(points[inside], want // 2), grow(points[~inside], want - want // 2)]

    return grow(sample, shards)


def deal(tree, nodes: np.ndarray, home: np.ndarray, reach: int):
    """Yield ``(shard, nodes, home)``: each node once at home, and as a guest wherever a partner may be at home."""
    if not isinstance(tree, list):
        yield tree, nodes, home
        return
    vantage, radius, inner, outer = tree
    far = np.bitwise_count(nodes ^ np.uint64(vantage)).astype(np.int16)
    inside = far <= radius
    # Of two home nodes on either side, the outer one visits; guests follow every possible partner.
    to_inner = inside | (far <= radius + reach)
    to_outer = ~inside | (~home & (far > radius - reach))
    yield from deal(inner, nodes[to_inner], (home & inside)[to_inner], reach)
    yield from deal(outer, nodes[to_outer], (home & ~inside)[to_outer], reach)


def close_pairs(nodes: np.ndarray, home: np.ndarray, reach: int, rng: np.random.Generator):
    """Yield index arrays of pairs within ``reach`` bits, at least one of each pair at home."""
    stack = [(np.arange(len(nodes)), home)]
    while stack:
        at, own = stack.pop()
        if not own.any():
            continue
        split = _split(nodes[at], rng) if len(at) > BLOCK else None
        if split:
            tree = [*split, 0, 1]
            far = np.bitwise_count(nodes[at] ^ tree[0]).astype(np.int16)
            inside = far <= tree[1]
            to_inner, to_outer = inside | (far <= tree[1] + reach), ~inside | (~own & (far > tree[1] - reach))
            if max(to_inner.sum(), to_outer.sum()) < len(at):
                stack += [(at[to_inner], (own & inside)[to_inner]), (at[to_outer], (own & ~inside)[to_outer])]
                continue
        mine = at[own]
        for i in range(0, len(mine), BLOCK):
            a, b = np.nonzero(np.bitwise_count(nodes[mine[i: i + BLOCK], None] ^ nodes[None, at]) <= reach)
            a, b = mine[i + a], at[b]
            yield a[a != b], b[a != b]


def local_links(nodes: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest index of its group)`` that connect what the close pairs connect."""
    parent = np.arange(len(nodes))
    for a, b in close_pairs(nodes, home, reach, np.random.default_rng(0)):
        while len(a):
            low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
            np.minimum.at(parent, high, low)
            while (up := parent[parent] != parent).any():
                parent[up] = parent[parent[up]]
            apart = parent[a] != parent[b]
            a, b = a[apart], b[apart]
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[linked], nodes[parent[linked]]


def fingerprint_links(nodes: DataFrame, reach: int) -> DataFrame:
    """Links ``(src, dst)`` joining distinct fingerprints (column ``fingerprint``) that differ in ``reach`` bits or fewer."""
    total = nodes.count()
    shards = min(MAX_SHARDS, -(-total // NODES_PER_SHARD))
    rows = nodes.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect() if shards > 1 else []
    tree = grow_tree(np.array([r[0] for r in rows], np.int64).view(np.uint64), shards) if rows else 0

    def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, visitors, home in deal(tree, values, np.ones(len(values), bool), reach):
                if len(visitors):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(visitors), shard, np.int32)), pa.array(visitors.view(np.int64)),
                         pa.array(home)], ["shard", "fingerprint", "home"])

    def link(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        src, dst = local_links(values, shard["home"].to_numpy(zero_copy_only=False), reach)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    dealt = nodes.select("fingerprint").mapInArrow(deal_out, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "src long, dst long")


def _groups(documents: DataFrame, shingle: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """The documents' fingerprints, and the ``first`` row of the group of each distinct fingerprint.

    The first row has the smallest ``doc_id``; rows without one come last.
    """
    folder = run_folder(documents.sparkSession, "simhash")
    marked = materialize(fingerprints(documents, shingle), f"{folder}/fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min(row).alias("own_first")), f"{folder}/nodes")
    links = materialize(fingerprint_links(nodes, reach), f"{folder}/links")
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    joined = nodes.join(groups, "fingerprint")
    firsts = joined.groupBy("component").agg(F.min("own_first").alias("first"))
    linked = joined.join(firsts, "component").select("fingerprint", "first")
    return marked, nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "own_first").alias("first"))


def near_duplicates(documents: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: ``(doc_id, fingerprint, component_id)``, one row per input row.

    Fingerprints (16 hex digits) that differ in at most ``reach`` bits are
    linked, and links are closed transitively; ``component_id`` is the smallest
    ``doc_id`` of the group.  NULL, empty and blank texts have fingerprint zero
    and are linked like any other; a NULL ``doc_id`` keeps its row and never
    names a group that has another.  Other columns are not carried along.
    """
    marked, groups = _groups(documents, shingle, reach)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """One row of each group of near duplicates, all columns: the one with the smallest ``doc_id``.

    Rows without an id stay only where no row of their group has one.  Different
    texts under one id are judged apart; of a repeated row one stays.
    """
    first = _groups(documents, shingle, reach)[1].select(F.col("first.row_key").alias("_row")).distinct()
    return documents.withColumn("_row", row_key()).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(
        documents.columns)
