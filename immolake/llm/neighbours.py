"""Approximate nearest neighbours by cosine, with balanced posting lists.

Centroids from a bounded sample split the vectors into lists; a vector near a
boundary is kept in several.  Lists are found by a best-first walk over a graph
of the centroids, and the ratio of the distances decides how many lists a vector
joins or a query reads.  Long lists are read in blocks by separate tasks, and
equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolake.session import materialize, run_folder

# The centroids come from so many vectors at most; every vector is indexed.
SAMPLE = 20_000
MAX_LISTS = 4096
VECTORS_PER_LIST = 500
# Vectors and queries that one task compares at a time.
BLOCK = 4096
GRAPH_DEGREE = 16
# Cosines that differ by less may be equal.
ROUNDING = 1e-9
BEAM = 32
# Lists no further than so many times the distance of the closest one, and how many at most.
COPY_RATIO, MAX_COPIES = 1.15, 4
READ_RATIO, MAX_READS = 1.7, 24


class ListIndex:
    """Unit centroids and the graph of their nearest neighbours."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.centroids = sample[rng.permutation(len(sample))[:lists]]
        load = np.zeros(len(self.centroids))
        for _ in range(8):
            # Crowded lists look further away, which evens out their sizes.
            nearest = np.concatenate([(part @ self.centroids.T - load).argmax(1)
                                      for part in np.array_split(sample, -(-len(sample) // BLOCK))])
            sizes = np.bincount(nearest, minlength=len(self.centroids))
            load += 0.02 * (sizes / sizes.mean() - 1).clip(-1, 2)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            sums[sizes == 0] = self.centroids[sizes == 0]
            self.centroids = unit(sums)
        near = self.centroids @ self.centroids.T
        np.fill_diagonal(near, -2)
        self.graph = np.argsort(-near, 1)[:, :GRAPH_DEGREE]
        self.entries = np.arange(0, len(self.centroids), max(1, int(len(self.centroids) ** 0.5) // 2))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest lists of each unit vector and their distances, by walking the graph from a few entries."""
        rows = np.arange(len(vectors))[:, None]
        lists = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        near, walked = vectors @ self.centroids[self.entries].T, np.zeros(lists.shape, bool)
        for _ in range(4 * BEAM):
            keep = np.argsort(-near, 1, kind="stable")[:, :BEAM]
            lists, near, walked = lists[rows, keep], near[rows, keep], walked[rows, keep]
            open_near = np.where(walked, -np.inf, near)
            best = open_near.argmax(1)[:, None]
            if not np.isfinite(open_near[rows, best]).any() or not self.graph.shape[1]:
                break
            walked[rows, best] = True
            fresh = self.graph[lists[rows, best][:, 0]]
            fresh_near = np.einsum("ij,ikj->ik", vectors, self.centroids[fresh])
            fresh_near[(fresh[:, :, None] == lists[:, None]).any(2)] = -np.inf
            lists, near = np.hstack([lists, fresh]), np.hstack([near, fresh_near])
            walked = np.hstack([walked, ~np.isfinite(fresh_near)])
        return lists, np.sqrt(np.maximum(2 - 2 * near, 0))

    def choose(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, list)`` pairs: each vector's lists within ``ratio`` of the closest one's distance."""
        lists, far = self.search(vectors)
        chosen = far[:, :most] <= ratio * far[:, :1] + 1e-6
        row, place = np.nonzero(chosen)
        return row, lists[row, place]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """``(query, vector, score)`` positions of each query's ``keep`` best vectors by cosine; ties go to the smaller id.

    A fast product finds all that come within rounding error of the last one kept;
    their exact scores then decide, however many tie.
    """
    found = []
    units = unit(vectors)
    for at in range(0, len(queries), 256):
        near = unit(queries[at: at + 256]) @ units.T
        last = np.partition(near, -keep, 1)[:, -keep, None] if keep < near.shape[1] else -np.inf
        rows, columns = np.nonzero(near >= last - ROUNDING)
        rows += at
        score = np.empty(len(rows))
        for part in (slice(i, i + 32 * BLOCK) for i in range(0, len(rows), 32 * BLOCK)):
            a, b = queries[rows[part]], vectors[columns[part]]
            score[part] = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
        order = np.lexsort((ids[columns], -score, rows))
        rows, columns, score = rows[order], columns[order], score[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        found.append([part[place < keep] for part in (rows, columns, score)])
    return tuple(np.concatenate(part) for part in zip(*found))


def usable_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """``(vec_id, vector, same)`` of the vectors that can be compared; ``same`` is equal for equal vectors."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = embeddings.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (usual["n"] if usual else 0)).withColumn(
        "same", F.concat_ws(":", F.xxhash64("vector"), F.xxhash64("vector", F.lit(1))))


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int = 5, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``(query_id, rank, vec_id, score)``.

    ``queries`` is a condition on ``vec_id``; all vectors are candidates.
    ``score`` is the cosine in double precision, ties go to the smaller id.
    NULL ids and vectors, zero vectors, vectors with NULL or non-finite
    components and vectors of another length than most take no part.  A repeated
    id is one candidate and one query for each of its vectors.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")
    usable = materialize(usable_vectors(embeddings, vector), f"{folder}/usable")
    # Of equal vectors, the k + 1 smallest ids are all that a result can name.
    first = Window.partitionBy("same").orderBy("vec_id")
    distinct = materialize(usable.distinct().withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
                           .groupBy("same").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"),
                                                F.first("vector").alias("vector")), f"{folder}/distinct")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.select("vector").orderBy(F.xxhash64("same")).limit(SAMPLE).toArrow().column(0).combine_chunks()
    index = spark.sparkContext.broadcast(
        ListIndex(unit(_matrix(sample)), min(MAX_LISTS, -(-total // VECTORS_PER_LIST))))

    def in_lists(table: DataFrame, ratio: float, most: int) -> DataFrame:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, BLOCK):
                    batch = whole.slice(at, BLOCK)
                    row, lists = index.value.choose(unit(_matrix(batch["vector"])), ratio, most)
                    taken = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), *taken.columns],
                                                     ["list", *taken.schema.names])

        fields = ", ".join(f"{n} {t}" for n, t in table.dtypes)
        return table.mapInArrow(deal, f"list int, {fields}")

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return F.broadcast(table.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name)))

    asked = usable.filter(queries).select("same").distinct()
    postings = materialize(in_lists(distinct.select("ids", "vector"), COPY_RATIO, MAX_COPIES), f"{folder}/postings")
    readers = materialize(in_lists(distinct.join(asked, "same", "left_semi").select("same", "vector"),
                                   READ_RATIO, MAX_READS), f"{folder}/readers")
    # A list of several blocks meets each block of its readers.
    sizes, crowds = blocks(postings, "parts"), blocks(readers, "crowds")

    def spread(table: DataFrame, own: str, other: str, own_block: str, other_block: str, key: str) -> DataFrame:
        dealt = table.join(sizes, "list").join(crowds, "list").withColumn(own_block, F.pmod(F.xxhash64(key), F.col(own)))
        return dealt.withColumn(other_block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)))

    keys = ["list", "part", "crowd"]
    left = spread(readers, "crowds", "parts", "crowd", "part", "same").select(*keys, "same", "vector")
    right = spread(postings, "parts", "crowds", "part", "crowd", "ids").select(*keys, "ids", "vector")

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({"same": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int64())),
                             "score": pa.array([], pa.float64())})
        q, v = (_matrix(t["vector"].combine_chunks()) for t in (queries, vectors))
        rows, best, score = best_of_block(q, v, pc.list_element(vectors["ids"], 0).to_numpy(), k + 1)
        return pa.table({"same": queries["same"].take(pa.array(rows)), "ids": vectors["ids"].take(pa.array(best)),
                         "score": pa.array(score)})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "same string, ids array<long>, score double")
    ranked = found.select("same", F.explode("ids").alias("vec_id"), "score").groupBy("same", "vec_id").agg(
        F.max("score").alias("score")).withColumn("place", F.row_number().over(
            Window.partitionBy("same").orderBy(F.desc("score"), "vec_id"))).filter(F.col("place") <= k + 1)
    lists = ranked.groupBy("same").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    answered = usable.filter(queries).select(F.col("vec_id").alias("query_id"), "same").distinct().join(lists, "same")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answered.select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
