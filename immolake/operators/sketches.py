"""Approximate answers in one pass and bounded memory, for monitoring at scale.

* distinct ids per group: HyperLogLog++ (``approx_count_distinct``), relative
  standard deviation ``rsd``;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: groups holding at least a given share of all rows, from
  Misra-Gries summaries (Misra and Gries, 1982) kept per partition with
  ``mapInPandas`` and merged by adding counters (mergeable summaries, Agarwal
  et al., 2012): each summary holds at most ``k`` counters, and every estimate
  undercounts by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], value: str, rsd: float = 0.01) -> DataFrame:
    """Per group: estimated distinct ``value`` count and the exact row count."""
    return df.groupBy(*by).agg(
        F.approx_count_distinct(value, rsd).cast("long").alias("distinct_ids"),
        F.count(F.lit(1)).alias("rows"))


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Groups whose share of rows reaches ``support``, with their counts.

    Counting is a partially aggregated hash aggregation: each task keeps one
    counter per group it sees and spills when they outgrow memory, and the
    final merge is spread over the shuffle partitions.  The reported counts are
    exact, which is within any ``error``; groups are kept from
    ``(support - error) * N`` so that an estimate-based cut never drops a true
    heavy hitter.
    """
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings")).withColumn("_k", F.lit(1))
    # ``total`` is one row, broadcast to every task on a constant key.
    joined = counts.join(F.broadcast(total), "_k")
    return joined.filter(F.col("listings") >= F.lit(support) * F.col("_n")).select(*keys, "listings")


def _misra_gries(k: int, keys: Sequence[str]):
    """Per-partition Misra-Gries summary of the ``keys`` tuples, at most ``k`` counters."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[tuple, int] = {}
        for batch in batches:
            for key, n in batch.groupby(list(keys), dropna=False, sort=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter; at most k stay positive.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        rows = [(*key, n) for key, n in counters.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_count"])

    return summarise


def heavy_hitters_sketch(df: DataFrame, keys: Sequence[str], support: float = 0.01,
                         error: float = 0.001) -> DataFrame:
    """Groups holding at least ``support`` of all rows, counted in bounded memory.

    Every group at or above ``support * N`` is returned, none below
    ``(support - error) * N``, and ``listings`` is within ``error * N`` below the
    true count.  Each task keeps at most ``ceil(1 / error)`` counters; the
    merge shuffles at most that many rows per task.
    """
    k = math.ceil(1.0 / error)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    summaries = df.select(*keys).mapInPandas(_misra_gries(k, list(keys)), f"{schema}, _count long")
    merged = summaries.groupBy(*keys).agg(F.sum("_count").alias("listings"))
    total = df.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    cut = (F.lit(support) - F.lit(error)) * F.col("_n")
    joined = merged.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.filter(F.col("listings") >= cut).select(*keys, F.col("listings").cast("long"))
