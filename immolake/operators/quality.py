"""Data-quality checks written as queries, since Parquet storage enforces no constraints.

Each check returns ``(check, column_name, violations)`` rows, computed in one
aggregation pass (or one anti-join per foreign key), so they cost a scan, not a
driver loop.  ``require_clean`` raises when any check reports a violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.star import broadcast_if_small

MAX_ABS_MONEY = 10.0 ** 10  # NUMERIC(12, 2): at most ten digits before the point


class QualityError(RuntimeError):
    """A quality check found violations; the load stops before writing."""


def _report(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("check").cast("string"), F.col("column_name").cast("string"),
                       F.col("violations").cast("long"))


def _unpivot(df: DataFrame, check: str, columns: Sequence[str]) -> DataFrame:
    """One aggregated row with a count per column, turned into one row per column."""
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return _report(df.selectExpr(f"'{check}' AS check", f"stack({len(columns)}, {stack}) AS (column_name, violations)"))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key values found on more than one row."""
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    repeated = non_null.groupBy(*keys).count().filter(F.col("count") > 1)
    return _report(repeated.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("unique").alias("check"), F.lit(",".join(keys)).alias("column_name"), "violations"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count of each required column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, "not_null", columns)


def check_foreign_keys(fact: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL key is absent from its dimension, per foreign key.

    ``references`` maps a fact column to the dimension holding that key column.
    """
    parts = []
    for key, dim in references.items():
        keys = broadcast_if_small(dim.select(key).distinct())
        orphans = fact.filter(F.col(key).isNotNull()).select(key).join(keys, key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("foreign_key").alias("check"), F.lit(key).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _report(out)


def check_types(df: DataFrame, text_limits: Mapping[str, int], money: Sequence[str] = (),
                integers: Sequence[str] = (), max_abs_money: float = MAX_ABS_MONEY) -> DataFrame:
    """Values too long for their declared length, money beyond NUMERIC(12, 2), or integers beyond 32 bits."""
    aggs = [F.count_if(F.col(c).isNotNull() & (F.length(c) > n)).alias(c) for c, n in text_limits.items()]
    aggs += [
        F.count_if(F.col(c).isNotNull() & ~(F.abs(F.round(F.col(c).cast("double"), 2)) < max_abs_money)).alias(c)
        for c in money
    ]
    aggs += [F.count_if(~F.col(c).cast("double").between(-2**31, 2**31 - 1)).alias(c) for c in integers]
    counts = df.agg(*aggs)
    return _unpivot(counts, "type", [*text_limits, *money, *integers])


def reconcile_counts(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing clean and fact row counts; a difference only warns."""
    rows = clean.select(F.lit(1).alias("_c"), F.lit(0).alias("_f")).unionByName(
        fact.select(F.lit(0).alias("_c"), F.lit(1).alias("_f")))
    both = rows.agg(F.sum("_c").cast("long").alias("expected"), F.sum("_f").cast("long").alias("actual"))
    both = both.select(F.coalesce("expected", F.lit(0)).alias("expected"), F.coalesce("actual", F.lit(0)).alias("actual"))
    return both.select(
        "expected", "actual", (F.col("expected") - F.col("actual")).alias("lost"),
        (F.col("expected") == F.col("actual")).alias("ok"))


def lost_ids(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean listing ids that did not reach the fact table."""
    return clean.select("annonce_id").join(fact.select("annonce_id"), "annonce_id", "left_anti")


def violations_of(report: DataFrame) -> list[tuple[str, str, int]]:
    """The failing rows of a check report (a handful of rows, one per checked column)."""
    return [(r["check"], r["column_name"], r["violations"])
            for r in report.filter(F.col("violations") > 0).collect()]


def require_clean(*reports: DataFrame) -> None:
    """Raise ``QualityError`` listing every violation found by the given reports."""
    found = []
    for report in reports:
        found.extend(violations_of(report))
    if found:
        detail = "; ".join(f"{check} {column}: {n}" for check, column, n in found)
        raise QualityError(f"quality checks failed: {detail}")
