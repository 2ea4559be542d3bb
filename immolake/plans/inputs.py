"""Where the jobs find their tables, and the run parameters they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immolake.config import ListingRules, rules_as_of
from immolake.operators.cleaning import clean_listings, read_staged

# Run date of the delivered snapshot: the day after its last weekly extraction.
# A session can override it with the ``immolake.as_of_date`` setting.
SNAPSHOT_AS_OF = "2026-05-19"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def run_rules(spark: SparkSession, **overrides) -> ListingRules:
    """Listing rules for this run, dated by ``immolake.as_of_date`` when the session sets it."""
    day = spark.conf.get("immolake.as_of_date", None) or SNAPSHOT_AS_OF
    return rules_as_of(day, **overrides)


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged listing records (``annonces_raw``), tagged per physical row."""
    return read_staged(spark, table_path(data_dir, "annonces_raw"))


def clean_from_staging(spark: SparkSession, data_dir: str, **overrides) -> DataFrame:
    """The clean listings computed from the staged records of ``data_dir``."""
    return clean_listings(staged_listings(spark, data_dir), run_rules(spark, **overrides))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
