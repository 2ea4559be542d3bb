"""Feed jobs: check, reconcile and stage delivered CSV listing files.

The delivered files are given as the ``feed_lines`` table (one row per physical
line) and announced in the ``feed_files`` manifest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions import normalize_label, null_tokens
from immolake.operators.cleaning import clean_listings, delivery_columns
from immolake.plans import ingestion
from immolake.plans.inputs import read_table, run_rules
from immolake.session import run_folder, shared_dir
from immolake.sources import feed
from immolake.sources.warehouse import Warehouse


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered files' physical lines."""
    return read_table(spark, data_dir, "feed_lines")


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender's manifest of announced files."""
    return read_table(spark, data_dir, "feed_files")


def check_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: expected columns present, records, long and short records."""
    return feed.check_files(feed_lines(spark, data_dir))


def rejected_records_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Files lacking a listing column and over-long records, written to a quarantine table and read back."""
    target = quarantine_path or run_folder(spark, "quarantine")
    feed.rejected(feed_lines(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def feed_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files against delivered files: ok, missing or unannounced."""
    return feed.manifest_status(feed_manifest(spark, data_dir), feed_lines(spark, data_dir))


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record count against records found, per delivered file."""
    return feed.reconcile_declared(feed_manifest(spark, data_dir), feed_lines(spark, data_dir))


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full staging load of the delivered files into a new warehouse; returns the staging rows."""
    shared_dir(spark)
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return ingestion.ingest_files(wh, feed_lines(spark, data_dir), feed_manifest(spark, data_dir), loaded_at)


def agency_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings and mean price per agency, which senders name in a field after those of the header."""
    shared_dir(spark)
    wh, rules = Warehouse(spark, run_folder(spark, "warehouse")), run_rules(spark)
    staged = ingestion.ingest_files(wh, feed_lines(spark, data_dir), feed_manifest(spark, data_dir), beyond="agence")
    clean = clean_listings(delivery_columns(staged), rules, keep=["agence"])
    agency = normalize_label(null_tokens(F.col("agence"), rules.null_tokens))
    return clean.groupBy(agency.alias("agency")).agg(
        F.count(F.lit(1)).alias("listings"), (F.sum("prix_mad").cast("double") / F.count("prix_mad")).alias("avg_price")
    ).filter("agency != ''")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the header of each sender's files changed from one delivery to the next."""
    return feed.schema_drift(read_table(spark, data_dir, "sender_files"))
