"""Warehouse jobs: build, check and store the clean layer and the star schema.

Each job writes into a new folder under the session's shared folder (or under
``immolake.warehouse.root`` when set), so runs never overwrite each other, and
returns the rows it stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake import schemas
from immolake.operators import history, quality, star
from immolake.plans import deliveries, pipelines
from immolake.plans.incremental import IncrementalCleanTable, incremental_load
from immolake.plans.inputs import clean_from_staging, read_table, run_rules, staged_listings, table_path
from immolake.session import run_folder, shared_dir
from immolake.sources import jdbc
from immolake.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, run_folder(spark, "warehouse"))


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse with the clean table and the star loaded from ``data_dir``'s staged records."""
    wh = fresh_warehouse(spark)
    run_id = uuid.uuid4().hex
    pipelines.run_clean(wh, run_rules(spark), run_id, staged=staged_listings(spark, data_dir))
    pipelines.run_warehouse(wh, run_id)
    return wh


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then build, check and store the star; returns the stored fact rows."""
    wh = loaded_warehouse(spark, data_dir)
    return wh.read("bi_schema", "fact_annonces").select(*[f.name for f in schemas.FACT_ANNONCES.fields])


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refresh over the staged records; returns its audit rows, one per stage."""
    wh = fresh_warehouse(spark)
    return pipelines.refresh_warehouse(wh, run_rules(spark), staged=staged_listings(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: one row per observed publication date."""
    return star.dim_date(clean_from_staging(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension; a NULL city or district fails the query."""
    shared_dir(spark)
    clean = clean_from_staging(spark, data_dir)
    quality.require_clean(quality.check_not_null(clean.select("ville", "quartier").distinct(), ["ville", "quartier"]))
    return star.dim_location(clean)


def dim_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characteristics junk dimension: one row per type, transaction, bands and year built."""
    shared_dir(spark)
    return star.dim_characteristics(clean_from_staging(spark, data_dir))


def stored_star(wh: Warehouse) -> DataFrame:
    """A loaded fact with its dimensions attached."""
    return star.star_join(
        wh.read("bi_schema", "fact_annonces"), wh.read("bi_schema", "dim_temps"),
        wh.read("bi_schema", "dim_localisation"), wh.read("bi_schema", "dim_caracteristiques"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact with its three dimensions attached: the flat reporting view."""
    return stored_star(loaded_warehouse(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean row count against fact row count after a load."""
    wh = loaded_warehouse(spark, data_dir)
    return quality.reconcile_counts(wh.read("clean", "cls_annonces"), wh.read("bi_schema", "fact_annonces"))


def fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as stored: ranged and sorted by date, with per-file date bounds kept."""
    wh = loaded_warehouse(spark, data_dir)
    return wh.read("bi_schema", "fact_annonces").select("annonce_id", "date_key", "prix_mad", "surface_m2")


def layer_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three namespaces and six typed tables, stage the delivered records into
    the new staging table, and describe every table (layer, table, columns, rows)."""
    wh = fresh_warehouse(spark)
    made = wh.bootstrap(register=False)
    wh.append(staged_listings(spark, data_dir).drop("row_tag"), "staging", "stg_annonces")
    described = None
    for layer, table in made:
        df = wh.read(layer, table)
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
            F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)).alias("columns"),
            "rows")
        described = one if described is None else described.unionByName(one)
    return described


def staging_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered records, refresh with purging on, and count staging before and after."""
    wh = fresh_warehouse(spark)
    wh.append(staged_listings(spark, data_dir).drop("row_tag"), "staging", "stg_annonces")
    before = wh.count("staging", "stg_annonces")
    pipelines.refresh_warehouse(wh, run_rules(spark), purge_staging=True)
    after = wh.count("staging", "stg_annonces")
    return spark.createDataFrame([(before, after)], "staged_before bigint, staged_after bigint")


def incremental_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged records into a new clean table one extraction at a time, in time order."""
    table = IncrementalCleanTable(spark, run_folder(spark, "incremental-clean"))
    staged = spark.read.parquet(table_path(data_dir, "annonces_raw"))
    return incremental_load(table, staged, run_rules(spark))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every listing with its period of validity, stored beside the clean table."""
    wh = fresh_warehouse(spark)
    wh.replace(history.listing_versions(staged_listings(spark, data_dir), run_rules(spark)), "clean", "listing_history")
    return wh.read("clean", "listing_history")


def merge_delivery_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged records, then merge the newly delivered CSV files; every listing with the load that brought it."""
    wh = fresh_warehouse(spark)
    deliveries.load_first(wh, staged_listings(spark, data_dir), run_rules(spark))
    deliveries.merge_delivery(wh, read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "feed_files"),
                              run_rules(spark))
    return deliveries.star_with_sources(wh)


JDBC_COLUMNS = ("annonce_id", "date_publication", "ville", "quartier", "prix_mad", "surface_m2", "prix_m2")


def jdbc_layer_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                         properties: dict | None = None, parts: int = 8) -> DataFrame:
    """Store the clean listings in a database table over JDBC and read them back in key ranges.

    Without ``url`` an embedded in-memory Derby database is used; it lives in
    the Spark driver's JVM, so it only serves local runs.
    """
    properties = properties or {}
    url = url or f"jdbc:derby:memory:immolake_{uuid.uuid4().hex[:8]};create=true"
    table = "CLS_ANNONCES"
    clean = clean_from_staging(spark, data_dir).select(*JDBC_COLUMNS)
    shared_dir(spark)
    clean = clean.checkpoint(eager=True)
    schema = clean.schema
    jdbc.execute(spark, url, jdbc.table_ddl(table, schema, schemas.CLEAN_TEXT_LIMITS, ["annonce_id"]), properties)
    jdbc.write_table(clean, url, table, properties)
    back = jdbc.read_table(spark, url, table, jdbc.key_ranges(clean, "annonce_id", parts), properties)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in JDBC_COLUMNS])
