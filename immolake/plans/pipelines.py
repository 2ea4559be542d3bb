"""The warehouse pipelines: staging to clean, clean to star, and both as one refresh.

Every stage validates its complete output before writing anything, records one
audit row (``INFO`` on success, ``ERROR`` on failure) and raises on failure, so
a scheduler sees a failed run and the previous tables stay readable.
Intermediate results that several checks and writes reuse are checkpointed to
the session's shared checkpoint folder, which also cuts their lineage.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from immolake.config import ListingRules
from immolake.operators import quality, star
from immolake.operators.cleaning import clean_unconformed, conform_clean, delivery_columns, with_row_tag
from immolake.schemas import CLEAN_INTEGER_COLUMNS, CLEAN_MONEY_COLUMNS, CLEAN_TEXT_LIMITS
from immolake.session import shared_dir
from immolake.sources.warehouse import Warehouse, new_run_id

log = logging.getLogger("immolake.pipelines")

# Columns the star schema declares NOT NULL, checked on the clean rows before loading.
STAR_REQUIRED = ("annonce_id", "date_publication", "annonce_annee", "annonce_trimestre", "annonce_mois",
                 "ville", "quartier")


class EmptyInput(RuntimeError):
    """The clean table is empty: the warehouse load stops without touching the star."""


@dataclass(frozen=True)
class StageResult:
    run_id: str
    stage: str
    rows_in: int
    rows_out: int


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _fail(wh: Warehouse, run_id: str, stage: str, started: _dt.datetime, rows_in, err: Exception):
    wh.audit(run_id, stage, "ERROR", rows_in, None, f"{type(err).__name__}: {err}", ts=started)
    log.error("%s failed: %s", stage, err)


def check_clean(candidate: DataFrame) -> None:
    """Raise unless the clean rows fit their storage types and have unique ids."""
    quality.require_clean(
        quality.check_types(candidate, CLEAN_TEXT_LIMITS, CLEAN_MONEY_COLUMNS, CLEAN_INTEGER_COLUMNS),
        quality.check_not_null(candidate, ["annonce_id"]),
        quality.check_unique(candidate, ["annonce_id"]),
    )


def run_clean(wh: Warehouse, rules: ListingRules, run_id: str | None = None,
              staged: DataFrame | None = None) -> StageResult:
    """Staging to clean: clean, check lengths, precision and keys, then reload the clean table.

    ``staged`` defaults to the warehouse's staging table.
    """
    run_id = run_id or new_run_id()
    started = _now()
    shared_dir(wh.spark)
    rows_in = None
    try:
        source = staged if staged is not None else wh.read("staging", "stg_annonces")
        seen = Observation("staged")
        source = with_row_tag(delivery_columns(source)).observe(seen, F.count(F.lit(1)).alias("rows"))
        candidate = clean_unconformed(source, rules).checkpoint(eager=True)
        rows_in = int(seen.get["rows"])
        check_clean(candidate)
        rows_out = candidate.count()
        wh.reload(conform_clean(candidate), "clean", "cls_annonces")
    except Exception as err:
        _fail(wh, run_id, "clean", started, rows_in, err)
        raise
    wh.audit(run_id, "clean", "INFO", rows_in, rows_out, f"clean table reloaded with {rows_out} rows", ts=started)
    return StageResult(run_id, "clean", rows_in, rows_out)


@dataclass(frozen=True)
class Star:
    dates: DataFrame
    locations: DataFrame
    characteristics: DataFrame
    fact: DataFrame


def build_star(clean: DataFrame) -> Star:
    """The three dimensions and the fact, checkpointed so checks and writes reuse them."""
    dates = star.dim_date(clean).checkpoint(eager=True)
    locations = star.dim_location(clean).persist()
    characteristics = star.dim_characteristics(clean).persist()
    fact = star.fact_listings(clean, locations, characteristics,
                              location_rows=locations.count(), characteristic_rows=characteristics.count())
    return Star(dates, locations, characteristics, fact.persist())


def release_star(s: Star) -> None:
    for part in (s.locations, s.characteristics, s.fact):
        part.unpersist()


def check_star(clean: DataFrame, s: Star) -> DataFrame:
    """All key checks of the star, as one report."""
    reports = [
        quality.check_unique(s.dates, ["date_key"]),
        quality.check_unique(s.locations, ["localisation_key"]),
        quality.check_unique(s.characteristics, ["caracteristique_key"]),
        quality.check_unique(s.fact, ["fact_key"]),
        quality.check_unique(s.fact, ["annonce_id"]),
        quality.check_not_null(s.dates, ["date_key", "annee", "trimestre", "mois"]),
        quality.check_not_null(s.locations, ["localisation_key", "ville", "quartier"]),
        quality.check_not_null(s.characteristics, ["caracteristique_key"]),
        quality.check_not_null(s.fact, ["fact_key"]),
        quality.check_foreign_keys(s.fact, {
            "date_key": s.dates, "localisation_key": s.locations, "caracteristique_key": s.characteristics}),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def layout_fact(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fact rows ranged and sorted by date, location and characteristics keys.

    A date with very many rows is split by the other keys.  Each output file
    covers a narrow date range, and Parquet's per-file and
    per-row-group min/max statistics let date filters skip most of the table.
    """
    keys = ["date_key", "localisation_key", "caracteristique_key"]
    ranged = fact.repartitionByRange(partitions, *keys) if partitions else fact.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def fact_file_bounds(fact: DataFrame) -> DataFrame:
    """Each stored fact file's date bounds, so readers can pick files before scanning."""
    return fact.groupBy(F.input_file_name().alias("file")).agg(
        F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"),
        F.count(F.lit(1)).alias("rows"))


def store_star(wh: Warehouse, s: Star, add: bool = False) -> None:
    """Write the four star tables and the fact's file bounds, then show readers all of them at once.

    With ``add`` the rows join the current ones, otherwise they replace them.
    """
    tables = {"dim_temps": s.dates, "dim_localisation": s.locations, "dim_caracteristiques": s.characteristics,
              "fact_annonces": layout_fact(s.fact)}
    versions = {name: wh.write_version(wh.conform(df, "bi_schema", name), "bi_schema", name)
                for name, df in tables.items()}
    fact = wh.spark.read.parquet(f"{wh.root.rstrip('/')}/bi_schema/fact_annonces/{versions['fact_annonces']}")
    versions["fact_annonces_files"] = wh.write_version(fact_file_bounds(fact), "bi_schema", "fact_annonces_files")
    wh.switch("bi_schema", versions, add=add)


def read_fact_between(wh: Warehouse, start: _dt.date, end: _dt.date) -> DataFrame:
    """Fact rows dated within [start, end], reading only files whose bounds overlap."""
    bounds = wh.read("bi_schema", "fact_annonces_files")
    files = [r["file"] for r in bounds.filter((F.col("max_date") >= F.lit(start)) & (F.col("min_date") <= F.lit(end)))
             .select("file").collect()]
    schema = wh.read("bi_schema", "fact_annonces").schema
    if not files:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(*files).filter(F.col("date_key").between(start, end))


def set_incomplete_aside(wh: Warehouse, clean: DataFrame, run_id: str) -> DataFrame:
    """The clean listings that have all the star needs; the others go to a quarantine table."""
    lacking = reduce(or_, (F.col(c).isNull() for c in STAR_REQUIRED))
    incomplete = clean.filter(lacking)
    if not incomplete.isEmpty():
        wh.append(incomplete.withColumn("run_id", F.lit(run_id)), "audit", "incomplete_listings")
    return clean.filter(~lacking)


def run_warehouse(wh: Warehouse, run_id: str | None = None, purge_staging: bool = False,
                  quarantine_incomplete: bool = False) -> StageResult:
    """Clean to star: build and check the four tables, then reload them together.

    A listing without a city, which the star can't hold, fails the load;
    with ``quarantine_incomplete`` it is set aside instead.
    """
    run_id = run_id or new_run_id()
    started = _now()
    shared_dir(wh.spark)
    rows_in = None
    try:
        clean = wh.read("clean", "cls_annonces")
        rows_in = clean.count()
        if rows_in == 0:
            raise EmptyInput("the clean table is empty; the warehouse was left untouched")
        if quarantine_incomplete:
            clean = set_incomplete_aside(wh, clean, run_id)
        quality.require_clean(quality.check_not_null(clean, STAR_REQUIRED))
        s = build_star(clean)
        quality.require_clean(check_star(clean, s))
        counts = quality.reconcile_counts(clean, s.fact).first()
        if not counts["ok"]:
            wh.append(quality.lost_ids(clean, s.fact).withColumn("run_id", F.lit(run_id)), "audit", "lost_ids")
            log.warning("%d clean rows missing from the fact; their ids are in %s",
                        counts["lost"], wh.path("audit", "lost_ids"))
        store_star(wh, s)
        release_star(s)
        rows_out = int(counts["actual"])
        if purge_staging:
            wh.truncate("staging", "stg_annonces")
    except Exception as err:
        _fail(wh, run_id, "warehouse", started, rows_in, err)
        raise
    wh.audit(run_id, "warehouse", "INFO", rows_in, rows_out,
             f"star reloaded with {rows_out} fact rows" + ("; staging purged" if purge_staging else ""), ts=started)
    return StageResult(run_id, "warehouse", rows_in, rows_out)


def refresh_warehouse(wh: Warehouse, rules: ListingRules, staged: DataFrame | None = None,
                      purge_staging: bool = False) -> DataFrame:
    """Cleaning then the star load, one audit row per stage; stops at the first failure.

    Returns this run's audit rows.  Staging is emptied only when ``purge_staging``
    is set and both stages succeeded.
    """
    run_id = new_run_id()
    run_clean(wh, rules, run_id, staged)
    run_warehouse(wh, run_id, purge_staging=purge_staging)
    return wh.audit_rows(run_id)
