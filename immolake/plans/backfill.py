"""Correcting the clean table when an extraction arrives after later ones were loaded."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.config import ListingRules
from immolake.functions import null_tokens
from immolake.operators.cleaning import clean_unconformed, conform_clean
from immolake.operators.star import broadcast_if_small
from immolake.plans.pipelines import check_clean
from immolake.session import shared_dir
from immolake.sources.warehouse import Warehouse, new_run_id


def merge_late_records(wh: Warehouse, staged: DataFrame, late: Column, rules: ListingRules) -> DataFrame:
    """Bring the records that satisfy ``late`` into the clean table at their place in delivery order.

    ``staged`` holds all records, the late ones too.  Only listing ids among the late
    records are cleaned again; the others keep their rows.  Returns what changed:
    ``(annonce_id, change, old_prix_mad, new_prix_mad)`` with change inserted,
    removed or replaced.  Merging the same records again changes nothing, and a
    merge that fails leaves the table as it was.  Either way one audit row tells.
    """
    shared_dir(wh.spark)
    run_id, started = new_run_id(), _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    try:
        ids = staged.filter(late).select(null_tokens(F.col("annonce_id"), rules.null_tokens).alias("annonce_id"))
        ids = ids.filter(F.col("annonce_id").isNotNull()).distinct().checkpoint()
        # One extraction's ids go to the records and to the clean table, which are then not shuffled.
        late_ids = broadcast_if_small(ids)
        candidate = clean_unconformed(staged.join(late_ids, "annonce_id", "left_semi"), rules).checkpoint()
        check_clean(candidate)
        before = wh.read("clean", "cls_annonces")
        new = wh.conform(conform_clean(candidate), "clean", "cls_annonces")
        old = before.join(late_ids, "annonce_id", "left_semi")
        wh.reload(before.join(late_ids, "annonce_id", "left_anti").unionByName(new), "clean", "cls_annonces")
        pairs = old.select("annonce_id", F.struct(*before.columns).alias("old")).join(
            new.select("annonce_id", F.struct(*before.columns).alias("new")), "annonce_id", "full_outer")
        changes = pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            "annonce_id",
            F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change"),
            F.col("old.prix_mad").alias("old_prix_mad"), F.col("new.prix_mad").alias("new_prix_mad")).checkpoint()
    except Exception as err:
        wh.audit(run_id, "backfill", "ERROR", None, None, f"{type(err).__name__}: {err}", ts=started)
        raise
    wh.audit(run_id, "backfill", "INFO", ids.count(), changes.count(), "late records merged: listings looked at and changed", ts=started)
    return changes
