"""The history of listings: every version of a listing with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.config import LISTING_COLUMNS, ListingRules
from immolake.functions import parse_number
from immolake.operators.cleaning import apply_null_tokens, label_columns

VERSIONED = ("ville", "quartier", "type_bien", "transaction", "prix", "surface")


def listing_versions(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """One row per version of a listing: ``annonce_id, version, valid_from, valid_to`` and the six values it had.

    A version starts where a value differs from the id's previous extraction and
    ends where the next one starts; the last has no end.  Within an extraction the
    last record in file order counts, so an id reaches the windows as one row per
    extraction, however often it was delivered.
    """
    rows = apply_null_tokens(staged, LISTING_COLUMNS, rules.null_tokens).filter(F.col("annonce_id").isNotNull())
    values = label_columns(rules) | {"prix": parse_number("prix"), "surface": parse_number("surface")}
    state = F.struct(*[values[c].alias(c) for c in VERSIONED])
    states = rows.select("annonce_id", "date_extraction", F.struct("src_file", "src_line").alias("at"), state.alias("state"))
    states = states.groupBy("annonce_id", "date_extraction").agg(F.max_by("state", "at").alias("state"))
    in_time = Window.partitionBy("annonce_id").orderBy("date_extraction")
    starts = states.withColumn("before", F.lag("state").over(in_time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "annonce_id", F.row_number().over(in_time).alias("version"), F.col("date_extraction").alias("valid_from"),
        F.lead("date_extraction").over(in_time).alias("valid_to"), "state.*")
