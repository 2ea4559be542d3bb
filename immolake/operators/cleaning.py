"""Cleaning: from staged string records to one typed, validated, enriched row per listing.

The order of the steps is part of the rules.  Deduplication comes first, so the
first delivered copy of a listing decides whether it is kept even when a later
copy would be valid.  Features are derived from the unrounded values and only
then cast to the storage types.

The whole plan has one shuffle, on ``annonce_id``, for the keep-first step.  It
is written as ``row_number() == 1`` so that Spark plans a partial top-1 before
the exchange (``WindowGroupLimit``): a listing id delivered millions of times,
or the NULL-id group, leaves every map task as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolake.config import LISTING_COLUMNS, ListingRules
from immolake.functions import (
    date_parts,
    normalize_city,
    normalize_label,
    null_tokens,
    parse_date,
    parse_int,
    parse_number,
    price_band,
    price_per_m2,
    property_age,
    surface_band,
)
from immolake.schemas import CLEAN_COLUMNS, MONEY

# Delivery order of staged records: extraction time, then position in the export.
DELIVERY_ORDER: tuple[str, ...] = ("date_extraction", "src_file", "src_line")
ROW_TAG = "row_tag"

# Reasons a staged record does not become a clean listing, in the order the rules apply.
REJECT_REASONS: tuple[str, ...] = (
    "later_copy", "missing_id", "missing_price", "missing_surface",
    "price_below_1000", "surface_out_of_range",
)
KEPT = "kept"


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging table and tag each physical row.

    The tag is taken right after the scan, before any shuffle, so it is stable
    for the life of the query; it breaks ties between verbatim copies of a record.
    """
    return spark.read.parquet(path).withColumn(ROW_TAG, F.monotonically_increasing_id())


def delivery_columns(staged: DataFrame) -> DataFrame:
    """Staged records with ``src_line``; files loaded by this library number their records in ``src_record``."""
    return staged if "src_line" in staged.columns else staged.withColumnRenamed("src_record", "src_line")


def with_row_tag(df: DataFrame) -> DataFrame:
    return df if ROW_TAG in df.columns else df.withColumn(ROW_TAG, F.monotonically_increasing_id())


def apply_null_tokens(df: DataFrame, columns: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    """Whole-cell tokens become NULL in ``columns``; other columns pass through."""
    wanted = set(columns)
    return df.select(*[
        null_tokens(F.col(c), tokens).alias(c) if c in wanted else F.col(c) for c in df.columns
    ])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key group in ``order``; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _ordering(df: DataFrame) -> list[str]:
    return list(DELIVERY_ORDER) + ([ROW_TAG] if ROW_TAG in df.columns else [])


def first_copies(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Tokens nulled, then the first delivered row of every listing id."""
    df = apply_null_tokens(with_row_tag(staged), LISTING_COLUMNS, rules.null_tokens)
    return keep_first(df, ["annonce_id"], _ordering(df))


def with_parsed_measures(df: DataFrame) -> DataFrame:
    """Adds ``_price`` and ``_surface``: the parsed price and surface, NULL when unreadable."""
    return df.withColumn("_price", parse_number("prix")).withColumn("_surface", parse_number("surface"))


def first_parsed_copies(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """``first_copies`` with the columns of ``with_parsed_measures``.

    Price and surface are read before the shuffle: once per record, however many
    rules look at them afterwards, and their texts are not shuffled.
    """
    df = with_parsed_measures(apply_null_tokens(with_row_tag(staged), LISTING_COLUMNS, rules.null_tokens))
    return keep_first(df, ["annonce_id"], _ordering(df))


def reject_reason(rules: ListingRules) -> Column:
    """The first validation rule a (deduplicated) row fails, or ``'kept'``.

    Needs the columns added by ``with_parsed_measures``.
    """
    p, s = F.col("_price"), F.col("_surface")
    return (
        F.when(F.col("annonce_id").isNull(), "missing_id")
        .when(p.isNull(), "missing_price")
        .when(s.isNull(), "missing_surface")
        .when(p < rules.min_price, "price_below_1000")
        .when((s < rules.min_surface) | (s > rules.max_surface), "surface_out_of_range")
        .otherwise(KEPT)
    )


def validated(df: DataFrame, rules: ListingRules) -> DataFrame:
    """Rows with an id, a readable price and surface, and both within bounds."""
    p, s = F.col("_price"), F.col("_surface")
    return df.filter(
        F.col("annonce_id").isNotNull() & p.isNotNull() & s.isNotNull()
        & (p >= rules.min_price) & (s >= rules.min_surface) & (s <= rules.max_surface)
    )


def label_columns(rules: ListingRules) -> dict[str, Column]:
    """City, district, type and transaction: normalised, and filled in where the rules say so."""
    transaction = normalize_label("transaction")
    if rules.impute_transaction_as is not None:
        transaction = F.coalesce(transaction, F.lit(rules.impute_transaction_as))
    return {
        "ville": normalize_city("ville", rules.city_fold_from, rules.city_fold_to),
        "quartier": F.coalesce(normalize_label("quartier"), F.lit(rules.default_district)),
        "type_bien": F.coalesce(normalize_label("type_bien"), F.lit(rules.default_type)),
        "transaction": transaction,
    }


def enriched(df: DataFrame, rules: ListingRules, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, imputed, normalised listing with its derived features, before storage casts.

    Money stays a double and counts stay whole-valued doubles so that the type
    checks can inspect them; ``conform_clean`` applies the storage types.
    """
    rooms = F.coalesce(parse_int("nb_chambres"), F.lit(float(rules.default_rooms)))
    baths = F.coalesce(parse_int("nb_salles_bain"), F.lit(float(rules.default_bathrooms)))
    floor_ = F.coalesce(parse_int("etage"), F.lit(float(rules.default_floor)))
    year = F.coalesce(parse_int("annee_construction"), F.lit(float(rules.default_year_built)))
    day = F.coalesce(parse_date("date_publication", rules.date_formats), F.lit(rules.as_of_date))
    out = df.select(
        F.col("annonce_id"),
        day.alias("date_publication"),
        F.col("titre"),
        *[value.alias(name) for name, value in label_columns(rules).items()],
        F.col("_price").alias("prix_mad"),
        F.col("_surface").alias("surface_m2"),
        rooms.alias("nb_chambres"),
        baths.alias("nb_salles_bain"),
        floor_.alias("etage"),
        year.alias("annee_construction"),
        price_per_m2("_price", "_surface").alias("prix_m2"),
        property_age(year, rules.reference_year).alias("age_bien"),
        price_band("_price").alias("categorie_prix"),
        surface_band("_surface").alias("categorie_surface"),
        *[F.col(c) for c in keep],
    )
    y, m, q = date_parts("date_publication")
    out = out.withColumn("annonce_annee", y).withColumn("annonce_mois", m).withColumn("annonce_trimestre", q)
    if rules.bedroom_bounds is not None:
        lo, hi = rules.bedroom_bounds
        out = out.filter(F.col("nb_chambres").between(lo, hi))
    return out.select(*CLEAN_COLUMNS, *keep)


def conform_clean(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Storage types of the clean layer: money rounded half up to cents, surface to whole m²."""
    return df.select(
        "annonce_id", "date_publication", "titre", "ville", "quartier", "type_bien", "transaction",
        F.col("prix_mad").cast(MONEY).alias("prix_mad"),
        F.round("surface_m2", 0).cast("int").alias("surface_m2"),
        F.col("nb_chambres").cast("int").alias("nb_chambres"),
        F.col("nb_salles_bain").cast("int").alias("nb_salles_bain"),
        F.col("etage").cast("int").alias("etage"),
        F.col("annee_construction").cast("int").alias("annee_construction"),
        F.col("prix_m2").cast(MONEY).alias("prix_m2"),
        F.col("age_bien").cast("int").alias("age_bien"),
        "categorie_prix", "categorie_surface",
        F.col("annonce_annee").cast("int").alias("annonce_annee"),
        F.col("annonce_mois").cast("int").alias("annonce_mois"),
        F.col("annonce_trimestre").cast("int").alias("annonce_trimestre"),
        *keep,
    )


def clean_unconformed(staged: DataFrame, rules: ListingRules, keep: Sequence[str] = ()) -> DataFrame:
    """The clean listings before storage casts (what the type checks inspect)."""
    return enriched(validated(first_parsed_copies(staged, rules), rules), rules, keep)


def clean_listings(staged: DataFrame, rules: ListingRules, keep: Sequence[str] = ()) -> DataFrame:
    """One typed, validated, enriched row per listing id: the clean layer.

    ``keep`` names staged columns to carry along (for example ``date_extraction``).
    """
    return conform_clean(clean_unconformed(staged, rules, keep), keep)


def first_copy_reasons(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """``(row_tag, date_extraction, reason)`` of the first copy of each listing id: the first failed rule, or ``kept``."""
    return first_parsed_copies(staged, rules).select(
        ROW_TAG, "date_extraction", reject_reason(rules).alias("reason"))


def label_rows(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Every staged row as delivered, with ``reason``: ``later_copy``, the first failed rule, or ``kept``.

    The first copies come from the skew-safe keep-first step; the other rows are
    found by joining back on the row tag, a key unique per row, so no listing id
    group ever has to be gathered in one task.
    """
    tagged = with_row_tag(staged)
    firsts = first_copy_reasons(tagged, rules).select(ROW_TAG, "reason")
    return (
        tagged.join(firsts, ROW_TAG, "left")
        .withColumn("reason", F.coalesce(F.col("reason"), F.lit("later_copy")))
    )
