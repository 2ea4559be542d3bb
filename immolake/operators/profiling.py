"""Profiles of staged records: missing values, unreadable formats, repetition,
publication lag, city spellings, per-extraction scorecards and price histories.

All are single aggregation passes or partially aggregated groupings over the
staged table, so their cost grows linearly with the deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.config import LISTING_COLUMNS, ListingRules
from immolake.functions import is_blank, normalize_city, null_tokens, parse_date, parse_number, utc_date
from immolake.operators.cleaning import KEPT, REJECT_REASONS, first_copy_reasons

NUMERIC_COLUMNS: tuple[str, ...] = ("prix", "surface", "nb_chambres", "nb_salles_bain", "etage", "annee_construction")


def _stack(df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one row holding ``<name>__<field>`` columns into one row per name."""
    n = len(names)
    parts = ", ".join(
        f"'{name}', " + ", ".join(f"`{name}__{f}`" for f in fields) for name in names)
    return df.selectExpr(f"stack({n}, {parts}) AS (column_name, {', '.join(fields)})")


def null_profile(staged: DataFrame, columns: Sequence[str] = LISTING_COLUMNS,
                 tokens: Sequence[str] = ("[null]", "nan")) -> DataFrame:
    """Per column: NULL cells, token cells, blank cells and distinct non-NULL values.

    The counts are one aggregation pass; the distinct values come from the
    cells unpivoted to ``(column, value)`` and de-duplicated by a partially
    aggregated grouping, instead of one distinct aggregate per column.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col.isin(list(tokens))).alias(f"{c}__tokens"),
            F.count_if(is_blank(col)).alias(f"{c}__blanks"),
        ]
    counts = _stack(staged.agg(*aggs), columns, ["nulls", "tokens", "blanks"])
    cells = staged.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.column_name", "cell.value").filter(F.col("value").isNotNull())
    distinct = cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = counts.join(distinct, "column_name", "left")
    return out.select("column_name", *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f)
                                       for f in ["nulls", "tokens", "blanks", "distinct_values"]])


def parse_failures(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Per numeric or date column: present cells and those the cleaning rules cannot read."""
    names = ["date_publication", *NUMERIC_COLUMNS]
    aggs = []
    for c in names:
        cell = null_tokens(F.col(c), rules.null_tokens)
        parsed = parse_date(cell, rules.date_formats) if c == "date_publication" else parse_number(cell)
        aggs += [
            F.count_if(cell.isNotNull()).alias(f"{c}__present"),
            F.count_if(cell.isNotNull() & parsed.isNull()).alias(f"{c}__unparsed"),
        ]
    out = _stack(staged.agg(*aggs), names, ["present", "unparsed"])
    return out.select("column_name", F.col("present").cast("long"), F.col("unparsed").cast("long"))


def duplicates(staged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Ids delivered more than once, the rows carrying them, and verbatim repeats of records."""
    columns = list(columns or [c for c in staged.columns if c != "row_tag"])
    ids = (staged.filter(F.col("annonce_id").isNotNull()).groupBy("annonce_id").count()
           .filter(F.col("count") > 1)
           .agg(F.count(F.lit(1)).alias("repeated_ids"), F.sum("count").alias("rows_of_repeated_ids")))
    copies = (staged.groupBy(*columns).count().filter(F.col("count") > 1)
              .agg(F.sum(F.col("count") - 1).alias("exact_repeats")))
    # Each side is one aggregated row; the join key is constant on purpose.
    joined = ids.withColumn("_k", F.lit(1)).join(copies.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
        F.coalesce("rows_of_repeated_ids", F.lit(0)).cast("long").alias("rows_of_repeated_ids"),
        F.coalesce("exact_repeats", F.lit(0)).cast("long").alias("exact_repeats"),
    )


def publication_lag(staged: DataFrame, rules: ListingRules, late_days: int = 30) -> DataFrame:
    """Per extraction: rows, unreadable dates, dates after the extraction day, dates over ``late_days`` before it."""
    day = parse_date(F.col("date_publication"), rules.date_formats)
    extracted = utc_date("date_extraction")
    return staged.groupBy("date_extraction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day.isNull()).alias("unparsed_dates"),
        F.count_if(day > extracted).alias("future_dates"),
        F.count_if(F.datediff(extracted, day) > late_days).alias("late_rows"),
    )


def city_spellings(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Each raw city spelling, what normalisation makes of it, and its row count."""
    raw = null_tokens(F.col("ville"), rules.null_tokens)
    return (staged.filter(raw.isNotNull()).groupBy(F.col("ville").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_value", normalize_city("raw_value", rules.city_fold_from, rules.city_fold_to).alias("ville"),
                    "rows"))


def reasons(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Rows per outcome: kept, or the first cleaning rule failed; every reason listed.

    Later copies are all rows less the first copies, so no row is looked up again.
    """
    firsts = first_copy_reasons(staged, rules).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    later = staged.agg(F.count(F.lit(1)).alias("rows")).unionByName(firsts.select((-F.col("rows")).alias("rows")))
    counts = firsts.unionByName(later.agg(F.sum("rows").alias("rows")).withColumn("reason", F.lit("later_copy")))
    spark = staged.sparkSession
    every = spark.createDataFrame([(r,) for r in (*REJECT_REASONS, KEPT)], "reason string")
    return every.join(counts, "reason", "left").select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def extraction_scorecard(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Per extraction: staged rows, first deliveries of non-NULL ids, rows kept, share rejected."""
    names = ["staged_rows", "new_ids", "clean_rows"]
    nothing = F.lit(0).cast("long")
    delivered = staged.groupBy("date_extraction").agg(F.count(F.lit(1)).alias("staged_rows")).select(
        "date_extraction", "staged_rows", nothing.alias("new_ids"), nothing.alias("clean_rows"))
    firsts = first_copy_reasons(staged, rules).groupBy("date_extraction").agg(
        nothing.alias("staged_rows"), F.count_if(F.col("reason") != "missing_id").alias("new_ids"),
        F.count_if(F.col("reason") == KEPT).alias("clean_rows"))
    out = delivered.unionByName(firsts).groupBy("date_extraction").agg(*[F.sum(c).alias(c) for c in names])
    return out.withColumn("reject_share", (F.col("staged_rows") - F.col("clean_rows")) / F.col("staged_rows"))


def price_changes(staged: DataFrame, rules: ListingRules) -> DataFrame:
    """Asking-price changes between the successive extractions of each listing id.

    The price of an (id, extraction) is that of its last row in file order; the
    windows are per listing id over its extractions, a group that stays small
    because it holds one row per week the listing was scraped.
    """
    ids = null_tokens(F.col("annonce_id"), rules.null_tokens)
    price = parse_number(null_tokens(F.col("prix"), rules.null_tokens))
    rows = staged.select(ids.alias("annonce_id"), "date_extraction", "src_file", "src_line", price.alias("price"))
    rows = rows.filter(F.col("annonce_id").isNotNull() & F.col("price").isNotNull())
    per_extraction = rows.groupBy("annonce_id", "date_extraction").agg(
        F.max_by("price", F.struct("src_file", "src_line")).alias("new_price"))
    w = Window.partitionBy("annonce_id").orderBy("date_extraction")
    with_prev = per_extraction.withColumn("old_price", F.lag("new_price").over(w))
    changed = with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        "annonce_id", "date_extraction", "old_price", "new_price",
        F.when(F.col("old_price") != 0, F.col("new_price") / F.col("old_price") - 1).alias("change"),
    )




def listing_lifetime(staged: DataFrame, clean: DataFrame, rules: ListingRules) -> DataFrame:
    """How long listings stay on the market, per city and property type.

    A listing's life runs from the first to the last weekly extraction that
    delivers its id; ids are aggregated first (one row per id), then joined to
    their clean row for the city and type.
    """
    ids = null_tokens(F.col("annonce_id"), rules.null_tokens)
    spans = (staged.select(ids.alias("annonce_id"), "date_extraction").filter(F.col("annonce_id").isNotNull())
             .groupBy("annonce_id").agg(F.min("date_extraction").alias("_first"), F.max("date_extraction").alias("_last"),
                                        F.countDistinct("date_extraction").alias("_seen")))
    weeks = F.datediff(F.to_date("_last"), F.to_date("_first")) / 7.0
    joined = clean.select("annonce_id", "ville", "type_bien").join(spans, "annonce_id")
    return joined.groupBy("ville", "type_bien").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(weeks).alias("avg_weeks_listed"),
        F.max(weeks).alias("max_weeks_listed"),
        (F.count_if(F.col("_seen") == 1) / F.count(F.lit(1))).alias("share_seen_once"),
        F.avg("_seen").alias("avg_extractions"),
    )
