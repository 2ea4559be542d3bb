"""Dimensional modelling: the three dimensions, the fact table and the star join.

Surrogate keys are dense integers 1..n in natural-key order, NULLs first, so a
rerun over the same input gives the same keys.  They are assigned without a
single-partition window: rows are range-partitioned and sorted on the natural
key, each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33), and a per-partition count -- one row per partition, so its size
is bounded by the partition count -- turns positions into global ranks.

Dimension joins are many-to-one equi-joins that match NULL to NULL.  A
dimension is broadcast only after its row count is checked against a bound;
above it Spark's shuffled join is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension broadcast to the join; larger ones are shuffled.
BROADCAST_MAX_ROWS = 2_000_000

LOCATION_KEYS: tuple[str, ...] = ("ville", "quartier")
CHARACTERISTIC_KEYS: tuple[str, ...] = (
    "type_bien", "transaction", "categorie_prix", "categorie_surface", "annee_construction",
)
FACT_MEASURES: tuple[str, ...] = (
    "prix_mad", "surface_m2", "prix_m2", "nb_chambres", "nb_salles_bain", "etage", "age_bien",
)
_POSITION_BITS = 33


def dense_keys(df: DataFrame, order: Sequence[str], key: str, partitions: int | None = None,
               stable: bool = True) -> DataFrame:
    """Adds ``key``: the 1-based rank of each row in ``order`` (ascending, NULLs first).

    ``order`` must identify rows uniquely for the ranks to be repeatable.  With
    ``stable`` the sorted rows are checkpointed, so the count pass and the key
    pass see the same partitions even if a task is retried.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    tagged = ranged.sortWithinPartitions(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    if stable:
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    position = F.col("_mid") - F.shiftleft(part, _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: offsets are a running total over a bounded table.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    keyed = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key, (F.col("_offset") + position + 1).cast("long")).drop("_mid", "_part", "_offset")


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """The dimension marked for broadcast when it holds at most ``max_rows`` rows."""
    n = dim.count() if rows is None else rows
    return F.broadcast(dim) if n <= max_rows else dim


def null_safe_on(left_alias: str, right_alias: str, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` of two aliased sides, NULL matching NULL."""
    cond = None
    for k in keys:
        c = F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per observed publication date with its year, quarter and month."""
    return clean.select(
        F.col("date_publication").alias("date_key"),
        F.col("annonce_annee").cast("int").alias("annee"),
        F.col("annonce_trimestre").cast("int").alias("trimestre"),
        F.col("annonce_mois").cast("int").alias("mois"),
    ).distinct()


def dim_location(clean: DataFrame, stable: bool = True) -> DataFrame:
    """One row per (city, district) pair with a dense surrogate key."""
    pairs = clean.select(*LOCATION_KEYS).distinct()
    keyed = dense_keys(pairs, LOCATION_KEYS, "localisation_key", stable=stable)
    return keyed.select("localisation_key", *LOCATION_KEYS)


def dim_characteristics(clean: DataFrame, stable: bool = True) -> DataFrame:
    """One row per (type, transaction, price band, surface band, year built), NULL a value."""
    combos = clean.select(*CHARACTERISTIC_KEYS).distinct()
    keyed = dense_keys(combos, CHARACTERISTIC_KEYS, "caracteristique_key", stable=stable)
    return keyed.select("caracteristique_key", *CHARACTERISTIC_KEYS)


def new_members(dim: DataFrame, rows: DataFrame, keys: Sequence[str], key: str) -> DataFrame:
    """Members that ``rows`` need and ``dim`` lacks, NULL a value; their surrogate keys follow the greatest in ``dim``."""
    wanted = rows.select(*keys).distinct()
    missing = wanted.alias("_rows").join(dim.alias("_dim"), null_safe_on("_rows", "_dim", keys), "left_anti")
    last = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("last")).first()["last"]
    return dense_keys(missing, keys, "_place").select((F.col("_place") + last).alias(key), *keys)


def join_dimension(df: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "inner",
                   dim_rows: int | None = None) -> DataFrame:
    """Many-to-one join on ``keys`` matching NULL to NULL; the key columns of ``df`` are kept."""
    side = broadcast_if_small(dim, rows=dim_rows).alias("_dim")
    joined = df.alias("_facts").join(side, null_safe_on("_facts", "_dim", keys), how)
    dim_only = [c for c in dim.columns if c not in keys]
    return joined.select(*[F.col(f"_facts.{c}") for c in df.columns], *[F.col(f"_dim.{c}") for c in dim_only])


def fact_listings(clean: DataFrame, locations: DataFrame, characteristics: DataFrame,
                  location_rows: int | None = None, characteristic_rows: int | None = None,
                  stable: bool = True) -> DataFrame:
    """The fact table: keys instead of attributes, the id and seven measures, a dense ``fact_key``."""
    with_loc = join_dimension(clean, locations, LOCATION_KEYS, dim_rows=location_rows)
    with_car = join_dimension(with_loc, characteristics, CHARACTERISTIC_KEYS, dim_rows=characteristic_rows)
    facts = with_car.select(
        "annonce_id", F.col("date_publication").alias("date_key"),
        "localisation_key", "caracteristique_key", *FACT_MEASURES,
    )
    keyed = dense_keys(facts, ["annonce_id"], "fact_key", stable=stable)
    return keyed.select("fact_key", "annonce_id", "date_key", "localisation_key", "caracteristique_key",
                        *FACT_MEASURES)


def star_join(fact: DataFrame, dates: DataFrame, locations: DataFrame, characteristics: DataFrame) -> DataFrame:
    """The fact with its three dimensions attached (left joins: foreign keys may be NULL)."""
    out = fact.join(broadcast_if_small(dates), "date_key", "left")
    out = out.join(broadcast_if_small(locations), "localisation_key", "left")
    out = out.join(broadcast_if_small(characteristics), "caracteristique_key", "left")
    return out.select(
        "annonce_id", "date_key", "annee", "trimestre", "mois", "ville", "quartier",
        "type_bien", "transaction", "categorie_prix", "categorie_surface", "annee_construction",
        "prix_mad", "surface_m2", "prix_m2",
    )


def star_as_listings(star: DataFrame) -> DataFrame:
    """The flattened star under the clean layer's column names, for the reports."""
    return star.select(
        "annonce_id", F.col("date_key").alias("date_publication"), "ville", "quartier", "type_bien",
        "transaction", "prix_mad", "surface_m2", "prix_m2", "categorie_prix", "categorie_surface",
        "annee_construction", F.col("annee").alias("annonce_annee"), F.col("mois").alias("annonce_mois"),
        F.col("trimestre").alias("annonce_trimestre"),
    )
