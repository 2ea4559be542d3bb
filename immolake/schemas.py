"""Spark schemas of the layer tables: staging, clean, star and audit."""

from __future__ import annotations

from pyspark.sql import types as T

from immolake.config import LISTING_COLUMNS

# Raw listing columns as delivered, all strings, plus the ingestion metadata.
STAGING = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]
    + [
        T.StructField("date_extraction", T.TimestampType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
    ]
)

# Staging as loaded from delivered CSV files: records are numbered per file.
INGESTED = T.StructType(
    [T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]
    + [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_record", T.LongType()),
        T.StructField("date_extraction", T.TimestampType()),
    ]
)

MONEY = T.DecimalType(12, 2)

CLEAN = T.StructType([
    T.StructField("annonce_id", T.StringType()),
    T.StructField("date_publication", T.DateType()),
    T.StructField("titre", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("quartier", T.StringType()),
    T.StructField("type_bien", T.StringType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("prix_mad", MONEY),
    T.StructField("surface_m2", T.IntegerType()),
    T.StructField("nb_chambres", T.IntegerType()),
    T.StructField("nb_salles_bain", T.IntegerType()),
    T.StructField("etage", T.IntegerType()),
    T.StructField("annee_construction", T.IntegerType()),
    T.StructField("prix_m2", MONEY),
    T.StructField("age_bien", T.IntegerType()),
    T.StructField("categorie_prix", T.StringType()),
    T.StructField("categorie_surface", T.StringType()),
    T.StructField("annonce_annee", T.IntegerType()),
    T.StructField("annonce_mois", T.IntegerType()),
    T.StructField("annonce_trimestre", T.IntegerType()),
])
CLEAN_COLUMNS: tuple[str, ...] = tuple(f.name for f in CLEAN.fields)

# Every listing id that a load has met, also in rejected records, and the load that brought it first.
SEEN_IDS = T.StructType([
    T.StructField("annonce_id", T.StringType()),
    T.StructField("source", T.StringType()),
])

DIM_TEMPS = T.StructType([
    T.StructField("date_key", T.DateType(), False),
    T.StructField("annee", T.IntegerType(), False),
    T.StructField("trimestre", T.IntegerType(), False),
    T.StructField("mois", T.IntegerType(), False),
])

DIM_LOCALISATION = T.StructType([
    T.StructField("localisation_key", T.LongType(), False),
    T.StructField("ville", T.StringType(), False),
    T.StructField("quartier", T.StringType(), False),
])

DIM_CARACTERISTIQUES = T.StructType([
    T.StructField("caracteristique_key", T.LongType(), False),
    T.StructField("type_bien", T.StringType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("categorie_prix", T.StringType()),
    T.StructField("categorie_surface", T.StringType()),
    T.StructField("annee_construction", T.IntegerType()),
])

FACT_ANNONCES = T.StructType([
    T.StructField("fact_key", T.LongType(), False),
    T.StructField("annonce_id", T.StringType()),
    T.StructField("date_key", T.DateType()),
    T.StructField("localisation_key", T.LongType()),
    T.StructField("caracteristique_key", T.LongType()),
    T.StructField("prix_mad", MONEY),
    T.StructField("surface_m2", T.IntegerType()),
    T.StructField("prix_m2", MONEY),
    T.StructField("nb_chambres", T.IntegerType()),
    T.StructField("nb_salles_bain", T.IntegerType()),
    T.StructField("etage", T.IntegerType()),
    T.StructField("age_bien", T.IntegerType()),
])

AUDIT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("stage", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("message", T.StringType()),
])

CHECK_REPORT = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])

# Declared lengths of the clean layer's text columns (characters).
CLEAN_TEXT_LIMITS: dict[str, int] = {
    "annonce_id": 50,
    "ville": 100,
    "quartier": 150,
    "type_bien": 50,
    "transaction": 50,
    "categorie_prix": 50,
    "categorie_surface": 50,
}
# Money columns of the clean layer: NUMERIC(12, 2).
CLEAN_MONEY_COLUMNS: tuple[str, ...] = ("prix_mad", "prix_m2")
# Counted columns of the clean layer, stored as 32-bit integers.
CLEAN_INTEGER_COLUMNS: tuple[str, ...] = (
    "surface_m2", "nb_chambres", "nb_salles_bain", "etage", "annee_construction", "age_bien")
