"""Learning jobs: a price-per-m² valuation of sale listings and a title-based property type.

Both split the clean listings deterministically by the last digit of the
listing id, so a rerun trains and scores the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import learning
from immolake.plans.inputs import clean_from_staging
from immolake.session import shared_dir


def _held_out(digits: str):
    return F.substring(F.col("annonce_id"), -1, 1).isin(list(digits))


def price_m2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price per m² of held-out sale listings (ids ending in 0 or 1)."""
    shared_dir(spark)
    sales = clean_from_staging(spark, data_dir).filter(F.col("transaction") == "Vente").checkpoint(eager=True)
    train = sales.filter(~_held_out("01"))
    test = sales.filter(_held_out("01")).select("annonce_id", "ville", "type_bien")
    model = learning.fit_log_median_polish(train)
    scored = learning.predict_log_median_polish(test, model, output="predicted_price_m2")
    return scored.select("annonce_id", F.col("predicted_price_m2").cast("double"))


def type_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property type predicted from the title for held-out listings and for listings typed 'Autre'."""
    shared_dir(spark)
    clean = clean_from_staging(spark, data_dir).filter(F.col("titre").isNotNull()).select(
        "annonce_id", "titre", "type_bien").checkpoint(eager=True)
    known = clean.filter(F.col("type_bien") != "Autre")
    train = known.filter(~_held_out("0"))
    score = known.filter(_held_out("0")).unionByName(clean.filter(F.col("type_bien") == "Autre"))
    model = learning.title_type_pipeline().fit(train)
    return learning.predict_types(model, score).select("annonce_id", "predicted_type")
