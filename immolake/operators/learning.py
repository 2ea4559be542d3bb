"""Learned estimates over clean listings.

Price per m²: a robust additive model on the log scale, fitted by median
polish (Tukey): the market's median log price per m², then one effect per
factor in turn -- the median of what the previous terms leave unexplained,
per value of the factor.  A valuation is the exponential of the sum of the
terms it has; unseen values contribute nothing.  Each median is a
Greenwald-Khanna summary (``percentile_approx``), built with partial
aggregation, so a city holding a third of the market costs one bounded
summary per task; effect tables hold one row per factor value.

Property type from title: Spark ML's multinomial logistic regression over
hashed title words (lower-cased, split on anything that is not a letter or a
digit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.star import broadcast_if_small

# Factors of the price model, fitted in this order.
PRICE_FACTORS: tuple[tuple[str, ...], ...] = (("ville",), ("type_bien",))
_ACCURACY = 10000


def _apply(rows: DataFrame, base: float, tables: Sequence[tuple[tuple[str, ...], DataFrame]], upto: int) -> DataFrame:
    """Adds ``_fit``: the base plus the first ``upto`` effects (a missing effect counts 0)."""
    out = rows.withColumn("_fit", F.lit(base))
    for i, (keys, table) in enumerate(tables[:upto]):
        out = out.join(broadcast_if_small(table), list(keys), "left")
        out = out.withColumn("_fit", F.col("_fit") + F.coalesce(F.col(f"_e{i}"), F.lit(0.0))).drop(f"_e{i}")
    return out


def fit_log_median_polish(train: DataFrame, label: str = "prix_m2",
                          factors: Sequence[Sequence[str]] = PRICE_FACTORS):
    """Fit the additive log-median model; returns ``(base, [(factor, effect table), ...])``."""
    data = train.filter(F.col(label) > 0).select(*{k for f in factors for k in f},
                                                 F.log(F.col(label).cast("double")).alias("_ly"))
    base = data.agg(F.percentile_approx("_ly", 0.5, _ACCURACY).alias("m")).first()["m"]
    tables: list[tuple[tuple[str, ...], DataFrame]] = []
    for i, keys in enumerate(factors):
        fitted = _apply(data, base, tables, i)
        effect = fitted.groupBy(*keys).agg(
            F.percentile_approx(F.col("_ly") - F.col("_fit"), 0.5, _ACCURACY).alias(f"_e{i}"))
        tables.append((tuple(keys), effect.checkpoint(eager=True)))
    return base, tables


def predict_log_median_polish(rows: DataFrame, model, output: str = "prediction") -> DataFrame:
    base, tables = model
    fitted = _apply(rows, base, tables, len(tables))
    return fitted.withColumn(output, F.exp("_fit")).drop("_fit")


def title_type_pipeline(num_features: int = 1 << 14, reg: float = 1e-4, max_iter: int = 30) -> Pipeline:
    """Title words to property type: tokenise, hash, multinomial logistic regression."""
    indexer = StringIndexer(inputCol="type_bien", outputCol="label")
    tokens = RegexTokenizer(inputCol="titre", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[indexer, tokens, tf, lr])


def predict_types(model: PipelineModel, rows: DataFrame, output: str = "predicted_type") -> DataFrame:
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol=output, labels=labels)
    return back.transform(model.transform(rows))
