"""Interpretable delivery delay baselines that the random forest must outperform."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, isnotnull, lit, stddev_pop, struct

from orderlake.ml.features import FEATURES, handling_hours
from orderlake.ml.metrics import outcome_counts, threshold_sweep
from orderlake.ml.model import ClassifierSpec
from orderlake.ml.training import History
from orderlake.operators.reshape import literal_table
from orderlake.plans.source import APPROVED_AT, SHIPPED_AT
from orderlake.shop import Shop, ShopData
from orderlake.table import Table

# Spark halves ``regParam``, so the mean weighted log loss is penalized by 0.005 times the squared coefficients.
RIDGE_LOGISTIC = ClassifierSpec(
    "logistic",
    {"regParam": 0.01, "standardization": False, "tol": 1e-12, "maxIter": 500},
)
ODDS = Table("delay_odds", {"term": "string", "odds_factor": "double"}, ("term",))


def _standardize_features(df: DataFrame) -> DataFrame:
    """Convert each feature to a z-score using the population standard deviation; constant features become 0."""
    agg_funcs = (F.min, F.max, avg, stddev_pop)
    stats = df.select(
        *(
            struct(*(agg_func(name) for agg_func in agg_funcs)).alias(name)
            for name in FEATURES
        )
    ).first()

    def standardize(name: str) -> Column:
        min_value, max_value, mean, stddev = stats[name]
        return (col(name) - mean) / stddev if min_value < max_value else lit(0.0)

    return df.withColumns({name: standardize(name) for name in FEATURES})


def delay_logistic_baseline(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the late-delivery odds ratio for a one standard deviation increase in each feature.

    The 'intercept' row holds the class-balanced odds for an average item. Returns no rows unless the
    training data contains both classes.
    """
    examples = History.of(Shop.open(spark, data)).examples
    if not examples.has_both_classes:
        return ODDS.empty(spark)
    model = RIDGE_LOGISTIC.fit(_standardize_features(examples.rows), examples.count)
    terms = dict(
        zip(FEATURES, model.coefficients.toArray(), strict=True),
        intercept=model.intercept,
    )
    return literal_table(
        spark,
        (
            {"term": term, "odds_factor": math.exp(value)}
            for term, value in terms.items()
        ),
    )


def handling_rule_thresholds(spark: SparkSession, data: ShopData) -> DataFrame:
    """Evaluate the rule "alert when handling takes at least N whole hours" at every observed threshold."""
    orders = Shop.open(spark, data).delivered_orders.filter(
        isnotnull(APPROVED_AT) & isnotnull(SHIPPED_AT)
    )
    counts = outcome_counts(
        orders, floor(handling_hours(SHIPPED_AT)).alias("threshold_h")
    )
    return threshold_sweep(counts, "threshold_h")
