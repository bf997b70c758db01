"""Out-of-sample evaluation of the delay model: threshold tuning, metrics, backtesting and model selection."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from orderlake.functions.measures import flag
from orderlake.ml.metrics import (
    confusion_matrix,
    outcome_counts,
    roc_auc,
    threshold_sweep,
)
from orderlake.ml.model import FOREST, PROBABILITY, DelayModel, ClassifierSpec
from orderlake.ml.training import History, train
from orderlake.operators.reshape import literal_table, union_all
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData
from orderlake.sources import files
from orderlake.sources.lake import Lake

PERMILLE = 1000
TUNED_CONFIGURATION = "tuned_config.json"
VALIDATION_START = datetime(2020, 1, 1)
CANDIDATES = {
    "forest": FOREST,
    "deep_forest": ClassifierSpec(
        "random_forest", {**FOREST.settings, "numTrees": 30, "maxDepth": 8}
    ),
    "boosted_trees": ClassifierSpec(
        "boosted_trees", {"maxIter": 8, "maxDepth": 3, "stepSize": 0.3, "seed": 1}
    ),
    "logistic": ClassifierSpec("logistic", {"regParam": 0.001, "maxIter": 30}),
    "damped_logistic": ClassifierSpec("logistic", {"regParam": 0.1, "maxIter": 30}),
}


def highest_permille(probability: Column) -> Column:
    """Return the largest integer k with ``probability`` >= k / 1000, avoiding floating-point error from scaling."""
    rounded = F.round(probability * PERMILLE).cast("int")
    return rounded - flag(probability < rounded / PERMILLE)


def tune_alert_threshold(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Compute alert counts and F1 on the holdout set for every threshold from 0 to 1000 per mille.

    The best threshold is written to a separate config file, so production alerts do not change until
    it is explicitly adopted.
    """
    history = History.of(Shop.open(spark, data))
    model = DelayModel.fit(history.examples)
    threshold_col = "threshold_permille"
    counts = outcome_counts(
        history.score_holdout(model),
        highest_permille(col(PROBABILITY)).alias(threshold_col),
    )
    grid = spark.range(PERMILLE + 1, numPartitions=1).select(
        col("id").cast("int").alias(threshold_col)
    )
    sweep = threshold_sweep(
        grid.join(counts, threshold_col, "left").fillna(0), threshold_col
    )

    tuned = replace(
        model, threshold=sweep.filter("is_best").first()[threshold_col] / PERMILLE
    )
    files.write_text(
        spark,
        f"{Lake.at(spark, lake_dir).model_folder}/{TUNED_CONFIGURATION}",
        tuned.configuration(),
    )
    return sweep.selectExpr(
        threshold_col,
        "tp + fp + fn + tn AS order_count",
        "tp + fn AS late_orders",
        "tp AS true_alerts",
        "fp AS false_alerts",
        "f1_late AS f1",
        "is_best",
    )


def delay_model_metrics(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return the confusion matrix, accuracy, precision, recall and F1 of the random forest on the holdout set."""
    history = History.of(Shop.open(spark, data))
    model = DelayModel.fit(history.examples)
    metrics = confusion_matrix(
        history.score_holdout(model), col(PROBABILITY) >= model.threshold
    )
    return metrics.selectExpr(
        "tp + fp + fn + tn AS order_count", "tp + fn AS late_orders", "*"
    )


def delay_model_backtest(
    spark: SparkSession, data: ShopData, year: int = 2020
) -> DataFrame:
    """Return the ROC AUC for each quarter of ``year``, using a random forest trained on data known at its start."""
    history = History.of(Shop.open(spark, data))
    starts = [
        datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(5)
    ]

    def backtest_quarter(quarter: int) -> tuple[dict, DataFrame]:
        examples = history.known_at(starts[quarter - 1])
        items = history.bought_between(starts[quarter - 1], starts[quarter]).withColumn(
            "trimestre", lit(quarter)
        )
        train_stats = {
            "trimestre": quarter,
            "train_rows": examples.count,
            "could_learn": examples.has_both_classes,
        }
        return train_stats, DelayModel.fit(examples).probabilities(
            items, "trimestre", "is_delayed"
        )

    results = run_concurrently(
        spark,
        {
            f"quarter {quarter}": partial(backtest_quarter, quarter)
            for quarter in range(1, 5)
        },
    )
    train_stats, scores = zip(*results.values(), strict=True)
    return (
        literal_table(spark, train_stats)
        .join(
            roc_auc(union_all(scores), PROBABILITY, ["trimestre"]), "trimestre", "left"
        )
        .select(
            "trimestre",
            col("train_rows").cast("bigint"),
            zeroifnull("order_count").alias("test_orders"),
            zeroifnull("late_orders").alias("late_orders"),
            when(col("could_learn"), col("auc")).alias("auc"),
        )
    )


def delay_model_selection(
    spark: SparkSession,
    data: ShopData,
    lake_dir: str | None = None,
    candidates: Mapping[str, ClassifierSpec] = CANDIDATES,
) -> DataFrame:
    """Validate ``candidates`` on the six months before the holdout period and save the best model to the lake.

    Each candidate is trained on data known at the start of the validation period. The one with the highest
    ``validation_auc`` (ties go to the first listed) is refitted on the full training set. Only that model gets
    a ``holdout_auc``, which plays no part in selection and therefore estimates production performance.
    """
    history = History.of(Shop.open(spark, data))
    lake = Lake.at(spark, lake_dir)
    validation_aucs = _compute_validation_aucs(history, candidates)
    best_name = max(candidates, key=lambda name: validation_aucs.get(name) or 0)
    train(history, lake, candidates[best_name])
    holdout_auc = roc_auc(
        history.score_holdout(DelayModel.load(spark, lake.model_folder)), PROBABILITY
    ).select("auc")
    leaderboard = (
        {
            "candidate": name,
            "family": spec.family,
            "settings": json.dumps(spec.settings),
            "validation_auc": lit(validation_aucs.get(name)).cast("double"),
            "is_best": name == best_name,
        }
        for name, spec in candidates.items()
    )
    return literal_table(spark, leaderboard).withColumn(
        "holdout_auc", when(col("is_best"), holdout_auc.scalar())
    )


def _compute_validation_aucs(
    history: History, candidates: Mapping[str, ClassifierSpec]
) -> dict[str, float | None]:
    examples = history.known_at(VALIDATION_START)
    if not examples.has_both_classes:
        return {}
    items = history.bought_between(VALIDATION_START, history.holdout_start)

    def fit_and_score(name: str) -> DataFrame:
        model = DelayModel.fit(examples, candidates[name])
        return model.probabilities(
            items.withColumn("candidate", lit(name)), "candidate", "is_delayed"
        )

    scores = run_concurrently(
        items.sparkSession, {name: partial(fit_and_score, name) for name in candidates}
    )
    return dict(
        roc_auc(union_all(scores.values()), PROBABILITY, ["candidate"])
        .select("candidate", "auc")
        .collect()
    )
