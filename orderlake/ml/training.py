"""Train the delay model. Orders are split by purchase time, so the model is evaluated on later, unseen data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from orderlake.functions.temporal import timestamp_ntz_literal
from orderlake.ml.features import FEATURE_TYPES, delivered_items
from orderlake.ml.model import (
    ALERT_THRESHOLD,
    FOREST,
    DelayModel,
    TrainingExamples,
    ClassifierSpec,
    has_model_artifacts,
)
from orderlake.ml.risk import RiskTables
from orderlake.operators.reshape import literal_table
from orderlake.plans import gold, source
from orderlake.plans.source import DELIVERED_AT, PURCHASED_AT
from orderlake.session import run_concurrently
from orderlake.shop import Shop, ShopData
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.table import Table

HOLDOUT_START = datetime(2020, 7, 1)
TRAINING_SET = Table(
    "delay_training_set",
    {
        **source.ITEMS.columns_named(*source.ITEMS.key),
        "split": "string",
        "is_delayed": "int",
        "class_weight": "double",
        **FEATURE_TYPES,
    },
    source.ITEMS.key,
)


def purchased_before(cutoff: datetime) -> Column:
    return col(PURCHASED_AT) < timestamp_ntz_literal(cutoff)


@dataclass(frozen=True)
class History:
    """All delivered items, joined once and materialized. Purchases at or after ``holdout_start`` are held out."""

    deliveries: DataFrame
    holdout_start: datetime

    @classmethod
    def of(cls, shop: Shop, holdout_start: datetime = HOLDOUT_START) -> History:
        return cls(materialize(delivered_items(shop)), holdout_start)

    @property
    def items(self) -> DataFrame:
        """The delivered items that are usable for training or evaluation."""
        return self.deliveries.filter(col("is_usable") & isnotnull(PURCHASED_AT))

    @cached_property
    def examples(self) -> TrainingExamples:
        return TrainingExamples.of(
            self.items.filter(purchased_before(self.holdout_start))
        )

    def known_at(self, cutoff: datetime) -> TrainingExamples:
        """Return point-in-time training examples: items both purchased and delivered before ``cutoff``."""
        return TrainingExamples.of(
            self.items.filter(
                purchased_before(cutoff)
                & (col(DELIVERED_AT) < timestamp_ntz_literal(cutoff))
            )
        )

    def bought_between(self, start: datetime, end: datetime) -> DataFrame:
        return self.items.filter(~purchased_before(start) & purchased_before(end))

    def score_holdout(self, model: DelayModel) -> DataFrame:
        """Return ``is_delayed`` and the predicted delay probability for each holdout order.

        Risk tables come from the training split to avoid target leakage.
        """
        evaluation_model = replace(model, risks=self.examples.risks)
        return evaluation_model.probabilities(
            self.items.filter(~purchased_before(self.holdout_start)), "is_delayed"
        )


def feature_importance(spark: SparkSession, model: DelayModel) -> DataFrame:
    """Return the impurity-based importance of each feature in a tree model."""
    importances = zip(
        model.features,
        model.classifier.featureImportances.toArray().tolist(),
        strict=True,
    )
    return literal_table(
        spark,
        (
            {"feature": feature, "importance": importance}
            for feature, importance in importances
        ),
    )


def train(
    history: History,
    lake: Lake,
    spec: ClassifierSpec = FOREST,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Fit a model, save it as the lake's current model and, for tree models, publish feature importances.

    In-transit orders have no label to leak, so the saved model uses risk tables computed from all deliveries.
    """
    spark = lake.spark
    steps = {
        "fit": lambda: DelayModel.fit(history.examples, spec),
        "risks": lambda: RiskTables.learn(history.deliveries),
    }
    model, risks = run_concurrently(spark, steps).values()
    replace(model, risks=risks, threshold=threshold).save(spark, lake.model_folder)
    if model.has_trees:
        lake.gold.write(gold.FEATURE_IMPORTANCE, feature_importance(spark, model))


def train_if_absent(shop: Shop, lake: Lake) -> None:
    """Train a model if the lake has none. Existing artifacts are never overwritten, even if corrupt."""
    if not has_model_artifacts(lake.spark, lake.model_folder):
        train(History.of(shop), lake)


def delay_training_set(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the labelled 'train' and 'holdout' items. Risks and class weights use only the training split."""
    history = History.of(Shop.open(spark, data))
    is_train = purchased_before(history.holdout_start)
    training_set = history.examples.risks.attach(history.items).withColumns(
        {
            "split": when(is_train, "train").otherwise("holdout"),
            "class_weight": when(is_train, history.examples.class_weight()),
        }
    )
    return Lake.at(spark, lake_dir).gold.publish(TRAINING_SET, training_set)


def train_delay_model(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Train and save the class-balanced random forest, then reload it and score the holdout orders."""
    history = History.of(Shop.open(spark, data))
    lake = Lake.at(spark, lake_dir)
    train(history, lake)
    return history.score_holdout(DelayModel.load(spark, lake.model_folder))


def delay_feature_importance(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Fit the random forest and publish the importance of each of its ten features."""
    model = DelayModel.fit(History.of(Shop.open(spark, data)).examples)
    return Lake.at(spark, lake_dir).gold.publish(
        gold.FEATURE_IMPORTANCE, feature_importance(spark, model)
    )
