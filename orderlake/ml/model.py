"""The delay model: a classifier bundled with its risk tables, feature order and alert threshold."""

from __future__ import annotations

import json
import logging
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Model, classification
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from orderlake.functions.measures import count_sum, flag, ratio
from orderlake.ml.features import FEATURES
from orderlake.ml.fitting import repartition_and_sort, drop_training_summary
from orderlake.ml.risk import DEFAULT_RISK, RiskTables
from orderlake.operators.reshape import literal_table
from orderlake.plans import source
from orderlake.session import run_concurrently
from orderlake.sources import files
from orderlake.sources.scratch import cached

log = logging.getLogger(__name__)

# Orders at or above this probability trigger an alert, unless the model config overrides it.
ALERT_THRESHOLD = 0.5162652892054522
PROBABILITY = "probabilidade_atraso"
CONFIGURATION = "config.json"
CLASSIFIER = "classifier"
# Manifest stored next to the version directories; records the active version and its files.
CURRENT = "current.json"
_VERSION_GLOB = "[0-9]" * 6

# Maps each classifier family to its (estimator class, model class).
_MODEL_FAMILIES = {
    "random_forest": (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    "boosted_trees": (
        classification.GBTClassifier,
        classification.GBTClassificationModel,
    ),
    "logistic": (
        classification.LogisticRegression,
        classification.LogisticRegressionModel,
    ),
}
# Declares the label as binary, even if the training data contains only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class MissingModelError(FileNotFoundError):
    """Raised when no model has been saved or some of its artifacts are missing."""


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled training items, with risk tables and class counts computed from those items only."""

    items: DataFrame
    risks: RiskTables
    count: int
    late_count: int

    @classmethod
    def of(cls, items: DataFrame) -> TrainingExamples:
        """Build the training set. ``items`` is scanned several times, so pass a materialized DataFrame."""
        counts = items.select(F.count("*"), count_sum("is_delayed"))
        results = run_concurrently(
            items.sparkSession,
            {"risks": partial(RiskTables.learn, items), "sizes": counts.first},
        )
        return cls(items, results["risks"], *results["sizes"])

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.late_count < self.count

    def class_weight(self) -> Column:
        """Return balanced class weights, giving the minority late class the same total weight as the on-time class."""
        class_size = when(col("is_delayed") == 1, self.late_count).otherwise(
            self.count - self.late_count
        )
        return ratio(lit(self.count / 2), class_size)

    @property
    def rows(self) -> DataFrame:
        """The items with all ten features and their ``class_weight``."""
        return self.risks.attach(self.items).withColumn(
            "class_weight", self.class_weight()
        )


@dataclass(frozen=True)
class ClassifierSpec:
    """A classifier family and the hyperparameters for its Spark estimator."""

    family: str
    settings: Mapping[str, object]

    def fit(self, df: DataFrame, row_count: int) -> Model:
        """Fit the estimator on items with all ten features, ``is_delayed`` and ``class_weight``."""
        label = col("is_delayed").alias("label", metadata=_BINARY_LABEL_METADATA)
        estimator = _MODEL_FAMILIES[self.family][0](
            weightCol="class_weight", **self.settings
        )
        with cached(
            repartition_and_sort(df, source.ITEMS.key, row_count).select(
                *FEATURES, label, "class_weight"
            )
        ) as train_df:
            return drop_training_summary(
                estimator.fit(_assemble_features(train_df, FEATURES))
            )


# Each level of tree depth costs another pass over the training data, so the forest is kept small.
FOREST = ClassifierSpec(
    "random_forest",
    {
        "numTrees": 16,
        "maxDepth": 5,
        "featureSubsetStrategy": "5",
        "minInstancesPerNode": 20,
        "seed": 1,
    },
)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _build_fallback_forest(spark: SparkSession) -> Model:
    """Build a single-leaf forest that always predicts ``DEFAULT_RISK``, for shops with no delivery history."""
    priors = {0: 1 - DEFAULT_RISK, 1: DEFAULT_RISK}
    zero_row = dict.fromkeys((*source.ITEMS.key, *FEATURES), 0)
    train_df = literal_table(
        spark,
        (
            {**zero_row, "is_delayed": label, "class_weight": priors[label]}
            for label in priors
        ),
    )
    return ClassifierSpec(
        FOREST.family, {"numTrees": 1, "maxDepth": 0, "bootstrap": False}
    ).fit(train_df, len(priors))


@dataclass(frozen=True)
class DelayModel:
    """Scores the item feature rows produced by ``Lookups.describe``."""

    family: str
    classifier: Model
    risks: RiskTables
    features: Sequence[str] = FEATURES
    threshold: float = ALERT_THRESHOLD

    @classmethod
    def fit(
        cls, examples: TrainingExamples, spec: ClassifierSpec = FOREST
    ) -> DelayModel:
        if not examples.count:
            log.warning(
                "no deliveries to learn from; every order gets the probability %g",
                DEFAULT_RISK,
            )
            return cls(
                FOREST.family,
                _build_fallback_forest(examples.items.sparkSession),
                examples.risks,
            )
        return cls(spec.family, spec.fit(examples.rows, examples.count), examples.risks)

    def scored(self, df: DataFrame) -> DataFrame:
        """Add the predicted delay probability. ``df`` must contain all ten features."""
        predictions = self.classifier.transform(_assemble_features(df, self.features))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(PROBABILITY)
        )

    def probabilities(self, items: DataFrame, *group_cols: str) -> DataFrame:
        """Return the maximum item delay probability per order and ``group_cols``."""
        grouped = self.scored(self.risks.attach(items)).groupBy("order_id", *group_cols)
        return grouped.agg(F.max(PROBABILITY).alias(PROBABILITY))

    def with_alert(self, probabilities: DataFrame) -> DataFrame:
        """Add ``alerta_atraso``, which is 1 when the probability is at or above the threshold."""
        return probabilities.withColumn(
            "alerta_atraso", flag(col(PROBABILITY) >= self.threshold)
        )

    def alerts(self, items: DataFrame, *group_cols: str) -> DataFrame:
        return self.with_alert(self.probabilities(items, *group_cols))

    @property
    def has_trees(self) -> bool:
        return hasattr(self.classifier, "trees")

    def coarsened(self, df: DataFrame) -> DataFrame:
        """Round each feature in ``df`` up to the nearest tree split threshold, leaving predictions unchanged.

        This caps each feature's cardinality at the number of tree bins. It is a no-op for non-tree models.
        """

        def round_up_to_split(name: str) -> Column:
            upper_bounds = [*sorted(self._split_values[name]), math.inf]
            return coalesce(
                *(when(col(name) <= bound, bound) for bound in upper_bounds)
            )

        return df.withColumns(
            {
                name: round_up_to_split(name)
                for name in self._split_values
                if name in df.columns
            }
        )

    @cached_property
    def _split_values(self) -> dict[str, set[float]]:
        if not self.has_trees:
            return {}
        splits: dict[str, set[float]] = {name: set() for name in self.features}
        for feature_index, split_value in re.findall(
            r"feature (\d+) <= (\S+)\)", self.classifier.toDebugString
        ):
            splits[self.features[int(feature_index)]].add(float(split_value))
        return splits

    def configuration(self) -> str:
        return json.dumps(
            {
                "family": self.family,
                "features": list(self.features),
                "best_threshold": self.threshold,
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version under ``folder``, marking it as current only after all artifacts are written."""
        version = f"{max(map(int, files.glob_names(spark, f'{folder}/{_VERSION_GLOB}')), default=0) + 1:06d}"
        version_dir = f"{folder}/{version}"
        save_classifier = partial(self.classifier.save, f"{version_dir}/{CLASSIFIER}")
        run_concurrently(
            spark, {CLASSIFIER: save_classifier, **self.risks.writes(version_dir)}
        )
        files.write_text(spark, f"{version_dir}/{CONFIGURATION}", self.configuration())
        manifest = {
            "version": version,
            "files": files.list_nonempty_files(spark, version_dir),
        }
        files.write_text(spark, f"{folder}/{CURRENT}", json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DelayModel:
        """Load the current version from ``folder``. Raise on missing or empty files, with no fallback version."""
        if not files.exists(spark, f"{folder}/{CURRENT}"):
            raise MissingModelError(f"no model is recorded in {folder}/{CURRENT}")
        manifest = json.loads(files.read_text(spark, f"{folder}/{CURRENT}"))
        version_dir = f"{folder}/{manifest['version']}"
        if missing := set(manifest["files"]) - set(
            files.list_nonempty_files(spark, version_dir)
        ):
            raise MissingModelError(
                f"the model in {version_dir} lacks {', '.join(sorted(missing))}"
            )
        config = json.loads(files.read_text(spark, f"{version_dir}/{CONFIGURATION}"))
        classifier = _MODEL_FAMILIES[config["family"]][1].load(
            f"{version_dir}/{CLASSIFIER}"
        )
        risks = RiskTables.load(spark, version_dir)
        return cls(
            config["family"],
            classifier,
            risks,
            tuple(config["features"]),
            config["best_threshold"],
        )


def has_model_artifacts(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a manifest or config from a saved model, even if other artifacts are missing."""
    patterns = (f"{folder}/{CURRENT}", f"{folder}/{_VERSION_GLOB}/{CONFIGURATION}")
    return any(files.glob_names(spark, pattern) for pattern in patterns)
