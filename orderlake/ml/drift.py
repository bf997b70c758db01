"""Measure feature drift between the delay model's training data and the orders being scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from orderlake.functions.measures import count_sum, ratio
from orderlake.ml.features import FEATURES, items_in_transit
from orderlake.ml.risk import RiskTables
from orderlake.ml.training import History
from orderlake.operators.keys import sum_per_key
from orderlake.operators.reshape import literal_table
from orderlake.operators.running import running_totals
from orderlake.shop import Shop, ShopData
from orderlake.sources.scratch import materialize

# The product of two counts would overflow a 64-bit integer at a few billion rows.
_DECIMAL_COUNT_TYPE = "decimal(18,0)"


def feature_drift(
    train_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's row counts and means in both datasets, exact Wasserstein ``distance`` and ``drift``.

    The distance is the area between the two empirical CDFs; drift is that distance divided by the training standard
    deviation. Value counts are accumulated in evenly sized blocks, so no single task sorts a whole feature.
    The area is the sum of each value multiplied by the decrease in the CDF gap at that value.
    """

    def tag_dataset(df: DataFrame, is_train: int) -> DataFrame:
        indicators = lit(is_train).alias("train"), lit(1 - is_train).alias("current")
        return df.select(*indicators, *(col(name).cast("double") for name in features))

    long_df = (
        tag_dataset(train_df, 1)
        .union(tag_dataset(current_df, 0))
        .unpivot(["train", "current"], list(features), "feature", "value")
    )
    value = col("value")
    train_freq = col("train")
    current_freq = col("current")
    measures = {
        "train_so_far": train_freq,
        "current_so_far": current_freq,
        "train_sum": train_freq * value,
    }
    cumulative = running_totals(
        materialize(sum_per_key(long_df, ["feature", "value"])),
        ["value"],
        measures,
        ["feature"],
    )
    train_rows, current_rows = (
        col(f"{name}_so_far_total").cast(_DECIMAL_COUNT_TYPE)
        for name in ("train", "current")
    )

    def scaled_cdf_gap(train_count: Column, current_count: Column) -> Column:
        return F.abs(
            train_count.cast(_DECIMAL_COUNT_TYPE) * current_rows
            - current_count.cast(_DECIMAL_COUNT_TYPE) * train_rows
        )

    running_counts = col("train_so_far"), col("current_so_far")
    gap_decrease = ratio(
        scaled_cdf_gap(running_counts[0] - train_freq, running_counts[1] - current_freq)
        - scaled_cdf_gap(*running_counts),
        train_rows * current_rows,
    )
    deviation = value - ratio("train_sum_total", train_rows)
    train_value = when(train_freq > 0, value)
    stddev = sqrt(ratio(F.sum(train_freq * deviation * deviation), F.sum(train_freq)))
    stats = cumulative.groupBy("feature").agg(
        count_sum(train_freq).alias("train_rows"),
        count_sum(current_freq).alias("current_rows"),
        ratio(F.sum(train_freq * value), F.sum(train_freq)).alias("train_mean"),
        ratio(F.sum(current_freq * value), F.sum(current_freq)).alias("current_mean"),
        when(F.min(train_value) == F.max(train_value), 0.0)
        .otherwise(stddev)
        .alias("train_stddev"),
        F.sum(value * gap_decrease).alias("distance"),
    )
    feature_names = literal_table(
        train_df.sparkSession, ({"feature": name} for name in features)
    )
    all_stats = feature_names.join(stats, "feature", "left").fillna(
        0, ["train_rows", "current_rows"]
    )
    return all_stats.withColumn("drift", ratio("distance", "train_stddev"))


def delay_feature_drift(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compute feature drift between in-transit items and the training set. Large drift calls for retraining."""
    shop = Shop.open(spark, data)
    history = History.of(shop)
    current_df = RiskTables.learn(history.deliveries).attach(items_in_transit(shop))
    return feature_drift(history.examples.rows, current_df, FEATURES)
