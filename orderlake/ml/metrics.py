"""Exact binary classification metrics for late versus on-time orders.

Orders are pre-aggregated by score, so individual orders are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, min_by, struct

from orderlake.functions.measures import ratio, ratio_or_zero
from orderlake.operators.running import running_totals
from orderlake.sources.scratch import materialize


def outcome_counts(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``late`` and ``punctual`` orders per group, based on ``is_delayed``."""
    is_late = col("is_delayed") == 1
    return orders.groupBy(*group_cols).agg(
        count_if(is_late).alias("late"), count_if(~is_late).alias("punctual")
    )


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 from ``tp``, ``fp``, ``fn`` and ``tn``. A zero denominator gives 0."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return confusion_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_late": ratio_or_zero(tp, tp + fp),
            "recall_late": ratio_or_zero(tp, tp + fn),
            "f1_late": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(orders: DataFrame, is_alerted: Column) -> DataFrame:
    """Return a single row with the confusion matrix counts and classification metrics for an alert rule."""
    is_late = col("is_delayed") == 1
    conditions = {
        "tp": is_late & is_alerted,
        "fp": ~is_late & is_alerted,
        "fn": is_late & ~is_alerted,
        "tn": ~is_late & ~is_alerted,
    }
    return with_classification_metrics(
        orders.agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    )


def threshold_sweep(
    counts: DataFrame, threshold_col: str, block_size: int = 1 << 16
) -> DataFrame:
    """Compute a confusion matrix for each integer score in ``outcome_counts``, alerting at or above that score.

    ``is_best`` marks the single row with the highest F1. Ties go to the lowest threshold.
    """
    score = col(threshold_col)
    measures = {"tp": col("late"), "fp": col("punctual")}
    cumulative = running_totals(
        counts, [score.desc()], measures, block=floor(-score / block_size)
    )
    confusion_df = cumulative.selectExpr(
        threshold_col, "tp", "fp", "tp_total - tp AS fn", "fp_total - fp AS tn"
    )
    sweep = materialize(with_classification_metrics(confusion_df))
    best_threshold = sweep.select(
        min_by(score, struct(-col("f1_late"), score))
    ).scalar()
    return sweep.withColumn("is_best", score == best_threshold)


def roc_auc(orders: DataFrame, score_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``order_count``, ``late_orders`` and ``auc`` per key. ``auc`` is null unless both classes are present.

    ROC AUC is the fraction of (late, on-time) order pairs in which the late order scores higher, with
    ties counting as half. Pairs are counted with running totals instead of a cross join.
    """
    counts = outcome_counts(orders, *keys, score_col)
    cumulative = running_totals(
        counts, [score_col], {"punctual_so_far": col("punctual")}, keys
    )
    concordant_pairs = col("late") * (col("punctual_so_far") - col("punctual") / 2)
    late_count = F.sum("late")
    on_time_count = F.sum("punctual")
    return cumulative.groupBy(*keys).agg(
        (late_count + on_time_count).alias("order_count"),
        late_count.alias("late_orders"),
        ratio(F.sum(concordant_pairs), late_count.cast("double") * on_time_count).alias(
            "auc"
        ),
    )
