"""Scoring stage: publish a delay probability and an alert flag for every in-transit order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, when

from orderlake.functions.measures import count_sum
from orderlake.functions.temporal import HOUR, elapsed_whole
from orderlake.jobs.clean import write_silver
from orderlake.ml.features import items_in_transit
from orderlake.ml.model import DelayModel
from orderlake.ml.training import train_if_absent
from orderlake.operators.running import running_totals
from orderlake.plans import gold, silver, source
from orderlake.plans.changes import newest_versions, order_versions
from orderlake.plans.source import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from orderlake.shop import Shop, ShopData, StoredShop
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.table import Table

log = logging.getLogger(__name__)

SCORING_INPUTS = (
    silver.ORDERS,
    silver.ITEMS,
    silver.PRODUCTS,
    silver.CUSTOMERS,
    silver.SELLERS,
)
ALERT_OUTCOMES = Table(
    "delay_alert_outcomes",
    {
        **gold.PREDICTIONS.columns,
        "outcome": "string",
        "warning_hours": "bigint",
        "verdict": "string",
    },
    gold.PREDICTIONS.key,
)
# Terminal statuses: the order is no longer awaiting delivery.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def publish_predictions(lake: Lake) -> int:
    """Score in-transit silver orders with the saved model, overwrite the predictions, and return the row count.

    Nothing is written if any model artifact is missing. If no orders are in transit, the table
    is emptied to clear stale alerts.
    """
    model = DelayModel.load(lake.spark, lake.model_folder)
    shop = StoredShop(lake)
    observation = Observation()
    metrics = (count("*").alias("orders"), count_sum("alerta_atraso").alias("alerts"))
    lake.gold.write(
        gold.PREDICTIONS,
        model.alerts(items_in_transit(shop)).observe(observation, *metrics),
    )
    log.info(
        "scored %(orders)d orders in transit, and alerted %(alerts)d", observation.get
    )
    return observation.get["orders"]


def publish_critical_orders(lake: Lake) -> DataFrame:
    """Rebuild the operations team's critical orders table from the published predictions."""
    ranked_df = rank_critical_orders(lake.gold.read(gold.PREDICTIONS), StoredShop(lake))
    return lake.gold.publish(gold.CRITICAL_ORDERS, ranked_df)


def rank_critical_orders(predictions: DataFrame, shop: Shop) -> DataFrame:
    """Enrich scored orders with value and destination, and rank alerted orders by descending delay probability."""
    totals_df = shop.totals_of(shop.items.join(predictions, "order_id", "left_semi"))
    enriched_df = (
        predictions.join(shop.orders, "order_id")
        .join(totals_df, "order_id")
        .join(shop.customers, "customer_id")
    )
    detail_cols = [
        name for name in gold.CRITICAL_ORDERS.columns if name != "critical_rank"
    ]
    ranked_df = running_totals(
        materialize(enriched_df.select(*detail_cols, "alerta_atraso")),
        [desc("probabilidade_atraso"), "order_id"],
        {"alerts": col("alerta_atraso")},
    )
    return ranked_df.withColumn(
        "critical_rank", when(col("alerta_atraso") == 1, col("alerts"))
    )


def evaluate_prediction_outcomes(predictions: DataFrame, shop: Shop) -> DataFrame:
    """Compare each prediction with its order's latest state in the change feed, falling back to the full extract.

    ``outcome`` is 'late' or 'on_time' for delivered orders, 'closed' for orders that ended undelivered, 'overdue' once
    the feed's latest change reaches the deadline, and 'open' otherwise. ``warning_hours`` is the lead time from scoring
    to that deadline. When the outcome is conclusive, ``verdict`` is 'hit', 'miss', 'false_alarm' or 'quiet'.
    """
    changes_df = shop.raw(source.CHANGES)
    extract = Shop(shop.spark, shop.raw)
    versions_df = order_versions(changes_df).unionByName(
        extract.orders, allowMissingColumns=True
    )
    latest_df = newest_versions(versions_df.join(predictions, "order_id", "left_semi"))
    deadline = col(ESTIMATED_DELIVERY_AT) + expr("INTERVAL 24 HOURS")
    outcome = (
        when(col(DELIVERED_AT) >= deadline, "late")
        .when(isnotnull(DELIVERED_AT), "on_time")
        .when(col("order_status").isin(*CLOSED_STATUSES), "closed")
        .when(changes_df.select(F.max("changed_at")).scalar() >= deadline, "overdue")
        .otherwise("open")
    )
    is_alerted = col("alerta_atraso") == 1
    late_verdict = when(is_alerted, "hit").otherwise("miss")
    on_time_verdict = when(is_alerted, "false_alarm").otherwise("quiet")
    verdict = when(col("outcome").isin("late", "overdue"), late_verdict).when(
        col("outcome") == "on_time", on_time_verdict
    )
    outcome_cols = {
        "outcome": outcome,
        "warning_hours": elapsed_whole(HOUR, extract.present, deadline),
    }
    return (
        predictions.join(latest_df, "order_id", "left")
        .withColumns(outcome_cols)
        .withColumn("verdict", verdict)
    )


def _prepare_and_score_lake(
    spark: SparkSession, data: ShopData, lake_dir: str | None
) -> Lake:
    """Publish predictions and return the lake. Cleaning and training are skipped if the input is the lake itself."""
    lake = Lake.at(spark, lake_dir)
    if lake_dir != data:
        write_silver(Shop.open(spark, data), lake, SCORING_INPUTS)
        train_if_absent(StoredShop(lake), lake)
    publish_predictions(lake)
    return lake


def predict_order_delays(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Clean the scoring inputs, train a model if the lake has none, and publish the predictions."""
    return _prepare_and_score_lake(spark, data, lake_dir).gold.read(gold.PREDICTIONS)


def critical_orders(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the predictions, then the prioritised list of orders for the operations team to follow up on."""
    return publish_critical_orders(_prepare_and_score_lake(spark, data, lake_dir))


def delay_alert_outcomes(
    spark: SparkSession, data: ShopData, lake_dir: str | None = None
) -> DataFrame:
    """Publish the outcome of every prediction. Scoring runs first only if the lake has no predictions table."""
    lake = Lake.at(spark, lake_dir)
    if not lake.gold.has(gold.PREDICTIONS):
        lake = _prepare_and_score_lake(spark, data, lake_dir)
    return lake.gold.publish(
        ALERT_OUTCOMES,
        evaluate_prediction_outcomes(
            lake.gold.read(gold.PREDICTIONS), Shop.open(spark, data)
        ),
    )
