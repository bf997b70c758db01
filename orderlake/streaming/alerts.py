"""Near-real-time delay alerts: an order is scored whenever a change event shows it in transit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from orderlake.ml.features import Lookups, timing_features
from orderlake.ml.model import PROBABILITY, DelayModel
from orderlake.operators.joins import join_aggregate
from orderlake.operators.keys import latest_per_key
from orderlake.plans import bronze, gold, silver, source
from orderlake.plans.changes import clean_changes
from orderlake.shop import Shop
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import cached
from orderlake.streaming.writers import create_checkpointed_writer
from orderlake.table import Partition, Table

_SHIPMENT_KEY = ["order_id", "customer_id"]
_ALERT_COLUMNS = {
    **source.CHANGES.columns_named("change_id", "order_id"),
    "handling_time_h": "double",
    **gold.PREDICTIONS.columns,
}
SCORED_CHANGES = Table(
    "scored_order_changes",
    {**_ALERT_COLUMNS, **bronze.INGESTION_COLUMNS},
    source.CHANGES.key,
    Partition("ingestion_week", "date", "trunc(CAST(ingestion_date AS date), 'week')"),
)


def score_changes(changes: DataFrame, lookups: Lookups, model: DelayModel) -> DataFrame:
    """Return one score per raw change event, as of its ingestion time and using its own customer and timestamps.

    An event's delay probability is the maximum over its items, computed without joining every event to every
    item: tree models distinguish only a few hundred combinations of timing features, and a linear model's
    highest-risk item does not depend on timing. The cost of a very large order is therefore O(events + items)
    for each customer it references.
    """
    timing_columns = timing_features(col("ingestion_date"))
    cleaned_changes = clean_changes(changes).withColumns(timing_columns)
    binned_changes = model.coarsened(
        cleaned_changes.withColumn("hours", col("handling_time_h"))
    )
    scoring_key = [*_SHIPMENT_KEY, *timing_columns]

    null_timestamp = lit(None).cast(source.TIMESTAMP_TYPE)
    shipments = (
        cleaned_changes.select(_SHIPMENT_KEY)
        .distinct()
        .withColumns(dict.fromkeys(source.ORDER_TIMESTAMPS, null_timestamp))
    )
    items = model.risks.attach(
        lookups.near(changes).describe(shipments, null_timestamp, "customer_id")
    )
    candidates = _select_candidate_items(
        items.select(*_SHIPMENT_KEY, *model.features), model
    )
    pairs = candidates.drop(*timing_columns).join(
        binned_changes.select(scoring_key).distinct(), _SHIPMENT_KEY
    )
    scored = model.scored(pairs.hint("rebalance", *model.features))
    alerts = model.with_alert(
        scored.groupBy(scoring_key).agg(F.max(PROBABILITY).alias(PROBABILITY))
    )
    return join_aggregate(binned_changes, alerts, scoring_key).withColumn(
        "handling_time_h", col("hours")
    )


def _select_candidate_items(items: DataFrame, model: DelayModel) -> DataFrame:
    """Reduce each shipment's items to a subset that contains the highest-risk item for any timing features."""
    if model.has_trees:
        return model.coarsened(items).distinct()
    weights = zip(
        model.features, model.classifier.coefficients.toArray().tolist(), strict=True
    )
    margin = sum(col(name) * weight for name, weight in weights)
    return latest_per_key(items.withColumn("margin", margin), _SHIPMENT_KEY, "margin")


def raise_alerts(changes: DataFrame, shop: Shop, lake: Lake) -> DataStreamWriter:
    """Idempotently append a score for each in-transit change event, using the lake's current model at startup."""
    model = DelayModel.load(lake.spark, lake.model_folder)
    lake.gold.declare(SCORED_CHANGES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(score_changes(batch_df, Lookups.of(shop), model)) as scored:
            lake.gold.append_new(SCORED_CHANGES, scored)

    return create_checkpointed_writer(
        changes.filter(silver.is_in_transit()), lake, SCORED_CHANGES
    ).foreachBatch(process_batch)


def delay_alerts(lake: Lake) -> DataFrame:
    """Return every change event scored by ``raise_alerts``, with its handling time, probability and alert."""
    return lake.gold.read(SCORED_CHANGES).select(*_ALERT_COLUMNS)
