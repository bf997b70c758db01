"""Test each streaming job across multiple micro-batches, with restarts and a replayed batch in between."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlake.jobs.clean import write_silver
from orderlake.ml.evaluation import CANDIDATES
from orderlake.ml.features import Lookups
from orderlake.ml.model import FOREST, DelayModel
from orderlake.ml.training import History, train_if_absent
from orderlake.plain_sql import load_statements
from orderlake.plans import silver, source
from orderlake.plans.changes import clean_changes
from orderlake.plans.source import DELIVERED_AT, SHIPPED_AT
from orderlake.shop import Shop, StoredShop
from orderlake.sources.extracts import Landing
from orderlake.streaming import alerts, changes, complaints, places, totals
from orderlake.streaming.writers import run_stream
from orderlake.table import Table
from tests.comparing import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.shops import (
    NOON,
    make_arrow_table,
    change,
    customer,
    make_dataframe,
    item,
    make_edge_case_tables,
    order,
    review,
    sighting,
    write_shop,
)

STATEMENTS = load_statements()
EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture
def deliver(spark, lake, tmp_path) -> Callable:
    """Return a function that writes rows to the landing zone and starts or restarts a streaming job.

    With ``crash``, the last batch is replayed to simulate a failure before its checkpoint commit.
    """
    landing_zone = Landing(spark, str(tmp_path / "landing"))

    def run_job(
        job: Callable, rows_by_table: Mapping[Table, list[dict]], crash: bool = False
    ) -> None:
        for table, rows in rows_by_table.items():
            folder = Path(landing_zone.path(table))
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )
        writer = job(*map(landing_zone.stream, rows_by_table), lake=lake)
        run_stream(spark, writer, partitions=3)
        if crash:
            last_commit = max(Path(lake.state_folder).glob("streams/*/commits/[0-9]"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
            run_stream(spark, writer, partitions=3)

    return run_job


def deliver_edge_case_rows(deliver: Callable, job: Callable, table: Table) -> None:
    for batch_index in range(3):
        deliver(
            job,
            {table: EDGE_CASE_TABLES[table][batch_index::3]},
            crash=batch_index == 1,
        )


def test_changes_are_ingested_exactly_once_and_unmodified(deliver, lake, odd_dir):
    deliver_edge_case_rows(deliver, changes.land_changes, source.CHANGES)
    distinct_rows = fetch_sql_rows(
        odd_dir, "SELECT DISTINCT *, ingestion_date::DATE FROM shop_order_changes"
    )
    assert_same_rows(
        collect_sorted_rows(lake.bronze.read(changes.LANDED_CHANGES)), distinct_rows
    )
    late_counts = Counter(
        day
        for *_, changed_at, ingested_at, day in distinct_rows
        if ingested_at - changed_at > timedelta(hours=24)
    )
    assert (
        +Counter(
            dict(
                collect_sorted_rows(
                    changes.daily_intake(lake), "ingestion_day", "late_changes"
                )
            )
        )
        == late_counts
    )


def test_current_orders_reflect_latest_change_per_order(deliver, lake, odd_dir):
    deliver_edge_case_rows(deliver, changes.track_orders, source.CHANGES)
    current_df = changes.current_orders(lake)
    expected_sql = (
        f"SELECT {', '.join(current_df.columns)} FROM ({STATEMENTS['newest_changes']})"
    )
    assert_same_rows(
        collect_sorted_rows(current_df), fetch_sql_rows(odd_dir, expected_sql)
    )


def test_streaming_zip_reference_matches_batch(deliver, lake, odd_dir):
    deliver_edge_case_rows(deliver, places.track_zip_reference, source.GEOLOCATION)
    reference_df = places.read_current_zip_reference(lake)
    expected_sql = f"SELECT * EXCLUDE (geolocation_city_normalized) FROM ({STATEMENTS['silver_geo_reference']})"
    assert_same_rows(
        collect_sorted_rows(reference_df.drop("point_count")),
        fetch_sql_rows(odd_dir, expected_sql),
    )
    non_null_zip_count = fetch_sql_rows(
        odd_dir, "SELECT count(geolocation_zip_code_prefix) FROM shop_geolocation"
    )
    assert (
        collect_sorted_rows(reference_df.select(F.sum("point_count")))
        == non_null_zip_count
    )


def test_stalled_order_is_flagged_and_cleared_by_late_arriving_event(deliver, lake):
    def noon_plus(hours: int) -> datetime:
        return NOON + timedelta(hours=hours)

    def ingest_and_get_stalled(
        *events: tuple[str, str, int], crash: bool = False
    ) -> list[tuple]:
        rows = [
            change(hours, order(order_id, status=status), noon_plus(hours))
            for order_id, status, hours in events
        ]
        deliver(changes.watch_handling, {source.CHANGES: rows * 2}, crash)
        return collect_sorted_rows(changes.stalled_orders(lake))

    approvals = [(order_id, "approved", 0) for order_id in ("prompt", "silent", "slow")]
    assert (
        ingest_and_get_stalled(
            *approvals, ("unapproved", "Approved", 0), ("silent", "approved", 120)
        )
        == []
    )
    assert ingest_and_get_stalled(("slow", "shipped", 121), crash=True) == [
        ("prompt", NOON, noon_plus(120), None),
        ("silent", NOON, noon_plus(120), None),
        ("slow", NOON, noon_plus(120), noon_plus(121)),
    ]
    assert [
        order_id for order_id, *_ in ingest_and_get_stalled(("prompt", "canceled", 120))
    ] == ["silent", "slow"]


def test_daily_gmv_counts_each_item_once_on_order_date(spark, deliver, lake, tmp_path):
    lookups = {
        source.CUSTOMERS: [customer()],
        source.ORDERS: [order(), order("stranger", "nobody")],
    }
    job = partial(
        totals.track_gmv,
        shop=Shop.open(spark, write_shop(tmp_path / "extracts", lookups)),
    )
    deliver(job, {source.ITEMS: [item(), item("lost", price=None)]})
    deliver(
        job,
        {source.ITEMS: [item("stranger"), item("lost", 2, freight=None)]},
        crash=True,
    )
    deliver(job, {source.ITEMS: [item(line=2, price="-0.01")]})
    assert collect_sorted_rows(totals.daily_gmv(lake)) == [
        (None, "Outros", 2, 0),
        (NOON.date(), "Outros", 1, Decimal("110.00")),
        (NOON.date(), "Sudeste", 2, Decimal("119.99")),
    ]


def test_running_stream_reads_refreshed_silver_tables(spark, lake, tmp_path):
    landing_zone = Landing(spark, str(tmp_path / "landing"))

    def refresh_silver_and_append_item(state: str) -> None:
        extracts_dir = write_shop(
            tmp_path / state,
            {source.CUSTOMERS: [customer(state=state)], source.ORDERS: [order()]},
        )
        write_silver(
            Shop.open(spark, extracts_dir), lake, [silver.CUSTOMERS, silver.ORDERS]
        )
        make_dataframe(spark, source.ITEMS, [item()]).write.mode("append").parquet(
            landing_zone.path(source.ITEMS)
        )

    refresh_silver_and_append_item("SP")
    writer = totals.track_gmv(landing_zone.stream(source.ITEMS), StoredShop(lake), lake)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(run_stream, spark, writer, every="100 milliseconds")
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            refresh_silver_and_append_item("RS")
            # Wait twice: the first call may return after a file listing that started before the new file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    stream_future.result()
    assert collect_sorted_rows(totals.daily_gmv(lake), "regiao", "item_count") == [
        ("Sudeste", 1),
        ("Sul", 1),
    ]


def test_delivery_is_counted_in_four_monday_aligned_sliding_windows(
    spark, deliver, lake, tmp_path
):
    shop = Shop.open(
        spark, write_shop(tmp_path / "extracts", {source.CUSTOMERS: [customer()]})
    )
    job = partial(totals.track_delay_rate, shop=shop)
    monday = datetime(2019, 4, 1)
    deliver(
        job,
        {
            source.ORDERS: [
                order("late", **{DELIVERED_AT: monday}),
                order("open", days_late=None),
            ]
        },
        crash=True,
    )
    deliver(
        job,
        {
            source.ORDERS: [
                order(
                    "punctual",
                    bought=monday,
                    **{DELIVERED_AT: monday - timedelta(seconds=1)},
                )
            ]
        },
    )
    assert collect_sorted_rows(totals.rolling_delay_rate(lake)) == [
        (date(2019, 3, 4), "Sudeste", 1, 0, 0.0),
        *((date(2019, 3, day), "Sudeste", 2, 1, 0.5) for day in (11, 18, 25)),
        (monday.date(), "Sudeste", 1, 1, 1.0),
    ]


def test_complaints_join_orders_regardless_of_arrival_order(deliver, lake):
    first_order = order("order first", days_late=2.5)
    second_order = order("review first", days_late=2.5)
    window_end = first_order[DELIVERED_AT] + timedelta(days=14)
    early_review = review(
        "waiting", "review first", 1, answered=window_end - timedelta(days=28)
    )
    matching_reviews = [
        review(f"r{i}", "order first", 2, answered=window_end) for i in range(9)
    ]
    excluded_reviews = [
        review(
            "too late", "order first", 1, answered=window_end + timedelta(seconds=1)
        ),
        review("content", "order first", 3, answered=window_end),
        review("timeless", "order first", 1, answered=None),
        review("punctual", "o1", 1),
    ]
    deliver(
        complaints.pair_complaints,
        {
            source.ORDERS: [first_order, order()],
            source.REVIEWS: [early_review, early_review],
        },
    )
    deliver(
        complaints.pair_complaints,
        {source.ORDERS: [], source.REVIEWS: matching_reviews + excluded_reviews},
        crash=True,
    )
    deliver(
        complaints.pair_complaints,
        {source.ORDERS: [second_order], source.REVIEWS: matching_reviews},
    )
    assert collect_sorted_rows(complaints.late_order_complaints(lake)) == [
        *((f"r{i}", "order first", 2, window_end, 2) for i in range(9)),
        ("waiting", "review first", 1, window_end - timedelta(days=28), 2),
    ]


def test_streaming_alerts_match_batch_scoring(spark, deliver, lake, odd_dir):
    shop = Shop.open(spark, odd_dir)
    train_if_absent(shop, lake)
    deliver_edge_case_rows(
        deliver, partial(alerts.raise_alerts, shop=shop), source.CHANGES
    )
    streamed_alerts_df = alerts.delay_alerts(lake)

    in_transit_df = shop.raw(source.CHANGES).filter(
        col("order_status").isin(*source.IN_TRANSIT_STATUSES)
    )
    batch_alerts_df = alerts.score_changes(
        in_transit_df, Lookups.of(shop), DelayModel.load(spark, lake.model_folder)
    )
    assert collect_sorted_rows(streamed_alerts_df) == collect_sorted_rows(
        batch_alerts_df, *streamed_alerts_df.columns
    )
    expected_sql = f"""SELECT DISTINCT change_id, order_id, if(hours >= 0, hours, 24)
        FROM (
            SELECT *, epoch(coalesce(order_delivered_carrier_date, ingestion_date) - order_approved_at) / 3600 AS hours
            FROM ({STATEMENTS["silver_order_changes"]})
        )
        JOIN shop_customers USING (customer_id) JOIN shop_order_items USING (order_id)
        JOIN shop_products USING (product_id) JOIN shop_sellers USING (seller_id)
        WHERE order_status IN {source.IN_TRANSIT_STATUSES}"""
    assert_same_rows(
        collect_sorted_rows(
            streamed_alerts_df, "change_id", "order_id", "handling_time_h"
        ),
        fetch_sql_rows(odd_dir, expected_sql),
    )


@pytest.mark.parametrize(
    "recipe", [FOREST, CANDIDATES["logistic"]], ids=lambda recipe: recipe.family
)
def test_large_order_matches_per_item_scoring_without_cartesian_product(
    spark, medium_dir, monkeypatch, recipe
):
    shop = Shop.open(spark, medium_dir)
    order_size = 300
    scored_row_counts = []
    model = DelayModel.fit(History.of(shop).examples, recipe)
    lookups = Lookups.of(shop)
    large_order_items_df = (
        shop.items.orderBy(*source.ITEMS.key)
        .limit(order_size)
        .withColumn("order_id", lit("huge"))
    )
    lookups = replace(lookups, items=shop.items.union(large_order_items_df))
    unshipped_order = order(
        "huge",
        shop.addresses("customer").first().customer_id,
        "processing",
        **{SHIPPED_AT: None},
    )
    hourly_changes = [
        change(-hour, unshipped_order, ingested=NOON + timedelta(hours=hour))
        for hour in range(1, order_size + 1)
    ]
    large_order_changes_df = make_dataframe(spark, source.CHANGES, hourly_changes)
    changes_df = shop.raw(source.CHANGES).union(large_order_changes_df)

    item_features_df = lookups.describe(
        clean_changes(changes_df), col("ingestion_date"), "change_id"
    )
    expected_df = model.alerts(item_features_df, "change_id", "handling_time_h")
    assert_same_rows(
        collect_sorted_rows(
            alerts.score_changes(changes_df, lookups, model), *expected_df.columns
        ),
        collect_sorted_rows(expected_df),
    )

    def count_and_score(model: DelayModel, df, original_scored=DelayModel.scored):
        scored_row_counts.append(df.count())
        return original_scored(model, df)

    monkeypatch.setattr(DelayModel, "scored", count_and_score)
    alerts.score_changes(large_order_changes_df, lookups, model)
    assert 0 < sum(scored_row_counts) <= 32 * order_size


HISTORIES = {
    places.track_zip_reference: lambda keys: {
        source.GEOLOCATION: [sighting(f"{key}") for key in keys]
    },
    changes.watch_handling: lambda keys: {
        source.CHANGES: [
            change(
                key, order(f"o{key}", status="approved"), NOON + timedelta(hours=key)
            )
            for key in keys
        ]
    },
    complaints.pair_complaints: lambda keys: {
        source.ORDERS: [order(f"o{key}", days_late=2) for key in keys],
        source.REVIEWS: [review("r", f"o{key}", 1) for key in keys],
    },
}


@pytest.mark.parametrize("job", HISTORIES, ids=lambda job: job.__name__)
def test_incremental_batch_after_long_history_writes_one_row_per_table(
    deliver, tmp_path, job
):
    deliver(job, HISTORIES[job](range(2000)))
    mtimes_before = get_file_mtimes(f"{tmp_path}/lake")
    deliver(job, HISTORIES[job]([2000]))
    rows_written = Counter()
    for path in get_file_mtimes(f"{tmp_path}/lake").keys() - mtimes_before.keys():
        if path.suffix == ".parquet":
            rows_written[path.parent] += pq.read_metadata(path).num_rows
    assert set(rows_written.values()) == {1}
