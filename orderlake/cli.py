"""Command-line interface. Failed commands raise an exception, so the process exits with a non-zero status."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlake import catalog
from orderlake.deployment import Deployment, SettingsError
from orderlake.jobs import daily, dashboards, load, merges, months
from orderlake.ml.model import ALERT_THRESHOLD
from orderlake.ml.training import HOLDOUT_START, History, train
from orderlake.plans import declared, source
from orderlake.session import build_session
from orderlake.shop import Shop, StoredShop
from orderlake.sources.extracts import Landing
from orderlake.sources.lake import Lake
from orderlake.streaming import alerts, changes, complaints, places, totals
from orderlake.streaming.writers import run_stream

STREAMS: dict[str, Callable[[Landing, Shop, Lake], DataStreamWriter]] = {
    "changes": lambda landing, shop, lake: changes.land_changes(
        landing.stream(source.CHANGES), lake
    ),
    "orders": lambda landing, shop, lake: changes.track_orders(
        landing.stream(source.CHANGES), lake
    ),
    "stalled-orders": lambda landing, shop, lake: changes.watch_handling(
        landing.stream(source.CHANGES), lake
    ),
    "delay-alerts": lambda landing, shop, lake: alerts.raise_alerts(
        landing.stream(source.CHANGES), shop, lake
    ),
    "gmv": lambda landing, shop, lake: totals.track_gmv(
        landing.stream(source.ITEMS), shop, lake
    ),
    "delay-rate": lambda landing, shop, lake: totals.track_delay_rate(
        landing.stream(source.ORDERS), shop, lake
    ),
    "zip-reference": lambda landing, shop, lake: places.track_zip_reference(
        landing.stream(source.GEOLOCATION), lake
    ),
    "complaints": lambda landing, shop, lake: complaints.pair_complaints(
        landing.stream(source.ORDERS), landing.stream(source.REVIEWS), lake
    ),
}


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run all or selected stages of the daily pipeline."""
    daily.run(
        Deployment.load(spark, arguments.settings), arguments.stages, arguments.run_id
    )


def _run_dashboards(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish all dashboard metrics to the gold layer and the warehouse."""
    deployment = Deployment.load(spark, arguments.settings)
    tables = dashboards.publish_dashboards(StoredShop(deployment.lake), deployment.lake)
    deployment.warehouse.replace(
        {table: deployment.lake.gold.read(table) for table in tables.values()}
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a new version of the delay model on the silver layer."""
    lake = Deployment.load(spark, arguments.settings).lake
    train(
        History.of(StoredShop(lake), arguments.holdout_start),
        lake,
        threshold=arguments.threshold,
    )


def _load_sales(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load all sales from the silver layer, or backfill selected months."""
    lake = Deployment.load(spark, arguments.settings).lake
    months.load_sales(
        StoredShop(lake), lake.gold, arguments.load_number, arguments.months
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a batch of order changes into the silver orders table and the sales fact table."""
    lake = Deployment.load(spark, arguments.settings).lake
    batch_df = spark.read.schema(source.CHANGES.ddl).parquet(arguments.changes)
    merges.merge_changes(StoredShop(lake), lake, batch_df)


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reload the warehouse from the gold tables, quarantining rows that violate its constraints."""
    deployment = Deployment.load(spark, arguments.settings)
    model_tables = filter(deployment.lake.gold.has, declared.MODEL_TABLES)
    load.load_warehouse(
        deployment.lake, deployment.warehouse, [*declared.STAR_TABLES, *model_tables]
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming query over the landing zone."""
    deployment = Deployment.load(spark, arguments.settings)
    if deployment.landing is None:
        raise SettingsError(f"{arguments.settings} lacks 'landing'")
    writer = STREAMS[arguments.name](
        deployment.landing, StoredShop(deployment.lake), deployment.lake
    )
    run_stream(spark, writer, arguments.every, arguments.partitions)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the first rows of a report or check, or write the full result as Parquet."""
    result_df = catalog.queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake", description="Lakehouse jobs for an online marketplace."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, needs_settings: bool = True, **kwargs: object
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **kwargs
        )
        subparser.set_defaults(action=action)
        if needs_settings:
            subparser.add_argument(
                "settings", help="the TOML file that names source, lake and warehouse"
            )
        return subparser.add_argument

    add_arg = add_command("run", _run_daily)
    add_arg("--stages", nargs="+", choices=daily.STAGES, default=tuple(daily.STAGES))
    add_arg(
        "--run-id",
        help="record finished stages under this name, and skip those already recorded",
    )

    add_command("dashboards", _run_dashboards)
    add_command("load-warehouse", _load_warehouse)

    add_arg = add_command("train", _train)
    add_arg(
        "--holdout-start",
        type=datetime.fromisoformat,
        default=HOLDOUT_START,
        help="learn from purchases before",
    )
    add_arg(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert from this probability on",
    )

    add_arg = add_command("load-sales", _load_sales)
    add_arg(
        "--load-number",
        type=int,
        required=True,
        help="marks the rows that this load writes",
    )
    add_arg("--months", type=int, nargs="+", metavar="YYYYMM")

    add_arg = add_command("merge", _merge)
    add_arg("changes", help="Parquet file or folder with the batch")

    add_arg = add_command("stream", _run_stream)
    add_arg("name", choices=STREAMS)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; otherwise stop when caught up",
    )
    add_arg("--partitions", type=int, help="shuffle partitions, about one per core")

    queries = catalog.queries()
    epilog = "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    add_arg = add_command(
        "query",
        _run_query,
        False,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg("name", choices=queries, metavar="name", help="one of the queries below")
    add_arg("data_dir", help="a folder of extracts, or the root of a lake")
    add_arg("--output", help="a new folder for the result as Parquet")
    add_arg("--rows", type=int, default=50, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    arguments.action(SparkSession.getActiveSession() or build_session(), arguments)
