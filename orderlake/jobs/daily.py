"""Daily pipeline: run bronze, silver, gold and scoring in order. Stages share data only through persisted tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlake.deployment import Deployment
from orderlake.jobs.clean import refresh_silver
from orderlake.jobs.ingest import ingest
from orderlake.jobs.load import load_warehouse
from orderlake.jobs.predict import publish_critical_orders, publish_predictions
from orderlake.jobs.publish import refresh_gold
from orderlake.ml.training import train_if_absent
from orderlake.operators.reshape import union_all
from orderlake.plans import bronze, declared, gold, silver, source
from orderlake.shop import StoredShop
from orderlake.sources import files
from orderlake.sources.lake import Lake

log = logging.getLogger(__name__)


def _predict(deployment: Deployment) -> None:
    lake = deployment.lake
    if deployment.train_first_model:
        train_if_absent(StoredShop(lake), lake)
    publish_predictions(lake)
    publish_critical_orders(lake)
    load_warehouse(
        lake,
        deployment.warehouse,
        [table for table in declared.MODEL_TABLES if lake.gold.has(table)],
    )


STAGES: dict[str, Callable[[Deployment], object]] = {
    "bronze": lambda deployment: ingest(deployment.source, deployment.lake),
    "silver": lambda deployment: refresh_silver(
        deployment.lake, deployment.exact_medians
    ),
    "gold": lambda deployment: refresh_gold(deployment.lake, deployment.warehouse),
    "predict": _predict,
}


def run(
    deployment: Deployment,
    stages: Collection[str] = tuple(STAGES),
    run_id: str | None = None,
) -> list[str]:
    """Run the selected stages in pipeline order and return the names of those executed.

    The run aborts if a stage exhausts its retries. With a ``run_id``, such as the run date, completion
    markers are written to the lake, and rerunning with the same id resumes at the first incomplete stage.
    Running only the ``predict`` stage never trains a model.
    """
    if unknown_stages := set(stages) - STAGES.keys():
        raise ValueError(f"no stage named {', '.join(sorted(unknown_stages))}")
    if set(stages) == {"predict"}:
        deployment = replace(deployment, train_first_model=False)
    lake = deployment.lake
    executed_stages = []
    for stage in (name for name in STAGES if name in stages):
        marker_path = f"{lake.state_folder}/runs/{run_id}/{stage}.done"
        if run_id and not executed_stages and files.exists(lake.spark, marker_path):
            log.info("stage %s of run %s is already done", stage, run_id)
            continue
        _run_with_retries(deployment, stage)
        executed_stages.append(stage)
        if run_id:
            files.write_text(lake.spark, marker_path)
    return executed_stages


def _run_with_retries(deployment: Deployment, stage: str) -> None:
    for retries_left in range(deployment.retries, -1, -1):
        try:
            STAGES[stage](deployment)
        except Exception:
            if not retries_left:
                raise
            log.exception(
                "stage %s failed; trying again in %g seconds",
                stage,
                deployment.retry_delay_seconds,
            )
            time.sleep(deployment.retry_delay_seconds)
        else:
            log.info("stage %s is done", stage)
            return


def count_table_rows(lake: Lake) -> DataFrame:
    """Return the row count of every table in the daily pipeline. Counts come from the Parquet footers."""
    layers = {
        "bronze": (
            lake.bronze,
            [bronze.TABLES_BY_SOURCE[table] for table in source.TABLES],
        ),
        "silver": (lake.silver, silver.TABLES),
        "gold": (lake.gold, (*gold.STAR, gold.PREDICTIONS)),
    }
    return union_all(
        layer.read(table).select(
            lit(name).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for name, (layer, tables) in layers.items()
        for table in tables
    )


def daily_full_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run all four stages on the extracts in ``data_dir`` and return the row count of each output table."""
    deployment = Deployment.trial(spark, data_dir, lake_dir)
    run(deployment)
    return count_table_rows(deployment.lake)
