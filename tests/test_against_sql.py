"""Check every query that has a SQL equivalent against DuckDB on generated, edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from orderlake import catalog
from orderlake.plain_sql import load_statements
from orderlake.session import run_concurrently
from tests.comparing import assert_matches_sql

QUERIES = catalog.queries()
STATEMENTS = load_statements()
# Physical plan nodes that indicate a Cartesian or nested loop join, or a Python UDF.
SLOW_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "Pandas")


def assert_plan_scales(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in SLOW_NODES if node in plan]


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(
    spark, medium_dir, odd_dir, empty_dir, monkeypatch, name
):
    def write_with_plan_check(
        writer: DataFrameWriter, *args, original_write=DataFrameWriter.parquet
    ) -> None:
        assert_plan_scales(writer._df)
        original_write(writer, *args)

    def check_query(data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, data_dir, STATEMENTS[name])
        assert_plan_scales(result)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
    data_dirs = {"generated": medium_dir, "odd": odd_dir, "empty": empty_dir}
    run_concurrently(
        spark,
        {
            label: partial(check_query, data_dir)
            for label, data_dir in data_dirs.items()
        },
    )


def test_scorecard_matches_reference_sql_for_large_sellers(spark, odd_dir):
    scorecard = QUERIES["seller_scorecard"](spark, odd_dir, large_above=22)
    assert_matches_sql(scorecard, odd_dir, STATEMENTS["seller_scorecard"])


def test_dashboard_refresh_outputs_match_reference_sql(spark, odd_dir, tmp_path):
    published = QUERIES["dashboard_refresh"](spark, odd_dir, str(tmp_path)).collect()
    assert {dashboard for dashboard, *_ in published} == {
        "executive",
        "logistics",
        "revenue",
        "satisfaction",
    }
    for _, name, row_count in published:
        report_df = spark.read.parquet(f"{tmp_path}/gold/{name}/*")
        assert report_df.count() == row_count
        assert_matches_sql(report_df, odd_dir, STATEMENTS[name])
