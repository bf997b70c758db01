from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from orderlake.operators.keys import sum_per_key
from orderlake.sources import merge_table, scratch
from orderlake.sources.json_map import read_json_map, write_json_map
from orderlake.sources.lake import Lake, TableNotFoundError
from orderlake.sources.merge_table import MergeTable
from orderlake.table import Partition, Table
from tests.comparing import get_file_mtimes, collect_sorted_rows
from tests.shops import values

COUNTS = Table("counts", {"name": "string", "amount": "bigint"}, ("name",))
PARTITIONED_COUNTS = Table(
    "by_tens", COUNTS.columns, COUNTS.key, Partition("tens", "int", "amount div 10")
)


def counts(spark, *rows):
    return values(spark, COUNTS.ddl, rows)


def broken(df):
    return df.withColumn("amount", raise_error("made-up failure").cast("bigint"))


def test_write_enforces_declared_schema_and_overwrites_table(spark, lake):
    lake.gold.write(COUNTS, counts(spark, ("old", 1)))
    stored_df = lake.gold.publish(
        COUNTS, values(spark, "extra int, amount int, name string", [(0, 2, "new")])
    )
    assert stored_df.dtypes == list(COUNTS.columns.items())
    assert collect_sorted_rows(stored_df) == [("new", 2)]


def test_uncommitted_write_is_not_visible(spark, lake):
    with pytest.raises(Exception, match="made-up failure"):
        lake.gold.write(COUNTS, broken(spark.range(2).selectExpr("'a' AS name")))
    with pytest.raises(TableNotFoundError):
        lake.gold.read(COUNTS)


@pytest.mark.parametrize(
    "table", [COUNTS, PARTITIONED_COUNTS], ids=lambda table: table.name
)
def test_failed_write_preserves_existing_rows(spark, lake, table):
    lake.gold.write(table, counts(spark, ("old", 1)))
    snapshot_df = lake.gold.read(table)
    failing_df = counts(spark, ("new", 2)).union(
        broken(spark.range(2).selectExpr("'a' AS name"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        lake.gold.write(table, failing_df)
    if table.partition:
        with pytest.raises(Exception, match="made-up failure"):
            lake.gold.write_together({table: failing_df}, [0])
    assert collect_sorted_rows(lake.gold.read(table), "name") == [("old",)]
    lake.gold.write(table, counts(spark, ("new", 2)))
    assert collect_sorted_rows(lake.gold.read(table), "name") == [
        ("new",)
    ] and collect_sorted_rows(snapshot_df, "name") == [("old",)]


def test_partition_overwrite_clears_targets_without_rows_and_preserves_other_partitions(
    spark, lake
):
    lake.gold.write(PARTITIONED_COUNTS, counts(spark, ("a", 1), ("b", 11), ("c", 21)))
    first_path = lake.gold.path(PARTITIONED_COUNTS)
    snapshot_df = lake.gold.read(PARTITIONED_COUNTS)
    mtimes_before = get_file_mtimes(first_path)
    lake.gold.write_together(
        {PARTITIONED_COUNTS: counts(spark, ("ignored", 2), ("d", 12))}, [1, 2, 3]
    )
    second_path = lake.gold.path(PARTITIONED_COUNTS)
    assert collect_sorted_rows(lake.gold.read(PARTITIONED_COUNTS)) == [
        ("a", 1, 0),
        ("d", 12, 1),
    ]
    lake.gold.write_together({PARTITIONED_COUNTS: PARTITIONED_COUNTS.empty(spark)}, [1])
    assert collect_sorted_rows(lake.gold.read(PARTITIONED_COUNTS)) == [("a", 1, 0)]
    assert collect_sorted_rows(
        lake.gold.read(replace(PARTITIONED_COUNTS, partition=None)), "name"
    ) == [("a",)]
    assert all(
        f"{first_path}/tens=0/" in path
        for path in lake.gold.read(PARTITIONED_COUNTS).inputFiles()
    )
    assert get_file_mtimes(first_path) == mtimes_before and collect_sorted_rows(
        snapshot_df, "name"
    ) == [("a",), ("b",), ("c",)]
    assert lake.gold.stored(PARTITIONED_COUNTS).superseded_folders() == [second_path]


@pytest.mark.parametrize("partitions", [None, [0]])
def test_failed_multi_table_write_leaves_all_tables_unchanged(spark, lake, partitions):
    other_table = replace(PARTITIONED_COUNTS, name="twin")
    lake.gold.write_together(
        dict.fromkeys((PARTITIONED_COUNTS, other_table), counts(spark, ("old", 1)))
    )
    failing_df = broken(spark.range(2).selectExpr("'a' AS name"))
    with pytest.raises(Exception, match="made-up failure"):
        lake.gold.write_together(
            {PARTITIONED_COUNTS: counts(spark, ("new", 2)), other_table: failing_df},
            partitions,
        )
    assert (
        collect_sorted_rows(lake.gold.read(PARTITIONED_COUNTS))
        == collect_sorted_rows(lake.gold.read(other_table))
        == [("old", 1, 0)]
    )


def test_append_new_deduplicates_by_key(spark, lake):
    for batch in (
        [("a", 1), ("a", 1), ("b", 35)],
        [],
        [("b", 35), ("c", 12)],
        [("b", 35), ("c", 12)],
    ):
        lake.gold.append_new(PARTITIONED_COUNTS, counts(spark, *batch))
    assert collect_sorted_rows(lake.gold.read(PARTITIONED_COUNTS), "name") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_layer_paths_can_be_overridden(spark):
    lake = Lake.at(spark, "s3a://lake", gold="s3a://curated")
    folders = [layer.stored(COUNTS).folder for layer in (lake.silver, lake.gold)]
    assert folders == ["s3a://lake/silver/counts", "s3a://curated/counts"]
    with pytest.raises(ValueError, match="platinum"):
        Lake.at(spark, "s3a://lake", platinum="s3a://more")


@pytest.fixture
def sums(lake) -> MergeTable:
    return replace(
        lake.gold.stored(COUNTS, partial(sum_per_key, key=COUNTS.key)), max_deltas=2
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_merges_accumulate_across_snapshots_and_skip_replayed_batches(
    spark, sums, monkeypatch, most_broadcast
):
    monkeypatch.setattr(merge_table, "MAX_BROADCAST_HASHES", most_broadcast)
    assert sums.is_new() and collect_sorted_rows(sums.read()) == []
    for batch_id in (0, 1, 1, 2, 3, 3, 0, 4):
        sums.merge(
            counts(spark, (None, 1), (None, 1), (f"only {batch_id}", 1)), batch_id
        )
    assert collect_sorted_rows(sums.read()) == [
        (None, 10),
        *((f"only {batch_id}", 1) for batch_id in range(5)),
    ]
    assert len(sums.superseded_folders()) == 3
    assert collect_sorted_rows(
        sums.lookup(counts(spark, ("only 4", 0)), "name", 1)
    ) == [("only 4", 1)]


def test_interrupted_merge_preserves_previous_version(spark, sums):
    sums.merge(counts(spark, ("a", 1)))
    counts(spark, ("a", 1000)).write.parquet(sums.new_folder(1))
    assert collect_sorted_rows(sums.read()) == [("a", 1)]
    sums.merge(counts(spark, ("a", 2)))
    assert collect_sorted_rows(sums.read()) == [("a", 3)]


RISKS = {"": 0.0, "SP_RJ": 1 / 3, "sp_rj": 1e-7, 'a "b"\\\n🙂': 1.0, "a.b": 0.5}


@pytest.mark.parametrize(
    "risks", [RISKS, {}, {str(key): key / 7 for key in range(100_001)}], ids=len
)
def test_json_map_of_any_size_round_trips_as_single_object_file(spark, tmp_path, risks):
    path = tmp_path / "map.json"
    write_json_map(
        values(spark, "key string, risk double", risks.items()).repartition(7),
        str(path),
    )
    assert json.loads(path.read_text()) == risks
    assert dict(read_json_map(spark, str(path), "key", "risk").collect()) == risks


def test_read_json_map_accepts_external_json_and_rejects_malformed_json(
    spark, tmp_path
):
    (tmp_path / "whole.json").write_text(json.dumps(RISKS, indent=2))
    assert (
        dict(read_json_map(spark, f"{tmp_path}/whole.json", "key", "risk").collect())
        == RISKS
    )
    # Deliberately truncate the JSON to make it malformed.
    (tmp_path / "damaged.json").write_text(json.dumps(RISKS)[:20])
    with pytest.raises(Exception, match="MALFORMED"):
        read_json_map(spark, f"{tmp_path}/damaged.json", "key", "risk").collect()


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    materialized_df = scratch.materialize(counts(spark, ("a", 1)))
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri()
    assert collect_sorted_rows(materialized_df) == [("a", 1)] and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_configured_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(cluster_session)
