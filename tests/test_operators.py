"""Test each operator against a plain Python reference, using skewed data where one key holds a third of the rows."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, collect_list, desc, floor, sort_array

from orderlake.operators import joins
from orderlake.operators.components import connected_components
from orderlake.operators.keys import has_duplicate_keys, latest_per_key, one_per_key
from orderlake.operators.periods import value_periods
from orderlake.operators.running import median_per_key, running_totals, top_n
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.shops import values

KEYS = ("hot", "hot", "a", "b", "c", "d")


def make_keyed_rows(choices) -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice(choices))
        for position in range(-50, 250)
    ]
    return [("single", 0, choices[0]), *rows]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    return {key: [row for row in rows if row[0] == key] for key, *_ in rows}


@pytest.mark.parametrize("block_size", [None, 1, 16, 1000])
def test_running_totals_are_independent_of_block_size(
    spark, small_partitions, block_size
):
    rows = make_keyed_rows(range(-5, 20))
    block = block_size and floor(col("place") / block_size)
    df = values(spark, "key string, place int, amount int", rows)
    expected = [
        (*row, running_total, sum(amount for *_, amount in group))
        for group in group_by_key(rows).values()
        for row, running_total in zip(
            group, accumulate(amount for *_, amount in group), strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(
            running_totals(df, ["place"], {"sum": col("amount")}, ["key"], block)
        ),
        expected,
    )


@pytest.mark.parametrize("choices", [(1, 2, 3, 10, None), range(-1000, 1000)])
def test_medians_are_exact(spark, choices):
    rows = [*make_keyed_rows(choices), ("even", 0, 1), ("even", 1, 100)]
    medians_df = median_per_key(
        values(spark, "key string, place int, value int", rows),
        ["key"],
        "value",
        block_size=8,
    )
    non_null_groups = group_by_key([row for row in rows if row[2] is not None])
    assert dict(medians_df.collect()) == {
        key: statistics.median(row[2] for row in group)
        for key, group in non_null_groups.items()
    }


def test_top_n_returns_ranked_rows(spark):
    df = values(
        spark, "name string, score int", [("c", 5), ("a", 1), ("b", 5), ("d", None)]
    )
    assert collect_sorted_rows(top_n(df, [desc("score"), "name"], 3)) == [
        (1, "b", 5),
        (2, "c", 5),
        (3, "a", 1),
    ]


@pytest.mark.parametrize("max_group_rows", [0, 150, 1000])
def test_value_periods_are_independent_of_group_size_threshold(
    spark, small_partitions, max_group_rows
):
    log = [
        (key, position, value, position * 7 % 11)
        for key, position, value in make_keyed_rows(("x", "x", "y", None))
    ]
    expected = []
    for key, entries in group_by_key(log).items():
        runs = [list(run) for _, run in groupby(entries, lambda entry: entry[2])]
        intervals = pairwise([*(run[0][3] for run in runs), None])
        expected += [
            (key, number, run[0][2], *next(intervals), len(run))
            for number, run in enumerate(runs, 1)
        ]
    df = values(spark, "key string, place int, value string, time int", log * 2)
    assert_same_rows(
        collect_sorted_rows(
            value_periods(df, "key", "place", "value", "time", max_group_rows)
        ),
        expected,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = list(pairwise(range(120)))
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    degenerate_edges = [(2000, 2001), (2001, 2000), (3000, 3000), (4000, None)]
    labels_df = connected_components(
        values(spark, "a int, b int", chain + star + degenerate_edges)
    )
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(120)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        ("k", 2, "a"),
        ("k", None, "z"),
        ("k", 3, None),
        (None, 1, "n"),
        (None, 1, "n"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = values(spark, "key string, version int, text string", input_rows)
        assert collect_sorted_rows(one_per_key(df, ["key"])) == [
            (None, 1, "n"),
            ("k", None, "z"),
        ]
        assert collect_sorted_rows(latest_per_key(df, ["key"], "version")) == [
            (None, 1, "n"),
            ("k", 3, None),
        ]
    assert has_duplicate_keys(df, ["key"]) and not has_duplicate_keys(
        df.dropna(subset="key"), ["key", "version"]
    )


@pytest.mark.parametrize(
    ("row_count", "kept"), [(3, ["a"]), (joins.MAX_BROADCAST_HASHES + 1, ["a", "b"])]
)
def test_lookup_is_prefiltered_only_within_broadcast_limit(spark, row_count, kept):
    lookup_df = values(spark, "key string", [("a",), ("b",)])
    df = values(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_sorted_rows(
        joins.prefilter_lookup(lookup_df, df, "key", row_count)
    ) == [(key,) for key in kept]
