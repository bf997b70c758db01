from __future__ import annotations

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import queries
from orderlake.llm.simhash import (
    POOL_SIZE,
    drop_near_duplicates,
    find_near_duplicate_edges,
    pool_masks,
    simhash_groups,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] != components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(values, radius=4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = find_connected_components(distinct, find_pairs_within_radius(distinct))

    def get_group_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_group_id(value)) for doc_id, value in fingerprints]


def test_sample_groups_match_brute_force_reference(spark, medium_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(read_sample_rows(medium_dir))
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, medium_dir))
        == expected
    )
    assert len({group_id for *_, group_id in expected}) < len(
        {value for _, value, _ in expected}
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "pool_size"),
    [(4, 1000, 10**6), (4, 7, 10**6), (4, 3, 2), (2, 5, 9)],
)
def test_connected_components_are_independent_of_tile_and_pool_size(
    spark, radius, tile_size, pool_size
):
    rng = random.Random(5)
    values = {0, -1, 15, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value - 2**63)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints, radius, tile_size, pool_size)
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_dense_cluster_yields_few_edges(spark):
    edges = collect_sorted_rows(
        find_near_duplicate_edges(spark.range(4096).toDF("fingerprint"))
    )
    assert (
        len(edges) < 10 * 4096
        and len({node for edge in edges for node in edge}) == 4096
    )


def test_pool_masks_bound_comparisons_per_fingerprint():
    assert pool_masks(400_000, 4, 100_000) == [0]
    assert [
        len(pool_masks(count, 4, POOL_SIZE))
        for count in (500_000, 10**6, 10**8, 5 * 10**10)
    ] == [1, 5, 5, 15]
    masks = pool_masks(5 * 10**10, 4, 100_000)
    rng = random.Random(1)
    assert len(masks) == 15 and all(
        5 * 10**10 >> mask.bit_count() <= 100_000 for mask in masks
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    actual = collect_sorted_rows(simhash_groups(make_edge_case_documents(spark)))
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == Counter(reference_groups(EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.dtypes == make_edge_case_documents(spark).dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -8,
        1,
        4,
        5,
        6,
        7,
        2**62,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents(spark, [])).isEmpty()
