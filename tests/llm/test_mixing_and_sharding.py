from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.draws import with_random_hashes
from orderlake.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantiles,
    tempered_weights,
)
from orderlake.llm.sharding import fisher_yates, write_shards
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)


def make_skewed_sources(spark):
    source = "CASE WHEN id < 8000 THEN 'web' WHEN id < 9000 THEN 'books' WHEN id < 9500 THEN 'spam' END"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('x', id % 20) AS text", f"{source} AS source"
    )


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5, 2000.0])
def test_poisson_quantiles_match_inverse_cdf(mean):
    probabilities = (np.arange(2000) + 0.5) / 2000
    cdf = np.cumsum(
        [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(3000)]
    )
    assert (
        poisson_quantiles(probabilities, mean).tolist()
        == np.searchsorted(cdf, probabilities).tolist()
    )
    assert poisson_quantiles(np.array([1 - 2**-53]), mean)[0] > mean


def test_poisson_sampling_matches_source_weights(spark):
    mixed_rows = mix_sources(
        make_skewed_sources(spark),
        fixed_weights({"web": 2, "books": 2, None: 1}),
        epochs=2,
    ).collect()
    sizes = Counter()
    for row in mixed_rows:
        sizes[row.source] += len(row.text) + 1
    assert sizes == pytest.approx(
        {"web": 84_000, "books": 84_000, None: 42_000}, rel=0.05
    )
    copies = np.bincount(
        [row.doc_id for row in mixed_rows if row.source == "web"], minlength=8000
    )
    assert (copies.mean(), copies.var(), (copies == 0).mean()) == pytest.approx(
        (1, 1, 1 / math.e), rel=0.06
    )


def test_mix_is_globally_shuffled_and_deterministic_per_seed(spark):
    def collect_mix(documents, seed=42):
        return [
            tuple(row)
            for row in mix_sources(
                documents, tempered_weights(0.5), seed=seed
            ).collect()
        ]

    rows = collect_mix(make_skewed_sources(spark))
    assert [row[-1] for row in rows] == sorted({row[-1] for row in rows})
    assert abs(np.corrcoef([row[0] for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert (
        rows
        == collect_mix(make_skewed_sources(spark).repartition(5))
        != collect_mix(make_skewed_sources(spark), seed=1)
    )


def test_mix_preserves_edge_case_rows_and_columns(spark):
    documents = make_edge_case_documents(spark).selectExpr(
        "*", "IF(doc_id > 5, 'a', NULL) AS source", "'old' AS copy"
    )
    mixed_df = mix_sources(documents, tempered_weights(1), epochs=20)
    assert mixed_df.columns == [
        *documents.drop("copy").columns,
        "rate",
        "copy",
        "shuffle_key",
    ]
    assert set(collect_sorted_rows(mixed_df, "doc_id", "text")) == set(EDGE_CASE_ROWS)
    assert (
        mix_sources(documents, tempered_weights(1), explained=False).dtypes
        == documents.dtypes
    )


def test_mix_handles_empty_input_and_invalid_weights(spark):
    assert mix_sources(
        make_skewed_sources(spark).limit(0), tempered_weights(0)
    ).isEmpty()
    assert mix_sources(
        make_skewed_sources(spark), fixed_weights({"absent": 1})
    ).isEmpty()
    with pytest.raises(ValueError):
        fixed_weights({"web": -1})


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(4, -1, seed)) for seed in range(6000)
    )
    assert len(permutation_counts) == 24 and all(
        190 < count < 310 for count in permutation_counts.values()
    )


def test_sample_shards_are_balanced_with_contiguous_slots(spark, medium_dir):
    manifest = queries.shard_manifest(spark, medium_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_sample_rows(medium_dir)
    ]
    assert collect_sorted_rows(manifest, "doc_id", "size", "text_crc32") == expected
    assert collect_sorted_rows(manifest, "shard", "slot") == [
        (shard, slot) for shard in range(8) for slot in range(125)
    ]


def test_multi_bucket_shuffle_is_global_and_deterministic_per_seed(spark, tmp_path):
    def write_and_collect(name, documents, seed=42):
        sharded_df = write_shards(
            documents, f"{tmp_path}/{name}", 7, seed, bucket_bytes=30_000
        )
        return collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")

    rows = write_and_collect("a", make_skewed_sources(spark))
    assert set(Counter(shard for shard, *_ in rows).values()) == {1428, 1429}
    doc_ids = [doc_id for *_, doc_id in rows]
    assert (
        sorted(doc_ids) == list(range(10_000))
        and abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.05
    )
    assert (
        rows
        == write_and_collect("b", make_skewed_sources(spark).repartition(5))
        != write_and_collect("c", make_skewed_sources(spark), seed=1)
    )


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    documents = make_edge_case_documents(spark)
    sharded_df = write_shards(
        documents.withColumn("shard", lit("old")), f"{tmp_path}/odd", shards=20
    )
    assert sharded_df.dtypes == [
        *documents.dtypes,
        ("slot", "bigint"),
        ("shard", "int"),
    ]
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )
    assert len(set(collect_sorted_rows(sharded_df, "shard"))) == len(EDGE_CASE_ROWS)
    assert write_shards(make_documents(spark, []), f"{tmp_path}/empty").isEmpty()


def test_duplicate_rows_get_unique_evenly_distributed_hashes(spark):
    records_df, hashes_df = with_random_hashes(
        spark.range(25_000).selectExpr("1 AS doc_id", "'same' AS text"), seed=42
    )
    hashes = collect_sorted_rows(records_df, "draw")
    assert hashes == collect_sorted_rows(hashes_df) and len(set(hashes)) == 25_000
    assert max(Counter(row_hash % 10 for (row_hash,) in hashes).values()) < 2700
