from __future__ import annotations

import pytest

import corpus_pipeline
from orderlake.llm import corpus
from orderlake.llm.token_files import TokenFiles
from orderlake.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, prose, with_conflicting_columns

CLEAN_ROWS = [(100 + number, prose(2000 + number, 600)) for number in range(40)]
# Synthetic rows: low-quality text, an exact duplicate, a near-duplicate and benchmark contamination.
DIRTY_ROWS = [
    (200, prose(50).replace(" ", " | ")),
    (201, CLEAN_ROWS[0][1]),
    (202, CLEAN_ROWS[1][1].replace(" ", "  ").capitalize() + " end"),
    (203, f"{prose(51)} {prose(77, 20)}"),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents = [
        (doc_id, text, None, None if doc_id == 6 else f"src{(doc_id or 0) % 2}", 0)
        for doc_id, text in rows
    ]
    spark.createDataFrame(documents, corpus.DOCUMENTS.ddl).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, prose(77, 20))], corpus.BENCHMARK.ddl).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_stages_drop_expected_rows_and_tokenization_preserves_mix_order(
    spark, tmp_path
):
    data_dir = write_corpus(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)
    results = [with_conflicting_columns(corpus.read(spark, data_dir))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    documents, *filtered_dfs, mixed_df, manifest = results
    assert all(
        result.dtypes == documents.dtypes for result in (*filtered_dfs, mixed_df)
    )

    clean_ids = [doc_id for doc_id, _ in CLEAN_ROWS]
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")]
        for result in filtered_dfs
    ] == [
        [None, -8, 4, 6, 6, 7, 7, *clean_ids, 201, 202, 203],
        [None, -8, 4, 6, 7, *clean_ids, 203],
        [None, -8, 4, 6, 7, *clean_ids],
    ]
    assert set(collect_sorted_rows(mixed_df, "doc_id", "text")) < set(
        collect_sorted_rows(filtered_dfs[-1], "doc_id", "text")
    )
    stored_order = collect_sorted_rows(
        mixed_df, "_metadata.file_name", "_metadata.row_index", "doc_id"
    )
    assert [row[-1] for row in collect_sorted_rows(manifest, "start", "doc_id")] == [
        row[-1] for row in stored_order
    ]


@pytest.mark.parametrize("rows", [CLEAN_ROWS, []], ids=["clean", "empty"])
def test_run_writes_token_files_to_output_dir(spark, tmp_path, rows):
    manifest = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows), f"{tmp_path}/tokens"
    )
    manifest_rows = collect_sorted_rows(manifest, "start", "doc_id")
    assert manifest_rows == collect_sorted_rows(
        TokenFiles(spark, f"{tmp_path}/tokens").documents(), "start", "doc_id"
    )
    assert bool(manifest_rows) == bool(rows)
