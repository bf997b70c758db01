"""Check token counts and token files against full-text encodings from the ``tokenizers`` library."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.grammar import compress
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.token_files import write_token_files
from orderlake.llm.tokenizing import Encoder, default_tokenizer_file, load_vocabulary
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(default_tokenizer_file())
ENCODER = Encoder(load_vocabulary())
FRAGMENTS = [
    *"' \n\t\x1c\x85\xa0　stmdrevlS1٣.é日🙂́",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_batch_pre_tokenization_and_encoding_match_reference(texts):
    pre_tokens, (ids, offsets) = ENCODER.split(pa.array(texts)), ENCODER.encode(
        pa.array(texts)
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text) for text in texts
    ]
    for text, (start, end) in zip(texts, pairwise(pre_tokens.bounds), strict=True):
        if "<|endoftext|>" not in text:
            expected = [
                text[first:last]
                for _, (
                    first,
                    last,
                ) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
            ]
            assert (
                pre_tokens.distinct.take(pre_tokens.codes[start:end]).to_pylist()
                == expected
            )


def test_character_classes_match_reference_for_all_code_points():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    pre_tokens = ENCODER.split(pa.array([text]))
    expected = [
        end - start
        for _, (start, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        len(pre_token)
        for pre_token in pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
    ] == expected


def test_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_token_counts_match_reference(spark, small_dir):
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(text)))
        for doc_id, text in read_sample_rows(small_dir)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == [
        (*row, row[2] > 1024) for row in counts
    ]


@pytest.mark.parametrize("max_common", [0, 50, 10**6])
def test_edge_case_token_counts_are_independent_of_broadcast_size(spark, max_common):
    n_bytes, n_tokens = Counter(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        n_bytes[doc_id] += len((text or "").encode())
        n_tokens[doc_id] += len(reference_token_ids(text))
    actual = collect_sorted_rows(
        count_tokens(make_edge_case_documents(spark), max_common=max_common)
    )
    assert_same_rows(
        actual, [(doc_id, n_bytes[doc_id], n_tokens[doc_id]) for doc_id in n_bytes]
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Text deliberately corrupted for this test.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted_rows(count_tokens(invalid_df)) == [
        (1, 5, len(reference_token_ids("a�b")))
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.integers(1, 30),
    st.sampled_from([4, 70_000]),
    st.integers(0, 400),
    st.integers(0, 200),
)
def test_grammar_compression_round_trips_any_slice(
    pattern, repeats, first_rule_id, start, length
):
    ids = pattern * repeats
    grammar = compress(np.array(ids, np.uint32), first_rule_id, 100)
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]


def test_repetition_compresses_into_nested_rules():
    grammar = compress(np.array([5, 6, 7, 8, 9] * 10_000 + [3] * 10_000), 10, 1000)
    assert (
        len(grammar.symbols) + grammar.rules.size < 150 and grammar.lengths.max() > 1000
    )


def test_sample_manifest_matches_reference(spark, small_dir):
    doc_ids, ids = zip(
        *(
            (doc_id, [*reference_token_ids(text), 2])
            for doc_id, text in sorted(read_sample_rows(small_dir))
        )
    )
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in ids
    ]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted_rows(queries.token_manifest(spark, small_dir)) == list(
        expected
    )


def test_edge_case_rows_round_trip_by_document_and_by_offset(
    spark, tmp_path, small_partitions
):
    token_files = write_token_files(
        make_edge_case_documents(spark), str(tmp_path), shard_text_bytes=300
    )
    rows = token_files.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, (*reference_token_ids(text), 2)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        2**62,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    all_tokens = [token for _, ids in actual for token in ids]
    for start, length in ((0, 500), (70_000, 1024), (len(all_tokens) - 3, 10), (5, 0)):
        assert (
            token_files.window(start, length).tolist()
            == all_tokens[start : start + length]
        )


def test_keep_order_preserves_stored_row_order(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, doc_id)) for doc_id in range(200)]
    documents = make_documents(spark, rows).selectExpr("*", "-doc_id AS place")
    documents.repartitionByRange(30, "place").sortWithinPartitions(
        "place"
    ).write.parquet(f"{tmp_path}/docs")
    token_files = write_token_files(
        spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/ids", keep_order=True
    )
    assert [
        row.doc_id for row in token_files.documents().orderBy("start").collect()
    ] == list(range(199, -1, -1))


def test_empty_input_produces_no_counts_or_shards(spark, tmp_path):
    assert count_tokens(make_documents(spark, [])).isEmpty()
    token_files = write_token_files(make_documents(spark, []), str(tmp_path))
    assert token_files.documents().isEmpty() and len(token_files.window(0, 5)) == 0
