from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.batches import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    split_batches,
    map_batches,
)


def get_chunk_lengths(lengths: list[int], chunk_size: int) -> list[list[int]]:
    batch = pa.record_batch(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    return [
        [len(text) for text in chunk["text"].to_pylist()]
        for chunk in split_batches([batch], size=chunk_size)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), max_size=30), st.integers(1, 50))
def test_chunks_preserve_rows_and_exceed_size_limit_by_at_most_one_row(
    lengths, chunk_size
):
    chunks = get_chunk_lengths(lengths, chunk_size)
    assert [length for chunk in chunks for length in chunk] == lengths
    assert all(chunk and sum(chunk[:-1]) <= chunk_size for chunk in chunks)


def test_batch_is_not_split_when_only_last_row_exceeds_limit():
    assert get_chunk_lengths([4, 5, 30], 10) == [[4, 5, 30]]


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_map_batches_uses_session_limit_or_default_chunk_size(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    texts = session.range(0, 1000, 1, 1).selectExpr("repeat('x', 20000) AS text")
    batch_sizes = map_batches(
        texts,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    total_rows, max_batch_rows = batch_sizes.selectExpr("sum(n)", "max(n)").first()
    assert total_rows == 1000 and max_batch_rows * 20_000 == pytest.approx(
        own_limit or CHUNK_BYTES, abs=20_000
    )
