"""Helpers for processing a partition's texts in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's batch size limit to ``CHUNK_BYTES`` unless it is already set.

    Spark's default is 64 MB, and a task holds several copies of its batch, all outside the JVM heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into evenly sized chunks whose ``column`` exceeds ``size`` bytes by less than one row."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        last_row_offset = offsets[len(batch) - 1]
        n_chunks = last_row_offset // size + 1
        boundaries = np.searchsorted(
            offsets, np.arange(n_chunks) * last_row_offset // n_chunks
        )
        for start, end in pairwise(np.unique([*boundaries, len(batch)])):
            yield batch.slice(start, end - start)
            release_freed_memory()


def release_freed_memory() -> None:
    """Release unused allocator memory. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    input_col: str = "text",
) -> DataFrame:
    """Replace ``input_col`` with the ``output_ddl`` columns. For each column, ``func`` returns one value per text."""
    schema = StructType([*df.drop(input_col).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, input_col):
            yield pa.record_batch(
                [*chunk.drop_columns(input_col).columns, *func(chunk[input_col])],
                arrow_schema,
            )

    return map_batches(df, process_batches, schema)
