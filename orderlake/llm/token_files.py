"""Token ids stored as grammar-compressed shards that support full scans and random access.

A directory holds two Parquet tables. ``shards`` has one row per shard, with a Re-Pair grammar in little-endian
binary columns: ``symbols`` and ``rules`` of ``symbol_bytes`` each, and the rules' 32-bit expansion ``lengths``.
``doc_ids`` and ``doc_ends`` list the shard's documents. ``index`` gives each shard's ``start`` offset in the global
token sequence. Both are keyed by ``run`` and ``part``; the index is written last and marks the output as complete.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.batches import CHUNK_BYTES, Batches, split_batches, map_batches
from orderlake.llm.corpus import doc_id, sanitize_text
from orderlake.llm.grammar import Grammar, compress
from orderlake.llm.tokenizing import Encoder, load_vocabulary
from orderlake.operators.running import running_totals

END_ID = 2
# With a vocabulary of 50,000 ids, this many rules still fit into two-byte symbols.
MAX_RULES = 15_000

_SHARD_SCHEMA = """run string, part bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>,
    first_rule bigint, symbol_bytes bigint, rules binary, lengths binary, symbols binary"""
_INDEX_SCHEMA = "run string, part bigint, start bigint, end bigint"
# Each shard is a multi-megabyte row. Small row groups keep writer memory low and let a reader fetch a single shard.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    keep_order: bool = False,
    shard_text_bytes: int = CHUNK_BYTES,
    max_rules: int = MAX_RULES,
) -> TokenFiles:
    """Encode every text, append ``end_id`` to it, and write the token ids to a new ``output_dir`` on shared storage.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by a hash of the text. With
    ``keep_order`` they retain their file order if read from a single table, or their partition order otherwise,
    which avoids a shuffle and preserves the order of a source mix.

    Null and empty texts encode to just ``end_id``. Duplicate rows are preserved, a text longer than
    ``shard_text_bytes`` produces an oversized shard, other columns are ignored, and empty input produces no shards.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for part, chunk in enumerate(
            split_batches(_split_at_runs(batches), size=shard_text_bytes)
        ):
            ids, offsets = encoder.encode(chunk["text"])
            grammar = compress(
                np.insert(ids, offsets[1:], end_id),
                max(encoder.size, end_id + 1),
                max_rules,
            )
            shard = {
                "run": chunk["run"][0].as_py(),
                "part": part,
                "n_tokens": len(ids) + len(chunk),
                "doc_ids": chunk["doc_id"].to_pylist(),
                "doc_ends": offsets[1:] + np.arange(1, len(offsets)),
                "first_rule": grammar.first_rule,
                "symbol_bytes": grammar.symbols.itemsize,
                "rules": grammar.rules.tobytes(),
                "lengths": grammar.lengths.tobytes(),
                "symbols": grammar.symbols.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)

    shards = map_batches(
        _partition_into_runs(documents, keep_order), build_shards, _SHARD_SCHEMA
    )
    shards.write.options(**_WRITE_OPTIONS).parquet(f"{output_dir}/shards")
    files = TokenFiles(documents.sparkSession, output_dir)
    ends = running_totals(
        files.shards.select("run", "part", "n_tokens"),
        ["run", "part"],
        {"end": col("n_tokens")},
    )
    ends.selectExpr("run", "part", "end - n_tokens AS start", "end").write.parquet(
        f"{output_dir}/index"
    )
    return files


@dataclass(frozen=True)
class TokenFiles:
    """A reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        indexed_shards = self.shards.join(self.index, ["run", "part"])
        return map_batches(
            indexed_shards,
            _decode,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def window(self, start: int, length: int) -> np.ndarray:
        """Read up to ``length`` ids from offset ``start``, such as one training sample, decoding only that range."""
        end = start + length
        ids = [np.empty(0, "<u4")]
        for entry in (
            self.index.where((col("start") < end) & (col("end") > start))
            .orderBy("start")
            .collect()
        ):
            shard = self.shards.where(
                (col("run") == entry.run) & (col("part") == entry.part)
            ).first()
            ids.append(
                _deserialize_grammar(shard.asDict()).expand(
                    max(start - entry.start, 0), end - entry.start
                )
            )
        return np.concatenate(ids)


def _partition_into_runs(documents: DataFrame, keep_order: bool) -> DataFrame:
    """Split the texts into ordered runs, each labeled with a ``run`` key that sorts in global order."""
    texts = documents.select(doc_id(), sanitize_text())
    if keep_order:
        input_location = (
            input_file_name(),
            input_file_block_start(),
            spark_partition_id(),
        )
        return texts.withColumn("run", format_string("%s %020d %010d", *input_location))
    keys = "doc_id", "text_hash"
    ordered = (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    return ordered.select(
        "doc_id", "text", format_string("%010d", spark_partition_id()).alias("run")
    )


def _split_at_runs(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, end - start)


def _deserialize_grammar(shard: dict) -> Grammar:
    rules, symbols = (
        np.frombuffer(shard[name], f"<u{shard['symbol_bytes']}")
        for name in ("rules", "symbols")
    )
    return Grammar(
        shard["first_rule"],
        rules.reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        symbols,
    )


def _decode(batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            offsets = np.array([0, *shard["doc_ends"]])
            ids = _deserialize_grammar(shard).expand()
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [ids[start:end].tobytes() for start, end in pairwise(offsets)],
            }
            yield pa.record_batch(columns)
