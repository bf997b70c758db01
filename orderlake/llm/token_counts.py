"""Token counts computed per distinct pre-token, without materializing any document's token ids."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    lit,
    log2,
    octet_length,
)

from orderlake.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    lengths_to_offsets,
    text_bytes,
)
from orderlake.llm.corpus import doc_id, sanitize_text
from orderlake.llm.tokenizing import Encoder, Vocabulary, load_vocabulary, find_indices
from orderlake.sources.scratch import materialize

# Limits on the number and byte length of broadcast pre-tokens: at most 21 MB including their counts.
MAX_COMMON = 1 << 19
MAX_COMMON_BYTES = 32


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_common: int = MAX_COMMON,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every document, using a byte-level BPE tokenizer.

    The BPE pieces of each distinct pre-token in the corpus are counted once. Those counts are joined to the
    per-document pre-token frequencies, and the products are summed. To avoid skew, the join has two parts: the
    ``max_common`` most frequent pre-tokens, which would be its hot keys, are broadcast; the rest are shuffled.

    A null or empty text has zero bytes and tokens. Rows that share a ``doc_id``, including null, are aggregated
    as one document. Other columns are ignored, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(doc_id(), sanitize_text())
    vocabulary = load_vocabulary(tokenizer_file)
    piece_counts = materialize(_pieces_per_pre_token(texts, vocabulary))
    is_common = _is_common(piece_counts, max_common)
    common_lookup = sc.broadcast(
        piece_counts.filter(is_common).select("pre_token", "pieces").toArrow()
    )
    rare_lookup = piece_counts.filter(~is_common).select("pre_token", "pieces")

    # Rows that need no lookup have null join keys, which would all land in one partition.
    # Salt them with a per-document key that cannot match a pre-token.
    salted_key = coalesce("pre_token", format_string("%s ", "doc_id"))
    return (
        _frequencies(texts, vocabulary, common_lookup)
        .withColumn("pre_token", salted_key)
        .join(rare_lookup, "pre_token", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(col("times") * coalesce("pieces", lit(1))).alias("n_tokens"),
        )
    )


def _pieces_per_pre_token(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_pre_tokens(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for chunk in split_batches(batches):
            pre_tokens = encoder.split(chunk["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "times": np.bincount(pre_tokens.codes),
                }
            )

    def count_pieces(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield batch.append_column(
                "pieces", pa.array(encoder.count_pieces(batch["pre_token"]), pa.int32())
            )

    partial_counts = map_batches(
        texts.select("text"), count_pre_tokens, "pre_token string, times bigint"
    )
    totals = partial_counts.groupBy("pre_token").agg(F.sum("times").alias("times"))
    return map_batches(
        totals, count_pieces, "pre_token string, times bigint, pieces int"
    )


def _is_common(piece_counts: DataFrame, max_common: int) -> Column:
    """Return a predicate that selects at most ``max_common`` frequent pre-tokens.

    The frequency threshold comes from a histogram of at most 256 rows.
    """
    is_short = octet_length("pre_token") <= MAX_COMMON_BYTES
    frequency_bin = floor(4 * log2("times"))
    histogram = sorted(
        piece_counts.filter(is_short).groupBy(frequency_bin).count().collect(),
        reverse=True,
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_bins = [
        row[0]
        for row, total in zip(histogram, cumulative_counts, strict=True)
        if total <= max_common
    ]
    return (
        is_short & (frequency_bin >= selected_bins[-1]) if selected_bins else lit(False)
    )


def _frequencies(
    texts: DataFrame, vocabulary: Vocabulary, common_lookup: Broadcast[pa.Table]
) -> DataFrame:
    """Return each text's rare pre-token frequencies, plus one row with the piece total of its common pre-tokens."""

    def count_frequencies(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary)
        common_pre_tokens = common_lookup.value["pre_token"].combine_chunks()
        common_piece_counts = np.append(common_lookup.value["pieces"].to_numpy(), 0)
        for chunk in split_batches(batches):
            pre_tokens = encoder.split(chunk["text"])
            row_indices = np.repeat(np.arange(len(chunk)), np.diff(pre_tokens.bounds))
            packed_keys, counts = np.unique(
                row_indices << 32 | pre_tokens.codes, return_counts=True
            )
            row_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF
            lookup_indices = find_indices(common_pre_tokens, pre_tokens.distinct)[codes]
            bounds = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
            common_totals = np.diff(
                lengths_to_offsets(counts * common_piece_counts[lookup_indices])[bounds]
            )
            n_bytes = np.diff(text_bytes(chunk["text"])[1])
            rare = np.flatnonzero(lookup_indices < 0)
            for columns in (
                [
                    chunk["doc_id"],
                    n_bytes,
                    pa.nulls(len(chunk), pa.string()),
                    common_totals,
                ],
                [
                    chunk["doc_id"].take(row_indices[rare]),
                    0 * rare,
                    pre_tokens.distinct.take(codes[rare]),
                    counts[rare],
                ],
            ):
                yield pa.record_batch(
                    columns, ["doc_id", "n_bytes", "pre_token", "times"]
                )

    return map_batches(
        texts,
        count_frequencies,
        "doc_id bigint, n_bytes bigint, pre_token string, times bigint",
    )
