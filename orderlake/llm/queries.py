"""Queries that run each operator on a full corpus table with production settings and return a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from orderlake.llm import corpus
from orderlake.llm.decontamination import flag_contaminated
from orderlake.llm.draws import record_size
from orderlake.llm.line_dedup import drop_repeated_lines
from orderlake.llm.mixing import mix_sources, tempered_weights
from orderlake.llm.page_diff import extract_main_text
from orderlake.llm.quality_rules import BASE_SIGNALS, score_quality
from orderlake.llm.secret_scan import BASE_RULES, find_secrets
from orderlake.llm.sharding import write_shards
from orderlake.llm.simhash import simhash_groups
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.token_files import TokenFiles, write_token_files
from orderlake.sources.scratch import create_scratch_folder

CONTEXT_LENGTH = 1024
# Weight each source by the square root of its size, so that no single large source dominates the mix.
TARGET_WEIGHTS = tempered_weights(0.5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(corpus.read(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > CONTEXT_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents to the target source weights and return them in shuffled order."""
    return mix_sources(corpus.read(spark, data_dir), TARGET_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash_groups(corpus.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and counts of the boilerplate lines removed."""
    texts = extract_main_text(corpus.read(spark, data_dir, corpus.PAGES))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_other_lines"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and count the benchmark items each one matches."""
    return flag_contaminated(
        corpus.read(spark, data_dir), corpus.read(spark, data_dir, corpus.BENCHMARK)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(corpus.read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write eight shuffled shards and return each document's shard, slot, size and checksum.

    ``law`` is ``rows`` because the shards are balanced by row count. A shard cannot be added in place, so
    ``grown_shard`` is null.
    """
    sharded = write_shards(
        corpus.read(spark, data_dir),
        output_dir or f"{create_scratch_folder(spark)}/shards",
    )
    return sharded.select(
        "doc_id",
        record_size("text"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids in ``doc_id`` order and return a manifest of the files' contents."""
    return build_manifest(
        write_token_files(
            corpus.read(spark, data_dir), output_dir or create_scratch_folder(spark)
        )
    )


def build_manifest(token_files: TokenFiles) -> DataFrame:
    """Decode the token files and return each document's offset, token count and checksum."""
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and remaining text checksum."""
    deduplicated = drop_repeated_lines(corpus.read(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, whether it passes the filter, and its probability of being high quality."""
    return score_quality(corpus.read(spark, data_dir)).select(
        "doc_id", *BASE_SIGNALS, "base_failed", "kept", "quality"
    )
