"""Turn raw documents into token files: quality filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import corpus
from orderlake.llm.decontamination import decontaminate
from orderlake.llm.mixing import mix_sources
from orderlake.llm.quality_rules import drop_low_quality
from orderlake.llm.queries import TARGET_WEIGHTS, build_manifest
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.token_files import write_token_files
from orderlake.session import build_session
from orderlake.sources.scratch import materialize, create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontaminate(docs, corpus.read(spark, sf_dir, corpus.BENCHMARK))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights and return them in shuffled order. Copies keep their id."""
    return mix_sources(docs, TARGET_WEIGHTS, explained=False)


def encode_to_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token ids, preserving the shuffled document order, and return the file manifest."""
    return build_manifest(
        write_token_files(docs, folder or create_scratch_folder(spark), keep_order=True)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", encode_to_token_files),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to the new ``folder``, or by default to a scratch folder kept until the application exits.
    """
    *preprocessing_stages, (_, encode) = STAGES
    docs = corpus.read(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, folder)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their manifest"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output).write.parquet(
        f"{arguments.output}/manifest"
    )


if __name__ == "__main__":
    main()
