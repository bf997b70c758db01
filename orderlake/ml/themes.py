"""Cluster review comments into recurring themes, such as late, damaged or incorrect items."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.text import terms
from orderlake.ml.fitting import repartition_and_sort, drop_training_summary
from orderlake.operators.joins import join_aggregate
from orderlake.operators.running import top_n
from orderlake.plans import source
from orderlake.shop import MAX_SCORE, MAX_NEGATIVE_SCORE, MIN_SCORE, Shop, ShopData
from orderlake.sources.scratch import cached, materialize
from orderlake.table import Table

THEMES = Table(
    "comment_themes",
    {
        "position": "int",
        "top_terms": "string",
        "review_count": "bigint",
        "average_score": "double",
        "unhappy_share": "double",
    },
    key=("position",),
)

_SENTENCE_END = r"[.!?;]+"
_LABEL_WORDS = 8
_POWER_ITERATIONS = 4


def comment_themes(spark: SparkSession, data: ShopData, themes: int = 8) -> DataFrame:
    """Return recurring comment themes with their top terms and the ratings of the reviews that mention them.

    A comment often covers several topics, so sentences are clustered individually after stop word removal. Review
    scores are not used for clustering. ``position`` 1 is the theme with the lowest mean score. Comments with no
    remaining words form a final row with null ``top_terms``, so every review with a comment is counted.
    """
    comments = materialize(Shop.open(spark, data).comments)
    review_key = list(source.REVIEWS.key)
    sentences = materialize(_tokenize_sentences(comments))
    term_matrix = materialize(_build_term_matrix(sentences))
    assignments = materialize(_cluster(term_matrix, themes))

    review_themes = (
        sentences.join(assignments, "bag").select("theme", *review_key).distinct()
    )
    score = when(col("review_score").between(MIN_SCORE, MAX_SCORE), col("review_score"))
    mentions = comments.join(review_themes, review_key, "left")
    ratings = mentions.groupBy("theme").agg(
        count("*").alias("review_count"),
        avg(score).alias("average_score"),
        avg((score <= MAX_NEGATIVE_SCORE).cast("int")).alias("unhappy_share"),
    )
    order_by = [isnull("theme"), asc_nulls_last("average_score"), "top_terms"]
    return THEMES.conform(
        top_n(
            ratings.join(
                _top_terms_per_theme(term_matrix, assignments), "theme", "left"
            ),
            order_by,
            themes + 1,
        )
    )


def _tokenize_sentences(comments: DataFrame) -> DataFrame:
    """Return each sentence's distinct ``words``, excluding stop words, and ``bag``, a hash of that word set."""
    stop_words_text = lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    stop_words = (
        comments.sparkSession.range(1).select(terms(stop_words_text)).first()[0]
    )
    content_words = F.filter(
        array_distinct(terms(col("sentence"))), lambda word: ~word.isin(stop_words)
    )
    sentences = comments.withColumn(
        "sentence", explode(split("review_comment_message", _SENTENCE_END))
    )
    tokenized = sentences.select(
        *source.REVIEWS.key, sort_array(content_words).alias("words")
    )
    return tokenized.withColumn("bag", xxhash64("words"))


def _build_term_matrix(sentences: DataFrame) -> DataFrame:
    """Build the sparse document-term matrix: ``bag``, ``word``, their counts ``times`` and ``uses``, and ``weight``.

    Frequent words are down-weighted. Frequencies are smoothed by adding their mean, so single-use words (mostly
    names and typos) contribute without forming their own clusters. Weights are also normalized for bag length.
    """
    bags = sentences.groupBy("bag", "words").agg(count("*").alias("times"))
    entries = bags.select(
        "bag", "times", size("words").alias("length"), explode("words").alias("word")
    )
    word_counts = materialize(entries.groupBy("word").agg(F.sum("times").alias("uses")))
    weight = 1 / sqrt(
        (col("uses") + word_counts.select(avg("uses")).scalar()) * col("length")
    )
    return entries.join(word_counts, "word").select(
        "bag", "times", "word", "uses", weight.alias("weight")
    )


def _cluster(term_matrix: DataFrame, themes: int) -> DataFrame:
    """Assign each ``bag`` a ``theme`` by running k-means on L2-normalized LSA embeddings."""
    if term_matrix.isEmpty():
        return term_matrix.select("bag", lit(0).alias("theme"))
    embeddings = _compute_lsa_embeddings(
        term_matrix, dimensions=math.ceil(0.75 * themes), probes=3 * themes
    )
    normalized = Normalizer(inputCol="meaning", outputCol="features").transform(
        embeddings
    )
    with cached(
        repartition_and_sort(normalized, ["bag"], embeddings.count())
    ) as train_df:
        # The default solver fails when there are fewer distinct points than clusters.
        k_means = KMeans(
            k=themes,
            solver="row",
            predictionCol="theme",
            weightCol="times",
            maxIter=15,
            seed=1,
        )
        return (
            drop_training_summary(k_means.fit(train_df))
            .transform(normalized)
            .select("bag", "theme")
        )


def _compute_lsa_embeddings(
    term_matrix: DataFrame, dimensions: int, probes: int
) -> DataFrame:
    """Compute each bag's latent semantic analysis (LSA) embedding, ``meaning``, from the top singular vectors.

    Paraphrased sentences get similar embeddings. The singular vectors are approximated by power iteration on
    ``probes`` random vectors (Halko, Martinsson and Tropp, 2011). Each matrix multiplication is a join, and only
    the probes' Gram matrix is collected to the driver, so this scales to any vocabulary size.
    """

    def multiply_by_term_matrix(
        vectors: DataFrame, join_key: str, group_cols: list[str], weight_sql: str
    ) -> DataFrame:
        sums = ", ".join(f"sum({weight_sql} * vector[{i}])" for i in range(probes))
        return (
            join_aggregate(term_matrix, vectors, join_key)
            .groupBy(group_cols)
            .agg(expr(f"array({sums}) AS vector"))
        )

    random_vector_sql = f"transform(sequence(1, {probes}), probe -> xxhash64(word, probe) / 9e18) AS vector"
    word_vectors = (
        term_matrix.select("word").distinct().selectExpr("word", random_vector_sql)
    )
    for _ in range(_POWER_ITERATIONS):
        bag_vectors = multiply_by_term_matrix(word_vectors, "word", ["bag"], "weight")
        word_vectors = _orthonormalize(
            materialize(
                multiply_by_term_matrix(bag_vectors, "bag", ["word"], "times * weight")
            ),
            probes,
        )
    bag_vectors = multiply_by_term_matrix(
        word_vectors, "word", ["bag", "times"], "weight"
    )
    return materialize(
        bag_vectors.select(
            "bag",
            "times",
            array_to_vector(F.slice("vector", 1, dimensions)).alias("meaning"),
        )
    )


def _orthonormalize(vectors: DataFrame, num_components: int) -> DataFrame:
    """Orthonormalize the components of ``vector`` across all rows, ordered by descending eigenvalue."""
    sums = (expr(f"sum(col * vector[{i}])") for i in range(num_components))
    gram_rows = (
        vectors.select("vector", posexplode("vector"))
        .groupBy("pos")
        .agg(*sums)
        .collect()
    )
    eigenvalues, eigenvectors = np.linalg.eigh([row[1:] for row in sorted(gram_rows)])
    is_above_tolerance = eigenvalues > 1e-12 * eigenvalues[-1]
    projection = (
        eigenvectors
        * is_above_tolerance
        / np.sqrt(np.where(is_above_tolerance, eigenvalues, 1))
    ).T[::-1]

    def dot_product(coefficients: Column) -> Column:
        return aggregate(
            zip_with("vector", coefficients, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    projection_col = from_json(
        lit(json.dumps(projection.tolist())), "array<array<double>>"
    )
    return materialize(
        vectors.withColumn("vector", transform(projection_col, dot_product))
    )


def _top_terms_per_theme(term_matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each theme's ``top_terms``: words that are frequent in that theme and rare in the others."""
    term_score = F.sum("times") / sqrt("uses")
    scored_terms = (
        term_matrix.join(assignments, "bag")
        .groupBy("theme", "word", "uses")
        .agg(term_score.alias("typicality"))
    )
    # Spark pushes down the rank limit, keeping only each task's top terms before the final ranking.
    rank = row_number().over(
        Window.partitionBy("theme").orderBy(desc("typicality"), "word")
    )
    top_terms = scored_terms.withColumn("rank", rank).filter(
        col("rank") <= _LABEL_WORDS
    )
    sorted_terms = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )
