"""Predict customer dissatisfaction from review comment text alone."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from orderlake.functions.temporal import timestamp_ntz_literal
from orderlake.functions.text import terms
from orderlake.ml.training import HOLDOUT_START
from orderlake.operators.reshape import literal_table
from orderlake.shop import Shop, ShopData

MESSAGE = "review_comment_message"
_HASH_BUCKETS = 1 << 16


def _with_features(comments: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram features. Bigrams distinguish 'nada bonito' from 'muito bonito'."""
    tokenized = comments.withColumn("words", terms(col(MESSAGE)))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("phrases", concat("words", "pairs"))
    )


def comment_dissatisfaction_model(
    spark: SparkSession, data: ShopData, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a dissatisfaction classifier on comments before ``cutoff`` and score later ones from their text alone.

    Naive Bayes on hashed n-grams trains in a single pass, and the model size is independent of the vocabulary.
    """
    shop = Shop.open(spark, data)
    is_before_cutoff = col("review_creation_date") < timestamp_ntz_literal(cutoff)
    # One empty comment per class smooths the prior, so both classes exist even if there are no negative reviews.
    smoothing_rows = literal_table(
        spark, ({MESSAGE: "", "is_unhappy": label} for label in (0, 1))
    )
    train_df = (
        shop.opinions(is_before_cutoff)
        .select(smoothing_rows.columns)
        .unionByName(smoothing_rows)
    )
    model = NaiveBayes(labelCol="is_unhappy").fit(_with_features(train_df))
    return model.transform(_with_features(shop.opinions(~is_before_cutoff))).select(
        "review_id",
        "order_id",
        "is_unhappy",
        vector_to_array("probability")[1].alias("unhappy_probability"),
    )
