"""Customer satisfaction reports: ratings, their relationship to delivery delays, and comment terms.

Reviews are deduplicated and limited to scores from 1 to 5. Scores 1 and 2 are negative (``unhappy`` in column names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    struct,
    when,
)

from orderlake.functions.geo import OTHER_REGION
from orderlake.functions.measures import correlation, count_sum, ratio
from orderlake.functions.text import terms
from orderlake.operators.joins import join_aggregate
from orderlake.operators.reshape import summarize
from orderlake.operators.running import top_n
from orderlake.shop import MAX_SCORE, MIN_SCORE, Shop, ShopData


def _rating_aggregates() -> list[Column]:
    """Return aggregate expressions for the average score and negative review share of ``Shop.order_ratings``."""
    return [
        ratio(F.sum("score_sum"), F.sum("review_count")).alias("average_score"),
        ratio(F.sum("unhappy_count"), F.sum("review_count")).alias("unhappy_share"),
    ]


def rating_distribution(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count reviews and comments per score, including scores with no reviews, and add the overall average."""
    score_counts = (
        Shop.open(spark, data)
        .ratings.groupBy("review_score")
        .agg(
            F.count("*").alias("review_count"), F.sum("has_comment").alias("commented")
        )
    )
    all_scores = spark.range(MIN_SCORE, MAX_SCORE + 1, numPartitions=1).selectExpr(
        "CAST(id AS int) AS review_score"
    )
    global_window = Window.partitionBy()
    total_reviews = F.sum("review_count").over(global_window)
    score_sum = F.sum(col("review_score") * col("review_count")).over(global_window)
    return (
        all_scores.join(score_counts, "review_score", "left")
        .fillna(0)
        .withColumns(
            {
                "share": ratio("review_count", total_reviews),
                "overall_average": ratio(score_sum, total_reviews),
            }
        )
    )


def delay_vs_rating(spark: SparkSession, data: ShopData) -> DataFrame:
    """Compare ratings for late and on-time deliveries."""
    shop = Shop.open(spark, data)
    return (
        shop.deliveries.join(shop.order_ratings, "order_id")
        .groupBy("is_delayed")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.count("*").alias("order_count"),
            *_rating_aggregates(),
        )
    )


def delay_rating_correlation(spark: SparkSession, data: ShopData) -> DataFrame:
    """Correlate delivery delay in days with review score, across individual reviews and across state averages."""
    shop = Shop.open(spark, data)
    deliveries = shop.addressed_orders.filter(
        isnotnull("delay_diff_days") & (col("regiao") != OTHER_REGION)
    )

    # The rollup produces the per-state rows and a grand total row (null state) in a single pass.
    is_state = col("customer_state").isNotNull()
    summaries = (
        shop.ratings.join(deliveries, "order_id")
        .rollup("customer_state")
        .agg(
            F.count("*").alias("reviews"),
            correlation("delay_diff_days", "review_score").alias("within"),
            when(is_state, avg("delay_diff_days")).alias("state_delay"),
            when(is_state, avg("review_score")).alias("state_score"),
        )
    )
    review_metrics = {
        "level": "review",
        "points": count_sum(when(is_state, col("reviews"))),
        "correlation": F.max(when(~is_state, col("within"))),
    }
    state_metrics = {
        "level": "state",
        "points": count_if(is_state),
        "correlation": correlation("state_delay", "state_score"),
    }
    return summarize(summaries, [review_metrics, state_metrics])


def worst_rated_categories(
    spark: SparkSession, data: ShopData, count: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Return the categories with the lowest average rating. A review counts once per category in its order."""
    shop = Shop.open(spark, data)
    order_categories = (
        shop.items.join(shop.categories, "product_id")
        .select("order_id", "category")
        .distinct()
    )
    category_ratings = (
        join_aggregate(order_categories, shop.order_ratings, "order_id")
        .groupBy("category")
        .agg(F.sum("review_count").alias("review_count"), *_rating_aggregates())
        .filter(col("review_count") >= min_reviews)
    )
    return top_n(
        category_ratings, ["average_score", desc("review_count"), "category"], count
    )


def comment_terms(
    spark: SparkSession, data: ShopData, min_reviews: int = 5
) -> DataFrame:
    """Compute the smoothed odds ratio of each term appearing in negative versus positive comments."""
    labeled_reviews = Shop.open(spark, data).opinions()
    count_exprs = [
        count_if(col("is_unhappy") == 1).alias("unhappy_reviews"),
        count_if(col("is_unhappy") == 0).alias("happy_reviews"),
    ]
    mentions = labeled_reviews.withColumn(
        "term", explode(array_distinct(terms(col("review_comment_message"))))
    )

    def smoothed_odds(count_col: str) -> Column:
        return (col(count_col) + 1) / (col("totals")[count_col] - col(count_col) + 1)

    return (
        mentions.groupBy("term")
        .agg(*count_exprs)
        .filter(col("unhappy_reviews") + col("happy_reviews") >= min_reviews)
        .withColumn("totals", labeled_reviews.agg(struct(*count_exprs)).scalar())
        .withColumn(
            "odds_ratio",
            smoothed_odds("unhappy_reviews") / smoothed_odds("happy_reviews"),
        )
        .drop("totals")
    )
