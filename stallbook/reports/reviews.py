"""Text analysis of customer review comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from stallbook.functions.text import words
from stallbook.reports.grains import has_low_score, has_valid_score


def terms(order_reviews: DataFrame, min_comments: int = 5) -> DataFrame:
    """Return words that appear in at least `min_comments` comments, with score statistics for those comments."""
    comments = (
        order_reviews.where(
            has_valid_score() & col("review_comment_message").isNotNull()
        )
        .select("review_id", "review_score", "review_comment_message")
        .distinct()
    )
    return (
        comments.select(
            "review_score",
            explode(array_distinct(words("review_comment_message"))).alias("word"),
        )
        .groupBy("word")
        .agg(
            count("*").alias("comments"),
            count_if(has_low_score()).alias("low_comments"),
            avg("review_score").alias("avg_score"),
        )
        .where(col("comments") >= min_comments)
    )
