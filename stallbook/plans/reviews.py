"""Review analytics jobs: scores, term frequencies, sentiment and complaint topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import silver
from stallbook.layers.marketplace import Marketplace
from stallbook.models import sentiment, topics
from stallbook.reports import delivery, reviews


def delivery_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery days and lateness metrics per review score.

    Shows how much dissatisfaction is related to delivery time. Includes reviews with and without a comment.
    """
    market = Marketplace(spark, data_dir)
    return delivery.metrics_by_review_score(market.orders_clean, market.reviews)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms in review comments with their associated review scores.

    Gives a quick view of what customers like and dislike. A term is counted once per comment and must appear in at
    least five comments.
    """
    return reviews.terms(Marketplace(spark, data_dir).reviews)


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Train on comments scored before `cutoff` and predict the probability that each later comment is negative.

    `p_negative` uses only the text, so it also detects complaints in reviews with a high or missing score.
    """
    return sentiment.predict_negativity(
        Marketplace(spark, data_dir).reviews_clean, date.fromisoformat(cutoff)
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from low-score comments and count them by purchase month and category.

    Shows complaint trends without a predefined list of causes. `top_terms` labels each topic, and topic 0 holds the
    unassigned comments.
    """
    market = Marketplace(spark, data_dir)
    products = silver.clean_products(market.products, market.translation)
    return topics.summarize_complaint_topics(
        market.reviews, market.orders, market.items, products
    )
