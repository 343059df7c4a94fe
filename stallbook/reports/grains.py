"""Lookups and joins shared across reports. Each lookup is deduplicated first so join fan-out doesn't inflate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stallbook.functions.text import or_blank
from stallbook.operators.joins import join_lookup

BUYER_KEY = "customer_unique_id"


def has_valid_score() -> Column:
    return col("review_score").between(1, 5)


def has_low_score() -> Column:
    return col("review_score") <= 2


def get_valid_reviews(order_reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid score, deduplicated within each order."""
    return (
        order_reviews.where(has_valid_score())
        .select("review_id", "order_id", "review_score")
        .distinct()
    )


def aggregate_reviews_by_order(order_reviews: DataFrame) -> DataFrame:
    """Compute the review count, score sum and low-score review count per order."""
    return (
        get_valid_reviews(order_reviews)
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("review_score").alias("score_sum"),
            count_if(has_low_score()).alias("low_reviews"),
        )
    )


def join_sellers(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join each order row to the order's distinct sellers, dropping orders without a seller."""
    order_sellers = (
        order_items.where(col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )
    return join_lookup(
        order_sellers,
        orders,
        "order_id",
        "inner",
        salt_by="seller_id",
        keys_from=order_items,
    )


def join_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each order's buyer ID (the smallest if its account has several), dropping orders without a buyer."""
    buyer_lookup = (
        customers.where(col(BUYER_KEY).isNotNull())
        .groupBy("customer_id")
        .agg(F.min(BUYER_KEY).alias(BUYER_KEY))
    )
    return join_lookup(orders, buyer_lookup, "customer_id", "inner", salt_by="order_id")


def get_account_states(customers: DataFrame) -> DataFrame:
    """Return the distinct states of each account, using '' for an unknown state."""
    return customers.select(
        "customer_id", or_blank("customer_state").alias("customer_state")
    ).distinct()


def join_customer_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to all of its account's states from `get_account_states`, using '' for unmatched accounts."""
    return join_lookup(
        orders, get_account_states(customers), "customer_id", salt_by="order_id"
    ).fillna("", ["customer_state"])
