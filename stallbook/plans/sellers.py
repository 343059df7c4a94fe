"""Seller performance jobs: revenue, on-time delivery and reviews."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers.marketplace import Marketplace
from stallbook.models import effects
from stallbook.reports import sellers


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue, with their share of total revenue.

    Identifies the most important sellers to retain. Sales without a seller count only toward the total.
    """
    return sellers.top_sellers(Marketplace(spark, data_dir).stored_seller_metrics)


def seller_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate per seller, sorted in descending order.

    This is the basis for delivery SLAs. An order counts once for each of its sellers. No minimum order count is
    applied, so check the count when interpreting a rate.
    """
    market = Marketplace(spark, data_dir)
    return sellers.late_rate(market.orders_clean, market.items)


def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling 30-day late rate for SLA monitoring.

    Reveals recent declines that an all-time rate would mask. Returns one row per seller and day with a purchase.
    """
    market = Marketplace(spark, data_dir)
    return sellers.rolling_late_rate(market.orders_clean, market.items)


def seller_turnover_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, reactivated and churned sellers per month, to track supply-side growth.

    A seller churns in the first month without a delivered order and is reactivated by the next delivered order.
    """
    market = Marketplace(spark, data_dir)
    return sellers.churn_by_month(market.orders_clean, market.items)


def seller_dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's missed dispatch deadlines and late deliveries, to separate seller from carrier delays.

    A late order that was dispatched on time is attributed to the carrier. Orders missing either timestamp are excluded.
    """
    market = Marketplace(spark, data_dir)
    return sellers.dispatch_delays(market.orders, market.items)


def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's delivery days adjusted for destination, so sellers are not penalized for distance.

    The result is the seller's expected delivery time to an average state. Estimates for sellers with few orders are
    shrunk toward the global mean.
    """
    return effects.compute_adjusted_seller_days(
        Marketplace(spark, data_dir).sales(true_days=True)
    )


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's mean review score and share of low scores, highest rated first.

    Identifies sellers to promote or warn. A review counts once for each seller in its delivered order, and scores of 1
    and 2 count as low.
    """
    market = Marketplace(spark, data_dir)
    return sellers.review_scores(market.orders, market.items, market.reviews)


def seller_state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller states by revenue, late rate and review score, counting each order once.

    Shows whether the states with the highest sales also provide the best service.
    """
    market = Marketplace(spark, data_dir)
    return sellers.state_scorecard(market.sales("seller_state"), market.reviews)


def seller_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each delivered order's payment across its sellers, exact to the cent.

    Silver repeats the order's payment on every item row, so summing it by seller overcounts. Allocations are additive.
    """
    market = Marketplace(spark, data_dir)
    return sellers.payment_allocation(market.orders, market.items, market.payments)
