"""Customer analytics jobs: identity resolution, spend, retention and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers.marketplace import Marketplace
from stallbook.models import segments
from stallbook.reports import customers, sketches
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.warehouse import Warehouse


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend.

    Identifies key accounts for personal outreach. Orders without a customer account are excluded.
    """
    return customers.top_customers(Marketplace(spark, data_dir).customer_metrics)


def repeat_buyers_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat buyer rate by person rather than by account.

    The customer mart counts a person who opens a new account for each order as several one-time customers. Orders that
    cannot be matched to a person are excluded.
    """
    market = Marketplace(spark, data_dir)
    return customers.repeat_buyers(market.orders, market.customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared person ID, with account and order counts per group.

    An account listed under two person IDs also links those IDs. Returns one row per account, with the smallest account
    ID in each group as the group ID.
    """
    market = Marketplace(spark, data_dir)
    return customers.identity_groups(market.customers, market.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for each first-purchase cohort.

    Shows whether newer cohorts retain better than older ones. Returns one row per cohort month and month offset.
    """
    market = Marketplace(spark, data_dir)
    return customers.cohort_retention(market.orders_clean, market.customers)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue between new and returning buyers.

    Shows whether growth comes from acquisition or retention. A buyer counts as new for their entire first month.
    """
    market = Marketplace(spark, data_dir)
    return customers.new_vs_returning_buyers(
        market.orders_clean, market.items, market.customers
    )


def first_delivery_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rates after late and on-time first deliveries.

    Quantifies the cost of late delivery. A repeat purchase is another order within 180 days, and only buyers with a
    full 180-day observation window are included.
    """
    market = Marketplace(spark, data_dir)
    return customers.repeat_rate_by_first_delivery(
        market.orders_clean, market.customers
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary (RFM) scores for campaign targeting.

    Scores are quintiles from 1 (worst) to 5 (best). Tied values get the same score.
    """
    return customers.rfm_scores(_build_buyer_metrics(Marketplace(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend.

    Unlike fixed scores, segments are learned from the data, so each can be targeted with its own campaign. Segment IDs
    are unordered labels.
    """
    return segments.segment_buyers(_build_buyer_metrics(Marketplace(spark, data_dir)))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a customer sketch per month and category, and estimate distinct customers at every aggregation level.

    Distinct counts are not additive, but sketches are mergeable, so any range of months and categories can be queried
    without reading Silver. The error is about 1%, and a null dimension means "all".
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        sales = Marketplace(spark, data_dir, tables).sales(CATEGORY_COLUMN)
        stored_sketches = tables.replace(
            sketches.CUSTOMER_SKETCHES_TABLE, sketches.customer_sketches(sales)
        )
    return sketches.distinct_customers(stored_sketches)


def _build_buyer_metrics(market: Marketplace) -> DataFrame:
    return customers.buyer_metrics(market.orders_clean, market.items, market.customers)
