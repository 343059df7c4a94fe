"""Delivery jobs: delivery time metrics, bottleneck analysis and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers.marketplace import Marketplace
from stallbook.models import durations
from stallbook.reports import delivery
from stallbook.sources.schemas import CATEGORY_COLUMN


def average_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery days and late rate, overall and per purchase month.

    This is the canonical delivery metric: orders are weighted equally, and null delivery days are excluded. The overall
    row has the month 'all'.
    """
    return delivery.average_time(Marketplace(spark, data_dir).orders_clean)


def customer_state_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and the mean, median and p90 delivery days per destination state.

    The p90 exposes the long tail that the mean hides. All values are exact.
    """
    market = Marketplace(spark, data_dir)
    return delivery.metrics_by_customer_state(market.orders_clean, market.customers)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 delivery days per destination state and month.

    Use these to set delivery estimates that hold for 50%, 90% or 99% of orders. A null month means all months. Values
    are exact, since counting integer days is cheaper than building a sketch.
    """
    market = Marketplace(spark, data_dir)
    return delivery.delivery_time_percentiles(market.orders_clean, market.customers)


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, delivery days, late rate and freight share per route (seller state to customer state).

    Supports negotiations with carriers, who price by route. Sales with an unknown origin or destination are excluded.
    """
    return delivery.route_metrics(
        Marketplace(spark, data_dir).sales("seller_state", true_days=True)
    )


def regional_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states and categories where local sellers or a warehouse would reduce delivery time most.

    Compares interstate shipments with the intrastate mean. Sorted by potential time saved, descending.
    """
    return delivery.supply_gaps(
        Marketplace(spark, data_dir).sales(
            CATEGORY_COLUMN, "seller_state", true_days=True
        )
    )


def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, open and overdue orders at the end of each day.

    Shows the customer service backlog. Canceled and unavailable orders are excluded, and days with no activity still
    get a row.
    """
    return delivery.daily_open_orders(Marketplace(spark, data_dir).orders)


def order_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered and lost orders per purchase month, with mean approval, handling and transit times.

    Identifies the bottleneck stage. Each mean is in hours and excludes orders with missing or out-of-order timestamps.
    """
    return delivery.funnel_by_month(Marketplace(spark, data_dir).orders)


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict delivery days for orders purchased on or after it.

    Uses only features known at purchase time, so predictions could be quoted to customers. Output includes actual days.
    """
    return durations.predict_delivery_days(
        _build_purchase_facts(Marketplace(spark, data_dir)), date.fromisoformat(cutoff)
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Train on orders delivered before `cutoff` and predict the late delivery probability for orders purchased since.

    Uses only features known at purchase time, so high-risk orders could be expedited. Output includes actual outcomes.
    """
    return durations.predict_late_risk(
        _build_purchase_facts(Marketplace(spark, data_dir)), date.fromisoformat(cutoff)
    )


def _build_purchase_facts(market: Marketplace) -> DataFrame:
    return durations.build_purchase_facts(
        market.orders, market.items, market.customers, market.products, market.sellers
    )
