"""Streaming jobs. Each resumes from its checkpoint when rerun with the same `warehouse_dir`."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import bronze
from stallbook.sources.exports import stream_export
from stallbook.sources.landing import stream_files
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import loading, orders, revenue, reviews


def stream_bronze_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming CSV files to Bronze exactly once and return the per-file ingestion log.

    Applies the same rules as `bronze_load`, including quarantine. Intended for sources that send files continuously.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    loading.ingest_file_stream(stream_files(spark, data_dir), warehouse, every)
    return warehouse.read(bronze.FILE_LOG)


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain order counts by purchase date and current status.

    Provides a live view of orders. An updated order is removed from its previous group, and only orders in the change
    feed are counted.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    orders.count_orders_by_status(
        stream_export(spark, data_dir, "order_updates"), warehouse, every
    )
    return warehouse.read(orders.ORDER_COUNTS)


def stream_hourly_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain order update counts and arrival lag per hour and status.

    Monitors change feed latency. Updates are bucketed by event time and count as late if they arrive more than an hour
    after the event.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    orders.count_changes_per_hour(
        stream_export(spark, data_dir, "order_updates"), warehouse, every
    )
    return warehouse.read(orders.HOURLY_STATUS)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of open orders that are past their estimated delivery date.

    Used for customer service outreach. The latest event time in the feed serves as the current time, so an order can
    become overdue without receiving an update itself.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    orders.track_overdue_orders(
        stream_export(spark, data_dir, "order_updates"), warehouse, every
    )
    return warehouse.read(orders.OVERDUE_ORDERS)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate revenue by purchase date and category as order items arrive.

    Provides sales figures between refreshes. An item counts only if its order has delivered status at processing time.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    items = stream_export(spark, data_dir, "raw_order_items")
    revenue.aggregate_daily_revenue(items, warehouse, data_dir, every)
    return warehouse.read(revenue.DAILY_REVENUE_TABLE)


def stream_delivery_review_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the delivery stream to reviews submitted within two weeks after delivery.

    Gives early feedback on how delays affect scores. Each match is written once, regardless of arrival order.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    updates = stream_export(spark, data_dir, "order_updates")
    reviews.match_deliveries_to_reviews(
        updates, stream_export(spark, data_dir, "raw_order_reviews"), warehouse, every
    )
    return warehouse.read(reviews.MATCHES)


def stream_seller_review_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain alerts for sellers with many low review scores in a four-week window.

    Serves as an early warning. A seller is flagged when a window has at least two scores of 1 or 2 and these make up at
    least 25% of the seller's reviews.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    review_stream = stream_export(spark, data_dir, "raw_order_reviews")
    reviews.alert_on_bad_reviews(review_stream, warehouse, data_dir, every)
    return warehouse.read(reviews.ALERTS)
