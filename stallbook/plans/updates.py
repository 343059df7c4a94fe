"""Incremental jobs that apply the order change feed to the stored layers.

These jobs share one feed checkpoint, and each keeps all stored layers in sync. They differ in which table they
build if it is missing and in what they return.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stallbook.layers import bronze, changes, gold, refresh, silver
from stallbook.reports import history
from stallbook.sources.exports import read_export, stream_export
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse
from stallbook.streaming.loading import merge_change_feed


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the change feed into the Bronze orders table and return each order with its last update ID.

    The latest update by event time replaces the entire row, so the result is unaffected by late arrivals, duplicates or
    batch boundaries.
    """
    orders = _merge_feed_into_warehouse(spark, data_dir, warehouse_dir, every).read(
        bronze.ORDERS
    )
    return orders.drop("changed_at").withColumnRenamed("update_id", "last_update_id")


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the change feed into Silver and return the orders inserted, updated or deleted since its last full refresh.

    Provides an order-level audit of changes to previously reported metrics. Updates that leave an order's rows
    unchanged are omitted.
    """
    tables = _merge_feed_into_warehouse(
        spark, data_dir, warehouse_dir, every, [silver.ORDERS_ENRICHED]
    )
    return changes.get_changed_orders(tables.read(silver.CHANGE_LOG))


def gold_revenue_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the revenue mart, recomputing only the old and new months of changed orders.

    Returns the full mart, which matches a full rebuild from the merged orders.
    """
    return _merge_feed_into_warehouse(
        spark, data_dir, warehouse_dir, every, [gold.REVENUE_MART.table]
    ).read(gold.REVENUE_MART.table)


def gold_customer_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the customer mart, recomputing only the customers whose orders changed.

    A customer is removed when their only remaining delivered order is refunded. Returns the full mart.
    """
    return _merge_feed_into_warehouse(
        spark, data_dir, warehouse_dir, every, [gold.CUSTOMER_MART.table]
    ).read(gold.CUSTOMER_MART.table)


def gold_seller_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the seller mart, recomputing only the sellers whose orders changed.

    Keeps its total revenue consistent with the other two marts. Returns the full mart.
    """
    return _merge_feed_into_warehouse(
        spark, data_dir, warehouse_dir, every, [gold.SELLER_MART.table]
    ).read(gold.SELLER_MART.table)


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: str = "2025-07-01,2025-07-06",
) -> DataFrame:
    """Apply the change feed in batches to orders, Silver, the marts and the digest, and return each batch's digest.

    The feed is split by arrival time at the start of each date in `cuts`. Batch 0 is the baseline before any update, so
    the board can see how corrections changed its metrics. An interrupted run resumes, and rerunning a completed one is
    a no-op.
    """
    updates = read_export(spark, data_dir, "order_updates")
    warehouse = Warehouse.open(spark, warehouse_dir)
    cutoffs = [date.fromisoformat(day) for day in cuts.split(",")]
    batch_index = sum(
        (col("received_at") >= lit(day).cast("timestamp_ntz")).cast("int")
        for day in cutoffs
    )
    refresh.run_in_batches(
        warehouse,
        data_dir,
        [updates.where(batch_index == i) for i in range(len(cutoffs) + 1)],
    )
    return warehouse.read(refresh.DIGEST_HISTORY)


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the order status history table (SCD Type 2), with one row per order and status period.

    Supports point-in-time lookups, since the orders table keeps only the latest status. The current period is open-ended.
    """
    periods = history.status_periods(read_export(spark, data_dir, "order_updates"))
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        return tables.replace(history.STATUS_HISTORY_TABLE, periods)


def _merge_feed_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    every: str | None,
    required_tables: Sequence[str] = (),
) -> WarehouseTransaction:
    warehouse = Warehouse.open(spark, warehouse_dir)
    merge_change_feed(
        stream_export(spark, data_dir, "order_updates"),
        warehouse,
        data_dir,
        required_tables,
        every,
    )
    return warehouse.tables()
