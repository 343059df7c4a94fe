"""Incrementally update the layers from the orders change feed, without a full reload.

Each batch of updates is propagated to every stored table that depends on the orders, and all are committed together
to keep the layers consistent. Orders, Silver and the revenue mart are partitioned by purchase month. Changes mostly
affect recent orders, so a batch rewrites a few partitions and leaves the rest untouched. The affected customers and
sellers are scattered across their marts, so those marts get a patch containing only the changed rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, min_by, when, xxhash64

from stallbook.functions.money import to_amount, to_cents
from stallbook.layers import gold, silver
from stallbook.layers.bronze import ORDERS
from stallbook.layers.marketplace import Marketplace
from stallbook.layers.silver import (
    CHANGE_LOG,
    ENRICHED_COLUMNS,
    ORDERS_ENRICHED,
    BronzeReader,
)
from stallbook.operators.joins import exclude_by_keys, join_lookup, filter_by_keys
from stallbook.operators.merges import (
    UpsertResult,
    get_latest_records,
    patch_rows,
    replace_rows,
    upsert,
)
from stallbook.operators.rows import union_all
from stallbook.reports import board
from stallbook.session import run_concurrently
from stallbook.sources.schemas import ORDER_UPDATES_SCHEMA
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import NO_MONTH, PartitionSpec, WarehouseTransaction

# The latest update by event time wins, regardless of arrival order. Ties are broken by the highest update_id.
VERSION_COLUMNS = ("changed_at", "update_id")
PURCHASE_TIME_LAYOUT = PartitionSpec("order_purchase_timestamp")


def has_versioned_orders(tables: WarehouseTransaction) -> bool:
    """Return whether the stored orders support upserts. After a full load they don't, and the feed must be replayed."""
    return ORDERS in tables and tables.layout(ORDERS) == PURCHASE_TIME_LAYOUT


def store_versioned_orders(tables: WarehouseTransaction, orders: DataFrame) -> None:
    """Write the orders partitioned by purchase month, with null version columns to track each row's source update."""
    if CHANGE_LOG in tables and tables.folders(CHANGE_LOG):
        raise RuntimeError(
            "Silver holds updates that the reloaded orders lack. Refresh Silver and Gold first."
        )
    null_versions = {
        name: lit(None).cast(ORDER_UPDATES_SCHEMA[name].dataType)
        for name in VERSION_COLUMNS
    }
    tables.replace(
        ORDERS, orders.withColumns(null_versions), PURCHASE_TIME_LAYOUT, gather=False
    )


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `orders` with the latest update for each order applied, without writing anything."""
    latest_updates = get_latest_records(updates, "order_id", VERSION_COLUMNS).select(
        *orders.columns
    )
    return union_all([exclude_by_keys(orders, updates, "order_id"), latest_updates])


def apply_updates(
    tables: WarehouseTransaction, data_dir: str, updates: DataFrame
) -> None:
    """Upsert `updates` into the orders, then propagate them to Silver, the marts and the digest where those exist.

    Source tables missing from `tables` are read from `data_dir`.
    """
    has_silver = ORDERS_ENRICHED in tables
    marts = [mart for mart in gold.MARTS if mart.table in tables]
    with upsert(tables, ORDERS, updates, "order_id", VERSION_COLUMNS) as orders:
        if not orders.rewrite.parts or not (has_silver or marts):
            return
        market = Marketplace(tables.spark, data_dir, tables)
        affected_rows = (
            _update_silver(tables, market, orders)
            if has_silver
            else _get_affected_sales(market, orders)
        )
        run_concurrently(
            tables.spark,
            [
                partial(_update_mart, tables, market, mart, affected_rows)
                for mart in marts
            ],
        )
    if board.DIGEST_TABLE in tables:
        board.store_digest(tables)


def get_changed_orders(change_log: DataFrame) -> DataFrame:
    """Return the orders whose Silver rows differ from their state before the first logged merge.

    Rows deleted and reinserted unchanged cancel out, so the result doesn't depend on batch boundaries.
    """
    sign, merge_no = col("sign"), col("merge_no")
    # Compare rows by a sum of 64-bit hashes, which limits the shuffle to one narrow row per order and merge.
    row_hash = xxhash64(*ENRICHED_COLUMNS).cast("decimal(20,0)")
    changes_per_merge = change_log.groupBy("order_id", merge_no).agg(
        count_if(sign < 0).alias("removed"),
        count_if(sign > 0).alias("added"),
        F.sum(sign * to_cents("total_item_value")).alias("cents"),
        F.sum(sign * row_hash).alias("content"),
    )
    net_changes = changes_per_merge.groupBy("order_id").agg(
        min_by("removed", merge_no).alias("rows_before"),
        max_by("added", merge_no).alias("rows_after"),
        to_amount(F.sum("cents")).alias("revenue_change"),
        (F.sum("content") != 0).alias("differs"),
    )
    op_type = (
        when(col("rows_before") == 0, "insert")
        .when(col("rows_after") == 0, "delete")
        .otherwise("update")
    )
    return net_changes.where("differs").select(
        "order_id",
        op_type.alias("change_type"),
        "rows_before",
        "rows_after",
        "revenue_change",
    )


def _update_silver(
    tables: WarehouseTransaction, market: Marketplace, orders: UpsertResult
) -> DataFrame:
    """Rebuild the Silver rows of the changed orders, log the old and new rows, and return those change log entries."""
    # A malformed purchase timestamp may map to a month partition in Bronze, but has no month in Silver.
    candidates = filter_by_keys(
        tables.read(ORDERS_ENRICHED, {*orders.rewrite.parts, NO_MONTH}),
        orders.after,
        "order_id",
    )
    old_rows = join_lookup(
        candidates, orders.after, "order_id", "semi", salt_by="product_id"
    )

    merge_no = (tables.progress(CHANGE_LOG) or 0) + 1
    tables.record_progress(CHANGE_LOG, merge_no)
    with _filter_sources_by_orders(market, orders.after) as read_bronze:
        new_rows = silver.enrich_orders(read_bronze, marks=True)
        changes = union_all(
            [old_rows.withColumn("sign", lit(-1)), new_rows.withColumn("sign", lit(1))]
        )
        log_entries = tables.add(
            CHANGE_LOG, changes.withColumn("merge_no", lit(merge_no).cast("long"))
        )

    added_rows = log_entries.where(col("sign") > 0).drop("sign", "merge_no")
    replace_rows(
        tables,
        ORDERS_ENRICHED,
        "order_id",
        log_entries,
        added_rows,
        salt_by="product_id",
    )
    return log_entries


@contextmanager
def _filter_sources_by_orders(
    market: Marketplace, orders: DataFrame
) -> Iterator[BronzeReader]:
    """Yield a reader of Bronze tables filtered to the rows `orders` reference, to avoid shuffling full tables."""
    with staged(filter_by_keys(market.items, orders, "order_id")) as items:
        yield {
            "orders": orders,
            "order_items": items,
            "order_payments": filter_by_keys(market.payments, orders, "order_id"),
            "customers": filter_by_keys(market.customers, orders, "customer_id"),
            "products": filter_by_keys(market.products, items, "product_id"),
            "sellers": filter_by_keys(market.sellers, items, "seller_id"),
            "category_translation": market.translation,
        }.get


def _get_affected_sales(market: Marketplace, orders: UpsertResult) -> DataFrame:
    """Return the old and new months, customers and sellers of the changed orders, for updating marts without Silver."""
    delivered_orders = silver.clean_orders(orders.before.unionByName(orders.after))
    order_sellers = (
        filter_by_keys(market.items, orders.after, "order_id")
        .select("order_id", "seller_id")
        .distinct()
    )
    return delivered_orders.join(order_sellers, "order_id", "left").fillna("")


def _update_mart(
    tables: WarehouseTransaction,
    market: Marketplace,
    mart: gold.Mart,
    touched: DataFrame,
) -> None:
    """Recompute mart rows for the keys in `touched`. Distinct counts and first dates can't be updated from deltas."""
    with staged(touched.select(mart.unit).distinct()) as affected_keys:
        new_rows = mart.build(market.sales_of(affected_keys, *mart.details)).join(
            affected_keys, mart.unit, "semi"
        )
        (replace_rows if mart.layout else patch_rows)(
            tables, mart.table, mart.unit, affected_keys, new_rows
        )
