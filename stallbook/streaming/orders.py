"""Live views of the change feed: orders by status, changes per hour and overdue orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from stallbook.functions.times import (
    SECONDS_PER_HOUR,
    days_between,
    parse_date,
    parse_timestamp,
    seconds_between,
    start_of_hour,
)
from stallbook.layers.changes import VERSION_COLUMNS
from stallbook.operators.merges import (
    add_to_totals,
    insert_new_rows,
    get_latest_records,
    replace_rows,
    upsert,
)
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import PartitionSpec, WarehouseTransaction, Warehouse
from stallbook.streaming.runner import run_stream

ORDER_STATES = "live.order_states"
ORDER_COUNTS = "live.order_counts"
SEEN_UPDATES = "live.seen_updates"
HOURLY_STATUS = "live.hourly_status"
OPEN_ORDERS = "live.open_orders"
OVERDUE_ORDERS = "live.overdue_orders"

OPEN_STATUSES = ("created", "approved", "shipped")
# An update counts as late if it took longer than this to arrive.
LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def count_orders_by_status(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain order counts by purchase date and current status.

    The latest record per order is partitioned by purchase month. Each micro-batch recounts the months it changed.
    """
    by_month = PartitionSpec("purchase_date")
    table_specs = {
        ORDER_STATES: (
            "order_id string, purchase_date date, order_status string, changed_at timestamp_ntz, update_id bigint",
            by_month,
        ),
        ORDER_COUNTS: (
            "purchase_date date, order_status string, orders bigint",
            by_month,
        ),
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        with upsert(tables, ORDER_STATES, batch, "order_id", VERSION_COLUMNS) as merged:
            affected_months, orders = merged.rewrite
        counts = orders.groupBy("purchase_date", "order_status").agg(
            count("*").alias("orders")
        )
        tables.add(ORDER_COUNTS, counts, replacing=affected_months)

    purchase_date = parse_date("order_purchase_timestamp").alias("purchase_date")
    order_states = updates.select(
        "order_id", purchase_date, "order_status", *VERSION_COLUMNS
    )
    run_stream(order_states, warehouse, "order_counts", table_specs, apply_batch, every)


def count_changes_per_hour(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain update counts and arrival lag metrics by hour and status, deduplicating on `update_id`."""
    by_month = PartitionSpec("hour_start")
    group_key_ddl = "hour_start timestamp_ntz, order_status string"
    table_specs = {
        SEEN_UPDATES: (
            f"update_id bigint, {group_key_ddl}, lag_seconds bigint",
            by_month,
        ),
        HOURLY_STATUS: (
            f"{group_key_ddl}, updates bigint, late_updates bigint, max_lag_seconds bigint",
            by_month,
        ),
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        increments = insert_new_rows(tables, SEEN_UPDATES, batch, ["update_id"]).select(
            "hour_start",
            "order_status",
            lit(1).alias("updates"),
            (col("lag_seconds") > LATE_AFTER_SECONDS).cast("int").alias("late_updates"),
            col("lag_seconds").alias("max_lag_seconds"),
        )
        measures = {"updates": F.sum, "late_updates": F.sum, "max_lag_seconds": F.max}
        add_to_totals(tables, HOURLY_STATUS, increments, measures)

    updates_with_lag = updates.select(
        "update_id",
        start_of_hour("changed_at").alias("hour_start"),
        "order_status",
        seconds_between("changed_at", "received_at").alias("lag_seconds"),
    )
    run_stream(
        updates_with_lag, warehouse, "hourly_status", table_specs, apply_batch, every
    )


def track_overdue_orders(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain a table of open orders that are past their estimated delivery time.

    Orders are evaluated as of the feed's latest event time, so replays are deterministic. This job needs no join to
    historical rows, so Spark's state store holds the latest record per order. The cost of a micro-batch depends only on
    its own updates and the open orders, regardless of how many orders have been closed.
    """
    order_ddl = "order_id string, order_status string, promised_at timestamp_ntz, last_changed_at timestamp_ntz"
    table_specs = {
        OPEN_ORDERS: (order_ddl, None),
        OVERDUE_ORDERS: (f"{order_ddl}, days_overdue bigint", None),
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        with staged(batch, tables.spark) as changed_orders:
            previous_as_of = lit(tables.progress(OVERDUE_ORDERS)).cast("timestamp_ntz")
            as_of = changed_orders.select(
                greatest(F.max("last_changed_at"), previous_as_of).cast("string")
            ).first()[0]
            still_open = changed_orders.where(col("order_status").isin(*OPEN_STATUSES))
            open_orders = replace_rows(
                tables, OPEN_ORDERS, "order_id", changed_orders, still_open
            ).rows
        as_of_ts = lit(as_of).cast("timestamp_ntz")
        overdue = open_orders.where(col("promised_at") < as_of_ts)
        tables.replace(
            OVERDUE_ORDERS,
            overdue.withColumn("days_overdue", days_between("promised_at", as_of_ts)),
        )
        tables.record_progress(OVERDUE_ORDERS, as_of)

    promised_at = parse_timestamp("order_estimated_delivery_date").alias("promised_at")
    latest = get_latest_records(
        updates.select("order_id", "order_status", promised_at, *VERSION_COLUMNS),
        "order_id",
        VERSION_COLUMNS,
    )
    orders = latest.drop("update_id").withColumnRenamed("changed_at", "last_changed_at")
    run_stream(orders, warehouse, "overdue_orders", table_specs, apply_batch, every)
