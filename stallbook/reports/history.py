"""Order status history as SCD Type 2 validity intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from stallbook.operators.joins import has_hot_keys
from stallbook.operators.ordered import OrderedGroups

STATUS_HISTORY_TABLE = "silver.order_status_history"


def status_periods(updates: DataFrame) -> DataFrame:
    """Collapse each order's consecutive updates with the same status into one period, numbered by event time."""
    deduplicated_updates = (
        updates.select("order_id", "changed_at", "update_id", "order_status")
        .dropna()
        .distinct()
    )
    period_starts = (
        OrderedGroups.of(
            deduplicated_updates,
            ["order_id"],
            ["changed_at", "update_id"],
            has_hot_keys(updates, "order_id"),
        )
        .with_previous("status_before", "order_status")
        .where(~col("order_status").eqNullSafe(col("status_before")))
        .with_next("valid_to", "changed_at")
        .with_totals(periods=lit(1))
    )
    return period_starts.rows.select(
        "order_id",
        col("periods_so_far").cast("int").alias("period_number"),
        "order_status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
