"""Gold layer: three marts aggregated from the wide Silver table.

All averages are computed at item grain, so avg_order_value is a per-item value despite its name, and
avg_delivery_days weights each order by its item count and treats unknown durations as 0. See `stallbook.reports` for
order-level metrics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from stallbook.functions.money import sum_amounts, to_amount, to_cents
from stallbook.layers.order_marks import (
    OPENS_CATEGORY,
    OPENS_ORDER,
    OPENS_SELLER,
    count_orders,
)
from stallbook.layers.silver import (
    MONTHLY_LAYOUT,
    ORDERS_ENRICHED,
    SELLER_LOCATION_COLUMNS,
)
from stallbook.operators.rows import sum_integer_columns
from stallbook.session import run_concurrently
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.warehouse import PartitionSpec, WarehouseTransaction


def revenue_metrics(orders_enriched: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and delivery days by month, category, customer state and payment type."""
    return orders_enriched.groupBy(
        "year_month", CATEGORY_COLUMN, "customer_state", "payment_type"
    ).agg(
        *_build_sales_aggregates(orders_enriched, OPENS_CATEGORY, "total_revenue"),
        avg("days_to_deliver").alias("avg_delivery_days"),
    )


def customer_metrics(orders_enriched: DataFrame) -> DataFrame:
    """Aggregate orders, spend and first and last purchase dates by customer account and location."""
    return orders_enriched.groupBy(
        "customer_id", "customer_state", "customer_city"
    ).agg(
        *_build_sales_aggregates(orders_enriched, OPENS_ORDER, "total_spent"),
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
    )


def seller_metrics(orders_enriched: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and delivery days by seller. Orders without items are grouped under seller ''."""
    return orders_enriched.groupBy("seller_id", "seller_city", "seller_state").agg(
        *_build_sales_aggregates(orders_enriched, OPENS_SELLER, "total_revenue"),
        avg("days_to_deliver").alias("avg_delivery_days"),
    )


def _build_sales_aggregates(
    orders_enriched: DataFrame, flag_column: str, revenue_column: str
) -> list[Column]:
    # Unflagged orders are first shuffled by group and order, which spreads a skewed group across all tasks.
    revenue = sum_amounts("total_item_value")
    return [
        count_orders(orders_enriched, flag_column).alias("total_orders"),
        revenue.alias(revenue_column),
        (revenue / count("*")).alias("avg_order_value"),
    ]


@dataclass(frozen=True)
class Mart:
    """Definition of how a mart is built from Silver and stored."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    revenue_column: str
    # Incremental refresh key: rows sharing a value in this column are recomputed together when an order changes.
    unit: str
    # Silver detail columns required by `build`.
    details: tuple[str, ...] = ()
    # A mart partitioned by `unit` has its affected partitions rewritten. Other marts are patched.
    layout: PartitionSpec | None = None

    @property
    def table(self) -> str:
        return f"gold.{self.name}"


REVENUE_MART = Mart(
    "revenue_metrics",
    revenue_metrics,
    "total_revenue",
    unit="year_month",
    details=(CATEGORY_COLUMN, "payment_type"),
    layout=MONTHLY_LAYOUT,
)
CUSTOMER_MART = Mart(
    "customer_metrics", customer_metrics, "total_spent", unit="customer_id"
)
SELLER_MART = Mart(
    "seller_metrics",
    seller_metrics,
    "total_revenue",
    unit="seller_id",
    details=SELLER_LOCATION_COLUMNS,
)
MARTS = (REVENUE_MART, CUSTOMER_MART, SELLER_MART)


def store(tables: WarehouseTransaction, mart: Mart, orders_enriched: DataFrame) -> None:
    """Build a mart and overwrite its table."""
    tables.replace(mart.table, mart.build(orders_enriched), mart.layout)


def refresh(tables: WarehouseTransaction, marts: Sequence[Mart] = MARTS) -> None:
    """Rebuild the marts from a single snapshot of the stored Silver table."""
    silver_df = tables.read(ORDERS_ENRICHED, hidden=True)
    run_concurrently(
        tables.spark, [partial(store, tables, mart, silver_df) for mart in marts]
    )


def summarize_marts(tables: WarehouseTransaction) -> DataFrame:
    """Return the row count, order count and revenue of each stored mart. The three revenue totals must match."""
    mart_dfs = {
        mart.name: tables.read(mart.table)
        .select(lit(1), "total_orders", to_cents(mart.revenue_column))
        .toDF("row_count", "order_count", "revenue")
        for mart in MARTS
    }
    return sum_integer_columns(mart_dfs, "mart").withColumn(
        "revenue", to_amount("revenue")
    )
