"""Daily revenue by category, updated incrementally as order items arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stallbook.functions.money import item_cents, sum_amounts, to_amount
from stallbook.functions.text import or_blank
from stallbook.layers.marketplace import Marketplace
from stallbook.layers.silver import clean_orders, with_category
from stallbook.operators.joins import join_lookup, filter_by_keys
from stallbook.operators.merges import add_to_totals
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse
from stallbook.streaming.runner import run_stream

DAILY_REVENUE_TABLE = "live.daily_revenue"


def aggregate_daily_revenue(
    items: DataFrame, warehouse: Warehouse, data_dir: str, every: str | None = None
) -> None:
    """Aggregate streamed items of delivered orders into totals by purchase date and category.

    Each micro-batch looks up orders and products at processing time, in the warehouse or, if absent, in `data_dir`.
    """
    table_specs = {
        DAILY_REVENUE_TABLE: (
            f"purchase_date date, {CATEGORY_COLUMN} string, item_rows bigint, revenue double",
            None,
        )
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        market = Marketplace(tables.spark, data_dir, tables)
        orders = clean_orders(filter_by_keys(market.orders, batch, "order_id")).dropna(
            subset="purchase_date"
        )
        categorized = with_category(
            batch,
            filter_by_keys(market.products, batch, "product_id"),
            market.translation,
        )
        increments = join_lookup(
            categorized,
            orders,
            "order_id",
            "inner",
            salt_by="product_id",
            keys_from=batch,
        ).select(
            "purchase_date",
            or_blank(CATEGORY_COLUMN).alias(CATEGORY_COLUMN),
            lit(1).alias("item_rows"),
            "revenue",
        )
        add_to_totals(
            tables,
            DAILY_REVENUE_TABLE,
            increments,
            {"item_rows": F.sum, "revenue": sum_amounts},
        )

    item_revenue = items.select(
        "order_id", "product_id", to_amount(item_cents()).alias("revenue")
    )
    run_stream(
        item_revenue, warehouse, "daily_revenue", table_specs, apply_batch, every
    )
