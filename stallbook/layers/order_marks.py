"""Flags on Silver rows that turn a distinct order count into a sum, avoiding a shuffle of order ids.

The flags are computed right after the join of orders and items, while each order's rows are co-located, and are stored
as hidden columns. They are either populated on all rows of an order or null on all of them, in which case the order is
counted by its id. Counts require complete groups, so don't use the flags after filtering on anything but grouping keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from stallbook.functions.text import or_blank
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.warehouse import hidden_column

# True on one row per order, per (order, category) and per (order, seller), respectively. The row flagged for the
# order is also the one flagged for its category.
OPENS_ORDER, OPENS_CATEGORY, OPENS_SELLER = MARKS = (
    "opens_order",
    "opens_category",
    "opens_seller",
)
# Flags stay null if these columns vary within an order, e.g. for a duplicated order or a customer with two locations.
ORDER_LEVEL_COLUMNS = (
    "customer_id",
    "customer_city",
    "customer_state",
    "year_month",
    "payment_type",
    "is_late",
)


def add_order_flags(sales: DataFrame) -> DataFrame:
    """Add the flag columns in `MARKS`. No shuffle is needed if the input is already partitioned by order_id."""
    keys = {
        "facts": struct(*ORDER_LEVEL_COLUMNS),
        "category": or_blank(CATEGORY_COLUMN),
        "seller": struct(*map(or_blank, ("seller_id", "seller_city", "seller_state"))),
    }
    order_window = Window.partitionBy("order_id")
    category_window = order_window.orderBy("category")
    seller_window = order_window.orderBy("seller")
    flag_conditions = {
        OPENS_ORDER: row_number().over(category_window) == 1,
        OPENS_CATEGORY: row_number().over(category_window)
        == rank().over(category_window),
        OPENS_SELLER: row_number().over(seller_window) == rank().over(seller_window),
    }
    full_window = category_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null and '' ids count as the same order, but fall into different partitions.
    is_consistent = (col("order_id") != "") & (
        F.min("facts").over(full_window) == F.max("facts").over(full_window)
    )
    flag_columns = [
        hidden_column(when(is_consistent, flag_conditions[flag]), flag)
        for flag in MARKS
    ]
    return sales.withColumns(keys).select(*sales.columns, *flag_columns)


def add_null_order_flags(sales: DataFrame) -> DataFrame:
    """Add the flag columns in `MARKS`, all set to null."""
    return sales.select(
        "*", *[hidden_column(lit(None).cast("boolean"), flag) for flag in MARKS]
    )


def count_orders(sales: DataFrame, flag_column: str) -> Column:
    """Count distinct orders per group of `sales`. If present, `flag_column` must flag one row per order and group."""
    if flag_column not in sales.columns:
        return count_distinct("order_id")
    return count_if(flag_column) + count_distinct(
        when(isnull(flag_column), col("order_id"))
    )
