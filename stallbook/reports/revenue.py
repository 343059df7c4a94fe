"""Revenue reports by month, customer state and payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    rank,
    when,
)

from stallbook.functions.money import percent, sum_amounts, sum_cents, to_amount
from stallbook.functions.text import or_blank
from stallbook.functions.times import to_month_index
from stallbook.layers.order_marks import OPENS_CATEGORY, OPENS_ORDER
from stallbook.layers.silver import is_delivered
from stallbook.reports.grains import get_account_states
from stallbook.sources.schemas import CATEGORY_COLUMN

DASHBOARD_CUBE_TABLE = "gold.dashboard_revenue_cube"
CUBE_DIMENSIONS = ("year_month", CATEGORY_COLUMN, "customer_state", "payment_type")
# Dimensions rolled up within each order, and dimensions rolled up from the partial aggregates.
WITHIN_ORDER = ("year_month", "customer_state")
AFTERWARDS = (CATEGORY_COLUMN, "payment_type")


def monthly_trend(orders_enriched: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month, with the change from the previous calendar month and a running total."""
    monthly = (
        orders_enriched.where(col("year_month") != "")
        .groupBy("year_month")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            sum_cents("total_item_value").alias("cents"),
        )
    )
    month_window = Window.orderBy(to_month_index("year_month"))
    prev_cents = F.sum("cents").over(month_window.rangeBetween(-1, -1))
    return monthly.select(
        "year_month",
        "total_orders",
        to_amount("cents").alias("total_revenue"),
        percent(col("cents") - prev_cents, prev_cents).alias("change_pct"),
        to_amount(F.sum("cents").over(month_window)).alias("running_revenue"),
    ).orderBy("year_month")


def state_order_volume(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customer states by delivered orders. An order counts toward every state linked to its account."""
    delivered = orders.where(is_delivered())
    state_totals = (
        delivered.groupBy("customer_id")
        .count()
        .join(get_account_states(customers), "customer_id", "left")
        .groupBy(or_blank("customer_state").alias("customer_state"))
        .agg(F.sum("count").alias("total_orders"))
    )
    return state_totals.select(
        "*",
        percent("total_orders", delivered.agg(count("*")).scalar()).alias("order_pct"),
        rank().over(Window.orderBy(desc("total_orders"))).alias("volume_rank"),
    )


def order_value_by_payment_type(orders_enriched: DataFrame) -> DataFrame:
    """Compute the average order value (per order, not per item) for each payment type."""
    order_count = count_distinct("order_id")
    revenue = sum_amounts("total_item_value")
    return orders_enriched.groupBy("payment_type").agg(
        order_count.alias("total_orders"),
        revenue.alias("total_revenue"),
        (revenue / order_count).alias("avg_order_value"),
    )


def payment_mix(payments_clean: DataFrame) -> DataFrame:
    """Aggregate order count, value, their shares and average installments by each order's first payment type."""
    type_totals = payments_clean.groupBy(
        or_blank("payment_type").alias("payment_type")
    ).agg(
        count("*").alias("total_orders"),
        sum_cents("payment_value").alias("cents"),
        avg("payment_installments").alias("avg_installments"),
    )
    global_window = Window.partitionBy()
    return type_totals.select(
        "payment_type",
        "total_orders",
        to_amount("cents").alias("total_value"),
        percent("total_orders", F.sum("total_orders").over(global_window)).alias(
            "order_pct"
        ),
        percent("cents", F.sum("cents").over(global_window)).alias("value_pct"),
        "avg_installments",
    )


def revenue_cube(orders_enriched: DataFrame) -> DataFrame:
    """Build a cube of exact orders, revenue and late orders over the four dashboard dimensions; null means "all".

    An order has one payment type, and Silver repeats each of its categories for each of its months and states. A resent
    order or an account with two locations can have several of those, so months and states are rolled up within each
    order. When rolling up categories, an order counts only under its first category. This avoids sixteen distinct
    counts, and only the small pre-aggregated table is rolled up further.
    """
    if OPENS_ORDER in orders_enriched.columns:
        is_flagged = isnotnull(OPENS_ORDER)
        flagged = orders_enriched.where(is_flagged)
        unflagged = orders_enriched.where(~is_flagged)
        cells = _aggregate_cube_by_flags(flagged).unionByName(
            _aggregate_cube_by_order_ids(unflagged)
        )
    else:
        cells = _aggregate_cube_by_order_ids(orders_enriched)
    should_count = col("is_first") | isnotnull(CATEGORY_COLUMN)
    return (
        _expand_grouping_sets(cells, AFTERWARDS)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.sum(when(should_count, col("orders"))).alias("total_orders"),
            to_amount(F.sum("cents")).alias("total_revenue"),
            F.sum(when(should_count, col("late"))).alias("late_orders"),
        )
    )


def _aggregate_cube_by_flags(orders_enriched: DataFrame) -> DataFrame:
    """Pre-aggregate flagged orders. Each has one month and one state, so counts are additive across both."""
    cells = orders_enriched.groupBy(
        *CUBE_DIMENSIONS, col(OPENS_ORDER).alias("is_first")
    ).agg(
        count_if(OPENS_CATEGORY).alias("orders"),
        count_if(col(OPENS_CATEGORY) & col("is_late")).alias("late"),
        sum_cents("total_item_value").alias("cents"),
    )
    return _expand_grouping_sets(cells, WITHIN_ORDER)


def _aggregate_cube_by_order_ids(orders_enriched: DataFrame) -> DataFrame:
    is_first = col(CATEGORY_COLUMN) == F.min(CATEGORY_COLUMN).over(
        Window.partitionBy("order_id")
    )
    is_late = bool_or("is_late").alias("is_late")
    cents = F.sum("cents").alias("cents")
    order_cells = (
        orders_enriched.groupBy("order_id", *CUBE_DIMENSIONS)
        .agg(is_late, sum_cents("total_item_value").alias("cents"))
        .withColumn("is_first", is_first)
    )
    return (
        _expand_grouping_sets(order_cells, WITHIN_ORDER)
        .groupBy("order_id", *CUBE_DIMENSIONS, "is_first")
        .agg(is_late, cents)
        .groupBy(*CUBE_DIMENSIONS, "is_first")
        .agg(count("*").alias("orders"), count_if("is_late").alias("late"), cents)
    )


def _expand_grouping_sets(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Replicate each row once per subset of `dimensions`, setting the columns in that subset to null."""
    for dimension in dimensions:
        df = df.withColumn(dimension, explode(array(dimension, lit(None))))
    return df
