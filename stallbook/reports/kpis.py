"""Executive KPIs computed from the Gold marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag

from stallbook.functions.money import (
    WIDE_INTEGER,
    rounded_mean,
    rounded_percent,
    sum_amounts,
    sum_cents,
    to_amount,
    to_cents,
)
from stallbook.sources.schemas import CATEGORY_COLUMN

# Sum days as a decimal that preserves full double precision, so the sum adds no rounding error.
DAYS_DECIMAL_TYPE = "decimal(27,19)"
# Upper bound on the relative error of a mean, such as 1/3, stored as a double.
DOUBLE_EPSILON = 2.0**-52


def declining_categories(revenue_metrics: DataFrame) -> DataFrame:
    """Return months in which a category's revenue fell from its previous month with sales, largest drop first."""
    monthly = revenue_metrics.groupBy(CATEGORY_COLUMN, "year_month").agg(
        sum_cents("total_revenue").alias("cents")
    )
    prev_cents = lag("cents").over(
        Window.partitionBy(CATEGORY_COLUMN).orderBy("year_month")
    )
    return (
        monthly.withColumn("previous", prev_cents)
        .where(col("cents") < col("previous"))
        .select(
            CATEGORY_COLUMN,
            "year_month",
            to_amount("cents").alias("monthly_revenue"),
            to_amount("previous").alias("prev_month_revenue"),
            to_amount(col("cents") - col("previous")).alias("revenue_change"),
        )
        .orderBy("revenue_change", CATEGORY_COLUMN, "year_month")
    )


def repeat_customers(customer_metrics: DataFrame) -> DataFrame:
    """Compute the percentage of customer mart rows with more than one order."""
    repeat_count = count_if(col("total_orders") > 1)
    total_count = count("*")
    return customer_metrics.agg(
        repeat_count.alias("repeat_count"),
        total_count.alias("total_count"),
        rounded_percent(repeat_count, total_count).alias("repeat_customer_pct"),
    )


def customers_by_state(customer_metrics: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by state, sorted by customer count descending."""
    customer_count = count("*")
    revenue = sum_amounts("total_spent")
    return (
        customer_metrics.groupBy("customer_state")
        .agg(
            customer_count.alias("total_customers"),
            revenue.alias("total_revenue"),
            (revenue / customer_count).alias("avg_spent_per_customer"),
        )
        .orderBy(desc("total_customers"), "customer_state")
    )


def slow_high_revenue_sellers(seller_metrics: DataFrame) -> DataFrame:
    """Return sellers above the per-seller average in both revenue and delivery days, highest revenue first."""
    seller_count = seller_metrics.agg(count("*")).scalar()
    total_cents = seller_metrics.agg(sum_cents("total_revenue")).scalar()
    days = col("avg_delivery_days")
    total_days = seller_metrics.agg(F.sum(days.cast(DAYS_DECIMAL_TYPE))).scalar()
    tolerance = DOUBLE_EPSILON * (
        F.abs(days) * seller_count + seller_metrics.agg(F.sum(F.abs(days))).scalar()
    )
    is_high_revenue = (
        to_cents("total_revenue").cast(WIDE_INTEGER) * seller_count > total_cents
    )
    is_slow = (
        days.cast(DAYS_DECIMAL_TYPE) * seller_count.cast("decimal(10,0)") - total_days
        > tolerance
    )
    return (
        seller_metrics.where(is_high_revenue & is_slow)
        .select(
            "seller_id",
            "seller_state",
            "total_revenue",
            "avg_delivery_days",
            "total_orders",
        )
        .orderBy(desc("total_revenue"), "seller_id")
    )


def category_share(revenue_metrics: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` categories by revenue, each with its share of total revenue across all categories."""
    categories = revenue_metrics.groupBy(CATEGORY_COLUMN).agg(
        sum_cents("total_revenue").alias("cents")
    )
    # The unpartitioned window is safe because its input has only one row per category.
    return (
        categories.withColumn("all_cents", F.sum("cents").over(Window.partitionBy()))
        .select(
            CATEGORY_COLUMN,
            to_amount("cents").alias("category_revenue"),
            to_amount("all_cents").alias("grand_total"),
            rounded_percent("cents", "all_cents").alias("revenue_pct"),
        )
        .orderBy(desc("category_revenue"), CATEGORY_COLUMN)
        .limit(top)
    )


def seller_state_delivery(seller_metrics: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and delivery days by seller state, slowest first. Sellers are weighted equally."""
    return (
        seller_metrics.groupBy("seller_state")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            sum_amounts("total_revenue").alias("total_revenue"),
            rounded_mean("avg_delivery_days").alias("avg_delivery_days"),
        )
        .orderBy(desc("avg_delivery_days"), "seller_state")
    )
