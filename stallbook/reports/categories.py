"""Revenue trends and seller concentration by product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    when,
)

from stallbook.functions.money import percent, sum_cents, to_amount
from stallbook.functions.times import to_month_index, from_month_index
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.schemas import CATEGORY_COLUMN


def monthly_revenue_cents(revenue_metrics: DataFrame) -> DataFrame:
    """Sum revenue in `cents` by category and `month` index. Months without rows for a category are omitted."""
    return (
        revenue_metrics.where(col("year_month") != "")
        .groupBy(CATEGORY_COLUMN, "year_month")
        .agg(sum_cents("total_revenue").alias("cents"))
        .select(CATEGORY_COLUMN, to_month_index("year_month").alias("month"), "cents")
    )


def decline_streaks(revenue_metrics: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive calendar months of declining revenue per category."""
    category_window = Window.partitionBy(CATEGORY_COLUMN).orderBy("month")
    monthly = _fill_missing_months(monthly_revenue_cents(revenue_metrics)).withColumn(
        "before", lag("cents").over(category_window)
    )
    # Gaps and islands: among declining months, the month index minus the row number is constant within a streak.
    streak_id = col("month") - row_number().over(category_window)
    return (
        monthly.where(col("cents") < col("before"))
        .withColumn("run", streak_id)
        .groupBy(CATEGORY_COLUMN, "run")
        .agg(
            from_month_index(F.min("month")).alias("first_month"),
            from_month_index(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("falling_months"),
            to_amount(F.max("before")).alias("revenue_before"),
            to_amount(F.min("cents")).alias("revenue_after"),
        )
        .where(col("falling_months") >= min_months)
        .drop("run")
    )


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Fill each category's missing months with zero revenue, over the month range of the whole dataset."""
    global_window = Window.partitionBy()
    category_window = Window.partitionBy(CATEGORY_COLUMN).orderBy("month")
    month = col("month")
    # Each row spans the months until the category's next row; its first row also extends back to the global start.
    month_ranges = monthly.withColumns(
        {
            "start": when(
                lag(month).over(category_window).isNull(),
                F.min(month).over(global_window),
            ).otherwise(month),
            "end": coalesce(
                lead(month).over(category_window) - 1, F.max(month).over(global_window)
            ),
        }
    )
    return month_ranges.withColumn("covered", explode(sequence("start", "end"))).select(
        CATEGORY_COLUMN,
        col("covered").alias("month"),
        when(col("covered") == month, col("cents")).otherwise(0).alias("cents"),
    )


def year_over_year(revenue_metrics: DataFrame) -> DataFrame:
    """Compute year-over-year revenue change and trailing 12-month revenue per category and month."""
    category_window = Window.partitionBy(CATEGORY_COLUMN).orderBy("month")
    prior_year_cents = F.sum("cents").over(category_window.rangeBetween(-12, -12))
    return monthly_revenue_cents(revenue_metrics).select(
        CATEGORY_COLUMN,
        from_month_index("month").alias("year_month"),
        to_amount("cents").alias("monthly_revenue"),
        to_amount(prior_year_cents).alias("prior_year_revenue"),
        percent(col("cents") - prior_year_cents, prior_year_cents).alias("change_pct"),
        to_amount(F.sum("cents").over(category_window.rangeBetween(-11, 0))).alias(
            "trailing_12m_revenue"
        ),
    )


def decompose_revenue_change(orders_enriched: DataFrame) -> DataFrame:
    """Decompose each category's revenue change since its previous month with sales into three additive effects.

    The effects are applied in sequence: order count, items per order, then value per item.
    """
    monthly = (
        orders_enriched.where(col("year_month") != "")
        .groupBy(CATEGORY_COLUMN, "year_month")
        .agg(
            count_distinct("order_id").alias("orders"),
            count("*").alias("units"),
            sum_cents("total_item_value").alias("cents"),
        )
    )
    category_window = Window.partitionBy(CATEGORY_COLUMN).orderBy("year_month")
    current_cents = col("cents")
    prev_cents = lag("cents").over(category_window)
    scaled_by_orders, scaled_by_units = (
        prev_cents * (col(c) / lag(c).over(category_window))
        for c in ("orders", "units")
    )
    return monthly.select(
        CATEGORY_COLUMN,
        "year_month",
        to_amount(current_cents - prev_cents).alias("revenue_change"),
        to_amount(scaled_by_orders - prev_cents).alias("orders_effect"),
        to_amount(scaled_by_units - scaled_by_orders).alias("basket_effect"),
        to_amount(current_cents - scaled_by_units).alias("price_effect"),
    ).dropna(subset="revenue_change")


def seller_concentration(orders_enriched: DataFrame) -> DataFrame:
    """Compute each category's top seller share, Herfindahl-Hirschman index and sellers needed for 80% of revenue."""
    cents = col("cents")
    seller_revenue = (
        orders_enriched.where(col("seller_id") != "")
        .groupBy(CATEGORY_COLUMN, "seller_id")
        .agg(sum_cents("total_item_value").alias("cents"))
        .where(cents > 0)
        .withColumn("largest_first", -cents)
    )
    ranked = (
        OrderedGroups.of(
            seller_revenue, [CATEGORY_COLUMN], ["largest_first", "seller_id"]
        )
        .with_totals(revenue=cents)
        .rows
    )
    preceding_cents = col("revenue_so_far") - cents
    total_cents = col("revenue_total")
    share = cents / total_cents
    return ranked.groupBy(CATEGORY_COLUMN).agg(
        count("*").alias("sellers"),
        to_amount(F.sum(cents)).alias("revenue"),
        F.min(when(preceding_cents == 0, col("seller_id"))).alias("top_seller_id"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("concentration"),
        count_if(preceding_cents * 5 < total_cents * 4).alias("sellers_for_80pct"),
    )
