"""Seller performance: revenue, on-time delivery and reviews. An order counts once for each of its sellers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    rank,
    unix_date,
    when,
)

from stallbook.functions.money import (
    WIDE_INTEGER,
    item_cents,
    percent,
    share_where,
    sum_cents,
    to_amount,
    to_cents,
)
from stallbook.functions.text import or_blank
from stallbook.functions.times import (
    SECONDS_PER_HOUR,
    to_month_index,
    from_month_index,
    parse_timestamp,
    seconds_between,
)
from stallbook.layers.silver import clean_orders, is_delivered
from stallbook.operators.joins import HotKeys, join_children, join_lookup
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.rows import explode_records, top_n, record
from stallbook.reports.grains import aggregate_reviews_by_order, join_sellers


def top_sellers(seller_metrics: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` sellers by revenue, with their share of total revenue."""
    total_cents = seller_metrics.agg(sum_cents("total_revenue")).scalar()
    sorted_sellers = (
        seller_metrics.where(col("seller_id") != "")
        .select("seller_id", "seller_state", "total_orders", "total_revenue")
        .orderBy(desc("total_revenue"), "seller_id")
    )
    share = percent(to_cents("total_revenue"), total_cents)
    return top_n(sorted_sellers, top, "revenue_rank").withColumn("revenue_pct", share)


def late_rate(orders_clean: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute each seller's late delivery rate, highest first."""
    return (
        join_sellers(orders_clean, order_items)
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count_if("is_late").alias("late_orders"),
            share_where("is_late").alias("late_rate"),
        )
        .orderBy(desc("late_rate"), desc("total_orders"), "seller_id")
    )


def rolling_late_rate(orders_clean: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute each seller's rolling late rate over the 30 calendar days ending on each purchase date.

    The window runs over daily aggregates, so even the largest seller contributes only one row per day.
    """
    daily_totals = (
        join_sellers(orders_clean.dropna(subset="purchase_date"), order_items)
        .groupBy("seller_id", "purchase_date")
        .agg(count("*").alias("day_orders"), count_if("is_late").alias("day_late"))
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(-29, 0)
    )
    return daily_totals.select(
        "seller_id",
        "purchase_date",
        "day_orders",
        F.sum("day_orders").over(rolling_window).alias("orders_30d"),
        F.sum("day_late").over(rolling_window).alias("late_30d"),
    ).withColumn("late_rate_30d", col("late_30d") / col("orders_30d"))


def churn_by_month(orders_clean: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count active, new, reactivated and churned sellers per purchase month, based on delivered orders."""
    month = col("month")
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    inactive_months = col("months_away")
    is_inactive_next_month = ~lead(month).over(seller_window).eqNullSafe(month + 1)
    monthly_counts = (
        join_sellers(orders_clean.dropna(subset="year_month"), order_items)
        .select("seller_id", to_month_index("year_month").alias("month"))
        .distinct()
        .withColumns(
            {
                "months_away": month - lag(month).over(seller_window) - 1,
                "stops": is_inactive_next_month,
            }
        )
        .select(
            explode_records(
                record(
                    month=month,
                    active=True,
                    new=inactive_months.isNull(),
                    returned=inactive_months > 0,
                    lost=False,
                ),
                record(
                    month=month + 1,
                    active=False,
                    new=False,
                    returned=False,
                    lost=col("stops"),
                ),
            )
        )
        .groupBy(month)
        .agg(
            *[
                count_if(status).alias(f"{status}_sellers")
                for status in ("active", "new", "returned", "lost")
            ]
        )
    )
    # Exclude the month after the latest sales month: it has no data yet, so churn cannot be determined.
    return (
        monthly_counts.withColumn(
            "is_known", month < F.max(month).over(Window.partitionBy())
        )
        .where("is_known")
        .select(
            from_month_index(month).alias("year_month"), *monthly_counts.columns[1:]
        )
        .orderBy("year_month")
    )


def dispatch_delays(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Count missed shipping deadlines and late deliveries per seller, to separate seller delays from carrier delays."""
    deadlines = (
        order_items.where(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.max(parse_timestamp("shipping_limit_date")).alias("deadline"))
    )
    dispatched_orders = clean_orders(orders, "handed_over")
    delay_seconds = col("seconds_over")
    missed_deadline = delay_seconds > 0
    return (
        join_lookup(
            deadlines,
            dispatched_orders,
            "order_id",
            "inner",
            salt_by="seller_id",
            keys_from=order_items,
        )
        .withColumn("seconds_over", seconds_between("deadline", "handed_over"))
        .dropna(subset="seconds_over")
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count_if(missed_deadline).alias("missed_orders"),
            count_if("is_late").alias("late_orders"),
            count_if(missed_deadline & col("is_late")).alias("missed_and_late"),
            (avg(when(missed_deadline, delay_seconds)) / SECONDS_PER_HOUR).alias(
                "avg_hours_over"
            ),
        )
    )


def review_scores(
    orders: DataFrame, order_items: DataFrame, order_reviews: DataFrame
) -> DataFrame:
    """Compute each seller's average review score and low-score rate on delivered orders, highest score first."""
    reviewed_orders = aggregate_reviews_by_order(order_reviews).join(
        orders.where(is_delivered()), "order_id", "semi"
    )
    return (
        join_sellers(reviewed_orders, order_items)
        .groupBy("seller_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            (F.sum("score_sum") / F.sum("reviews")).alias("avg_score"),
            (F.sum("low_reviews") / F.sum("reviews")).alias("low_score_rate"),
        )
        .orderBy(desc("avg_score"), desc("reviews"), "seller_id")
    )


def state_scorecard(orders_enriched: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Aggregate sellers, distinct orders, revenue, late rate and review score by seller state."""
    # Grouping sets produce order-level and seller-level rows for each state in a single pass.
    grouping_sets = [["seller_state", "order_id"], ["seller_state", "seller_id"]]
    aggregated = (
        orders_enriched.where(col("seller_id") != "")
        .groupingSets(grouping_sets, "seller_state", "order_id", "seller_id")
        .agg(
            sum_cents("total_item_value").alias("cents"),
            bool_or("is_late").alias("is_late"),
        )
    )
    is_order = col("order_id").isNotNull()
    # Use seller_id as the join key for seller-level rows to avoid skew: null keys would all shuffle to one task.
    join_condition = is_order & (
        coalesce("order_id", "seller_id") == col("reviewed_order")
    )
    return (
        aggregated.join(
            aggregate_reviews_by_order(order_reviews).withColumnRenamed(
                "order_id", "reviewed_order"
            ),
            join_condition,
            "left",
        )
        .groupBy("seller_state")
        .agg(
            count("seller_id").alias("sellers"),
            count("order_id").alias("total_orders"),
            to_amount(F.sum(when(is_order, col("cents")))).alias("total_revenue"),
            (count_if(is_order & col("is_late")) / count("order_id")).alias(
                "late_rate"
            ),
            (F.sum("score_sum") / F.sum("reviews")).alias("avg_score"),
        )
        .withColumn("revenue_rank", rank().over(Window.orderBy(desc("total_revenue"))))
    )


def payment_allocation(
    orders: DataFrame, order_items: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Allocate each delivered order's payment across its sellers in proportion to item value.

    Negative values get zero weight; if all weights are zero, the payment is split equally. Each allocation is the
    difference between consecutive running totals truncated to whole cents, so its rounding error is under one cent
    and the allocations sum exactly to the amount paid.
    """
    hot_keys = HotKeys(order_items, "order_id")
    grouped_items = order_items.groupBy(
        "order_id", or_blank("seller_id").alias("seller_id")
    )
    payment_totals = order_payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("paid")
    )
    delivered = (
        clean_orders(orders)
        .select("order_id", "year_month")
        .join(payment_totals, "order_id", "left")
    )
    order_sellers = join_children(
        delivered,
        grouped_items.agg(F.sum(item_cents()).alias("cents")),
        "order_id",
        salt_by="seller_id",
        keys_from=hot_keys,
    ).fillna({"seller_id": "", "cents": 0, "paid": 0})

    weights = {"value": greatest("cents", lit(0)), "heads": lit(1)}
    running_totals = (
        OrderedGroups.of(
            order_sellers, ["order_id"], ["seller_id"], hot_keys.exist("order_id")
        )
        .with_totals(**weights)
        .rows
    )

    def allocate_by(weight_name: str) -> Column:
        prev_total, current_total = (
            call_function(
                "div",
                col("paid").cast(WIDE_INTEGER) * cumulative_weight,
                col(f"{weight_name}_total"),
            )
            for cumulative_weight in (
                col(f"{weight_name}_so_far") - weights[weight_name],
                col(f"{weight_name}_so_far"),
            )
        )
        return current_total - prev_total

    allocated_cents = when(col("value_total") > 0, allocate_by("value")).otherwise(
        allocate_by("heads")
    )
    amounts = to_amount("cents").alias("items_value"), to_amount(allocated_cents).alias(
        "allocated_value"
    )
    return running_totals.select("order_id", "seller_id", "year_month", *amounts)
