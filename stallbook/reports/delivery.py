"""Delivery performance reports. Unlike the marts, these weight orders equally and exclude unknown delivery times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from stallbook.functions.money import share_where, sum_cents, sum_or_zero
from stallbook.functions.times import (
    SECONDS_PER_HOUR,
    to_year_month,
    parse_date,
    seconds_between,
)
from stallbook.layers.silver import is_delivered, with_timestamps
from stallbook.operators.joins import join_lookup
from stallbook.operators.ordered import ceil_rank_at
from stallbook.operators.rows import (
    explode_records,
    create_literal_df,
    record,
    union_all,
)
from stallbook.reports.grains import get_valid_reviews, join_customer_states
from stallbook.sources.schemas import CATEGORY_COLUMN

LOST_STATUSES = ("canceled", "unavailable")


def average_time(orders_clean: DataFrame) -> DataFrame:
    """Compute mean delivery days and late rate per purchase month, plus a grand total row labelled 'all'."""
    monthly = orders_clean.groupBy("year_month").agg(
        count("*").alias("orders"),
        count("days_to_deliver").alias("measured"),
        F.sum("days_to_deliver").alias("days"),
        count_if("is_late").alias("late"),
    )
    rollup_rows = monthly.withColumn(
        "year_month", explode(array("year_month", lit("all")))
    ).dropna(subset="year_month")
    total_placeholder = create_literal_df(
        orders_clean.sparkSession, [{"year_month": "all"}], "year_month string"
    )
    return (
        union_all([rollup_rows, total_placeholder])
        .groupBy("year_month")
        .agg(
            sum_or_zero("orders").alias("delivered_orders"),
            sum_or_zero("measured").alias("measured_orders"),
            try_divide(F.sum("days"), F.sum("measured")).alias("avg_delivery_days"),
            try_divide(F.sum("late"), F.sum("orders")).alias("late_rate"),
        )
    )


def metrics_by_customer_state(
    orders_clean: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute late rate and mean, median and 90th percentile delivery days per customer state."""
    histogram = (
        join_customer_states(orders_clean, customers)
        .groupBy("customer_state", "days_to_deliver")
        .agg(
            count("*").alias("orders"),
            count("days_to_deliver").alias("measured"),
            count_if("is_late").alias("late"),
        )
    )
    delivery_days = col("days_to_deliver")
    return (
        _with_cumulative_counts(histogram, ["customer_state"])
        .groupBy("customer_state")
        .agg(
            F.sum("orders").alias("total_orders"),
            (F.sum("late") / F.sum("orders")).alias("late_rate"),
            try_divide(F.sum(delivery_days * col("measured")), F.sum("measured")).alias(
                "avg_delivery_days"
            ),
            _days_at_percentile(50).alias("median_days"),
            _days_at_percentile(90).alias("p90_days"),
        )
    )


def delivery_time_percentiles(
    orders_clean: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute p50, p90 and p99 delivery days per customer state and month, plus state rollups with a null month.

    Delivery days are low-cardinality integers, so a histogram is smaller than a quantile sketch, is equally
    mergeable across months, and gives exact results.
    """
    group_columns = ["customer_state", "year_month"]
    histogram = (
        join_customer_states(orders_clean.dropna(subset="days_to_deliver"), customers)
        .groupBy(*group_columns, "days_to_deliver")
        .count()
        .withColumn("year_month", explode(array("year_month", lit(None))))
        .groupBy(*group_columns, "days_to_deliver")
        .agg(F.sum("count").alias("measured"))
    )
    return (
        _with_cumulative_counts(histogram, group_columns)
        .groupBy(*group_columns)
        .agg(
            F.sum("measured").alias("measured_orders"),
            *[_days_at_percentile(p).alias(f"p{p}_days") for p in (50, 90, 99)],
        )
    )


def _with_cumulative_counts(
    histogram: DataFrame, group_columns: list[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_columns)
    return histogram.withColumns(
        {
            "measured_so_far": F.sum("measured").over(
                group_window.orderBy("days_to_deliver")
            ),
            "measured_total": F.sum("measured").over(group_window),
        }
    )


def _days_at_percentile(percentile: int) -> Column:
    reaches_percentile = col("measured_so_far") >= ceil_rank_at(percentile, 100)(
        col("measured_total")
    )
    return F.min(when(reaches_percentile, col("days_to_deliver")))


def metrics_by_review_score(
    orders_clean: DataFrame, order_reviews: DataFrame
) -> DataFrame:
    """Compute mean delivery days and late rate per review score."""
    reviews = get_valid_reviews(order_reviews)
    return (
        join_lookup(
            reviews,
            orders_clean,
            "order_id",
            "inner",
            salt_by="review_id",
            keys_from=order_reviews,
        )
        .groupBy("review_score")
        .agg(
            count("*").alias("reviews"),
            avg("days_to_deliver").alias("avg_delivery_days"),
            share_where("is_late").alias("late_rate"),
        )
    )


def route_metrics(orders_enriched: DataFrame) -> DataFrame:
    """Compute order count, mean delivery days, late rate and freight share per (seller state, customer state) route.

    Unknown delivery days must be null in `orders_enriched`, not 0. Duplicate orders use their worst delivery outcome.
    """
    route_columns = ["seller_state", "customer_state"]
    shipments = (
        orders_enriched.where(
            (col("seller_state") != "") & (col("customer_state") != "")
        )
        .groupBy(*route_columns, "order_id")
        .agg(
            bool_or("is_late").alias("is_late"),
            F.max("days_to_deliver").alias("days_to_deliver"),
            sum_cents("price").alias("price"),
            sum_cents("freight_value").alias("freight"),
        )
    )
    return shipments.groupBy(*route_columns).agg(
        count("*").alias("total_orders"),
        avg("days_to_deliver").alias("avg_delivery_days"),
        share_where("is_late").alias("late_rate"),
        try_divide(F.sum("freight"), F.sum("price") + F.sum("freight")).alias(
            "freight_share"
        ),
    )


def supply_gaps(orders_enriched: DataFrame) -> DataFrame:
    """Estimate the delivery days in-state sellers would save for each state and category with interstate shipments.

    The baseline is the mean delivery time of all intrastate shipments. A shipment is one seller's items of one
    category in one order. Unknown delivery days must be null in `orders_enriched`, not 0.
    """
    delivery_days = col("days_to_deliver")
    is_interstate = col("seller_state") != col("customer_state")
    market_metrics = (
        orders_enriched.where(
            (col("seller_state") != "")
            & (col("customer_state") != "")
            & delivery_days.isNotNull()
        )
        .select(
            "order_id",
            "seller_id",
            "seller_state",
            "customer_state",
            CATEGORY_COLUMN,
            delivery_days,
        )
        .distinct()
        .groupBy("customer_state", CATEGORY_COLUMN)
        .agg(
            count("*").alias("shipments"),
            count_if(is_interstate).alias("imports"),
            avg(when(is_interstate, delivery_days)).alias("avg_imported_days"),
            F.sum(when(~is_interstate, delivery_days)).alias("local_days"),
        )
    )
    imports = col("imports")
    shipments = col("shipments")
    global_window = Window.partitionBy()
    baseline_days = try_divide(
        F.sum("local_days").over(global_window),
        F.sum(shipments - imports).over(global_window),
    )
    return (
        market_metrics.withColumn(
            "days_to_save", imports * (col("avg_imported_days") - baseline_days)
        )
        .withColumn("imported_share", imports / shipments)
        .where(imports > 0)
        .select(
            "customer_state",
            CATEGORY_COLUMN,
            shipments,
            "imported_share",
            "avg_imported_days",
            "days_to_save",
        )
        .orderBy(desc("days_to_save"), "customer_state", CATEGORY_COLUMN)
    )


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Count placed, open and overdue orders at the end of each day from the first purchase to the last.

    Uses a running sum of daily deltas to avoid exploding each order into one row per open day. An order contributes
    +1 on the day it opens or becomes overdue and -1 on the day it is delivered.
    """
    order_dates = orders.where(
        col("order_status").isNull() | ~col("order_status").isin(*LOST_STATUSES)
    ).select(
        coalesce(is_delivered(), lit(False)).alias("is_delivered"),
        parse_date("order_purchase_timestamp").alias("bought"),
        parse_date("order_delivered_customer_date").alias("arrived"),
        parse_date("order_estimated_delivery_date").alias("promised"),
    )
    purchase_date = col("bought")
    delivery_date = col("arrived")
    estimated_date = col("promised")
    due_date = when(estimated_date.isNotNull(), greatest(purchase_date, estimated_date))
    has_required_dates = purchase_date.isNotNull() & (
        delivery_date.isNotNull() | ~col("is_delivered")
    )
    open_delta = (delivery_date.isNull() | (delivery_date > purchase_date)).cast("int")
    overdue_delta = (
        due_date.isNotNull() & (delivery_date.isNull() | (delivery_date > due_date))
    ).cast("int")
    daily_deltas = (
        order_dates.where(has_required_dates)
        .select(
            explode_records(
                record(day=purchase_date, placed=1, opened=open_delta, fell_due=0),
                record(day=due_date, placed=0, opened=0, fell_due=overdue_delta),
                record(
                    day=delivery_date,
                    placed=0,
                    opened=-open_delta,
                    fell_due=-overdue_delta,
                ),
            )
        )
        .dropna(subset="day")
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("placed", "opened", "fell_due")])
    )

    day = col("day")
    date_window = Window.orderBy("day")
    global_window = Window.partitionBy()
    day_with_purchases = when(col("placed") > 0, day)
    running_totals = daily_deltas.withColumns(
        {
            "open_orders": F.sum("opened").over(date_window),
            "overdue_orders": F.sum("fell_due").over(date_window),
            "first_day": F.min(day_with_purchases).over(global_window),
            "holds_until": least(
                date_sub(lead(day).over(date_window), 1),
                F.max(day_with_purchases).over(global_window),
            ),
        }
    )
    return (
        running_totals.where(day.between(col("first_day"), col("holds_until")))
        .withColumn("days_on", explode(sequence(lit(0), datediff("holds_until", day))))
        .select(
            date_add(day, "days_on").alias("calendar_date"),
            when(col("days_on") == 0, col("placed"))
            .otherwise(0)
            .alias("placed_orders"),
            "open_orders",
            "overdue_orders",
        )
    )


def funnel_by_month(orders: DataFrame) -> DataFrame:
    """Count placed, delivered and lost orders per purchase month, with the mean duration of each stage in hours."""

    def avg_hours_between(start: str, end: str) -> Column:
        return (
            avg(when(col(end) >= col(start), seconds_between(start, end)))
            / SECONDS_PER_HOUR
        )

    return (
        with_timestamps(orders, "bought", "approved", "handed_over", "arrived")
        .dropna(subset="bought")
        .groupBy(to_year_month("bought").alias("year_month"))
        .agg(
            count("*").alias("placed_orders"),
            count_if(is_delivered()).alias("delivered_orders"),
            count_if(col("order_status").isin(*LOST_STATUSES)).alias("lost_orders"),
            avg_hours_between("bought", "approved").alias("approval_hours"),
            avg_hours_between("approved", "handed_over").alias("handling_hours"),
            avg_hours_between("handed_over", "arrived").alias("transport_hours"),
        )
    )
