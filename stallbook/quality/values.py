"""Data quality checks for order timestamps, item amounts and payments."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from stallbook.functions.money import sum_cents, to_amount, to_cents
from stallbook.layers.silver import (
    ORDER_TIMESTAMP_COLUMNS,
    is_delivered,
    with_timestamps,
)
from stallbook.operators.joins import has_hot_keys, join_lookup
from stallbook.operators.ordered import ceil_rank_at, compute_order_statistics

# Order lifecycle stages, in their required chronological order.
ORDER_STAGES = ("bought", "approved", "handed_over", "arrived")

MIN_PRICES_FOR_MEDIAN = 5
OUTLIER_FACTOR = 10
PAYMENT_TOLERANCE_CENTS = 1


def find_order_timestamp_issues(orders: DataFrame) -> DataFrame:
    """Return one row per order and timestamp issue: unparseable, missing or out of sequence."""
    parsed_orders = with_timestamps(orders, *ORDER_TIMESTAMP_COLUMNS)
    issue_conditions = {
        "unreadable_time": reduce(
            or_,
            [
                isnotnull(raw) & isnull(parsed)
                for parsed, raw in ORDER_TIMESTAMP_COLUMNS.items()
            ],
        ),
        "no_purchase_time": col("order_purchase_timestamp").isNull(),
        "no_delivery_time": is_delivered()
        & col("order_delivered_customer_date").isNull(),
        "out_of_order": reduce(
            or_,
            [
                col(later) < col(earlier)
                for earlier, later in combinations(ORDER_STAGES, 2)
            ],
        ),
    }
    issue = explode(
        array(*[when(condition, name) for name, condition in issue_conditions.items()])
    )
    return parsed_orders.select(
        "order_id", issue.alias("problem"), "order_status"
    ).dropna(subset="problem")


def find_item_amount_issues(order_items: DataFrame) -> DataFrame:
    """Return items with a missing or invalid price or freight value, or a price far above the product's median."""
    prices = order_items.where(
        col("product_id").isNotNull() & (col("price") > 0)
    ).select("product_id", to_cents("price").alias("cents"))
    median_ranks = {
        "lower": ceil_rank_at(1, 2),
        "upper": lambda count: ceil_rank_at(1, 2)(count + 1),
    }
    # Twice the median is an integer number of cents, which keeps the comparison exact.
    medians = (
        compute_order_statistics(
            prices,
            ["product_id"],
            "cents",
            median_ranks,
            has_hot_keys(order_items, "product_id"),
        )
        .where(col("value_count") >= MIN_PRICES_FOR_MEDIAN)
        .select("product_id", (col("lower") + col("upper")).alias("twice_median"))
    )
    price = col("price")
    freight = col("freight_value")
    issue = (
        when(price.isNull() | freight.isNull(), "missing_amount")
        .when((price <= 0) | (freight < 0), "impossible_amount")
        .when(
            2 * to_cents(price) > OUTLIER_FACTOR * col("twice_median"), "price_outlier"
        )
    )
    median_price = (col("twice_median") / 200).alias("median_price")
    return (
        join_lookup(order_items, medians, "product_id", salt_by="order_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            price,
            freight,
            median_price,
            issue.alias("problem"),
        )
        .dropna(subset="problem")
    )


def find_payment_mismatches(
    orders: DataFrame, order_items: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Return delivered orders whose payment total differs from their item total by more than one cent."""
    item_totals = order_items.groupBy("order_id").agg(
        (sum_cents("price") + sum_cents("freight_value")).alias("billed")
    )
    payment_totals = order_payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("paid")
    )
    billed_cents = coalesce("billed", lit(0))
    paid_cents = coalesce("paid", lit(0))
    difference = paid_cents - billed_cents
    issue = (
        when(col("paid").isNull(), "no_payment")
        .when(col("billed").isNull(), "no_items")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.where(is_delivered())
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .where(F.abs(difference) > PAYMENT_TOLERANCE_CENTS)
        .select(
            "order_id",
            to_amount(billed_cents).alias("items_value"),
            to_amount(paid_cents).alias("paid_value"),
            to_amount(difference).alias("difference"),
            issue.alias("problem"),
        )
    )
