"""Customer spend, retention and segmentation reports. A buyer is a person, who may have multiple accounts."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    lead,
    lit,
    min_by,
    row_number,
    when,
)

from stallbook.functions.money import (
    item_cents,
    percent,
    rounded_percent,
    sum_or_zero,
    to_amount,
)
from stallbook.functions.times import to_month_index, from_month_index
from stallbook.layers.silver import is_delivered
from stallbook.operators.components import connected_components
from stallbook.operators.joins import join_lookup
from stallbook.operators.ordered import ceil_rank_at, compute_order_statistics
from stallbook.operators.rows import explode_records, top_n, record, union_all
from stallbook.reports.grains import BUYER_KEY, join_buyer
from stallbook.sources.scratch import materialize

RFM_MAX_SCORE = 5


def top_customers(customer_metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` rows of the customer mart by total spend."""
    key_columns = ["customer_id", "customer_state", "customer_city"]
    known_customers = customer_metrics.where(col("customer_id") != "").select(
        *key_columns, "total_orders", "total_spent"
    )
    return top_n(
        known_customers.orderBy(desc("total_spent"), *key_columns), limit, "spend_rank"
    )


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of buyers with more than one delivered order."""
    order_counts = (
        join_buyer(orders.where(is_delivered()), customers).groupBy(BUYER_KEY).count()
    )
    is_repeat_buyer = col("count") > 1
    return order_counts.agg(
        count("*").alias("total_buyers"),
        count_if(is_repeat_buyer).alias("repeat_buyers"),
        sum_or_zero(when(is_repeat_buyer, col("count"))).alias("repeat_orders"),
        rounded_percent(count_if(is_repeat_buyer), count("*")).alias(
            "repeat_buyer_pct"
        ),
    )


def cohort_retention(orders_clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    # Deduplicate by buyer and month to keep window partitions small, even for high-volume buyers.
    buyer_months = (
        join_buyer(orders_clean.dropna(subset="year_month"), customers)
        .select(BUYER_KEY, to_month_index("year_month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy(BUYER_KEY)))
    )
    cohort_counts = buyer_months.groupBy("cohort", "month").agg(
        count("*").alias("active_buyers")
    )
    return cohort_counts.select(
        from_month_index("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_buyers",
        first("active_buyers")
        .over(Window.partitionBy("cohort").orderBy("month"))
        .alias("cohort_size"),
    ).withColumn("retention", col("active_buyers") / col("cohort_size"))


def repeat_rate_by_first_delivery(
    orders_clean: DataFrame, customers: DataFrame, within_days: int = 180
) -> DataFrame:
    """Compute the repeat purchase rate `within_days` of a buyer's first order, by whether that order was late.

    Buyers whose first order is too recent for a full observation period are excluded.
    """
    day = col("purchase_date")
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("purchase_date")
    buyer_days = (
        join_buyer(orders_clean.dropna(subset="purchase_date"), customers)
        .groupBy(BUYER_KEY, day)
        .agg(min_by("is_late", "order_id").alias("first_was_late"))
        .withColumns(
            {
                "is_first": row_number().over(buyer_window) == 1,
                "returned": datediff(lead(day).over(buyer_window), day) <= within_days,
            }
        )
    )
    daily_counts = buyer_days.groupBy(day, "first_was_late").agg(
        count_if("is_first").alias("buyers"),
        count_if(col("is_first") & col("returned")).alias("returned"),
    )
    return (
        daily_counts.withColumn(
            "days_left", datediff(F.max(day).over(Window.partitionBy()), day)
        )
        .where((col("days_left") >= within_days) & (col("buyers") > 0))
        .groupBy("first_was_late")
        .agg(
            F.sum("buyers").alias("buyers"), F.sum("returned").alias("returned_buyers")
        )
        .withColumn("return_rate", col("returned_buyers") / col("buyers"))
    )


def new_vs_returning_buyers(
    orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Split monthly buyer counts and revenue into new (first purchase month) and returning buyers."""
    is_new, cents = col("is_new"), col("cents")
    returning_cents = sum_or_zero(when(~is_new, cents))
    return (
        _build_buyer_orders(orders_clean, order_items, customers)
        .groupBy(BUYER_KEY, "year_month")
        .agg(F.sum(cents).alias("cents"))
        .withColumn(
            "is_new",
            row_number().over(Window.partitionBy(BUYER_KEY).orderBy("year_month")) == 1,
        )
        .groupBy("year_month")
        .agg(
            count_if(is_new).alias("new_buyers"),
            count_if(~is_new).alias("returning_buyers"),
            to_amount(sum_or_zero(when(is_new, cents))).alias("new_revenue"),
            to_amount(returning_cents).alias("returning_revenue"),
            percent(returning_cents, F.sum(cents)).alias("returning_pct"),
        )
        .orderBy("year_month")
    )


def _build_buyer_orders(
    orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return orders that have a purchase date and a known buyer, with their item total in `cents`."""
    order_totals = order_items.groupBy("order_id").agg(
        F.sum(item_cents()).alias("cents")
    )
    return join_buyer(
        orders_clean.dropna(subset="purchase_date").join(
            order_totals, "order_id", "left"
        ),
        customers,
    )


def buyer_metrics(
    orders_clean: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Materialize order count and spend per buyer, and add recency in days as of the dataset's latest purchase."""
    buyers = materialize(
        _build_buyer_orders(orders_clean, order_items, customers)
        .groupBy(BUYER_KEY)
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            count("*").alias("total_orders"),
            to_amount(sum_or_zero("cents")).alias("total_spent"),
        )
    )
    as_of_date = buyers.agg(F.max("last_purchase")).first()[0]
    recency = datediff(lit(as_of_date).cast("date"), "last_purchase").alias(
        "recency_days"
    )
    return buyers.select(BUYER_KEY, recency, "total_orders", "total_spent")


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary (RFM) quintile scores from 1 to 5 to the output of `buyer_metrics`.

    A score increases by one for each 20% of buyers with a strictly worse value. Scoring therefore needs only the four
    quintile boundaries, which avoids ranking or joining the buyer rows.
    """
    rfm_metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("total_spent"),
    }
    metric_values = buyers.select(
        explode_records(
            *[
                record(score=name, value=value.cast("double"))
                for name, value in rfm_metrics.items()
            ]
        )
    )
    quintile_ranks = {
        f"border_{quintile}": ceil_rank_at(quintile, RFM_MAX_SCORE)
        for quintile in range(1, RFM_MAX_SCORE)
    }
    boundary_rows = compute_order_statistics(
        metric_values, ["score"], "value", quintile_ranks
    ).collect()
    boundaries = {
        row.score: [row[name] for name in quintile_ranks] for row in boundary_rows
    }
    return buyers.withColumns(
        {
            name: reduce(
                add,
                [
                    (value > boundary).cast("int")
                    for boundary in boundaries.get(name, [])
                ],
                lit(1),
            )
            for name, value in rfm_metrics.items()
        }
    )


def identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts transitively linked by shared buyer IDs, with account and delivered order counts per group."""
    account_buyers = customers.dropna(subset=["customer_id", BUYER_KEY]).select(
        "customer_id", BUYER_KEY
    )
    # Linking each account to its buyer's first account yields the same connected components as linking every pair.
    multi_account_buyers = (
        account_buyers.groupBy(BUYER_KEY)
        .agg(
            F.min("customer_id").alias("first_account"),
            F.max("customer_id").alias("last_account"),
        )
        .where(col("first_account") != col("last_account"))
    )
    links = join_lookup(
        account_buyers, multi_account_buyers, BUYER_KEY, "inner", salt_by="customer_id"
    )
    edges = links.select("customer_id", "first_account").toDF("node", "neighbour")

    account_flags = [
        customers.select("customer_id", lit(True).alias("is_known")),
        orders.where(is_delivered()).select("customer_id", lit(True).alias("is_order")),
    ]
    accounts = materialize(
        union_all(account_flags)
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(count("is_order").alias("orders"), count("is_known").alias("known"))
        .where(col("known") > 0)
        .join(
            connected_components(edges).toDF("customer_id", "component"),
            "customer_id",
            "left",
        )
        .select("customer_id", "orders", "component")
    )
    linked = accounts.dropna(subset="component")
    groups = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_accounts"),
        F.sum("orders").alias("group_orders"),
    )
    singletons = accounts.where(col("component").isNull()).select(
        "customer_id",
        col("customer_id").alias("group_id"),
        lit(1).cast("long").alias("group_accounts"),
        col("orders").alias("group_orders"),
    )
    return singletons.unionByName(
        join_lookup(linked, groups, "component", "inner", salt_by="customer_id").select(
            *singletons.columns
        )
    )
