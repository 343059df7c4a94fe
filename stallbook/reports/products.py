"""Product reports: ABC classification, revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from stallbook.functions.money import WIDE_INTEGER, sum_amounts, sum_cents, to_amount
from stallbook.layers.silver import is_delivered
from stallbook.operators.joins import join_lookup
from stallbook.operators.ordered import OrderedGroups
from stallbook.operators.pairs import find_frequent_pairs
from stallbook.operators.rows import top_n_per_group
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.scratch import materialize

# A product qualifies for a class if the cumulative revenue share of higher-ranked products is below this percentage.
CLASS_A_PCT, CLASS_B_PCT = 80, 95


def abc_classification(orders_enriched: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative share of that revenue."""
    cents = col("cents")
    products = (
        orders_enriched.where(col("product_id") != "")
        .groupBy("product_id")
        .agg(sum_cents("total_item_value").alias("cents"))
        .where(cents > 0)
        .withColumn("largest_first", -cents)
    )
    ranked = OrderedGroups.of(
        products, [], ["largest_first", "product_id"]
    ).with_totals(revenue=cents, place=lit(1))
    cumulative_cents = col("revenue_so_far")
    total_cents = col("revenue_total")
    preceding_pct = call_function(
        "div", (cumulative_cents - cents).cast(WIDE_INTEGER) * 100, total_cents
    )
    revenue_class = (
        when(preceding_pct < CLASS_A_PCT, "A")
        .when(preceding_pct < CLASS_B_PCT, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        to_amount(cents).alias("revenue"),
        col("place_so_far").alias("revenue_rank"),
        (cumulative_cents / total_cents).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def top_per_category(orders_enriched: DataFrame, top: int = 3) -> DataFrame:
    """Return the `top` products by revenue for each category and month."""
    group_keys = [CATEGORY_COLUMN, "year_month"]
    products = (
        orders_enriched.where((col("product_id") != "") & (col("year_month") != ""))
        .groupBy(*group_keys, "product_id")
        .agg(
            sum_amounts("total_item_value").alias("revenue"),
            count("*").alias("units"),
            count_distinct("order_id").alias("total_orders"),
        )
    )
    top_products = top_n_per_group(
        products, group_keys, [desc("revenue"), "product_id"], top, "revenue_rank"
    )
    return top_products.select(
        *group_keys, "revenue_rank", "product_id", "revenue", "units", "total_orders"
    )


def basket_pairs(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two delivered orders, with their lift (observed / expected)."""
    order_products = order_items.where(col("product_id").isNotNull()).select(
        "order_id", "product_id"
    )
    delivered = orders.where(is_delivered()).select("order_id")
    delivered_products = join_lookup(
        order_products.distinct(),
        delivered,
        "order_id",
        "semi",
        salt_by="product_id",
        keys_from=order_products,
    )
    basket_items = materialize(delivered_products.toDF("basket", "item"))
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = basket_count * (col("shared_baskets") / col("baskets_a")) / col("baskets_b")
    return (
        find_frequent_pairs(basket_items)
        .withColumn("lift", lift)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift")
    )
