"""Reconciliation checks for revenue that is dropped, duplicated or uncategorized between Bronze and Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from stallbook.functions.money import item_cents, sum_or_zero, to_amount, to_cents
from stallbook.layers.silver import clean_customers, is_delivered
from stallbook.operators.joins import join_lookup
from stallbook.operators.rows import explode_records, record, union_all
from stallbook.sources.schemas import CATEGORY_COLUMN


def revenue_bridge(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a six-line reconciliation from the total value of source items to Silver revenue.

    Items of unknown or undelivered orders are dropped, items with a missing amount are valued at 0, and the
    rest are duplicated for each additional customer location (join fan-out).
    """
    source_cents = coalesce(to_cents("price"), lit(0)) + coalesce(
        to_cents("freight_value"), lit(0)
    )
    item_totals = order_items.groupBy(
        "order_id", item_cents().isNotNull().alias("complete")
    ).agg(count("*").alias("rows"), F.sum(source_cents).alias("cents"))
    location_counts = (
        clean_customers(customers)
        .groupBy("customer_id")
        .agg(count("*").alias("places"))
    )
    known_orders = join_lookup(
        orders, location_counts, "customer_id", salt_by="order_id"
    ).select(
        "order_id",
        coalesce(is_delivered(), lit(False)).alias("delivered"),
        coalesce("places", lit(1)).alias("places"),
    )
    delivered = col("delivered")
    complete = col("complete")
    # Multiplier applied to each item row per reconciliation line; null excludes the row.
    weights = {
        "source": lit(1),
        "unknown_order": when(delivered.isNull(), 1),
        "not_delivered": when(~delivered, 1),
        "missing_amount": when(delivered & ~complete, 1),
        "extra_places": when(delivered & complete, col("places") - 1),
        "silver": when(delivered & complete, col("places")),
    }

    def build_line(name: str, weight: Column) -> Column:
        amount = to_amount(sum_or_zero(weight * col("cents")))
        return record(
            line=name, item_rows=sum_or_zero(weight * col("rows")), amount=amount
        )

    return item_totals.join(known_orders, "order_id", "left").select(
        explode_records(*[build_line(*entry) for entry in weights.items()])
    )


def untranslated_categories(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    category_translation: DataFrame,
) -> DataFrame:
    """Return source categories missing an English translation, with their product counts and delivered revenue."""
    category_key = "product_category_name"
    translations = category_translation.where(col(CATEGORY_COLUMN).isNotNull())
    untranslated_products = products.join(translations, category_key, "anti").select(
        "product_id", category_key
    )
    delivered_sales = (
        join_lookup(
            order_items,
            untranslated_products,
            "product_id",
            "inner",
            salt_by="order_id",
        )
        .groupBy("order_id", category_key)
        .agg(count("*").alias("item_rows"), F.sum(item_cents()).alias("cents"))
        .join(orders.where(is_delivered()), "order_id", "semi")
    )
    return (
        union_all([untranslated_products, delivered_sales])
        .groupBy(category_key)
        .agg(
            count_if(isnull("item_rows")).alias("products"),
            sum_or_zero("item_rows").alias("item_rows"),
            to_amount(sum_or_zero("cents")).alias("revenue"),
        )
    )
