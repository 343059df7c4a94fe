"""Approximate aggregations using fixed-size sketches, for metrics whose exact value requires shuffling every ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from stallbook.sources.schemas import CATEGORY_COLUMN

CUSTOMER_SKETCHES_TABLE = "gold.customer_sketches"

# 2^14 registers give a standard error under 1% in about 16 KB.
REGISTER_BITS = 14

# Minimum share of total units for a product to be reported.
MIN_UNIT_SHARE = 0.0015
# This many counters bound the estimation error at about 0.02% of total units.
PRODUCT_COUNTERS = 12_000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 64


def customer_sketches(orders_enriched: DataFrame) -> DataFrame:
    """Compute the item row count and a HyperLogLog sketch of customer IDs per month and category."""
    return (
        orders_enriched.where(col("customer_id") != "")
        .groupBy("year_month", CATEGORY_COLUMN)
        .agg(
            count("*").alias("item_rows"),
            hll_sketch_agg("customer_id", REGISTER_BITS).alias("customers"),
        )
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and category; null means "all"."""
    return sketches.cube("year_month", CATEGORY_COLUMN).agg(
        F.sum("item_rows").alias("item_rows"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def frequent_products(order_items: DataFrame) -> DataFrame:
    """Return products whose estimated units reach `MIN_UNIT_SHARE` of all units sold, with those estimates.

    Each task keeps one fixed-size frequent-items sketch, so neither memory nor shuffle size grows with the catalogue.
    """
    max_items_tracked = lit(PRODUCT_COUNTERS)
    partial_sketches = (
        order_items.where(col("product_id").isNotNull())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("product_id"), max_items_tracked
            ).alias("summary"),
            count("*").alias("units"),
        )
    )
    # Merging fails on empty input. Unlike a global aggregate, grouping by a constant skips the merge in empty tasks.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("summary"), max_items_tracked).alias(
            "summary"
        ),
        F.sum("units").alias("total_units"),
    )
    # At most 1 / MIN_UNIT_SHARE products can reach the threshold; double that to allow for estimation error.
    candidates = call_function(
        "approx_top_k_estimate", col("summary"), lit(int(2 / MIN_UNIT_SHARE))
    )
    return (
        merged.select(inline(candidates), "total_units")
        .toDF("product_id", "approx_units", "total_units")
        .where(col("approx_units") >= MIN_UNIT_SHARE * col("total_units"))
    )
