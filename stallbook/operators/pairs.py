"""Find item pairs that co-occur in at least two baskets, without enumerating every pair in each basket.

This is an overlap join with prefix filtering: see Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning" (ICDE 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stallbook.operators.joins import join_lookup
from stallbook.sources.scratch import materialize

# Baskets are split into blocks of about this many items, and each pair of blocks gets its own join key.
ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    lines: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """From distinct (`basket`, `item`) lines, find the item pairs a < b that share two or more baskets.

    Returns item_a, item_b, shared_baskets and each item's basket count, baskets_a and baskets_b. `lines` is read
    several times, so it should be materialized.

    With baskets ranked by size, two items that share two baskets must co-occur in one that is the largest of neither.
    Candidate generation therefore excludes each item's largest basket: items sold once are pruned, and a very
    large basket only pairs items that also appear in a larger one. Each candidate's count can miss at most one
    shared basket, the lower-ranked of its two excluded baskets, which a final lookup checks.
    """
    basket_sizes = lines.groupBy("basket").agg(count("*").alias("size"))
    lines_with_size = join_lookup(
        lines, basket_sizes, "basket", "inner", salt_by="item"
    )
    item_stats = materialize(
        lines_with_size.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .where(col("baskets") >= 2)
    )
    excluded = item_stats.select("item", col("largest.basket").alias("left_out"))
    prefix = join_lookup(lines, excluded, "item", "inner", salt_by="basket").where(
        col("basket") != col("left_out")
    )
    candidates = _count_cooccurrences(
        materialize(prefix.drop("left_out")), items_per_block
    )

    for side, other in ("ab", "ba"):
        side_stats, side_lines = (
            df.toDF(*[f"{name}_{side}" for name in df.columns])
            for df in (item_stats, lines)
        )
        candidates = join_lookup(
            candidates,
            side_stats,
            f"item_{side}",
            "inner",
            salt_by=f"item_{other}",
            keys_from=side_lines,
        )
    a_ranks_lower = col("largest_a") <= col("largest_b")
    probes = candidates.withColumns(
        {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(a_ranks_lower, col("item_b")).otherwise(col("item_a")),
        }
    )
    verified = probes.join(
        lines.withColumn("found", lit(1)), ["basket", "item"], "left"
    )
    support = col("meetings") + coalesce("found", lit(0))
    return verified.select(
        "item_a", "item_b", support.alias("shared_baskets"), "baskets_a", "baskets_b"
    ).where(col("shared_baskets") >= 2)


def _count_cooccurrences(lines: DataFrame, items_per_block: int) -> DataFrame:
    """Count the baskets in which each item pair co-occurs, distributing large baskets across tasks."""
    large_baskets = materialize(
        lines.groupBy("basket")
        .agg(ceil(count("*") / items_per_block).alias("blocks"))
        .where(col("blocks") > 1)
    )
    blocks = (
        join_lookup(lines, large_baskets, "basket", salt_by="item")
        .fillna(1, ["blocks"])
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    # Nearly all baskets fit in a single block, which only needs to be paired with itself.
    pairs = blocks.where(col("blocks") == 1).select(
        col("items").alias("items_a"), col("items").alias("items_b")
    )
    if not large_baskets.isEmpty():
        multi_block = blocks.where(col("blocks") > 1)
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        left = multi_block.select("basket", "block", block_ids, "items").toDF(
            "basket", "block_a", "block_b", "items_a"
        )
        right = multi_block.select("basket", block_ids, "block", "items").toDF(
            "basket", "block_a", "block_b", "items_b"
        )
        pairs = pairs.unionByName(
            left.join(right, ["basket", "block_a", "block_b"]).select(*pairs.columns)
        )
    return (
        pairs.select(
            explode("items_a").alias("item_a"), explode("items_b").alias("item_b")
        )
        .where(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("meetings"))
    )
