"""Shuffled, stratified training shards that each preserve the source distribution of the corpus.

The rows of each source are ranked in a seeded random order. Row r of n gets the fractional rank (r - 1/2) / n, so every
source is evenly spread between 0 and 1. Sorting by this rank interleaves the sources proportionally, and any contiguous
range of that order, such as a shard or a prefix of one, has the same source distribution as the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.scratch import materialize

# Consecutive slots per shard part. Parts can be written by different tasks.
PART_ROWS = 2**14


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` in it. The struct `row` holds the input.

    Shard sizes differ by at most one row. Both orderings are computed in slices, so a stratum may be of any size. The
    result depends only on the input rows and the `seed`.

    Null is treated as its own stratum. Text, whether null, empty or very long, has no effect, except that rows with
    duplicate or null ids are ordered by a content hash. Duplicate rows each get a slot. All columns are preserved in
    `row`, whatever their names. With fewer rows than shards some shards are empty. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1.")
    # Materialize to get stable row numbers, which distinguish even exact duplicates. Both sorts omit the row payload.
    numbered_df = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            col(stratum_col).alias("stratum"),
            xxhash64(lit(seed), "doc_id").alias("draw"),
            xxhash64(lit(seed), to_json(struct("*"))).alias("tie_break"),
            struct("*").alias("row"),
        )
    )
    ranked_df = _with_row_numbers(
        numbered_df.drop("row"), ["stratum"], ["draw", "tie_break", "row_no"]
    )
    fractional_rank = (col("rows_so_far") - 0.5) / col("rows_total")
    interleaved_df = _with_row_numbers(
        materialize(
            ranked_df.select("row_no", "stratum", fractional_rank.alias("fraction"))
        ),
        [],
        ["fraction", "stratum"],
    )

    position = col("rows_so_far") - 1
    total_rows = col("rows_total")
    shard = _integer_divide(position * num_shards, total_rows)
    slot = position - _integer_divide(
        shard * total_rows + num_shards - 1, lit(num_shards)
    )
    assignments_df = interleaved_df.select(
        "row_no", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return (
        numbered_df.select("row_no", "row")
        .join(assignments_df, "row_no")
        .select("shard", "slot", "row")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    stratum_col: str = "source",
) -> None:
    """Write the result of `assign_shards` as Parquet to a new directory, partitioned by shard.

    Each file holds consecutive slots in order, and a shard's files are ordered by part number. A shard of up to
    `PART_ROWS` rows is written as one file, and larger shards are split across tasks.
    """
    assigned_df = assign_shards(docs, num_shards, seed, stratum_col)
    partitioned_df = assigned_df.repartitionByRange(
        "shard", _integer_divide(col("slot"), lit(PART_ROWS))
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _with_row_numbers(
    rows: DataFrame, group_cols: list[str], order: list[str]
) -> DataFrame:
    return OrderedGroups.of(rows, group_cols, order).with_totals(rows=lit(1)).rows


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
