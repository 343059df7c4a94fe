"""Small helpers for building and ranking rows."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from stallbook.functions.money import sum_or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. `F.lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few literal rows. Unlike `createDataFrame`, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )


def sum_integer_columns(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, named in `label_col`, with the sum of each integer column (0 if empty)."""
    unioned = union_all(df.withColumn(label_col, lit(name)) for name, df in dfs.items())
    labels = create_literal_df(
        unioned.sparkSession, [{label_col: name} for name in dfs], f"{label_col} string"
    )
    sums = [
        sum_or_zero(name).alias(name) for name in unioned.columns if name != label_col
    ]
    return union_all([unioned, labels]).groupBy(label_col).agg(*sums)


def row_counts(dfs: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, named in `label_col`, with its row_count."""
    return sum_integer_columns(
        {name: df.selectExpr("1 AS row_count") for name, df in dfs.items()}, label_col
    )


def record(**fields) -> Column:
    """Build a struct of named columns or constants, for use with `explode_records`."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(*records: Column) -> Column:
    """Explode each input row into one row per record."""
    return inline(array(*records))


def top_n(sorted_df: DataFrame, n: int, rank_col: str) -> DataFrame:
    """Return the first `n` rows of a sorted DataFrame, numbered from 1 in the leading column `rank_col`.

    Spark plans a sort followed by a limit as a per-task top-k, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(monotonically_increasing_id()))
    return sorted_df.limit(n).select(row_number.alias(rank_col), *sorted_df.columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a filter on `row_number` before the shuffle, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
