"""Primary key checks, foreign key checks and column profiling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from stallbook.functions.money import sum_or_zero
from stallbook.operators.rows import (
    explode_records,
    sum_integer_columns,
    create_literal_df,
    record,
    union_all,
)
from stallbook.sources.schemas import AMOUNT, TEXT, WHOLE

PRIMARY_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_order_payments": ["order_id", "payment_sequential"],
    "raw_order_reviews": ["review_id"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_sellers": ["seller_id"],
    "raw_category_translation": ["product_category_name"],
}

# Maps each foreign key column to its (source, target) table pairs.
FOREIGN_KEYS = {
    "order_id": [
        ("raw_order_items", "raw_orders"),
        ("raw_order_payments", "raw_orders"),
        ("raw_order_reviews", "raw_orders"),
        ("raw_orders", "raw_order_items"),
        ("raw_orders", "raw_order_payments"),
    ],
    "customer_id": [("raw_orders", "raw_customers")],
    "product_id": [("raw_order_items", "raw_products")],
    "seller_id": [("raw_order_items", "raw_sellers")],
    "product_category_name": [("raw_products", "raw_category_translation")],
}


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows with a null key column, duplicate keys and keys with conflicting rows in each table."""
    return sum_integer_columns(
        {
            name: _primary_key_metrics(df, PRIMARY_KEYS[name])
            for name, df in tables.items()
        },
        "table_name",
    )


def _primary_key_metrics(df: DataFrame, key_columns: list[str]) -> DataFrame:
    # Only the key and a 64-bit hash of the other columns are shuffled. The hash skips nulls, hence the null flags.
    value_columns = [column for column in df.columns if column not in key_columns]
    row_hash = xxhash64(*value_columns, *[isnull(column) for column in value_columns])
    key_stats = df.groupBy(*key_columns).agg(
        count("*").alias("rows"), (F.min(row_hash) != F.max(row_hash)).alias("differ")
    )
    has_complete_key = reduce(and_, [col(column).isNotNull() for column in key_columns])
    return key_stats.select(
        col("rows").alias("total_rows"),
        when(~has_complete_key, col("rows")).alias("null_key_rows"),
        when(has_complete_key, 1).alias("distinct_keys"),
        when(has_complete_key & (col("rows") > 1), 1).alias("repeated_keys"),
        when(has_complete_key & col("differ"), 1).alias("conflicting_keys"),
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """For each relationship, count rows whose foreign key is null or missing from the target table.

    Counting key values per table checks all relationships on a column with one shuffle and no join.
    """
    return union_all(
        _foreign_key_metrics(tables, column, table_pairs)
        for column, table_pairs in FOREIGN_KEYS.items()
    )


def _foreign_key_metrics(
    tables: dict[str, DataFrame], column: str, table_pairs: list[tuple[str, str]]
) -> DataFrame:
    table_names = sorted({name for pair in table_pairs for name in pair})
    occurrences = union_all(
        tables[name].select(column, lit(True).alias(name)) for name in table_names
    )
    key_counts = occurrences.groupBy(column).agg(
        *[count(name).alias(name) for name in table_names]
    )

    def build_metrics(source: str, target: str) -> Column:
        is_unmatched = col(column).isNotNull() & (col(source) > 0) & (col(target) == 0)
        return record(
            from_table=source,
            to_table=target,
            total_rows=sum_or_zero(source),
            null_rows=sum_or_zero(when(col(column).isNull(), col(source))),
            unmatched_rows=sum_or_zero(when(is_unmatched, col(source))),
            unmatched_keys=count_if(is_unmatched),
        )

    return key_counts.select(
        explode_records(*[build_metrics(*pair) for pair in table_pairs])
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and maximum string length of each column.

    Each table is scanned once. Value counts are partially aggregated before the shuffle.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    cells = union_all(
        df.select(
            explode_records(
                *[
                    _to_typed_cell(columns.index((name, field.name)), field)
                    for field in df.schema
                ]
            )
        )
        for name, df in tables.items()
    )
    is_null = col("text").isNull() & col("whole").isNull() & col("amount").isNull()
    profiles = (
        cells.groupBy("column_no", "text", "whole", "amount")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
            F.max(length("text")).alias("max_length"),
        )
    )
    column_lookup = create_literal_df(
        cells.sparkSession,
        [
            {"column_no": index, "table_name": name, "column_name": column}
            for index, (name, column) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string",
    )
    count_columns = ["total_rows", "null_rows", "distinct_values"]
    return (
        column_lookup.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def _to_typed_cell(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per data type, so numbers are not compared as strings."""
    value = col(field.name)
    field_types = {"text": TEXT, "whole": WHOLE, "amount": AMOUNT}
    typed_values = {
        name: value if field.dataType == dtype else lit(None).cast(dtype)
        for name, dtype in field_types.items()
    }
    return record(column_no=column_index, **typed_values)
