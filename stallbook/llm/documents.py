"""Shared helpers for document tables, which only need the columns `doc_id` and `text`.

Both columns are nullable, ids need not be unique, and extra columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids.

    Rows with the same id and the same text share a key.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `key` and `text`, both non-null."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `key` and a `row` struct of all input columns, which avoids name collisions with operator columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `stop`) ranges into a sorted `spans` array per `key`.

    `extra_aggs` are additional aggregate expressions. Ranges are deduplicated during aggregation, so duplicate rows for
    a key use no extra memory. Starts and stops are sorted independently, and a gap occurs wherever the next start is
    greater than the current stop.
    """
    grouped = spans.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("ranges"), *extra_aggs
    )
    sorted_bounds = {
        f"{bound}s": sort_array(f"ranges.{bound}") for bound in ("start", "stop")
    }
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("stops", i - 1))
    )
    merged_stops = F.filter(
        "stops", lambda stop, i: coalesce(get("starts", i + 1) > stop, lit(True))
    )
    merged = zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return (
        grouped.withColumns(sorted_bounds)
        .withColumn("spans", merged)
        .drop("ranges", "starts", "stops")
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans produced by `merge_spans`."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
