"""Bronze layer: ingest raw CSV files into eight typed tables, a file log and a quarantine table."""

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stallbook.functions.money import sum_or_zero
from stallbook.operators.rows import create_literal_df, union_all
from stallbook.session import run_concurrently
from stallbook.sources import csv_records
from stallbook.sources.csv_records import LOADED, TOO_MANY_FIELDS, WRONG_HEADER
from stallbook.sources.schemas import SOURCE_SCHEMAS, TEXT
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import WarehouseTransaction

ORDERS = "bronze.orders"
FILE_LOG = "bronze.file_log"
QUARANTINE = "bronze.quarantine"
# Progress key prefix for the cumulative count of null cells loaded per source.
NULL_CELLS = "null_cells"

SCHEMAS = {
    **{f"bronze.{source}": schema for source, schema in SOURCE_SCHEMAS.items()},
    FILE_LOG: "file_id bigint, source_table string, accepted boolean, rows_loaded bigint, rows_rejected bigint",
    QUARANTINE: "file_id bigint, source_table string, record_no int, reason string, text string",
}


def load(tables: WarehouseTransaction, files: DataFrame) -> None:
    """Overwrite all Bronze tables with the contents of `files`."""
    reset_tables(tables)
    append(tables, files)


def reset_tables(tables: WarehouseTransaction) -> None:
    """Recreate all Bronze tables empty and reset their null counts."""
    for name, schema in SCHEMAS.items():
        tables.create(name, schema)
    for source in SOURCE_SCHEMAS:
        tables.record_progress(f"{NULL_CELLS}.{source}", 0)


def append(tables: WarehouseTransaction, files: DataFrame) -> None:
    """Append the contents of `files` to the Bronze tables.

    The files are read and split into records once. The staged records are partitioned by target table, so each
    downstream write scans only the partitions it needs.
    """
    partition_key = when(col("verdict") == LOADED, col("source_table")).otherwise(
        "not_loaded"
    )
    with staged(
        csv_records.split_records(files).withColumn("share", partition_key),
        tables.spark,
        ["share"],
    ) as records:

        def append_source(source: str) -> None:
            add_rows(
                tables,
                source,
                cast_records(records.where(col("share") == source), source),
            )

        tasks = [
            partial(tables.add, FILE_LOG, file_log(records)),
            partial(
                tables.add,
                QUARANTINE,
                quarantine(records.where(col("share") == "not_loaded")),
            ),
            *[partial(append_source, source) for source in SOURCE_SCHEMAS],
        ]
        run_concurrently(tables.spark, tasks)


def add_rows(tables: WarehouseTransaction, source: str, rows: DataFrame) -> None:
    """Append typed rows to a source's table, counting null cells during the write."""
    table_name = f"bronze.{source}"
    progress_key = f"{NULL_CELLS}.{source}"
    observation = Observation()
    null_count = reduce(
        add, [count_if(isnull(column)) for column in SOURCE_SCHEMAS[source].names]
    )
    # After a change feed merge, the orders table has extra columns, which are null for rows loaded from files.
    tables.add(
        table_name,
        rows.to(tables.schema(table_name)).observe(
            observation, null_count.alias(NULL_CELLS)
        ),
    )
    tables.record_progress(
        progress_key, (tables.progress(progress_key) or 0) + observation.get[NULL_CELLS]
    )


def cast_records(records: DataFrame, source: str) -> DataFrame:
    """Cast a source's loaded records to its declared schema, keeping `file_id`."""
    return csv_records.parse_text_rows(records, source).select(
        "file_id", *csv_records.cast_source_columns(source)
    )


def cast_records_with_error_counts(records: DataFrame, source: str) -> DataFrame:
    """Cast records like `cast_records`, adding `bad_numbers`: the count of non-null numeric fields that fail to cast."""
    cast_failures = [
        (col(field.name).isNotNull() & csv_records.cast_field(field).isNull()).cast(
            "int"
        )
        for field in SOURCE_SCHEMAS[source]
        if field.dataType != TEXT
    ]
    return csv_records.parse_text_rows(records, source).select(
        "file_id",
        *csv_records.cast_source_columns(source),
        reduce(add, cast_failures, lit(0)).alias("bad_numbers"),
    )


def file_log(records: DataFrame) -> DataFrame:
    """Return one row per file with its header validation result and its loaded and rejected record counts."""
    status = col("verdict")
    return records.groupBy("file_id", "source_table").agg(
        bool_and(status != WRONG_HEADER).alias("accepted"),
        count_if(status == LOADED).alias("rows_loaded"),
        count_if(status == TOO_MANY_FIELDS).alias("rows_rejected"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Return rejected files and records with the reason and full raw text, so they can be fixed and resubmitted."""
    return records.where(col("verdict").isin(WRONG_HEADER, TOO_MANY_FIELDS)).select(
        "file_id",
        "source_table",
        "record_no",
        col("verdict").alias("reason"),
        col("record").alias("text"),
    )


def build_load_report(tables: WarehouseTransaction) -> DataFrame:
    """Return load metrics per source: total and rejected files, loaded and rejected rows, and stored null cells."""
    file_metrics_df = tables.read(FILE_LOG).select(
        "source_table",
        lit(1).alias("files"),
        (~col("accepted")).cast("int").alias("files_refused"),
        "rows_loaded",
        "rows_rejected",
    )
    null_counts = [
        {"source_table": source, NULL_CELLS: tables.progress(f"{NULL_CELLS}.{source}")}
        for source in SOURCE_SCHEMAS
    ]
    metric_columns = (
        "files",
        "files_refused",
        "rows_loaded",
        "rows_rejected",
        "null_cells",
    )
    return (
        union_all(
            [
                file_metrics_df,
                create_literal_df(
                    tables.spark, null_counts, "source_table string, null_cells long"
                ),
            ]
        )
        .groupBy("source_table")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer each column's type from its raw values to reveal schema drift.

    VARCHAR if any value is non-numeric; NUMBER if all are non-null integers; otherwise FLOAT.
    """
    inferred_df = infer_field_types(
        csv_records.explode_text_fields(records), "position"
    )
    column_names = csv_records.select_by_source(
        {
            source: lit([name.upper() for name in schema.names])
            for source, schema in SOURCE_SCHEMAS.items()
        }
    )
    return inferred_df.select(
        "source_table",
        get(column_names, "position").alias("column_name"),
        "inferred_type",
        "missing_values",
        "non_numeric_values",
    )


def infer_field_types(fields: DataFrame, key_column: str) -> DataFrame:
    """Compute the `infer_column_types` statistics from one row per field: `source_table`, `key_column` and `text`."""
    text = col("text")
    non_numeric_count = count_if(~text.rlike(csv_records.DECIMAL_PATTERN))
    all_integers = bool_and(text.isNotNull() & text.rlike(csv_records.INTEGER_PATTERN))
    return fields.groupBy("source_table", key_column).agg(
        when(non_numeric_count > 0, "VARCHAR")
        .when(all_integers, "NUMBER")
        .otherwise("FLOAT")
        .alias("inferred_type"),
        count_if(text.isNull()).alias("missing_values"),
        non_numeric_count.alias("non_numeric_values"),
    )


def preview(tables: dict[str, DataFrame], rows: int = 10) -> DataFrame:
    """Return a few rows of each table as JSON, so tables with different schemas fit in one DataFrame.

    The rows are fetched to the driver with `take`, because only then does Spark stop opening files once it has enough.
    """
    spark = next(iter(tables.values())).sparkSession
    tasks = [
        partial(df.select(to_json(struct("*"))).take, rows) for df in tables.values()
    ]
    preview_rows = [
        {"table_name": name, "row_no": row_no, "row_json": row_json}
        for name, sample_rows in zip(tables, run_concurrently(spark, tasks))
        for row_no, (row_json,) in enumerate(sample_rows, start=1)
    ]
    return create_literal_df(
        spark, preview_rows, "table_name string, row_no int, row_json string"
    )
