"""Jobs for CSV ingestion into Bronze and the end-to-end refresh of all layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import bronze, evolving, refresh
from stallbook.layers.marketplace import Marketplace
from stallbook.sources.csv_records import split_records
from stallbook.sources.landing import read_files
from stallbook.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    layers: Sequence[str] = refresh.LAYERS,
) -> DataFrame:
    """Rebuild every layer from the CSV files to the board digest, resuming any interrupted run.

    This is the job to schedule. Returns row counts for all 14 tables, plus revenue totals for Silver and the three
    marts, which must all match. Pass `layers` to rebuild only a subset.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    refresh.run(
        warehouse, read_files(spark, data_dir) if "bronze" in layers else None, layers
    )
    return refresh.build_table_report(warehouse.tables())


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the eight Bronze tables from the CSV files and return a load report per source.

    Files with an invalid header and records with too many fields go to `bronze.quarantine` instead of failing the load.
    Short records are padded, and markers such as NA become null. Every source gets a row, even if it has no files.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        bronze.load(tables, read_files(spark, data_dir))
    return bronze.build_load_report(tables)


def bronze_evolving_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the Bronze tables with schema evolution (added or reordered columns) and describe the stored columns.

    Unlike `bronze_load`, this parses each file by its own header and keeps undeclared columns, so a producer can add a
    column before it is declared in the schema. Files missing a declared column are still rejected.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        evolving.load(tables, read_files(spark, data_dir))
    return evolving.describe_columns(tables)


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and records a load would quarantine, with the reason and raw text to report to the producer.

    Writes nothing, so it can validate files before loading. A rejected file yields one row with its full content.
    """
    return bronze.quarantine(split_records(read_files(spark, data_dir)))


def bronze_reviews_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review files, preserving quoted and multi-line comments.

    Free text is a common cause of CSV parsing errors, so this previews what a load would write, with the source file of
    each row.
    """
    return bronze.cast_records(
        split_records(read_files(spark, data_dir), ["order_reviews"]), "order_reviews"
    )


def bronze_items_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order item records to their declared types and count the invalid numeric values in each.

    A price such as '12,50' is cast to null and the item's revenue is lost, so use `bad_numbers` to find the files the
    producer needs to fix.
    """
    records = split_records(read_files(spark, data_dir), ["order_items"])
    return bronze.cast_records_with_error_counts(records, "order_items")


def bronze_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each source column to detect schema drift.

    Returns one row per source and column. A single non-numeric value widens a numeric column to VARCHAR, and a single
    null widens an integer column to FLOAT.
    """
    return bronze.infer_column_types(split_records(read_files(spark, data_dir)))


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of each Bronze table as JSON, to spot-check a load.

    Row selection depends on Spark's read order.
    """
    return bronze.preview(Marketplace(spark, data_dir).bronze_tables())
