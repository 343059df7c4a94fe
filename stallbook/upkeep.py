"""Warehouse inspection and maintenance commands."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import publishing
from stallbook.operators.merges import (
    MAX_FOLDERS,
    compact_patches,
    compact_fragmented_partitions,
)
from stallbook.operators.rows import create_literal_df, row_counts
from stallbook.sources.warehouse import Warehouse


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register each table as a temporary view, replacing the dot in its name with an underscore.

    The views reflect the current snapshot, so call this again after a job has modified the tables.
    """
    tables = Warehouse(spark, warehouse_dir).tables()
    for name in tables.names():
        tables.read(name).createOrReplaceTempView(name.replace(".", "_"))


def sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Answer a SQL query over the stored tables, which go by names such as gold_revenue_metrics."""
    register_views(spark, warehouse_dir)
    return spark.sql(query)


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the name and row count of every table in the warehouse."""
    tables = Warehouse(spark, warehouse_dir).tables()
    if not tables.names():
        raise LookupError(f"{warehouse_dir} holds no tables.")
    return row_counts(
        {name: tables.read(name) for name in tables.names()}, "table_name"
    ).orderBy("table_name")


def publish(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Copy the current Silver and Gold tables to `<layer>.db/<table>`, where any Parquet reader can open them."""
    return create_literal_df(
        spark,
        publishing.publish(Warehouse(spark, warehouse_dir)),
        publishing.REPORT_SCHEMA,
    )


def compact(
    spark: SparkSession, warehouse_dir: str, max_folders: int = MAX_FOLDERS
) -> DataFrame:
    """Compact patched tables and fragmented partitions, and return the rewritten partitions.

    A partition is fragmented once streams have appended to it more than `max_folders` times.
    """
    with Warehouse(spark, warehouse_dir).change() as tables:
        rewritten = [
            {"table_name": name, "part": partition}
            for name in tables.names()
            for partition in compact_fragmented_partitions(tables, name, max_folders)
        ]
        for name in filter(tables.patches, tables.names()):
            compact_patches(tables, name)
            rewritten += [
                {"table_name": name, "part": partition}
                for partition in tables.parts(name)
            ]
    return create_literal_df(spark, rewritten, "table_name string, part string")


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List folders that are no longer referenced by any table.

    Nothing is deleted. The folders are safe to remove once no job or reader is running.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables, unused = warehouse.tables(), []
    for name in tables.names():
        used = {*tables.folders(name), *tables.patches(name)}
        unused += [
            {"table_name": name, "folder": path}
            for path in warehouse.written(name)
            if path not in used
        ]
    return create_literal_df(spark, unused, "table_name string, folder string")
