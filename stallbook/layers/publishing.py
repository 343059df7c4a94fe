"""Publish Silver and Gold tables as plain Parquet directories at stable paths, for tools that don't use this library.

`gold.revenue_metrics` goes to `<warehouse>/gold.db/revenue_metrics`, following the Spark and Hive layout. The directory
contains exactly the current rows. Each version is staged and then renamed into place, so readers never see a partial
table. The path is missing only between two renames; if a run is interrupted at that point, the next run restores it.
"""

import uuid
from functools import partial

from pyspark.sql.functions import count, lit

from stallbook.functions.money import sum_amounts
from stallbook.layers import gold, silver
from stallbook.reports import revenue
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import COMPRESSION, WarehouseTransaction, Warehouse

# Maps each published table to its revenue column, if any.
PUBLISHED_TABLES = {
    silver.ORDERS_ENRICHED: "total_item_value",
    silver.REVIEWS_CLEAN: None,
    **{mart.table: mart.revenue_column for mart in gold.MARTS},
    revenue.DASHBOARD_CUBE_TABLE: "total_revenue",
}
REPORT_SCHEMA = "table_name string, row_count long, column_names string, revenue double"


def get_table_location(root: str, name: str) -> str:
    layer, table = name.split(".")
    return f"{root}/{layer}.db/{table}"


def rebuild(tables: WarehouseTransaction, bronze: silver.BronzeReader) -> None:
    """Rebuild all tables in `PUBLISHED_TABLES`."""
    silver.refresh(tables, bronze)
    cube = revenue.revenue_cube(tables.read(silver.ORDERS_ENRICHED, hidden=True))
    run_concurrently(
        tables.spark,
        [
            partial(gold.refresh, tables),
            partial(tables.replace, revenue.DASHBOARD_CUBE_TABLE, cube),
        ],
    )


def publish(warehouse: Warehouse) -> list[dict]:
    """Publish the stored tables to their stable paths, then read each back and return its `REPORT_SCHEMA` summary."""
    tables = warehouse.tables()
    staging_paths = {
        name: _generate_table_path(warehouse, name)
        for name in PUBLISHED_TABLES
        if name in tables
    }
    steps = [
        partial(tables.read(name).write.parquet, path, compression=COMPRESSION)
        for name, path in staging_paths.items()
    ]
    run_concurrently(warehouse.spark, steps)
    for name, path in staging_paths.items():
        # Retain the previous version alongside the table's other superseded directories.
        warehouse.storage.swap_in(
            path,
            get_table_location(warehouse.root, name),
            keep_old_at=_generate_table_path(warehouse, name),
        )
    return run_concurrently(
        warehouse.spark,
        [partial(_summarize_table, warehouse, name) for name in staging_paths],
    )


def _generate_table_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/{name.replace('.', '/')}/{uuid.uuid4().hex}"


def _summarize_table(warehouse: Warehouse, name: str) -> dict:
    df = warehouse.spark.read.parquet(get_table_location(warehouse.root, name))
    row_count, total_revenue = df.agg(
        count("*"),
        sum_amounts(PUBLISHED_TABLES[name]) if PUBLISHED_TABLES[name] else lit(None),
    ).first()
    return {
        "table_name": name,
        "row_count": row_count,
        "column_names": ",".join(sorted(df.columns)),
        "revenue": total_revenue,
    }
