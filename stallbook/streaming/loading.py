"""Streaming jobs that keep the Bronze, Silver and Gold layers up to date."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stallbook.layers import bronze, changes, refresh
from stallbook.layers.marketplace import Marketplace
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse
from stallbook.streaming.runner import run_stream, reset_checkpoint

CHANGE_FEED = "change_feed"


def ingest_file_stream(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append a stream of CSV files to Bronze, skipping files already recorded in the file log by any type of load."""

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        bronze.append(
            tables, batch.join(tables.read(bronze.FILE_LOG), "file_id", "anti")
        )

    table_specs = {name: (schema, None) for name, schema in bronze.SCHEMAS.items()}
    run_stream(files, warehouse, "arriving_files", table_specs, apply_batch, every)


def merge_change_feed(
    updates: DataFrame,
    warehouse: Warehouse,
    data_dir: str,
    target_tables: Sequence[str] = (),
    every: str | None = None,
) -> None:
    """Merge a stream of order updates into the orders table and propagate them to all stored downstream tables.

    Any Silver and Gold `target_tables` that don't exist yet are built first. Sources missing from the warehouse
    are read from `data_dir`.
    """
    with warehouse.change() as tables:
        setup_tasks = [partial(refresh.build_missing, tables, data_dir, target_tables)]
        if not changes.has_versioned_orders(tables):
            orders = Marketplace(warehouse.spark, data_dir, tables).orders
            setup_tasks.append(partial(changes.store_versioned_orders, tables, orders))
            reset_checkpoint(tables, CHANGE_FEED)
        run_concurrently(warehouse.spark, setup_tasks)

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        changes.apply_updates(tables, data_dir, batch)

    run_stream(updates, warehouse, CHANGE_FEED, {}, apply_batch, every)
