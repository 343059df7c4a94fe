"""Resumable full refresh from CSV files through Bronze, Silver and Gold to the board digest."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    substring_index,
    when,
    xxhash64,
)

from stallbook.functions.money import to_amount, to_cents
from stallbook.layers import bronze, changes, gold, silver
from stallbook.layers.marketplace import Marketplace
from stallbook.operators.rows import sum_integer_columns
from stallbook.reports import board
from stallbook.sources.schemas import SOURCE_SCHEMAS
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "digest")
JOB_NAME = "refresh"
# Snapshots of the board digest after each batch of `run_in_batches`.
DIGEST_HISTORY = "gold.board_digest_history"

# Maps each table that a refresh replaces to its revenue column, if any.
REVENUE_COLUMNS = {
    **{f"bronze.{source}": None for source in SOURCE_SCHEMAS},
    silver.ORDERS_ENRICHED: "total_item_value",
    silver.REVIEWS_CLEAN: None,
    **{mart.table: mart.revenue_column for mart in gold.MARTS},
    board.DIGEST_TABLE: None,
}


def run(
    warehouse: Warehouse, files: DataFrame | None, layers: Sequence[str] = LAYERS
) -> None:
    """Rebuild `layers` in order, each from the stored tables of its upstream layer. Only Bronze needs `files`.

    Each layer is committed atomically, together with a progress checkpoint. If an unfinished run over the same files
    and layers left a checkpoint, the layers it completed are skipped.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers {sorted(unknown)}; choose from {LAYERS}.")
    layers = [layer for layer in LAYERS if layer in layers]
    run_key = {
        "layers": layers,
        "files": _fingerprint_files(files) if "bronze" in layers else None,
    }
    checkpoint = warehouse.tables().progress(JOB_NAME)
    resume_at = checkpoint["done"] if checkpoint and checkpoint["run"] == run_key else 0

    for num_completed, layer in enumerate(layers[resume_at:], start=resume_at + 1):
        with warehouse.change() as tables:
            _rebuild_layer(layer, tables, files)
            tables.record_progress(
                JOB_NAME,
                (
                    {"run": run_key, "done": num_completed}
                    if num_completed < len(layers)
                    else None
                ),
            )
        log.info("Published the %s layer of %s", layer, warehouse.root)


def run_in_batches(
    warehouse: Warehouse, data_dir: str, batches: Sequence[DataFrame]
) -> None:
    """Apply each batch of order updates to every layer and append the resulting digest to the history table.

    Batch 0 is the initial state, which is built first if missing. Each batch's tables are committed together with its
    batch number, so an interrupted run resumes at the batch it was processing.
    """
    for batch_id in range(
        warehouse.tables().progress(DIGEST_HISTORY) or 0, len(batches) + 1
    ):
        with scratch_scope(), warehouse.change() as tables:
            if batch_id:
                changes.apply_updates(tables, data_dir, batches[batch_id - 1])
            else:
                build_missing(
                    tables,
                    data_dir,
                    [silver.ORDERS_ENRICHED, *[mart.table for mart in gold.MARTS]],
                )
                board.store_digest(tables)
                if not changes.has_versioned_orders(tables):
                    changes.store_versioned_orders(
                        tables, Marketplace(tables.spark, data_dir, tables).orders
                    )
            digest = tables.read(board.DIGEST_TABLE).select(
                lit(batch_id).alias("batch"), "*"
            )
            (tables.add if batch_id else tables.replace)(DIGEST_HISTORY, digest)
            tables.record_progress(DIGEST_HISTORY, batch_id + 1)


def build_missing(
    tables: WarehouseTransaction, data_dir: str, wanted: Collection[str]
) -> None:
    """Build the Silver and Gold tables in `wanted` that don't exist yet. Multiple marts share a stored Silver table."""
    missing_marts = [
        mart for mart in gold.MARTS if mart.table in wanted and mart.table not in tables
    ]
    if silver.ORDERS_ENRICHED not in tables and (
        len(missing_marts) > 1 or silver.ORDERS_ENRICHED in wanted
    ):
        silver.store_orders_enriched(
            tables, Marketplace(tables.spark, data_dir, tables).bronze
        )
    if len(missing_marts) == 1:
        replace_mart(tables, data_dir, missing_marts[0])
    elif missing_marts:
        gold.refresh(tables, missing_marts)


def replace_mart(tables: WarehouseTransaction, data_dir: str, mart: gold.Mart) -> None:
    """Replace a single mart. Silver is read only once, so it is derived on the fly if it isn't stored."""
    marketplace = Marketplace(tables.spark, data_dir, tables)
    gold.store(tables, mart, marketplace.sales(*mart.details))


def build_table_report(tables: WarehouseTransaction) -> DataFrame:
    """Return row count and revenue per refreshed table. Revenue must reconcile across Silver and the three marts."""
    metrics_by_table = {
        name: tables.read(name)
        .select(lit(1), to_cents(column) if column else lit(0))
        .toDF("row_count", "cents")
        for name, column in REVENUE_COLUMNS.items()
        if name in tables
    }
    has_revenue = col("name").isin(
        [name for name, column in REVENUE_COLUMNS.items() if column]
    )
    return sum_integer_columns(metrics_by_table, "name").select(
        substring_index("name", ".", 1).alias("layer"),
        substring_index("name", ".", -1).alias("table_name"),
        "row_count",
        when(has_revenue, to_amount("cents")).alias("revenue"),
    )


def _rebuild_layer(
    layer: str, tables: WarehouseTransaction, files: DataFrame | None
) -> None:
    match layer:
        case "bronze":
            bronze.load(tables, files)
        case "silver":
            silver.refresh(tables, lambda source: tables.read(f"bronze.{source}"))
        case "gold":
            gold.refresh(tables)
        case "digest":
            board.store_digest(tables)


def _fingerprint_files(files: DataFrame | None) -> list:
    """Fingerprint the input files by id, source table and arrival time, without reading their content."""
    if files is None:
        raise ValueError("The Bronze layer needs files to load.")
    return list(
        files.agg(
            count("*"), bit_xor(xxhash64("file_id", "source_table", "arrived_at"))
        ).first()
    )
