"""Tests for streams and incremental merges with multiple batches, late data, duplicates and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from stallbook.layers import bronze, silver
from stallbook.plans import discover_jobs, loading, streams, updates
from stallbook.session import DEFAULT_SETTINGS
from stallbook.sources.exports import stream_export
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import orders, runner
from tests.support import shops
from tests.support.compare import (
    Result,
    assert_matches_sql,
    assert_same_rows,
    get_selected_params,
    run_in_parallel,
)
from tests.support.rows import append_export_file, header, landing_files, write_export

# Streaming source tables for each job.
STREAM_INPUTS = {
    "stream_bronze_load": ["landing_files"],
    "stream_order_state": ["order_updates"],
    "stream_hourly_status": ["order_updates"],
    "stream_overdue_orders": ["order_updates"],
    "stream_daily_revenue": ["raw_order_items"],
    "stream_delivery_review_match": ["order_updates", "raw_order_reviews"],
    "stream_seller_review_alerts": ["raw_order_reviews"],
    "orders_upsert": ["order_updates"],
    "silver_incremental_merge": ["order_updates"],
    "gold_revenue_incremental": ["order_updates"],
    "gold_customer_incremental": ["order_updates"],
    "gold_seller_incremental": ["order_updates"],
}
BATCHES = 3


def delete_last_checkpoint_commit(warehouse_dir: Path) -> None:
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""
    last_commit = max(warehouse_dir.glob("_streams/*/*/commits/[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def update(update_id: int, order: dict, **changes) -> dict:
    timestamp = datetime(2018, 4, update_id)
    return (
        order
        | changes
        | {"update_id": update_id, "changed_at": timestamp, "received_at": timestamp}
    )


@pytest.fixture(scope="module")
def batched(request, spark, tmp_path_factory):
    """Return each job's export directory and final result. The last batch resends some rows from the first."""
    base_dir = tmp_path_factory.mktemp("batched")

    def run_in_batches(job: str) -> tuple[str, Result]:
        shop = shops.odd(seed=1)
        warehouse_dir = base_dir / job / "warehouse"
        data_dir = write_export(
            base_dir / job / "export", shop | dict.fromkeys(STREAM_INPUTS[job], [])
        )
        for name in STREAM_INPUTS[job]:
            Random(0).shuffle(shop[name])
        for batch in range(BATCHES):
            for name in STREAM_INPUTS[job]:
                duplicates = (
                    shop[name][: 10 * BATCHES : BATCHES]
                    if batch == BATCHES - 1 and name != "landing_files"
                    else []
                )
                append_export_file(
                    data_dir, name, shop[name][batch::BATCHES] + duplicates
                )
            result_df = discover_jobs()[job](spark, data_dir, str(warehouse_dir))
            if batch == 1:
                delete_last_checkpoint_commit(warehouse_dir)
        return data_dir, Result.of(result_df)

    return run_in_parallel(run_in_batches, get_selected_params(request, "job"))


def test_partially_failed_batch_is_applied_exactly_once_on_restart(
    spark, odd_shop, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(orders, "add_to_totals", fail)
        streams.stream_hourly_status(spark, odd_shop, str(tmp_path))
    assert Warehouse(spark, str(tmp_path)).read(orders.SEEN_UPDATES).isEmpty()
    assert_matches_sql(
        streams.stream_hourly_status(spark, odd_shop, str(tmp_path)),
        "stream_hourly_status",
        odd_shop,
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    feed = shops.odd()["order_updates"]
    data_dir = write_export(tmp_path / "export", {})
    for batch in range(2):
        append_export_file(data_dir, "order_updates", feed[batch::2])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    orders.count_orders_by_status(
        stream_export(spark, data_dir, "order_updates", bytes_per_batch=1), warehouse
    )
    assert warehouse.tables().progress("order_counts")["last_batch"] == 2
    assert_matches_sql(
        warehouse.read(orders.ORDER_COUNTS), "stream_order_state", data_dir
    )


def test_missing_change_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_updates"):
        streams.stream_order_state(spark, str(tmp_path))


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = write_export(tmp_path / "export", {})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_order_state,
            spark,
            data_dir,
            warehouse.root,
            every="200 milliseconds",
        )
        while not spark.streams.active and not future.done():
            sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_export_file(data_dir, "order_updates", shops.odd()["order_updates"])
            while warehouse.tables().progress("order_counts")["last_batch"] < 1:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), "stream_order_state", data_dir)


def test_landing_files_still_load_after_change_feed_merge(spark, tmp_path):
    shop = shops.small()
    warehouse_dir = str(tmp_path / "warehouse")
    feed = {"order_updates": [update(1, shop["raw_orders"][0])]}
    data_dir = write_export(
        tmp_path / "export",
        feed | landing_files(("orders", f"{header('orders')}\nnew")),
    )
    updates.orders_upsert(spark, data_dir, warehouse_dir)
    streams.stream_bronze_load(spark, data_dir, warehouse_dir)
    merged_df = updates.orders_upsert(spark, data_dir, warehouse_dir)
    assert_same_rows(
        merged_df.select("order_id", "last_update_id"), [("o1", 1), ("new", None)]
    )


def test_file_with_old_mtime_is_processed_and_state_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 1)
    feed = shops.odd()["order_updates"]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    data_dir = write_export(tmp_path / "export", {"order_updates": feed[::2]})
    streams.stream_hourly_status(spark, data_dir, warehouse.root)

    append_export_file(data_dir, "order_updates", feed[1::2])
    os.utime(f"{data_dir}/order_updates.parquet/1.parquet", (1, 1))
    assert_matches_sql(
        streams.stream_hourly_status(spark, data_dir, warehouse.root),
        "stream_hourly_status",
        data_dir,
    )
    assert len(warehouse.tables().folders(orders.SEEN_UPDATES)) == 1


def test_order_becomes_overdue_when_other_orders_advance_stream_time(spark, tmp_path):
    data_dir = write_export(tmp_path / "export", {})
    warehouse_dir = str(tmp_path / "warehouse")
    order = {
        "order_id": "waiting",
        "order_status": "shipped",
        "order_estimated_delivery_date": "2018-04-02 00:00:00",
    }
    steps = [
        (update(1, order), []),
        (update(5, {"order_id": "other"}), [("waiting", 3)]),
        (update(4, order, order_status="delivered"), []),
    ]
    for order_update, expected in steps:
        append_export_file(data_dir, "order_updates", [order_update])
        overdue_df = streams.stream_overdue_orders(spark, data_dir, warehouse_dir)
        assert overdue_df.select("order_id", "days_overdue").collect() == expected


def test_streaming_load_matches_batch_load_and_skips_loaded_files(
    spark, odd_shop, tmp_path
):
    batch_warehouse, stream_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("loaded", "streamed")
    )
    loading.bronze_load(spark, odd_shop, batch_warehouse.root)
    for warehouse in (batch_warehouse, stream_warehouse):
        streams.stream_bronze_load(spark, odd_shop, warehouse.root)
    for name in bronze.SCHEMAS:
        assert_same_rows(stream_warehouse.read(name), batch_warehouse.read(name))


def test_change_feed_is_replayed_after_full_refresh(spark, odd_shop, tmp_path):
    warehouse_dir = str(tmp_path)
    loading.full_refresh(spark, odd_shop, warehouse_dir, ["bronze", "silver"])
    first_merge_df = updates.silver_incremental_merge(spark, odd_shop, warehouse_dir)

    loading.bronze_load(spark, odd_shop, warehouse_dir)
    with pytest.raises(RuntimeError, match="Refresh Silver"):
        updates.silver_incremental_merge(spark, odd_shop, warehouse_dir)
    loading.full_refresh(spark, odd_shop, warehouse_dir, ["silver"])
    assert_same_rows(
        updates.silver_incremental_merge(spark, odd_shop, warehouse_dir), first_merge_df
    )

    merged_df = Warehouse(spark, warehouse_dir).read(silver.ORDERS_ENRICHED)
    loading.full_refresh(spark, odd_shop, warehouse_dir, ["silver"])
    assert_same_rows(
        merged_df, Warehouse(spark, warehouse_dir).read(silver.ORDERS_ENRICHED)
    )


def test_stream_does_not_modify_session_settings(spark, small_shop):
    session = spark.newSession()
    for key in DEFAULT_SETTINGS:
        session.conf.unset(key)
    streams.stream_order_state(session, small_shop)
    assert not any(session.conf.get(key, None) for key in DEFAULT_SETTINGS)
