"""Tests that refreshes keep shuffle volume low and that the optimizations involved do not change results."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stallbook.layers import changes, gold, order_marks, publishing, refresh, silver
from stallbook.layers.marketplace import Marketplace
from stallbook.operators import joins, sizes
from stallbook.reports import revenue
from stallbook.sources.scratch import materialize
from stallbook.sources.warehouse import Warehouse
from tests.support import shops
from tests.support.compare import assert_same_rows
from tests.support.rows import table, write_export
from tests.support.settings import changed_settings, treated_as_large

ORDERS, ITEMS = 3_000, 9_000


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle records written, according to the Spark event log."""
    job_tag = uuid.uuid4().hex
    stage_ids = set()
    shuffled_rows = 0
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local*")
    start_offset = log_path.stat().st_size
    spark.sparkContext.setLocalProperty("step", job_tag)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("step", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event":"SparkListenerJobStart"')
                and job_tag.encode() in line
            ):
                stage_ids.update(json.loads(line)["Stage IDs"])
            elif line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task = json.loads(line)
                if task["Stage ID"] in stage_ids and "Task Metrics" in task:
                    shuffled_rows += task["Task Metrics"]["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
    assert stage_ids
    return shuffled_rows


@pytest.fixture(scope="module")
def uniform_shop(tmp_path_factory) -> str:
    """Write an export with many orders from one customer in one month, each with three items of the same product."""
    shop = shops.small()
    order = shop["raw_orders"][0]
    item = shop["raw_order_items"][0]
    shop["raw_orders"] = [
        order | {"order_id": f"order {index}"} for index in range(ORDERS)
    ]
    shop["raw_order_items"] = [
        item | {"order_id": f"order {index % ORDERS}"} for index in range(ITEMS)
    ]
    return write_export(tmp_path_factory.mktemp("uniform"), shop)


@pytest.fixture(scope="module")
def market(spark, uniform_shop) -> Marketplace:
    return Marketplace(spark, uniform_shop)


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_TABLE_BYTES", 0)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_rebuild_shuffles_items_and_orders_only_for_joins(spark, market, tmp_path):
    tables = Warehouse(spark, str(tmp_path)).tables()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # Items are joined to products, sellers and orders. Orders are joined to customers, then to payments and items.
        assert (
            count_shuffled_rows(
                spark, lambda: publishing.rebuild(tables, market.bronze)
            )
            < 3 * ITEMS + 2.1 * ORDERS
        )
    for name in (revenue.DASHBOARD_CUBE_TABLE, *[mart.table for mart in gold.MARTS]):
        assert {row.total_orders for row in tables.read(name).collect()} == {ORDERS}


def test_warehouse_files_use_zstd_and_published_table_excludes_order_marks(
    spark, market, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.change() as tables:
        silver.store_orders_enriched(tables, market.bronze)
    publishing.publish(warehouse)
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert pq.read_table(
        tmp_path / "silver.db" / "orders_enriched"
    ).column_names == list(silver.ENRICHED_COLUMNS)


def test_order_mark_counts_match_distinct_counts_with_duplicate_blank_or_null_keys(
    spark, tmp_path
):
    shop = shops.odd()
    delivered = [
        order for order in shop["raw_orders"] if order["order_status"] == "delivered"
    ]
    shop["raw_orders"] += [
        *delivered[:10],
        *[
            order | {"order_purchase_timestamp": "2016-01-01 00:00:00"}
            for order in delivered[10:20]
        ],
        *[
            order | {"order_estimated_delivery_date": "2001-01-01 00:00:00"}
            for order in delivered[20:30]
        ],
        *[delivered[0] | {"order_id": order_id} for order_id in (None, "")],
    ]
    shop["raw_sellers"] += [
        seller | {"seller_city": city}
        for seller in shop["raw_sellers"][:5]
        for city in (None, "")
    ]
    sales_df = materialize(
        silver.enrich_orders(
            Marketplace(spark, write_export(tmp_path, shop)).bronze, marks=True
        )
    )
    assert {row[0] for row in sales_df.select(order_marks.OPENS_ORDER).collect()} == {
        True,
        False,
        None,
    }
    for build in (revenue.revenue_cube, *[mart.build for mart in gold.MARTS]):
        assert_same_rows(build(sales_df), build(sales_df.drop(*order_marks.MARKS)))


def make_cancellations(market: Marketplace):
    """Build a cancellation update for every hundredth order."""
    changed_at = lit("2018-04-01").cast("timestamp_ntz")
    update_columns = {
        "order_status": lit("canceled"),
        "update_id": lit(1).cast("long"),
        "changed_at": changed_at,
    }
    return materialize(
        market.orders.where(col("order_id").endswith("11")).withColumns(update_columns)
    )


def test_merge_shuffles_few_unchanged_orders(spark, market, nothing_is_broadcast):
    updates_df = make_cancellations(market)
    assert (
        count_shuffled_rows(
            spark,
            lambda: changes.merge_order_updates(market.orders, updates_df).collect(),
        )
        < ORDERS / 5
    )


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_exclude_by_keys_matches_anti_join_at_any_filter_saturation(
    spark, monkeypatch, nothing_is_broadcast, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    key_expr = "CASE id % 500 WHEN 0 THEN NULL WHEN 10 THEN '' ELSE md5(string(id % 500)) END AS key"
    df = materialize(spark.range(2_000).selectExpr("id", key_expr))
    excluded_df = df.where("id % 10 = 0")
    assert_same_rows(
        joins.exclude_by_keys(df, excluded_df, "key", salt_by="id"),
        df.join(excluded_df, "key", "anti"),
    )


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_filter_by_keys_matches_semi_join_at_any_filter_saturation(
    spark, monkeypatch, nothing_is_broadcast, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    df = materialize(spark.range(2_000).selectExpr("id % 500 AS key", "id"))
    included_df = df.where("id % 10 = 0")
    assert_same_rows(joins.filter_by_keys(df, included_df, "key"), included_df)


def test_batch_too_large_to_broadcast_does_not_shuffle_full_table_or_month(
    spark, uniform_shop, market, tmp_path, nothing_is_broadcast
):
    tables = Warehouse(spark, str(tmp_path)).tables()
    updates_df = make_cancellations(market)
    refresh.build_missing(tables, uniform_shop, [mart.table for mart in gold.MARTS])
    changes.store_versioned_orders(tables, market.orders)
    assert (
        count_shuffled_rows(
            spark, lambda: changes.apply_updates(tables, uniform_shop, updates_df)
        )
        < ORDERS
    )
    for mart in gold.MARTS:
        assert [row.total_orders for row in tables.read(mart.table).collect()] == [
            ORDERS - ORDERS // 100
        ]


def test_month_filter_uses_broadcast_join(spark, tmp_path, capsys):
    purchase_timestamps = {
        "january": "2025-01-31 23:59:59",
        "february": "2025-02-01 00:00:00",
        "undated": None,
    }
    orders = [
        (order_id, "delivered", timestamp)
        for order_id, timestamp in purchase_timestamps.items()
    ]
    data_dir = write_export(
        tmp_path,
        table("raw_orders", "order_id order_status order_purchase_timestamp", *orders),
    )
    months_df = materialize(
        spark.sql("SELECT explode(array('2025-01', '2025-01', '')) AS year_month")
    )
    with treated_as_large(spark, joins.HOT_KEY_ROWS):
        sales_df = (
            Marketplace(spark, data_dir)
            .sales_of(months_df)
            .select("order_id", "year_month")
        )
        sales_df.explain()
        assert_same_rows(sales_df, [("january", "2025-01"), ("undated", "")])
    assert any(
        "BroadcastHashJoin" in line and "year_month" in line
        for line in capsys.readouterr().out.splitlines()
    )
