"""Test the full refresh, including failure recovery and reports that read its output tables."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stallbook.layers import gold, refresh
from stallbook.plans import discover_jobs, loading, marts
from stallbook.plans.sql import render_sql
from stallbook.reports import board
from stallbook.sources.schemas import SOURCE_SCHEMAS
from stallbook.sources.warehouse import Warehouse
from tests.support.compare import (
    Result,
    assert_matches_sql,
    assert_same_rows,
    get_selected_params,
    run_in_parallel,
)
from tests.support.rows import write_export

# Reports that read a materialized Silver table or mart when available.
REPORTS = (
    "kpi_declining_categories",
    "kpi_repeat_customers",
    "kpi_customers_by_state",
    "kpi_slow_high_revenue_sellers",
    "kpi_category_share",
    "kpi_seller_state_delivery",
    "monthly_revenue_trend",
    "category_year_over_year",
    "product_revenue_classes",
    "top_customers",
    "top_sellers",
    "dashboard_revenue_cube",
)


class InjectedFailure(Exception):
    pass


def inject_failure_after(monkeypatch, module, step_name: str) -> None:
    """Patch a step to fail after its files are written but before they are published."""
    original_step = getattr(module, step_name)

    def failing_step(*args):
        original_step(*args)
        raise InjectedFailure

    monkeypatch.setattr(module, step_name, failing_step)


@pytest.fixture(scope="module")
def refreshed(spark, odd_shop, tmp_path_factory) -> Warehouse:
    warehouse_dir = str(tmp_path_factory.mktemp("refreshed"))
    loading.full_refresh(spark, odd_shop, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def bronze_as_export(refreshed, tmp_path_factory) -> str:
    """Export the loaded Bronze tables, which may contain missing or duplicate keys."""
    shop = {
        f"raw_{source}": refreshed.read(f"bronze.{source}").toArrow().to_pylist()
        for source in SOURCE_SCHEMAS
    }
    return write_export(tmp_path_factory.mktemp("loaded"), shop)


@pytest.fixture(
    scope="module",
    params=[refresh.LAYERS, ["bronze"]],
    ids=["all_layers", "bronze_only"],
)
def reports(request, spark, odd_shop, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("layers"))
    loading.full_refresh(spark, odd_shop, warehouse_dir, request.param)
    return run_in_parallel(
        lambda job: Result.of(discover_jobs()[job](spark, warehouse_dir)),
        get_selected_params(request, "job"),
    )


def test_null_delivery_days_are_restored_from_stored_silver(spark, odd_shop, tmp_path):
    with Warehouse(spark, str(tmp_path)).change() as tables:
        for source in SOURCE_SCHEMAS:
            tables.replace(
                f"bronze.{source}",
                spark.read.parquet(f"{odd_shop}/raw_{source}.parquet"),
            )
    loading.full_refresh(spark, odd_shop, str(tmp_path), ["silver"])
    assert_matches_sql(
        discover_jobs()["delivery_lanes"](spark, str(tmp_path)),
        "delivery_lanes",
        odd_shop,
    )


def test_refresh_resumed_after_two_failures_matches_clean_run(
    spark, odd_shop, refreshed, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    for module, step, unpublished in (
        (gold, "refresh", gold.REVENUE_MART.table),
        (board, "store_digest", board.DIGEST_TABLE),
    ):
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_failure_after(patch, module, step)
            loading.full_refresh(spark, odd_shop, warehouse.root)
        assert unpublished not in warehouse.tables()

    loading.full_refresh(spark, odd_shop, warehouse.root)
    assert len(list(warehouse.written("bronze.orders"))) == 1
    for table_name in refresh.REVENUE_COLUMNS:
        assert_same_rows(warehouse.read(table_name), refreshed.read(table_name))


def test_refresh_rejects_missing_upstream_or_unknown_layer(spark, odd_shop, tmp_path):
    with pytest.raises(LookupError, match="silver.orders_enriched"):
        loading.full_refresh(spark, odd_shop, str(tmp_path), ["gold"])
    with pytest.raises(ValueError, match="platinum"):
        loading.full_refresh(spark, odd_shop, str(tmp_path), ["platinum"])


def test_gold_preview_returns_stored_rows(spark, refreshed):
    preview = marts.gold_preview(spark, refreshed.root, refreshed.root).collect()
    assert Counter(row.table_name for row in preview) == {
        mart.name: 10 for mart in gold.MARTS
    }
    sellers = [row.asDict() for row in refreshed.read(gold.SELLER_MART.table).collect()]
    assert all(
        json.loads(row.row_json) in sellers
        for row in preview
        if row.table_name == gold.SELLER_MART.name
    )
