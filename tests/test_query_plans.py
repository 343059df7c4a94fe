"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from stallbook.layers import silver
from stallbook.layers.marketplace import Marketplace
from stallbook.operators import joins, sizes
from stallbook.plans import discover_jobs
from stallbook.sources.scratch import materialize
from stallbook.streaming import revenue
from tests.support import shops
from tests.support.rows import create_df, write_export
from tests.support.settings import changed_settings, treated_as_large


@pytest.fixture
def plan(spark, sample_shop, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""

    def explain_job(job: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with changed_settings(spark, settings):
            discover_jobs()[job](spark, sample_shop).explain()
        return capsys.readouterr().out

    return explain_job


def test_status_filter_is_pushed_down(plan):
    assert "EqualTo(order_status,delivered)" in plan("monthly_revenue_trend")


def test_report_prunes_unused_tables_and_columns(plan):
    plan_text = plan("kpi_repeat_customers")
    assert set(re.findall(r"raw_(\w+)\.parquet", plan_text)) <= {
        "orders",
        "customers",
        "order_items",
    }
    assert "order_purchase_timestamp" not in plan_text and "price" not in plan_text


def test_only_category_translation_has_broadcast_hint(plan):
    (join_key,) = re.findall(r"BroadcastHashJoin \[(\w+)", plan("kpi_category_share"))
    assert join_key == "product_category_name"


def test_each_timestamp_is_parsed_once(plan):
    assert plan("silver_orders_clean").count("try_cast") == 3


@pytest.mark.parametrize("job", ["top_customers", "top_sellers", "kpi_category_share"])
def test_top_n_avoids_global_sort(plan, job):
    plan_text = plan(job)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_top_n_per_group_applies_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_products_per_category"))


@pytest.mark.parametrize(
    "job", ["bronze_items_typed", "bronze_reviews_parsed", "check_order_times"]
)
def test_parsing_avoids_python_udfs_and_shuffles(plan, job):
    assert not re.search("Exchange|Python", plan(job))


def test_skewed_order_join_samples_each_source_once_without_rescanning(
    spark, tmp_path, monkeypatch, capsys
):
    sampled_dfs = []
    monkeypatch.setattr(joins, "some_files", lambda df: sampled_dfs.append(df) or df)
    market = Marketplace(
        spark,
        write_export(
            tmp_path, shops.make_skewed_shop({"raw_order_items": ["order_id"]}, 600)
        ),
    )
    with treated_as_large(spark, hot_key_rows=200):
        silver.enrich_orders(market.bronze).explain()
    plan_text = capsys.readouterr().out
    assert sampled_dfs == [market.orders, market.items]
    assert "salt" in plan_text and plan_text.count("FileScan") == 7


@pytest.fixture
def only_batches_are_small(spark, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_TABLE_BYTES", 10_000)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def has_early_broadcast_semi_join(plan_text: str, column: str) -> bool:
    """Return whether the first join or shuffle after the scan of `column` is a broadcast semi join."""
    above_scan = plan_text[
        : re.search(rf"FileScan parquet \[[^]]*{column}", plan_text).start()
    ]
    return bool(
        re.match(
            "BroadcastHashJoin .*LeftSemi",
            re.findall(r"\w*(?:Join|Exchange) .*", above_scan)[-1],
        )
    )


def test_items_are_filtered_by_seller_before_other_joins(
    spark, sample_shop, only_batches_are_small, capsys
):
    sellers = materialize(create_df(spark, "seller_id string", [("some seller",)]))
    Marketplace(spark, sample_shop).sales_of(
        sellers, *silver.SELLER_LOCATION_COLUMNS
    ).explain()
    assert has_early_broadcast_semi_join(capsys.readouterr().out, "price")


def test_small_item_batch_avoids_full_table_shuffle(
    spark, tmp_path, only_batches_are_small, monkeypatch, capsys
):
    monkeypatch.setattr(
        revenue,
        "add_to_totals",
        lambda tables, name, increments, measures: increments.explain(),
    )
    shop = shops.make_skewed_shop({}, 3_000)
    shop["raw_order_items"] = shop["raw_order_items"][:5]
    discover_jobs()["stream_daily_revenue"](spark, write_export(tmp_path, shop))
    plan_text = capsys.readouterr().out
    assert has_early_broadcast_semi_join(plan_text, "order_status")
    assert has_early_broadcast_semi_join(
        plan_text, r"product_id#\d+,product_category_name"
    )
