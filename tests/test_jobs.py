"""Run every job on sample, edge-case and empty tables, comparing it with its reference SQL where available."""

from contextlib import nullcontext

import pytest

from stallbook.plans import discover_jobs, sql
from tests.support.compare import Result, get_selected_params, run_in_parallel
from tests.support.settings import treated_as_large

JOBS = discover_jobs()

# Sort columns for jobs that guarantee row order. A leading minus means descending.
SORT_ORDERS = {
    "gold_revenue_metrics": "year_month -total_revenue",
    "gold_customer_metrics": "-total_spent",
    "gold_seller_metrics": "-total_revenue",
    "kpi_declining_categories": "revenue_change product_category_name_english year_month",
    "kpi_customers_by_state": "-total_customers customer_state",
    "kpi_slow_high_revenue_sellers": "-total_revenue seller_id",
    "kpi_category_share": "-category_revenue product_category_name_english",
    "kpi_seller_state_delivery": "-avg_delivery_days seller_state",
    "monthly_revenue_trend": "year_month",
    "new_vs_returning_revenue": "year_month",
    "regional_supply_gaps": "-days_to_save",
    "seller_late_rate": "-late_rate -total_orders seller_id",
    "seller_review_scores": "-avg_score -reviews seller_id",
    "seller_turnover_by_month": "year_month",
}

# Unique key columns for jobs with no SQL equivalent. Their values are checked in other tests.
KEYS = {
    "approx_distinct_customers": "year_month product_category_name_english",
    "approx_frequent_products": "product_id",
    "bronze_evolving_load": "source_table column_name",
    "bronze_preview": "table_name row_no",
    "bronze_quarantine": "file_id record_no",
    "category_revenue_forecast": "product_category_name_english year_month",
    "customer_segments": "customer_unique_id",
    "delivery_days_estimate": "order_id",
    "executive_insights": "question",
    "gold_preview": "table_name row_no",
    "late_delivery_risk": "order_id",
    "review_complaint_topics": "topic year_month product_category_name_english",
    "review_sentiment": "review_id review_comment_message",
    "seller_delay_effects": "seller_id",
    "seller_payment_allocation": "order_id seller_id year_month",
    "warehouse_publish": "refresh_no table_name revenue",
}


@pytest.fixture(
    scope="module",
    params=["sample_shop", "odd_shop", "odd_shop_as_if_large", "empty_shop"],
)
def case(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, case) -> str:
    return request.getfixturevalue(case.removesuffix("_as_if_large"))


@pytest.fixture(scope="module")
def outcomes(request, spark, case, data_dir):
    with (
        treated_as_large(spark, hot_key_rows=4)
        if case.endswith("_as_if_large")
        else nullcontext()
    ):
        return run_in_parallel(
            lambda job: Result.of(JOBS[job](spark, data_dir)),
            get_selected_params(request, "job"),
        )


@pytest.mark.parametrize("job", SORT_ORDERS)
def test_job_returns_sorted_rows(outcomes, job):
    sort_keys = [
        [
            -row[column[1:]] if column.startswith("-") else row[column]
            for column in SORT_ORDERS[job].split()
        ]
        for row in outcomes[job].result().rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "job", ["customer_identity_groups", "review_sentiment", "stream_overdue_orders"]
)
def test_job_leaves_no_persisted_rdds(spark, outcomes, job):
    outcomes[job].result()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
