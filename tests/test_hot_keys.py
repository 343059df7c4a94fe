"""Data skew tests: one key holds a third of the rows, and the session is scaled down to simulate a large cluster.

Size-based broadcast joins and AQE skew join handling are disabled. Results must be complete, and no task may
read far more shuffle rows than the median task in its stage.
"""

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count

from stallbook.plans import discover_jobs, sql
from tests.support import shops
from tests.support.compare import (
    Result,
    assert_matches_sql,
    get_selected_params,
    run_in_parallel,
)
from tests.support.rows import write_export
from tests.support.settings import changed_settings, treated_as_large

ORDERS, PARTITIONS = 12_000, 32
# A hot key holds a third of the orders; in the items table it has three times as many rows.
MAX_ROWS_PER_TASK = ORDERS // 3 - 1
# A task may read MAX_SKEW times the median row count, plus the rows of a key below the salting threshold.
MAX_SKEW, HOT_KEY_ROWS = 3, 1_000

SCALED_DOWN_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}

HOT_COLUMNS = {
    "parties": {
        "raw_orders": ["customer_id"],
        "order_updates": ["customer_id"],
        "raw_order_items": ["product_id", "seller_id"],
        "raw_customers": ["customer_unique_id"],
    },
    "order": dict.fromkeys(
        ["raw_order_items", "raw_order_payments", "order_updates"], ["order_id"]
    ),
    "reviews": {
        "raw_order_reviews": ["order_id", "review_id"],
        "raw_customers": ["customer_id"],
    },
    "copies": dict.fromkeys(
        ["raw_order_items", "raw_order_payments", "raw_order_reviews", "order_updates"],
        [],
    ),
    "everything": {
        "raw_orders": ["customer_id"],
        "order_updates": ["customer_id", "order_id"],
        "raw_order_items": ["product_id", "seller_id", "order_id"],
        "raw_order_payments": ["order_id"],
        "raw_order_reviews": ["order_id", "review_id"],
        "raw_customers": ["customer_unique_id", "customer_id"],
    },
}

CASES = (
    "parties/gold_seller_metrics",
    "parties/gold_customer_incremental",
    "parties/gold_seller_incremental",
    "parties/dashboard_revenue_cube",
    "parties/customer_rfm",
    "parties/delivery_days_estimate",
    "parties/product_basket_pairs",
    "parties/seller_rolling_late_rate",
    "parties/stream_daily_revenue",
    "order/seller_payment_allocation",
    "order/gold_revenue_metrics",
    "order/check_payment_totals",
    "order/order_status_history",
    "order/stream_order_state",
    "reviews/delivery_vs_review",
    "reviews/seller_review_scores",
    "reviews/state_order_volume",
    "copies/gold_seller_metrics",
    "copies/check_item_amounts",
    "copies/stream_hourly_status",
)
# Jobs without a dedicated case run against the export that combines all hot keys.
OTHER_JOBS = sorted(discover_jobs().keys() - {case.split("/")[1] for case in CASES})


def exceeds_median(rows: list[int]) -> bool:
    return max(rows) > min(MAX_SKEW * median(rows) + HOT_KEY_ROWS, MAX_ROWS_PER_TASK)


def exceeds_even_share(rows: list[int]) -> bool:
    """Detect skew in jobs that shuffle individual cells, or whose writes have so many tasks that the median is tiny."""
    return max(rows) > MAX_SKEW * sum(rows) / PARTITIONS + HOT_KEY_ROWS


def find_skewed_stages(
    spark, is_skewed: Callable[[list[int]], bool] = exceeds_median
) -> dict[str, list[str]]:
    """Describe the stages with skewed shuffle reads in the event log, grouped by the `case` local property."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local*")
    case_by_stage = {}
    shuffle_reads = defaultdict(list)
    skewed_stages = defaultdict(list)
    with event_log.open() as lines:
        for line in lines:
            if (
                line.startswith('{"Event":"SparkListenerJobStart"')
                and '"case":' in line
            ):
                job = json.loads(line)
                case_by_stage |= dict.fromkeys(
                    job["Stage IDs"], job["Properties"]["case"]
                )
            elif case_by_stage and line.startswith('{"Event":"SparkListenerTaskEnd"'):
                task = json.loads(line)
                rows = (
                    task.get("Task Metrics", {})
                    .get("Shuffle Read Metrics", {})
                    .get("Total Records Read", 0)
                )
                if rows:
                    shuffle_reads[task["Stage ID"]].append(rows)
    for stage, rows in shuffle_reads.items():
        if is_skewed(rows):
            skewed_stages[case_by_stage.get(stage)].append(
                f"{max(rows)} of {sum(rows)} rows against a median of {median(rows)}"
            )
    return skewed_stages


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> dict[str, str]:
    return {
        name: write_export(
            tmp_path_factory.mktemp(name),
            shops.make_skewed_shop(hot_columns, ORDERS),
            files=8,
        )
        for name, hot_columns in HOT_COLUMNS.items()
    }


def run_cases(
    spark,
    exports: dict[str, str],
    cases: list[str],
    is_skewed: Callable[[list[int]], bool],
):
    def run_case(case: str) -> Result:
        export, job = case.split("/")
        spark.sparkContext.setLocalProperty("case", case)
        return Result.of(discover_jobs()[job](spark, exports[export]))

    with changed_settings(spark, SCALED_DOWN_CLUSTER_SETTINGS), treated_as_large(
        spark, HOT_KEY_ROWS
    ):
        return run_in_parallel(run_case, cases), find_skewed_stages(spark, is_skewed)


def assert_complete_without_skew(outcomes, exports: dict[str, str], case: str) -> None:
    (export, job), (results, skewed_stages) = case.split("/"), outcomes
    result = results[case].result()
    if job in sql.names():
        assert_matches_sql(result, job, exports[export])
    assert skewed_stages[case] == []


@pytest.fixture(scope="module")
def outcomes(request, spark, exports):
    return run_cases(
        spark, exports, get_selected_params(request, "case"), exceeds_median
    )


@pytest.fixture(scope="module")
def other_outcomes(request, spark, exports):
    return run_cases(
        spark,
        exports,
        [f"everything/{job}" for job in get_selected_params(request, "job")],
        exceeds_even_share,
    )


@pytest.mark.parametrize("case", CASES)
def test_job_handles_hot_keys_without_skew_or_data_loss(outcomes, exports, case):
    assert_complete_without_skew(outcomes, exports, case)


def test_both_skew_checks_flag_window_partitioned_by_hot_key(spark, exports):
    def run_case(case: str) -> None:
        spark.sparkContext.setLocalProperty("case", case)
        orders = spark.read.parquet(f"{exports['parties']}/raw_orders.parquet")
        orders.select(count("*").over(Window.partitionBy("customer_id"))).collect()

    with changed_settings(spark, SCALED_DOWN_CLUSTER_SETTINGS):
        run_in_parallel(run_case, ["plain window"])
    assert find_skewed_stages(spark, exceeds_median)["plain window"]
    assert find_skewed_stages(spark, exceeds_even_share)["plain window"]
