"""Tests for reports and data quality checks on small datasets, using hand-calculated values, not reference queries."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from stallbook.plans import discover_jobs, checks, deliveries, loading, marts, sellers
from stallbook.reports import kpis
from stallbook.sources.schemas import SOURCE_SCHEMAS
from tests.support import shops
from tests.support.compare import assert_same_rows, get_selected_params, run_in_parallel
from tests.support.rows import (
    to_csv_text,
    create_df,
    landing_files,
    table,
    write_export,
)

# Expected output of each job for the seven orders in `shops.small`.
EXPECTED_ROWS = {
    "kpi_customers_by_state": [
        ("SP", 1, 209, 209),
        ("BA", 1, 154, 154),
        ("", 1, 22, 22),
        ("AM", 1, 0, 0),
    ],
    "monthly_revenue_trend": [
        ("2018-01", 2, 253, None, 253),
        ("2018-02", 2, 66, -18_700 / 253, 319),
        ("2018-03", 2, 66, 0, 385),
    ],
    "state_order_volume": [
        ("SP", 2, 100 / 3, 1),
        ("BA", 2, 100 / 3, 1),
        ("AM", 1, 100 / 6, 3),
        ("", 1, 100 / 6, 3),
    ],
    "order_value_by_payment_type": [
        ("credit_card", 3, 275, 275 / 3),
        ("boleto", 1, 88, 88),
        ("debit_card", 1, 22, 22),
        ("", 1, 0, 0),
    ],
    "average_delivery_time": [
        ("2018-01", 2, 2, 8.5, 0.5),
        ("2018-02", 2, 2, 1.5, 0),
        ("2018-03", 2, 1, 5, 0),
        ("all", 6, 5, 5, 1 / 6),
    ],
    "seller_late_rate": [("s1", 3, 1, 1 / 3), ("s2", 3, 0, 0)],
    "delivery_vs_review": [(1, 1, 16, 1), (5, 1, 1, 0)],
    "top_customers": [
        (1, "c1", "SP", "sao paulo", 2, 209),
        (2, "c2", "BA", "salvador", 2, 154),
        (3, "c9", "", "", 1, 22),
        (4, "c4", "AM", "manaus", 1, 0),
    ],
    "payment_mix": [
        ("credit_card", 3, 275, 60, 27_500 / 363, 2),
        ("boleto", 1, 88, 20, 8_800 / 363, 1),
        ("debit_card", 1, 0, 20, 0, 1),
    ],
    "top_sellers": [
        (1, "s1", "PR", 3, 220, 22_000 / 385),
        (2, "s2", "PA", 3, 165, 16_500 / 385),
    ],
    "seller_review_scores": [("s2", 1, 5, 0), ("s1", 2, 3, 0.5)],
    "new_vs_returning_revenue": [
        ("2018-01", 2, 0, 253, 0, 0),
        ("2018-02", 0, 1, 0, 66, 100),
        ("2018-03", 0, 1, 0, 44, 100),
    ],
    "seller_turnover_by_month": [
        ("2018-01", 2, 2, 0, 0),
        ("2018-02", 1, 0, 0, 1),
        ("2018-03", 2, 0, 1, 0),
    ],
    "seller_payment_allocation": [
        ("o1", "s1", "2018-01", 110, 110),
        ("o1", "s2", "2018-01", 55, 55),
        ("o2", "s1", "2018-01", 88, 88),
        ("o4", "s2", "2018-03", 44, 44),
        ("o5", "", "2018-02", 0, 0),
        ("o6", "s1", "2018-03", 22, 0),
        ("o7", "s2", "2018-02", 66, 66),
    ],
    "check_keys": [
        ("raw_orders", 7, 0, 7, 0, 0),
        ("raw_order_items", 7, 0, 7, 0, 0),
        ("raw_order_payments", 7, 0, 7, 0, 0),
        ("raw_order_reviews", 3, 0, 3, 0, 0),
        ("raw_customers", 5, 0, 4, 1, 0),
        ("raw_products", 4, 0, 4, 0, 0),
        ("raw_sellers", 2, 0, 2, 0, 0),
        ("raw_category_translation", 2, 0, 2, 0, 0),
    ],
    "check_references": [
        ("raw_order_items", "raw_orders", 7, 0, 0, 0),
        ("raw_order_payments", "raw_orders", 7, 0, 0, 0),
        ("raw_order_reviews", "raw_orders", 3, 0, 0, 0),
        ("raw_orders", "raw_order_items", 7, 0, 1, 1),
        ("raw_orders", "raw_order_payments", 7, 0, 2, 2),
        ("raw_orders", "raw_customers", 7, 0, 1, 1),
        ("raw_order_items", "raw_products", 7, 0, 0, 0),
        ("raw_order_items", "raw_sellers", 7, 0, 0, 0),
        ("raw_products", "raw_category_translation", 4, 1, 1, 1),
    ],
    "check_order_times": [
        ("o4", "no_delivery_time", "delivered"),
        ("o5", "out_of_order", "delivered"),
    ],
    "check_payment_totals": [("o6", 22, 0, -22, "underpaid")],
    "check_revenue_bridge": [
        ("source", 7, 462),
        ("unknown_order", 0, 0),
        ("not_delivered", 1, 77),
        ("missing_amount", 0, 0),
        ("extra_places", 0, 0),
        ("silver", 6, 385),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, small_shop):
    return run_in_parallel(
        lambda job: discover_jobs()[job](spark, small_shop).collect(),
        get_selected_params(request, "job"),
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED_ROWS[job])


def test_supply_gaps_are_measured_against_local_deliveries(spark, tmp_path):
    shop = shops.small() | table(
        "raw_sellers", "seller_id seller_state", ("s1", "PR"), ("s2", "BA")
    )
    assert_same_rows(
        deliveries.regional_supply_gaps(spark, write_export(tmp_path, shop)),
        [
            ("BA", "health_beauty", 2, 0.5, 16, 12),
            ("SP", "health_beauty", 1, 1, 1, -3),
            ("SP", "toys", 1, 1, 1, -3),
        ],
    )


def test_flags_missing_invalid_and_outlier_amounts(spark, tmp_path):
    amounts = [(9, 1), (10, 1), (10, None), (100, 1), (100.01, 1), (0, 1)]
    rows = [
        ("o", item_id, "p", *price_and_freight)
        for item_id, price_and_freight in enumerate(amounts, start=1)
    ]
    shop = table(
        "raw_order_items",
        "order_id order_item_id product_id price freight_value",
        *rows,
    )
    flagged_df = checks.check_item_amounts(spark, write_export(tmp_path, shop))
    assert_same_rows(
        flagged_df.select("order_item_id", "median_price", "problem"),
        [
            (3, 10, "missing_amount"),
            (5, 10, "price_outlier"),
            (6, 10, "impossible_amount"),
        ],
    )


def test_city_spellings_match_only_on_non_empty_normalized_name(spark, tmp_path):
    cities = ["belem"] * 2 + [
        "belèm",
        "Belém / PA",
        "(centro) recife",
        "(centro) recife",
        "(Centro) Recife, PE",
    ]
    cities += ["(norte) manaus", "?", "/", ""]
    shop = table(
        "raw_customers", "customer_id customer_city", *[(city, city) for city in cities]
    )
    assert_same_rows(
        checks.check_place_spellings(spark, write_export(tmp_path, shop)).select(
            "spelling", "usual_spelling"
        ),
        [
            ("belèm", "belem"),
            ("Belém / PA", "belem"),
            ("(Centro) Recife, PE", "(centro) recife"),
        ],
    )


@pytest.mark.parametrize(
    ("days", "qualifies"),
    [
        ([10.0000000001, 10], True),
        ([0.1] * 7, False),
        ([5 / 3, 1, 7 / 3], False),
        ([5 / 3, 4 / 3, 2], False),
    ],
)
def test_top_seller_is_slow_only_if_delivery_days_strictly_exceed_mean(
    spark, days, qualifies
):
    schema = "seller_id string, seller_state string, total_revenue double, avg_delivery_days double, total_orders long"
    mart_df = create_df(
        spark,
        schema,
        [
            (str(i), "SP", 1 if i else 100, avg_days, 1)
            for i, avg_days in enumerate(days)
        ],
    )
    assert kpis.slow_high_revenue_sellers(mart_df).count() == qualifies


def test_duplicate_order_with_different_timestamps_is_counted_once(spark, tmp_path):
    shop = shops.small()
    warehouse_dir = str(tmp_path / "warehouse")
    late_order = shop["raw_orders"][1]
    times = {
        "order_purchase_timestamp": "2017-12-30 00:00:00",
        "order_delivered_customer_date": "2018-01-02 00:00:00",
    }
    shop["raw_orders"] = [late_order, late_order | times]
    files = landing_files(
        *[
            (source, to_csv_text(source, shop[f"raw_{source}"]))
            for source in SOURCE_SCHEMAS
        ]
    )
    loading.bronze_load(spark, write_export(tmp_path / "export", files), warehouse_dir)

    cube_df = marts.dashboard_revenue_cube(spark, warehouse_dir)
    assert_same_rows(
        cube_df.select(
            "year_month", "total_orders", "total_revenue", "late_orders"
        ).distinct(),
        [("2017-12", 1, 88, 0), ("2018-01", 1, 88, 1), (None, 1, 176, 1)],
    )
    assert_same_rows(
        deliveries.delivery_lanes(spark, warehouse_dir),
        [("PR", "BA", 1, 16, 1, 1 / 11)],
    )


def test_allocations_are_within_one_cent_and_sum_to_payment_total(spark, odd_shop):
    paid_cents = Counter()
    shares_by_order = defaultdict(list)
    for payment in shops.odd()["raw_order_payments"]:
        paid_cents[payment["order_id"]] += round(100 * (payment["payment_value"] or 0))
    for row in sellers.seller_payment_allocation(spark, odd_shop).collect():
        shares_by_order[row.order_id].append(
            (max(round(100 * row.items_value), 0), round(100 * row.allocated_value))
        )

    for order_id, shares in shares_by_order.items():
        total = sum(weight for weight, _ in shares)
        assert sum(cents for _, cents in shares) == paid_cents[order_id]
        for weight, cents in shares:
            assert (
                abs(
                    cents
                    - paid_cents[order_id]
                    * (Fraction(weight, total) if total else Fraction(1, len(shares)))
                )
                < 1
            )
