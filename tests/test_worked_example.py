"""Tests for the layers and KPIs on a seven-order dataset, with hand-calculated expected values."""

import logging
from datetime import date

from stallbook.plans import board, cleaning, customers, marts, sales
from tests.support.compare import assert_same_rows


def test_days_to_deliver_is_elapsed_time_rounded_down(spark, small_shop):
    orders = sorted(cleaning.silver_orders_clean(spark, small_shop).collect())
    days_by_order = {order.order_id: order.days_to_deliver for order in orders}
    assert days_by_order == {"o1": 1, "o2": 16, "o4": None, "o5": -1, "o6": 5, "o7": 4}
    assert [order.order_id for order in orders if order.is_late] == ["o2"]


def test_order_uses_first_known_payment_type(spark, small_shop):
    assert_same_rows(
        cleaning.silver_payments_clean(spark, small_shop),
        [
            ("o1", "credit_card", 3, 165.0),
            ("o2", "boleto", 1, 88.0),
            ("o4", "credit_card", 1, 44.0),
            ("o6", "debit_card", 1, 0.0),
            ("o7", "credit_card", 2, 66.0),
        ],
    )


def test_order_without_items_yields_one_row_with_defaults(spark, small_shop, caplog):
    with caplog.at_level(logging.INFO, "stallbook"):
        enriched_df = cleaning.silver_orders_enriched(spark, small_shop)
    order = (
        "o5",
        "c4",
        "delivered",
        date(2018, 2, 10),
        "2018-02",
        -1,
        False,
        "manaus",
        "AM",
    )
    assert_same_rows(
        enriched_df.where("order_id = 'o5'"),
        [(*order, "", "", 0.0, 0.0, 0.0, "", "", "", "", 0, 0.0)],
    )
    assert "Stored 7 rows in silver.orders_enriched" in caplog.messages


def test_keeps_only_reviews_with_comments(spark, small_shop):
    assert_same_rows(
        cleaning.silver_reviews_clean(spark, small_shop),
        [("r1", "o1", "5", "ok", "2018-01-04"), ("r3", "o4", "", 'two\n"lines"', "")],
    )


def test_revenue_mart(spark, small_shop):
    assert_same_rows(
        marts.gold_revenue_metrics(spark, small_shop),
        [
            ("2018-01", "health_beauty", "BA", "boleto", 1, 88.0, 88.0, 16.0),
            ("2018-01", "health_beauty", "SP", "credit_card", 1, 110.0, 110.0, 1.0),
            ("2018-01", "toys", "SP", "credit_card", 1, 55.0, 55.0, 1.0),
            ("2018-02", "", "AM", "", 1, 0.0, 0.0, -1.0),
            ("2018-02", "health_beauty", "BA", "credit_card", 1, 66.0, 66.0, 4.0),
            ("2018-03", "", "", "debit_card", 1, 22.0, 22.0, 5.0),
            ("2018-03", "", "SP", "credit_card", 1, 44.0, 44.0, 0.0),
        ],
    )


def test_customer_mart_averages_over_items(spark, small_shop):
    assert_same_rows(
        marts.gold_customer_metrics(spark, small_shop),
        [
            (
                "c1",
                "SP",
                "sao paulo",
                2,
                209.0,
                209 / 3,
                date(2018, 1, 1),
                date(2018, 3, 5),
            ),
            (
                "c2",
                "BA",
                "salvador",
                2,
                154.0,
                77.0,
                date(2018, 1, 15),
                date(2018, 2, 20),
            ),
            ("c4", "AM", "manaus", 1, 0.0, 0.0, date(2018, 2, 10), date(2018, 2, 10)),
            ("c9", "", "", 1, 22.0, 22.0, date(2018, 3, 7), date(2018, 3, 7)),
        ],
    )


def test_seller_mart_treats_null_delivery_days_as_zero(spark, small_shop):
    assert_same_rows(
        marts.gold_seller_metrics(spark, small_shop),
        [
            ("s1", "curitiba", "PR", 3, 220.0, 220 / 3, 22 / 3),
            ("s2", "belem", "PA", 3, 165.0, 55.0, 5 / 3),
            ("", "", "", 1, 0.0, 0.0, -1.0),
        ],
    )


def test_declining_categories(spark, small_shop):
    declines_df = board.kpi_declining_categories(spark, small_shop)
    assert declines_df.collect() == [("health_beauty", "2018-02", 66.0, 198.0, -132.0)]


def test_revenue_change_components_sum_to_total_decline(spark, small_shop):
    components_df = sales.category_change_causes(spark, small_shop).where(
        "year_month = '2018-02'"
    )
    assert_same_rows(
        components_df, [("health_beauty", "2018-02", -132.0, -99.0, 0.0, -33.0)]
    )


def test_repeat_purchase_rate_by_account_and_by_person(spark, small_shop):
    assert board.kpi_repeat_customers(spark, small_shop).collect() == [(2, 4, 50.0)]
    assert customers.repeat_buyers_by_person(spark, small_shop).collect() == [
        (2, 2, 5, 100.0)
    ]


def test_category_share(spark, small_shop):
    assert board.kpi_category_share(spark, small_shop).collect() == [
        ("health_beauty", 264.0, 385.0, 68.57),
        ("", 66.0, 385.0, 17.14),
        ("toys", 55.0, 385.0, 14.29),
    ]


def test_slow_sellers_and_delivery_time_by_seller_state(spark, small_shop):
    assert_same_rows(
        board.kpi_slow_high_revenue_sellers(spark, small_shop),
        [("s1", "PR", 220.0, 22 / 3, 3)],
    )
    states_df = board.kpi_seller_state_delivery(spark, small_shop)
    assert states_df.collect() == [
        ("PR", 3, 220.0, 7.33),
        ("PA", 3, 165.0, 1.67),
        ("", 1, 0.0, -1.0),
    ]


def test_insights_cite_kpis_and_are_saved_as_report(spark, small_shop, tmp_path):
    insights = sorted(
        board.executive_insights(spark, small_shop, str(tmp_path)).collect()
    )
    assert [insight.question for insight in insights] == [1, 2, 3, 4, 5]
    assert "health beauty in 2018-02, from 198.00 to 66.00" in insights[0].finding
    assert "starting with s1" in insights[2].action
    assert "health beauty with 68.6%" in insights[3].finding
    assert "warehouse in PR" in insights[4].action

    report = (tmp_path / "reports" / "executive_insights.md").read_text()
    assert all(
        f"## Insight {insight.question}: {insight.title}" in report
        for insight in insights
    )
    assert "| health\\_beauty | 2018-02 | 66 | 198 | -132 |" in report
