"""Evaluate models on held-out orders, comments and months, or against a closed-form solution."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from stallbook.layers.marketplace import Marketplace
from stallbook.models import effects, forecast, ridge, segments, topics
from stallbook.plans import customers, deliveries, reviews, sales
from stallbook.plans.sql import render_sql
from stallbook.sources.schemas import CATEGORY_COLUMN
from tests.support import shops
from tests.support.compare import assert_same_rows, query
from tests.support.rows import create_df, table, write_export

CUTOFF = "2025-01-01"


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def timed_orders(data_dir: str, columns: str, condition: str) -> list[tuple]:
    from_clause = f"FROM ({render_sql('timed_orders')}) JOIN ({render_sql('silver_orders_clean')}) USING (order_id)"
    return query(
        data_dir,
        f"SELECT {columns} {from_clause} WHERE days_to_deliver IS NOT NULL AND {condition}",
    ).rows


def test_ridge_matches_dense_solution(spark):
    rng = np.random.default_rng(0)
    kinds = rng.choice(["a", "b", None], 200)
    sizes = rng.normal(5, 2, 200)
    labels = (kinds == "a") * 3 + sizes + rng.normal(size=200)
    df = create_df(
        spark, "kind string, size double, label double", list(zip(kinds, sizes, labels))
    )

    design = np.column_stack(
        [
            np.ones(200),
            *[kinds == kind for kind in set(kinds)],
            (sizes - 5) / sizes.std(),
        ]
    )
    weights = np.linalg.solve(
        design.T @ design + np.diag([0, 4, 4, 4, 4]), design.T @ labels
    )
    predicted = df.select(
        ridge.fit_ridge(df, "label", ["kind"], ["size"], prior_rows=4)
    ).collect()
    assert np.ravel(predicted) == pytest.approx(design @ weights)


def test_ridge_fits_each_level_of_high_cardinality_feature(spark):
    means = {f"state{i}": 10.0 * (-1) ** i for i in range(200)}
    df = create_df(
        spark,
        "state string, size double, label double",
        [(state, 1, means[state]) for state in means] * 50,
    )
    predicted = df.select(
        "state", ridge.fit_ridge(df, "label", ["state"], ["size"], prior_rows=1)
    )
    assert dict(predicted.collect()) == pytest.approx(means, abs=1)


def test_slow_second_seller_increases_delivery_estimate(spark, tmp_path):
    history = [
        (f"{seller}{n}", "2024-06-01", day, [seller])
        for seller, day in (("a", 3), ("b", 21))
        for n in range(40)
    ]
    cases = [
        *history,
        ("alone", "2025-06-01", 3, ["a"]),
        ("together", "2025-06-01", 3, ["a", "b"]),
    ]
    orders = [
        (order_id, "delivered", f"{date} 00:00:00", f"{date[:8]}{day:02} 00:00:00")
        for order_id, date, day, _ in cases
    ]
    items = [
        (order_id, item_id, seller)
        for order_id, _, _, sellers in cases
        for item_id, seller in enumerate(sellers, 1)
    ]
    shop = table(
        "raw_orders",
        "order_id order_status order_purchase_timestamp order_delivered_customer_date",
        *orders,
    )
    shop |= table("raw_order_items", "order_id order_item_id seller_id", *items)
    estimates = deliveries.delivery_days_estimate(spark, write_export(tmp_path, shop))
    predicted_days = dict(estimates.select("order_id", "predicted_days").collect())
    # The two sellers take 2 and 20 days, and each seller's estimate is shrunk towards the overall mean.
    assert predicted_days["alone"] < 4 and predicted_days["together"] > (2 + 20) / 2


@pytest.mark.parametrize(
    ("shop", "error_ratio"), [("sample_shop", 0.9), ("large_shop", 0.8)]
)
def test_delivery_estimate_beats_median_baseline(request, spark, shop, error_ratio):
    data_dir = request.getfixturevalue(shop)
    _, actual, predicted = map(
        np.array, zip(*deliveries.delivery_days_estimate(spark, data_dir).collect())
    )
    median = np.median(
        timed_orders(
            data_dir, "days_to_deliver", f"greatest(bought, arrived) < '{CUTOFF}'"
        )
    )
    assert predicted.min() >= 0
    assert (
        np.abs(predicted - actual).mean()
        <= error_ratio * np.abs(median - actual).mean()
    )


@pytest.mark.parametrize(
    ("shop", "min_area"), [("sample_shop", 0.62), ("large_shop", 0.70)]
)
def test_late_risk_ranks_late_orders_higher_and_is_calibrated(
    request, spark, shop, min_area
):
    _, is_late, probabilities = zip(
        *deliveries.late_delivery_risk(spark, request.getfixturevalue(shop)).collect()
    )
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert area_under_roc(probabilities, is_late) >= min_area
    assert np.mean(probabilities) == pytest.approx(np.mean(is_late), abs=0.05)


@pytest.mark.parametrize(
    ("job", "outcome", "condition"),
    [
        (deliveries.delivery_days_estimate, "days_to_deliver", "true"),
        (deliveries.late_delivery_risk, "is_late", "promised IS NOT NULL"),
    ],
)
def test_predictions_cover_all_holdout_orders_without_leakage(
    spark, odd_shop, tmp_path, job, outcome, condition
):
    predictions = job(spark, odd_shop)
    holdout = timed_orders(
        odd_shop, f"order_id, {outcome}", f"bought >= '{CUTOFF}' AND {condition}"
    )
    assert_same_rows(predictions.select("order_id", outcome), holdout)

    shop = shops.odd()
    post_purchase_columns = (
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    for row in shop["raw_orders"] + shop["raw_order_items"]:
        if row["order_id"] in dict(holdout):
            row |= dict.fromkeys(
                [*post_purchase_columns, "shipping_limit_date"], "2030-01-01 00:00:00"
            )
    assert_same_rows(
        job(spark, write_export(tmp_path, shop)).drop(outcome),
        predictions.drop(outcome),
    )


@pytest.mark.parametrize(
    ("shop", "few_states"), [("sample_shop", 256), ("odd_shop", 256), ("odd_shop", 1)]
)
def test_seller_effects_match_dense_solution(request, spark, shop, few_states):
    data_dir = request.getfixturevalue(shop)
    observations = query(
        data_dir,
        f"""SELECT DISTINCT order_id, seller_id, customer_state, o.days_to_deliver
        FROM ({render_sql("sales")}) JOIN ({render_sql("silver_orders_clean")}) o USING (order_id)
        WHERE seller_id <> '' AND o.days_to_deliver IS NOT NULL""",
    )
    _, sellers, states, days = map(np.array, zip(*observations.rows))
    seller_ids, counts = np.unique(sellers, return_counts=True)
    design = np.hstack(
        [sellers[:, None] == seller_ids, states[:, None] == np.unique(states)]
    ).astype(float)
    solution = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (days - days.mean())
    )

    adjusted = effects.compute_adjusted_seller_days(
        Marketplace(spark, data_dir).sales(true_days=True), few_states
    )
    assert_same_rows(adjusted, zip(seller_ids, counts, days.mean() + solution))


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_segments_converge_to_compact_clusters(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    rows = customers.customer_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in query(data_dir, render_sql("customer_rfm")).rows],
    )

    log_rfm = np.log1p(np.array([row[1:4] for row in rows]).clip(0))
    labels = np.array([row.segment for row in rows])
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(points)), labels].sum() <= 0.4 * (points**2).sum()


def test_identical_buyers_get_same_segment(spark):
    buyers = create_df(
        spark,
        "recency_days int, total_orders bigint, total_spent double",
        [(3, 1, -5.0), (9, 1, 0.0)] * 4,
    )
    assert Counter(segments.segment_buyers(buyers).collect()).most_common()[0][1] == 4
    assert segments.segment_buyers(buyers).select("segment").distinct().count() == 2


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_sentiment_classifies_holdout_comments(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    scores = {
        row[:2]: row.p_negative
        for row in reviews.review_sentiment(spark, data_dir).collect()
    }
    holdout = query(
        data_dir,
        f"""SELECT DISTINCT review_id, review_comment_message, review_score FROM ({render_sql("silver_reviews_clean")})
        WHERE review_creation_date >= '{CUTOFF}'""",
    ).rows
    assert set(scores) == {row[:2] for row in holdout}
    assert len({(message, score) for (_, message), score in scores.items()}) == len(
        {row[1] for row in holdout}
    )
    labeled_scores = [
        (scores[row[:2]], row[2] in ("1", "2"))
        for row in holdout
        if row[2] in ("1", "2", "4", "5")
    ]
    assert area_under_roc(*zip(*labeled_scores)) >= 0.85


def test_sentiment_ignores_holdout_review_scores(spark, odd_shop, tmp_path):
    shop = shops.odd()
    for review in shop["raw_order_reviews"]:
        if (review["review_creation_date"] or "") >= CUTOFF:
            review["review_score"] = 1
    rescored = reviews.review_sentiment(spark, write_export(tmp_path, shop))
    assert_same_rows(rescored, reviews.review_sentiment(spark, odd_shop))


def extract_themes(
    spark, complaints: list[list[str]], num_topics: int
) -> list[list[str]]:
    rows = [(True, [*words, "produto", "de"]) for words in complaints] + [
        (False, ["produto"])
    ] * 40
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    comments = create_df(
        spark, "comment_no int, is_complaint boolean, words array<string>", indexed_rows
    )
    return sorted(
        map(
            sorted,
            topics.get_top_words(
                topics.fit_word_weights(comments, num_topics)
            ).values(),
        )
    )


def test_topic_model_recovers_known_topics(spark):
    # The complaints are synthetic test data.
    expected = [
        {"atraso", "prazo", "rastreio"},
        {"quebrado", "trincado", "defeito"},
        {"estorno", "cobraram", "cartao"},
    ]
    rng = Random(0)
    complaints = [rng.sample(sorted(topic), 2) for topic in expected * 40]
    assert extract_themes(spark, complaints, 3) == sorted(map(sorted, expected))


def test_topic_model_finds_topic_outside_top_500_words(spark):
    # The complaints are synthetic test data.
    rng = Random(0)
    common_words = [f"palavra{i}" for i in range(500)]
    rare_words = ["bolor", "cheiro", "mofo"]
    complaints = [rng.sample(common_words, 5) for _ in range(6_000)] + [rare_words] * 25
    assert (
        min(
            Counter(word for words in complaints for word in words)[word]
            for word in common_words
        )
        > 25
    )
    assert rare_words in extract_themes(spark, complaints, 8)


def test_all_complaints_are_counted_and_most_have_a_topic(spark, sample_shop):
    topic_counts = (
        reviews.review_complaint_topics(spark, sample_shop).toArrow().to_pandas()
    )
    expected = query(
        sample_shop,
        f"""SELECT coalesce(strftime(bought, '%Y-%m'), ''), coalesce({CATEGORY_COLUMN}, ''),
                   count(DISTINCT (review_id, order_id, review_comment_message)), 1.0::DOUBLE
        FROM raw_order_reviews
        LEFT JOIN ({render_sql("timed_orders")}) USING (order_id)
        LEFT JOIN raw_order_items USING (order_id)
        LEFT JOIN ({render_sql("silver_products_clean")}) USING (product_id)
        WHERE review_score IN (1, 2) AND review_comment_message IS NOT NULL
        GROUP BY ALL""",
    )
    totals = topic_counts.groupby(["year_month", CATEGORY_COLUMN], as_index=False)[
        ["comments", "share"]
    ].sum()
    assert_same_rows(totals.itertuples(index=False), expected.rows)
    assert (
        topic_counts.comments[topic_counts.topic > 0].sum()
        >= 0.85 * topic_counts.comments.sum()
    )


@pytest.mark.parametrize("shop", ["sample_shop", "large_shop"])
def test_forecast_beats_last_month_baseline(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    rows = sales.category_revenue_forecast(spark, data_dir).collect()
    months = query(data_dir, render_sql("category_months")).rows
    revenue = {
        (category, f"{day:%Y-%m}"): float(amount) for category, day, amount in months
    }
    known_categories = {category for category, month in revenue if month <= "2025-02"}
    forecast_keys = [
        (category, month)
        for category in known_categories
        for month in ("2025-03", "2025-04", "2025-05")
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, revenue.get(key, 0.0)) for key in forecast_keys],
    )

    assert min(row.forecast_revenue for row in rows) >= 0
    error = sum(abs(row.forecast_revenue - row.actual_revenue) for row in rows)
    assert error < sum(
        abs(revenue.get((row[CATEGORY_COLUMN], "2025-02"), 0) - row.actual_revenue)
        for row in rows
    )


def test_forecast_extrapolates_steady_growth_without_leakage(spark):
    history = [(f"2024-{month:02}", "toys", 100 * 2.0**month) for month in range(1, 10)]
    schema = f"year_month string, {CATEGORY_COLUMN} string, total_revenue double"
    df = create_df(spark, schema, [*history, ("2024-10", "toys", 1)])
    forecast_df = forecast.forecast_revenue(df, "2024-09", months_ahead=1)
    assert forecast_df.collect() == [("toys", "2024-10", 1.0, 102_400.0)]


def test_forecast_extrapolates_clear_shift_in_category_shares(spark):
    shares = {
        (2023, "toys"): 20,
        (2023, "books"): 80,
        (2024, "toys"): 44,
        (2024, "books"): 56,
    }
    history = [
        (f"{year}-{month:02}", name, share)
        for (year, name), share in shares.items()
        for month in range(1, 13)
    ]
    df = create_df(
        spark,
        f"year_month string, {CATEGORY_COLUMN} string, total_revenue double",
        history,
    )
    forecast_df = forecast.forecast_revenue(df, "2024-12", months_ahead=1)
    assert_same_rows(
        forecast_df, [("toys", "2025-01", 0.0, 57.0), ("books", "2025-01", 0.0, 43.0)]
    )
