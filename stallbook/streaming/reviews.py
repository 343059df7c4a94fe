"""Live views of reviews: matches with deliveries, and alerts for sellers with many low scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    make_dt_interval,
    unix_date,
    weekday,
)

from stallbook.functions.times import parse_timestamp
from stallbook.layers.marketplace import Marketplace
from stallbook.layers.silver import is_delivered, is_late, with_timestamps
from stallbook.operators.joins import join_lookup, filter_by_keys
from stallbook.operators.merges import add_to_totals, insert_new_rows
from stallbook.operators.rows import union_all
from stallbook.reports.grains import has_low_score, has_valid_score, join_sellers
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import PartitionSpec, WarehouseTransaction, Warehouse
from stallbook.streaming.runner import run_stream

SEEN_DELIVERIES = "live.seen_deliveries"
SEEN_ANSWERS = "live.seen_answers"
MATCHES = "live.delivery_reviews"
SEEN_REVIEWS = "live.seen_reviews"
SELLER_PERIODS = "live.seller_review_periods"
ALERTS = "live.seller_review_alerts"

REVIEW_KEY = ("review_id", "order_id", "review_score", "answered_at")
REVIEW_SCHEMA = "review_id string, review_score bigint, answered_at timestamp_ntz"
REVIEW_TABLE_SPEC = (f"order_id string, {REVIEW_SCHEMA}", PartitionSpec("answered_at"))

# A review matches a delivery if it is answered within this many days after it.
MATCH_WINDOW_DAYS = 14

# Flag a seller when low scores reach both the minimum count and the minimum share in a window of this many weeks.
ALERT_WINDOW_WEEKS = 4
MIN_LOW_REVIEWS, MIN_LOW_SHARE = 2, 0.25


def get_answered_reviews(order_reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid score and a parseable answer timestamp."""
    reviews = order_reviews.where(has_valid_score()).withColumn(
        "answered_at", parse_timestamp("review_answer_timestamp")
    )
    return reviews.select(*REVIEW_KEY).dropna()


def match_deliveries_to_reviews(
    updates: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Join streamed deliveries to streamed reviews of the same order in the next two weeks, and store the matches.

    Each micro-batch joins its new deliveries to all reviews, and its new reviews to deliveries from earlier batches.
    Each pair is therefore emitted exactly once, regardless of arrival order or delay.
    """
    delivery_ddl = "order_id string, delivered_at timestamp_ntz, is_late boolean"
    table_specs = {
        SEEN_DELIVERIES: (
            f"update_id bigint, {delivery_ddl}",
            PartitionSpec("delivered_at"),
        ),
        SEEN_ANSWERS: REVIEW_TABLE_SPEC,
        MATCHES: (f"update_id bigint, {REVIEW_SCHEMA}, {delivery_ddl}", None),
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        new_reviews = insert_new_rows(
            tables, SEEN_ANSWERS, batch.dropna(subset="answered_at"), REVIEW_KEY
        )
        prior_deliveries = _read_join_candidates(
            tables, SEEN_DELIVERIES, new_reviews, "answered_at", -MATCH_WINDOW_DAYS
        )
        new_deliveries = insert_new_rows(
            tables, SEEN_DELIVERIES, batch.dropna(subset="delivered_at"), ["update_id"]
        )
        candidate_reviews = _read_join_candidates(
            tables, SEEN_ANSWERS, new_deliveries, "delivered_at", MATCH_WINDOW_DAYS
        )
        tables.add(
            MATCHES,
            _join_deliveries_to_reviews(new_deliveries, candidate_reviews).unionByName(
                _join_deliveries_to_reviews(prior_deliveries, new_reviews)
            ),
        )

    deliveries = with_timestamps(
        updates.where(is_delivered()), "arrived", "promised"
    ).select(
        "update_id",
        "order_id",
        col("arrived").alias("delivered_at"),
        is_late().alias("is_late"),
    )
    events = union_all([deliveries, get_answered_reviews(reviews)])
    run_stream(events, warehouse, "delivery_reviews", table_specs, apply_batch, every)


def alert_on_bad_reviews(
    reviews: DataFrame, warehouse: Warehouse, data_dir: str, every: str | None = None
) -> None:
    """Maintain low-score alerts per seller over four-week sliding windows that start every Monday.

    An alert is retracted if enough good reviews for its window arrive later. An order's sellers are looked up in the
    warehouse, falling back to `data_dir`.
    """
    period_ddl = (
        "seller_id string, period_start date, reviews bigint, low_reviews bigint"
    )
    by_month = PartitionSpec("period_start")
    table_specs = {
        SEEN_REVIEWS: REVIEW_TABLE_SPEC,
        SELLER_PERIODS: (f"{period_ddl}, score_sum bigint", by_month),
        ALERTS: (f"{period_ddl}, avg_score double", by_month),
    }

    def apply_batch(tables: WarehouseTransaction, batch: DataFrame) -> None:
        order_items = Marketplace(tables.spark, data_dir, tables).items
        measures = dict.fromkeys(("reviews", "low_reviews", "score_sum"), F.sum)
        period_starts = array(
            *[
                date_sub("week", 7 * week_offset)
                for week_offset in range(ALERT_WINDOW_WEEKS)
            ]
        )
        with staged(
            _aggregate_weekly_seller_reviews(
                insert_new_rows(tables, SEEN_REVIEWS, batch, REVIEW_KEY), order_items
            )
        ) as weekly_totals:
            increments = weekly_totals.select(
                "seller_id", explode(period_starts).alias("period_start"), *measures
            )
            affected_months, period_totals = add_to_totals(
                tables, SELLER_PERIODS, increments, measures
            )
        low_count = col("low_reviews")
        review_count = col("reviews")
        alerts = period_totals.where(
            (low_count >= MIN_LOW_REVIEWS) & (low_count >= review_count * MIN_LOW_SHARE)
        )
        tables.add(
            ALERTS,
            alerts.withColumn("avg_score", col("score_sum") / review_count),
            replacing=affected_months,
        )

    run_stream(
        get_answered_reviews(reviews),
        warehouse,
        "seller_review_alerts",
        table_specs,
        apply_batch,
        every,
    )


def _read_join_candidates(
    tables: WarehouseTransaction, name: str, df: DataFrame, time_col: str, days: int
) -> DataFrame:
    """Read a table's rows for the orders in `df`, pruned to the monthly partitions of `time_col` and `time_col + days`."""
    window_bounds = explode(array(time_col, _add_days(time_col, days))).alias(
        tables.layout(name).column
    )
    return filter_by_keys(
        tables.read(name, tables.parts_of(name, df.select(window_bounds))),
        df,
        "order_id",
    )


def _join_deliveries_to_reviews(deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Range join on order ID and two-week bucket, so rows with a hot key are compared only to rows close in time."""

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(col(time_col).cast("date")) / MATCH_WINDOW_DAYS)

    candidate_buckets = explode(
        array(time_bucket("delivered_at"), time_bucket("delivered_at") + 1)
    )
    candidates = join_lookup(
        deliveries.withColumn("fortnight", candidate_buckets),
        reviews.withColumn("fortnight", time_bucket("answered_at")),
        ["order_id", "fortnight"],
        "inner",
        salt_by="update_id",
    )
    return candidates.where(
        col("answered_at").between(
            col("delivered_at"), _add_days("delivered_at", MATCH_WINDOW_DAYS)
        )
    )


def _add_days(time_col: str, days: int) -> Column:
    return col(time_col) + make_dt_interval(lit(days))


def _aggregate_weekly_seller_reviews(
    reviews: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return review totals by seller and week, pre-aggregating by order to avoid fan-out in the seller join."""
    answer_date = col("answered_at").cast("date")
    order_totals = reviews.groupBy(
        "order_id", date_sub(answer_date, weekday(answer_date)).alias("week")
    ).agg(
        count("*").alias("reviews"),
        count_if(has_low_score()).alias("low_reviews"),
        F.sum("review_score").alias("score_sum"),
    )
    return (
        join_sellers(order_totals, filter_by_keys(order_items, reviews, "order_id"))
        .groupBy("seller_id", "week")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("reviews", "low_reviews", "score_sum")
            ]
        )
    )
