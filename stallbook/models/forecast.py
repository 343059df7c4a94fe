"""Forecast monthly revenue per category.

Individual categories are too noisy to estimate seasonality, so the forecast is top-down. Total market revenue is
modelled as a growth trend times a month-of-year factor, then allocated by each category's median share over the last
year. That share is extrapolated using its year-over-year drift, shrunk towards 0 according to the category's noise.
"""

from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    rint,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from stallbook.functions import ColumnOrName
from stallbook.functions.money import to_amount
from stallbook.functions.times import to_month_index, from_month_index
from stallbook.operators.rows import explode_records, record
from stallbook.reports.categories import monthly_revenue_cents
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_MONTHS = 6
# Seasonal factors shrink towards 1 as if this many extra years had no seasonality.
SEASON_PRIOR_YEARS = 0.5
# Minimum months of history needed to fit a growth trend.
MIN_TREND_MONTHS = 6
SHARE_MONTHS = 12
# A drift of this many standard errors is shrunk by half.
DRIFT_SHRINKAGE = 3
# The standard error of the median of n values is this factor * median absolute deviation / sqrt(n).
MEDIAN_ERROR_FACTOR = 1.86


def forecast_revenue(
    revenue_metrics: DataFrame, last_known_month: str, months_ahead: int = 3
) -> DataFrame:
    """Return forecast and actual revenue for the months after `last_known_month` ('YYYY-MM'), the training cutoff."""
    month_offset = col("ahead")
    cents = col("cents")
    origin = to_month_index(lit(last_known_month))
    monthly = materialize(
        monthly_revenue_cents(revenue_metrics).withColumn(
            "ahead", col("month") - origin
        )
    )
    history = monthly.where(month_offset <= 0)

    # Safe to collect: one row per calendar month.
    market_history = sorted(
        history.groupBy(month_offset)
        .agg(F.sum(cents).alias("cents"))
        .where(cents > 0)
        .collect()
    )
    totals = _forecast_market_revenue(
        np.array(market_history, dtype=float).reshape(-1, 2),
        np.arange(1, months_ahead + 1),
    )
    market_forecast = explode_records(
        *[
            record(ahead=step, market=total)
            for step, total in enumerate(totals.tolist(), start=1)
        ]
    )

    months = [row.ahead for row in market_history]
    share = greatest(col("share") + col("drift") * month_offset, lit(0.0))
    return (
        _fit_share_trends(
            history, months[-SHARE_MONTHS:], months[-2 * SHARE_MONTHS : -SHARE_MONTHS]
        )
        .select("*", market_forecast)
        .join(monthly, [CATEGORY_COLUMN, "ahead"], "left")
        .select(
            CATEGORY_COLUMN,
            from_month_index(origin + month_offset).alias("year_month"),
            to_amount(coalesce(cents, lit(0))).alias("actual_revenue"),
            to_amount(rint(col("market") * share)).alias("forecast_revenue"),
        )
    )


def _forecast_market_revenue(
    history: np.ndarray, future_months: np.ndarray
) -> np.ndarray:
    """Forecast total revenue for `future_months` from historical (month, revenue) pairs."""
    if not len(history):
        return np.zeros(len(future_months))
    months = history[:, 0]
    log_revenue = np.log(history[:, 1])
    weights = 0.5 ** (np.arange(len(months))[::-1] / HALF_LIFE_MONTHS)
    trend = np.poly1d(
        np.polyfit(
            months,
            log_revenue,
            int(len(months) >= MIN_TREND_MONTHS),
            w=np.sqrt(weights),
        )
    )
    same_month = future_months[:, None] % 12 == months % 12
    seasonality = (
        same_month
        @ (log_revenue - trend(months))
        / (same_month.sum(axis=1) + SEASON_PRIOR_YEARS)
    )
    return np.exp(trend(future_months) + seasonality)


def _fit_share_trends(
    history: DataFrame, recent_months: list[int], earlier_months: list[int]
) -> DataFrame:
    """Estimate each category's market `share` in the last known month and its monthly `drift`.

    The trend line passes through the median shares of `recent_months` and `earlier_months`. Unlike means, medians are
    robust to outliers such as a mistyped price.
    """
    share = greatest(
        try_divide("cents", F.sum("cents").over(Window.partitionBy("ahead"))), lit(0.0)
    )
    shares = (
        history.withColumn("share", share)
        .groupBy(CATEGORY_COLUMN)
        .agg(
            _monthly_shares(recent_months).alias("recent"),
            _monthly_shares(earlier_months).alias("earlier"),
        )
        .withColumn(
            "typical", coalesce(_median("recent", len(recent_months)), lit(0.0))
        )
    )
    median_share = col("typical")
    if not earlier_months:
        return shares.select(
            CATEGORY_COLUMN, median_share.alias("share"), lit(0.0).alias("drift")
        )

    change = median_share - _median("earlier", len(earlier_months))
    median_abs_deviation = _median(
        transform("recent", lambda x: F.abs(x - median_share)), len(recent_months)
    )
    scaled_variance = (
        DRIFT_SHRINKAGE * MEDIAN_ERROR_FACTOR * median_abs_deviation
    ) ** 2 * (1 / len(recent_months) + 1 / len(earlier_months))
    shrunk_change = coalesce(
        try_divide(change**3, change**2 + scaled_variance), lit(0.0)
    )
    drift = shrunk_change / (fmean(recent_months) - fmean(earlier_months))
    return shares.select(
        CATEGORY_COLUMN,
        (median_share - drift * fmean(recent_months)).alias("share"),
        drift.alias("drift"),
    )


def _monthly_shares(months: list[int]) -> Column:
    """Collect a category's shares for `months`, padding with 0 for months without sales, which have no row."""
    observed_shares = collect_list(when(col("ahead").isin(months), col("share")))
    return concat(
        observed_shares, array_repeat(lit(0.0), len(months) - size(observed_shares))
    )


def _median(values: ColumnOrName, count: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (count - 1) // 2) + get(sorted_values, count // 2)) / 2
