"""Sales jobs: revenue by month, location, payment type, category and product."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import silver
from stallbook.layers.marketplace import Marketplace
from stallbook.models import forecast
from stallbook.reports import categories, products, revenue, sketches
from stallbook.sources.schemas import CATEGORY_COLUMN


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order count and revenue, with month-over-month change and a running total.

    Tracks marketplace growth. Orders without a valid purchase timestamp are excluded.
    """
    return revenue.monthly_trend(Marketplace(spark, data_dir).sales())


def state_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by delivered order count.

    Shows regional demand. An account with two states counts in both, so shares may sum to more than 100%.
    """
    market = Marketplace(spark, data_dir)
    return revenue.state_order_volume(market.orders, market.customers)


def order_value_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per payment type.

    Shows which payment types are used for large orders. The marts cannot provide this because they average per item.
    """
    return revenue.order_value_by_payment_type(
        Marketplace(spark, data_dir).sales("payment_type")
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order count, value, shares and installments per payment type.

    Covers paid orders of every status, to support negotiations with payment providers. An order with multiple payment
    types is attributed to the first.
    """
    return revenue.payment_mix(
        silver.clean_payments(Marketplace(spark, data_dir).payments)
    )


def category_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories whose revenue declined for three or more consecutive months.

    Requiring a streak filters out single-month noise. Months without sales count as 0. Returns one row per streak, with
    the revenue before and after it.
    """
    return categories.decline_streaks(Marketplace(spark, data_dir).category_revenue)


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue year over year, to distinguish seasonality from decline.

    Also returns trailing twelve-month revenue, which is unaffected by seasonality.
    """
    return categories.year_over_year(Marketplace(spark, data_dir).category_revenue)


def category_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's revenue change into order count, order size and item value effects.

    Each effect calls for a different response: traffic, bundling or pricing. The three sum to the change from the
    category's previous month with sales.
    """
    return categories.decompose_revenue_change(
        Marketplace(spark, data_dir).sales(CATEGORY_COLUMN)
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, last_known_month: str = "2025-02"
) -> DataFrame:
    """Forecast each category's revenue for the three months after `last_known_month`, alongside actuals.

    Supports inventory and campaign planning. Later months never leak into the forecast, so an earlier
    `last_known_month` serves as a backtest.
    """
    return forecast.forecast_revenue(
        Marketplace(spark, data_dir).category_revenue, last_known_month
    )


def category_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's revenue is among its sellers.

    Highlights dependence on individual sellers. Returns the top seller's share, the Herfindahl-Hirschman index (sum of
    squared shares) and the number of sellers that account for 80% of revenue.
    """
    return categories.seller_concentration(
        Marketplace(spark, data_dir).sales(CATEGORY_COLUMN)
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first 80% of revenue and B the next 15%, which helps prioritize inventory. Products without
    positive revenue are excluded.
    """
    return products.abc_classification(Marketplace(spark, data_dir).sales())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per category and month.

    These are candidates for a category's featured products. Ties are broken by the smaller product ID.
    """
    return products.top_per_category(
        Marketplace(spark, data_dir).sales(CATEGORY_COLUMN)
    )


def product_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together and compute their lift.

    Supports bundling and recommendations. A pair must occur in at least two delivered orders. Quantities are ignored.
    """
    market = Marketplace(spark, data_dir)
    return products.basket_pairs(market.orders, market.items)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling products and estimate their units sold, without counting every product.

    This is a low-cost approximation for very large catalogs, covering items of every order status. Products with at
    least 0.2% of all units are guaranteed to appear.
    """
    return sketches.frequent_products(Marketplace(spark, data_dir).items)
