"""Data quality checks on Bronze, to run before relying on downstream metrics."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers.marketplace import Marketplace
from stallbook.quality import revenue, spellings, structure, values


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and conflicting primary keys per table, which would cause join fan-out in Silver.

    A key is a duplicate if several rows have it, and conflicting if those rows differ.
    """
    return structure.check_primary_keys(Marketplace(spark, data_dir).bronze_tables())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and orphaned foreign keys for each of nine relationships.

    Silver silently fills these gaps with '' or drops the row, so this check is where they surface.
    """
    return structure.check_foreign_keys(Marketplace(spark, data_dir).bronze_tables())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: row count, null count, distinct count and maximum text length.

    Counts are exact. Comparing them across loads reveals columns that have become empty or changed meaning.
    """
    return structure.profile_columns(Marketplace(spark, data_dir).bronze_tables())


def check_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with unparseable, missing or out-of-sequence timestamps, which distort delivery metrics.

    Returns one row per order and problem, regardless of order status.
    """
    return values.find_order_timestamp_issues(Marketplace(spark, data_dir).orders)


def check_item_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with a missing or invalid price or freight, or with an outlier price for their product.

    One misplaced decimal point can distort a category's monthly revenue. An outlier is more than ten times the
    product's median price, and requires five prices to compare against.
    """
    return values.find_item_amount_issues(Marketplace(spark, data_dir).items)


def check_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered orders whose payment total differs from their item total.

    A difference of more than a cent indicates missing rows or an unsettled balance. `problem` distinguishes missing
    items or payments from overpayment and underpayment.
    """
    market = Marketplace(spark, data_dir)
    return values.find_payment_mismatches(market.orders, market.items, market.payments)


def check_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List city and state spelling variants with their canonical form, since variants split a location in reports.

    Spellings are grouped if they differ only in case, accents, punctuation or a suffix such as ', zona rural'.
    The most frequent one is treated as canonical.
    """
    market = Marketplace(spark, data_dir)
    return spellings.find_place_name_variants(market.customers, market.sellers)


def check_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total value of source items with Silver revenue, step by step.

    Explains why the dashboard differs from the shop's own total: unknown orders, undelivered orders and missing
    amounts reduce revenue, while accounts with multiple locations inflate it.
    """
    market = Marketplace(spark, data_dir)
    return revenue.revenue_bridge(market.orders, market.items, market.customers)


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories without an English name, and the revenue they contribute to the blank category.

    Shows which translations to add first. Products without a category are grouped under a null name.
    """
    market = Marketplace(spark, data_dir)
    return revenue.untranslated_categories(
        market.orders, market.items, market.products, market.translation
    )
