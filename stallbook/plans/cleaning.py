"""Bronze-to-Silver jobs: the individual cleaning stages and the two stored Silver tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import silver
from stallbook.layers.marketplace import Marketplace
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse

log = logging.getLogger(__name__)


def silver_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite both Silver tables and return the row count of each cleaning stage.

    Both tables are committed together. A jump in a stage's count between runs points to that stage's source data.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        return silver.refresh_and_count(
            tables, Marketplace(spark, data_dir, tables).bronze
        )


def silver_orders_enriched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized table of delivered order items with their customer, category, seller and payment.

    The marts and most reports read this table, so the joins run only once. Null strings become '' and null numbers
    0, and an order without items keeps a row. The row count is logged.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        silver.store_orders_enriched(
            tables, Marketplace(spark, data_dir, tables).bronze
        )
    return _read_and_report(tables, silver.ORDERS_ENRICHED)


def silver_reviews_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of reviews that have a comment.

    This is the input for text analysis. All columns are non-null strings, and comments are preserved verbatim. The
    row count is logged.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        silver.store_reviews_clean(tables, Marketplace(spark, data_dir, tables).bronze)
    return _read_and_report(tables, silver.REVIEWS_CLEAN)


def silver_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with purchase date and month, delivery days and lateness.

    This is the source of every delivery metric. Unlike the denormalized table, it has one row per order and leaves
    unknown values null.
    """
    return Marketplace(spark, data_dir).orders_clean


def silver_items_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their value, which is price plus freight.

    Every revenue metric is a sum of this value. It is null if either amount is missing.
    """
    return silver.clean_items(Marketplace(spark, data_dir).items)


def silver_payments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paid order, with its first payment type, maximum installments and total value.

    An order can have several payments, so joining them without aggregating would duplicate its items.
    """
    return silver.clean_payments(Marketplace(spark, data_dir).payments)


def silver_customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of account, city and state.

    Duplicate customer rows would fan out an account's orders. An account with two different locations keeps both.
    """
    return silver.clean_customers(Marketplace(spark, data_dir).customers)


def silver_products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category name.

    Reports group by this name. It is null if the category is missing or has no translation.
    """
    market = Marketplace(spark, data_dir)
    return silver.clean_products(market.products, market.translation)


def silver_sellers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every seller with city and state.

    The seller mart and route reports use these locations.
    """
    return silver.clean_sellers(Marketplace(spark, data_dir).sellers)


def _read_and_report(tables: WarehouseTransaction, name: str) -> DataFrame:
    df = tables.read(name)
    log.info("Stored %d rows in %s", df.count(), name)
    return df
