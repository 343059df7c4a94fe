"""Silver-to-Gold jobs that build the three marts and the dashboard cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stallbook.layers import bronze, changes, gold, publishing, refresh, silver
from stallbook.layers.marketplace import Marketplace
from stallbook.operators.rows import create_literal_df
from stallbook.reports import revenue
from stallbook.sources.exports import read_export
from stallbook.sources.schemas import CATEGORY_COLUMN, SOURCE_SCHEMAS
from stallbook.sources.scratch import staged
from stallbook.sources.warehouse import Warehouse


def gold_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the three marts from the stored Silver table and return reconciliation totals.

    All three are built from the same Silver snapshot and published together. Silver is built first if missing. Revenue
    totals match across marts, but order counts differ because an order counts in every group it belongs to.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        refresh.build_missing(tables, data_dir, [silver.ORDERS_ENRICHED])
        gold.refresh(tables)
    return gold.summarize_marts(tables)


def gold_revenue_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the revenue mart: orders, revenue and delivery days by month, category, state and payment type.

    Category reports read this small table instead of Silver. The result is sorted by month, then revenue descending.
    """
    return _overwrite_mart(spark, data_dir, warehouse_dir, gold.REVENUE_MART).orderBy(
        "year_month", desc("total_revenue")
    )


def gold_customer_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer mart: orders, spend, and first and last purchase per account and location.

    Feeds the repeat purchase, state and top customer reports. The result is sorted by spend, descending.
    """
    return _overwrite_mart(spark, data_dir, warehouse_dir, gold.CUSTOMER_MART).orderBy(
        desc("total_spent")
    )


def gold_seller_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the seller mart: orders, revenue and delivery days per seller.

    Feeds the top seller and slow seller reports. Sales without a seller are grouped under ''. The result is sorted by
    revenue, descending.
    """
    return _overwrite_mart(spark, data_dir, warehouse_dir, gold.SELLER_MART).orderBy(
        desc("total_revenue")
    )


def gold_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return ten rows of each mart as JSON, to spot-check a refresh.

    Missing marts are built first.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        refresh.build_missing(tables, data_dir, [mart.table for mart in gold.MARTS])
    return bronze.preview({mart.name: tables.read(mart.table) for mart in gold.MARTS})


def dashboard_revenue_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard cube with exact order counts and revenue for every combination of its four dimensions.

    The dimensions are month, category, customer state and payment type, and null means unfiltered. Summing the mart's
    order counts instead would count an order once for each of its categories.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        sales = Marketplace(spark, data_dir, tables).sales(
            CATEGORY_COLUMN, "payment_type"
        )
        return tables.replace(revenue.DASHBOARD_CUBE_TABLE, revenue.revenue_cube(sales))


def warehouse_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish Silver and Gold under stable names, first from the export and then with the change feed applied.

    This lets dashboards query the tables before the feed is processed and see updated data afterwards. Returns a report
    on each published table after each of the two refreshes. Use `publish` for tables that are already stored.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    market = Marketplace(spark, data_dir)
    report = []
    with staged(
        changes.merge_order_updates(
            market.orders, read_export(spark, data_dir, "order_updates")
        )
    ) as updated_orders:
        for refresh_no, orders in enumerate((market.orders, updated_orders), start=1):
            sources = {source: market.bronze(source) for source in SOURCE_SCHEMAS} | {
                "orders": orders
            }
            with warehouse.change() as tables:
                publishing.rebuild(tables, sources.get)
            report += [
                {"refresh_no": refresh_no, **row}
                for row in publishing.publish(warehouse)
            ]
    return create_literal_df(
        spark, report, f"refresh_no int, {publishing.REPORT_SCHEMA}"
    )


def _overwrite_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: gold.Mart
) -> DataFrame:
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        refresh.replace_mart(tables, data_dir, mart)
    return tables.read(mart.table)
