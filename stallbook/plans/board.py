"""Board reporting jobs: six KPIs, a digest of their top rows, and executive insights."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import gold, refresh
from stallbook.layers.marketplace import Marketplace
from stallbook.reports import board, insights, kpis
from stallbook.sources.warehouse import Warehouse


def kpi_declining_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a category's revenue fell from its previous month with sales, largest drop first.

    Shows where revenue is being lost. Months without sales are skipped rather than treated as 0.
    """
    return kpis.declining_categories(Marketplace(spark, data_dir).category_revenue)


def kpi_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of accounts with more than one delivered order.

    This is the board's loyalty metric, computed over the rows of the customer mart. `repeat_buyers_by_person` counts
    people instead.
    """
    return kpis.repeat_customers(Marketplace(spark, data_dir).customer_metrics)


def kpi_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and spend per state, most customers first.

    Compares each market's size with its value per customer.
    """
    return kpis.customers_by_state(Marketplace(spark, data_dir).customer_metrics)


def kpi_slow_high_revenue_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with above-average revenue and slower-than-average delivery.

    Faster delivery would have the most impact for these sellers. Both averages are unweighted, and the largest seller
    comes first.
    """
    return kpis.slow_high_revenue_sellers(
        Marketplace(spark, data_dir).stored_seller_metrics
    )


def kpi_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue, each with its share of total revenue.

    Shows how concentrated revenue is in a few categories.
    """
    return kpis.category_share(Marketplace(spark, data_dir).category_revenue)


def kpi_seller_state_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and delivery days per seller state, slowest first.

    Highlights regions with weak logistics. Delivery days are an unweighted mean of per-seller means, so small and
    large sellers count equally.
    """
    return kpis.seller_state_delivery(Marketplace(spark, data_dir).seller_metrics)


def board_digest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the digest: the top ten rows of five KPIs, read from the stored marts, in one long-format table.

    The table has one row per question, rank and metric, and is the only input a report or slide needs. Missing marts
    are built first.
    """
    with Warehouse.open(spark, warehouse_dir).change() as tables:
        refresh.build_missing(tables, data_dir, [mart.table for mart in gold.MARTS])
        board.store_digest(tables)
    return tables.read(board.DIGEST_TABLE)


def executive_insights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Word five insights from a fresh digest, and save them as a table and as `reports/executive_insights.md`.

    Each has a title, a finding and an action, for readers who won't open a table. The report lies in the warehouse
    folder.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    generated_insights = insights.generate_insights(
        board_digest(spark, data_dir, warehouse.root)
    )
    with warehouse.change() as tables:
        tables.replace(
            insights.INSIGHTS_TABLE, insights.to_dataframe(spark, generated_insights)
        )
    warehouse.storage.write_text(
        f"{warehouse.root}/{insights.REPORT_FILE}",
        insights.to_markdown(generated_insights),
    )
    return tables.read(insights.INSIGHTS_TABLE)
