"""Board digest: the top rows of five KPI reports in one long-format table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallbook.layers import gold
from stallbook.operators.rows import explode_records, top_n, record, union_all
from stallbook.reports import kpis
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.warehouse import WarehouseTransaction

DIGEST_TABLE = "gold.board_digest"
TOP_ROWS = 10


@dataclass(frozen=True)
class DigestQuestion:
    """A sorted report on one mart, with the dimension and metric columns to include in the digest."""

    mart: gold.Mart
    report: Callable[[DataFrame], DataFrame]
    entity: str
    metrics: tuple[str, ...]
    detail: str | None = None


QUESTIONS = {
    1: DigestQuestion(
        gold.REVENUE_MART,
        kpis.declining_categories,
        entity=CATEGORY_COLUMN,
        detail="year_month",
        metrics=("monthly_revenue", "prev_month_revenue", "revenue_change"),
    ),
    2: DigestQuestion(
        gold.CUSTOMER_MART,
        kpis.customers_by_state,
        entity="customer_state",
        metrics=("total_customers", "total_revenue", "avg_spent_per_customer"),
    ),
    3: DigestQuestion(
        gold.SELLER_MART,
        kpis.slow_high_revenue_sellers,
        entity="seller_id",
        detail="seller_state",
        metrics=("total_revenue", "avg_delivery_days", "total_orders"),
    ),
    4: DigestQuestion(
        gold.REVENUE_MART,
        kpis.category_share,
        entity=CATEGORY_COLUMN,
        metrics=("category_revenue", "revenue_pct"),
    ),
    5: DigestQuestion(
        gold.SELLER_MART,
        kpis.seller_state_delivery,
        entity="seller_state",
        metrics=("total_orders", "avg_delivery_days"),
    ),
}


def digest(tables: WarehouseTransaction) -> DataFrame:
    """Build the digest from the stored marts, with one row per question, rank and metric (at most 130 rows)."""
    return union_all(
        _build_digest_rows(number, question, tables)
        for number, question in QUESTIONS.items()
    )


def store_digest(tables: WarehouseTransaction) -> None:
    """Rebuild and overwrite the digest table."""
    tables.replace(DIGEST_TABLE, digest(tables))


def _build_digest_rows(
    number: int, question: DigestQuestion, tables: WarehouseTransaction
) -> DataFrame:
    top_rows = top_n(
        question.report(tables.read(question.mart.table)), TOP_ROWS, "row_rank"
    )
    metrics = [
        record(metric=name, metric_value=col(name).cast("double"))
        for name in question.metrics
    ]
    detail = col(question.detail) if question.detail else lit(None).cast("string")
    return top_rows.select("*", explode_records(*metrics)).select(
        lit(number).alias("question"),
        "row_rank",
        "metric",
        col(question.entity).alias("entity"),
        detail.alias("detail"),
        "metric_value",
    )
