"""Unified access to marketplace tables, whether they are already stored or derived on demand."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stallbook.layers import gold, silver
from stallbook.layers.bronze import ORDERS
from stallbook.operators.joins import filter_by_keys
from stallbook.sources.exports import get_export_name, read_export
from stallbook.sources.schemas import CATEGORY_COLUMN, SOURCE_SCHEMAS
from stallbook.sources.scratch import materialize
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse


class Marketplace:
    """Bronze, Silver and Gold tables for `data_dir`, which is a directory of Parquet exports or a warehouse.

    A table is read from `tables` or the warehouse in `data_dir` if either contains it, and is otherwise derived from
    the upstream layer. Every report therefore runs on raw exports, and avoids repeating joins on a refreshed warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: WarehouseTransaction | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._stored = [
            *([tables] if tables else []),
            Warehouse(spark, data_dir).tables(),
        ]
        self._bronze: dict[str, DataFrame] = {}

    def bronze(self, source: str) -> DataFrame:
        """Return one of the eight source tables, with the columns declared in its schema."""
        if source not in self._bronze:
            df = self._table(f"bronze.{source}", lambda: self._export(source))
            columns = SOURCE_SCHEMAS[source].names
            self._bronze[source] = (
                df.select(*columns) if self._is_loaded(source) else df
            )
        return self._bronze[source]

    def bronze_tables(self) -> dict[str, DataFrame]:
        """Return all eight source tables, keyed by export name."""
        return {
            get_export_name(source): self.bronze(source) for source in SOURCE_SCHEMAS
        }

    @property
    def orders(self) -> DataFrame:
        return self.bronze("orders")

    @property
    def items(self) -> DataFrame:
        return self.bronze("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.bronze("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.bronze("order_reviews")

    @property
    def customers(self) -> DataFrame:
        return self.bronze("customers")

    @property
    def products(self) -> DataFrame:
        return self.bronze("products")

    @property
    def sellers(self) -> DataFrame:
        return self.bronze("sellers")

    @property
    def translation(self) -> DataFrame:
        return self.bronze("category_translation")

    @cached_property
    def orders_clean(self) -> DataFrame:
        return silver.clean_orders(self.orders)

    @cached_property
    def reviews_clean(self) -> DataFrame:
        return self._table(
            silver.REVIEWS_CLEAN, lambda: silver.clean_reviews(self.reviews)
        )

    def sales(self, *detail_columns: str, true_days: bool = False) -> DataFrame:
        """Return the Silver enriched orders. Of `silver.DETAIL_COLUMNS`, only the requested ones are guaranteed.

        With `true_days`, an unknown days_to_deliver is null instead of 0.
        """
        if transaction := self._holder(silver.ORDERS_ENRICHED):
            stored_df = transaction.read(silver.ORDERS_ENRICHED)
            return (
                silver.restore_null_delivery_days(stored_df, self.orders_clean)
                if true_days
                else stored_df
            )
        return self._derive_sales(detail_columns, true_days=true_days)

    def sales_of(self, keys_df: DataFrame, *detail_columns: str) -> DataFrame:
        """Return all `sales` for the months, customers or sellers in the single-column `keys_df`.

        The result may also contain rows for other keys. Stored rows include the `order_marks` flags.
        """
        (key_column,) = keys_df.columns
        transaction = self._holder(silver.ORDERS_ENRICHED)
        if not transaction:
            return self._derive_sales(detail_columns, wanted=keys_df)
        if key_column == silver.MONTHLY_LAYOUT.column:
            return transaction.read(
                silver.ORDERS_ENRICHED,
                transaction.parts_of(silver.ORDERS_ENRICHED, keys_df),
                hidden=True,
            )
        return filter_by_keys(
            transaction.read(silver.ORDERS_ENRICHED, hidden=True),
            keys_df,
            key_column,
            exact=False,
        )

    @cached_property
    def category_revenue(self) -> DataFrame:
        """Rows for summing total_revenue by month and category: the revenue mart if stored, else item-level sales."""
        return self._table(
            gold.REVENUE_MART.table,
            lambda: self.sales(CATEGORY_COLUMN).withColumnRenamed(
                "total_item_value", "total_revenue"
            ),
        )

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return self._table(
            gold.CUSTOMER_MART.table, lambda: self._build(gold.CUSTOMER_MART)
        )

    @cached_property
    def seller_metrics(self) -> DataFrame:
        return self._table(
            gold.SELLER_MART.table, lambda: self._build(gold.SELLER_MART)
        )

    @cached_property
    def stored_seller_metrics(self) -> DataFrame:
        """Materialized `seller_metrics`, for reports that read it twice to compare each seller against all sellers."""
        return self._table(
            gold.SELLER_MART.table, lambda: materialize(self.seller_metrics)
        )

    def _derive_sales(
        self,
        detail_columns: tuple,
        wanted: DataFrame | None = None,
        true_days: bool = False,
    ) -> DataFrame:
        # Product and seller keys are unique in exports, so joins that add no requested column can be skipped. Tables
        # loaded from CSV files may have duplicate keys, in which case the join affects the row count.
        if any(map(self._is_loaded, ("products", "category_translation", "sellers"))):
            detail_columns = (
                *detail_columns,
                CATEGORY_COLUMN,
                *silver.SELLER_LOCATION_COLUMNS,
            )
        # order_id is never null in exports. Leaving it unfilled lets a distinct order count reuse the join's shuffle.
        skip_fill = {
            "order_id": not self._is_loaded("orders"),
            "days_to_deliver": true_days,
        }
        joined_df = silver.join_sources(self.bronze, detail_columns, wanted)
        return silver.fill_defaults(
            joined_df, leave=[column for column, skip in skip_fill.items() if skip]
        )

    def _build(self, mart: gold.Mart) -> DataFrame:
        return mart.build(self.sales(*mart.details))

    def _export(self, source: str) -> DataFrame:
        return read_export(self.spark, self._data_dir, get_export_name(source))

    def _is_loaded(self, source: str) -> bool:
        return self._holder(f"bronze.{source}") is not None

    def _holder(self, name: str) -> WarehouseTransaction | None:
        for tables in self._stored:
            if name in tables:
                return tables
            if ORDERS in tables and not name.startswith("bronze."):
                # Don't fall back to the next warehouse: its Silver and Gold tables were built from different orders.
                break
        return None

    def _table(self, name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        transaction = self._holder(name)
        return transaction.read(name) if transaction else derive()
