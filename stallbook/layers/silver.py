"""Silver layer: clean each source independently, then join them into one row per item of a delivered order."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from stallbook.functions.money import item_cents, sum_amounts, to_amount
from stallbook.functions.text import or_blank
from stallbook.functions.times import (
    days_between,
    to_year_month,
    parse_date,
    parse_timestamp,
)
from stallbook.layers import order_marks
from stallbook.operators.joins import (
    HotKeys,
    join_children,
    join_lookup,
    filter_by_keys,
    row_hash,
)
from stallbook.operators.rows import row_counts
from stallbook.operators.sizes import broadcast_if_small
from stallbook.session import run_concurrently
from stallbook.sources.schemas import CATEGORY_COLUMN
from stallbook.sources.scratch import materialize
from stallbook.sources.warehouse import PartitionSpec, WarehouseTransaction

# Returns the Bronze table for a source name.
BronzeReader = Callable[[str], DataFrame]

ORDERS_ENRICHED = "silver.orders_enriched"
REVIEWS_CLEAN = "silver.reviews_clean"
# Rows that merges deleted from (sign -1) or inserted into (sign 1) `ORDERS_ENRICHED` since it was last replaced.
CHANGE_LOG = "silver.change_log"

# Columns of `ORDERS_ENRICHED`. The trailing detail columns each require a join that many reports can skip.
SELLER_LOCATION_COLUMNS = ("seller_city", "seller_state")
PAYMENT_COLUMNS = ("payment_type", "payment_installments", "payment_value")
DETAIL_COLUMNS = (CATEGORY_COLUMN, *SELLER_LOCATION_COLUMNS, *PAYMENT_COLUMNS)
ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchase_date",
    "year_month",
    "days_to_deliver",
    "is_late",
    "customer_city",
    "customer_state",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "total_item_value",
    *DETAIL_COLUMNS,
)
MONTHLY_LAYOUT = PartitionSpec("year_month")

# Maps each order timestamp alias to its raw string column.
ORDER_TIMESTAMP_COLUMNS = {
    "bought": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "handed_over": "order_delivered_carrier_date",
    "arrived": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
}


def with_timestamps(orders: DataFrame, *aliases: str) -> DataFrame:
    """Add the given `ORDER_TIMESTAMP_COLUMNS` as parsed timestamps. Missing or unparseable values become null."""
    return orders.withColumns(
        {alias: parse_timestamp(ORDER_TIMESTAMP_COLUMNS[alias]) for alias in aliases}
    )


def is_delivered() -> Column:
    """Whether the status is exactly 'delivered'. Variants such as 'Delivered' or 'delivered ' don't match."""
    return col("order_status") == "delivered"


def is_late() -> Column:
    """Whether an order `arrived` after it was `promised`. False if either timestamp is null."""
    return coalesce(col("arrived") > col("promised"), lit(False))


def clean_orders(orders: DataFrame, *extra_timestamps: str) -> DataFrame:
    """Return delivered orders with purchase date and month, days to deliver, a late flag and any `extra_timestamps`.

    `extra_timestamps` are keys of `ORDER_TIMESTAMP_COLUMNS`. Unparseable timestamps are treated as missing, and values
    derived from them stay null.
    """
    return with_timestamps(
        orders.where(is_delivered()), "bought", "arrived", "promised", *extra_timestamps
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        to_date("bought").alias("purchase_date"),
        to_year_month("bought").alias("year_month"),
        days_between("bought", "arrived").alias("days_to_deliver"),
        is_late().alias("is_late"),
        *extra_timestamps,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by id, city and state. A customer with two locations keeps two rows."""
    return customers.select("customer_id", "customer_city", "customer_state").distinct()


def clean_items(order_items: DataFrame) -> DataFrame:
    """Return order items with total_item_value: price plus freight, or null if either is missing."""
    total = to_amount(item_cents()).alias("total_item_value")
    return order_items.select(
        "order_id", "product_id", "seller_id", "price", "freight_value", total
    )


def clean_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Return every product with its English category name, which is null if the category is missing or untranslated."""
    return _join_category_translation(products, category_translation).select(
        "product_id", CATEGORY_COLUMN
    )


def with_category(
    items: DataFrame,
    products: DataFrame,
    category_translation: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add each item's English category name, or null.

    Joins the stored products table rather than `clean_products`, so the planner has size statistics for that side.
    """
    categories = products.select("product_id", "product_category_name")
    joined_df = join_lookup(
        items, categories, "product_id", salt_by="order_id", keys_from=hot_keys
    )
    return _join_category_translation(joined_df, category_translation).drop(
        "product_category_name"
    )


def _join_category_translation(
    df: DataFrame, category_translation: DataFrame
) -> DataFrame:
    return df.join(
        broadcast_if_small(category_translation), "product_category_name", "left"
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Return every seller with city and state."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def clean_payments(order_payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order: first payment type, maximum installments and total value.

    The first type is chosen by sequence number (nulls last), then by name, so the result never depends on row order.
    """
    sequence = col("payment_sequential")
    sort_key = struct(sequence.isNull().alias("unnumbered"), sequence, "payment_type")
    first_payment_with_type = F.min(when(col("payment_type").isNotNull(), sort_key))
    return (
        order_payments.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            first_payment_with_type["payment_type"].alias("payment_type"),
            F.max("payment_installments").alias("payment_installments"),
            sum_amounts("payment_value").alias("payment_value"),
        )
    )


def clean_reviews(order_reviews: DataFrame) -> DataFrame:
    """Return reviews that have a comment, with every column as a string and nulls replaced by ''."""
    return order_reviews.where(col("review_comment_message").isNotNull()).select(
        or_blank("review_id").alias("review_id"),
        or_blank("order_id").alias("order_id"),
        or_blank(col("review_score").cast("string")).alias("review_score"),
        "review_comment_message",
        or_blank(parse_date("review_creation_date").cast("string")).alias(
            "review_creation_date"
        ),
    )


def reduce_source(bronze: BronzeReader, source: str) -> DataFrame:
    """Deduplicate customers or aggregate payments, the two cleaning stages that require a shuffle."""
    return {"customers": clean_customers, "order_payments": clean_payments}[source](
        bronze(source)
    )


def enrich_orders(
    bronze: BronzeReader, reduced: BronzeReader | None = None, *, marks: bool = False
) -> DataFrame:
    """Return every item of every delivered order, enriched with customer, category, seller and payment columns.

    The payment columns are order-level and repeat on each of an order's rows, so they must not be summed here.
    With `marks`, the `order_marks` flag columns are appended.
    """
    flag_columns = order_marks.MARKS if marks else ()
    sales = join_sources(bronze, (*DETAIL_COLUMNS, *flag_columns), reduced=reduced)
    return fill_defaults(
        sales.select(*ENRICHED_COLUMNS, *flag_columns), leave=flag_columns
    )


def join_sources(
    bronze: BronzeReader,
    detail_columns: Collection[str],
    keys_df: DataFrame | None = None,
    reduced: BronzeReader | None = None,
) -> DataFrame:
    """Join the sources for `enrich_orders`, skipping joins not needed for `detail_columns`, which may include flags.

    All joins keep unmatched rows, and duplicate join keys fan out. Orders and items are each enriched while still
    narrow, and joined to each other last. Each join salts hot customer, product, seller or order keys across all tasks.

    `keys_df` holds seller ids, or values of one column of the cleaned orders. Rows with other values may be dropped.
    `reduced` returns the results of `reduce_source`, if the caller has materialized them.
    """
    reduced = reduced or partial(reduce_source, bronze)
    order_hot_keys = HotKeys(bronze("orders"), "order_id", "customer_id")
    item_hot_keys = HotKeys(
        bronze("order_items"), "order_id", "product_id", "seller_id"
    )
    orders = clean_orders(bronze("orders"))
    items = clean_items(bronze("order_items"))
    if keys_df is not None and keys_df.columns == ["seller_id"]:
        orders, items = _filter_by_sellers(orders, items, keys_df)
    elif keys_df is not None:
        (key_column,) = keys_df.columns
        orders = (
            _filter_by_months(orders, keys_df)
            if key_column == MONTHLY_LAYOUT.column
            else filter_by_keys(orders, keys_df, key_column)
        )
        items = filter_by_keys(items, orders, "order_id")

    orders = join_lookup(
        orders,
        reduced("customers"),
        "customer_id",
        salt_by="order_id",
        keys_from=order_hot_keys,
    )
    if any(column in detail_columns for column in PAYMENT_COLUMNS):
        orders = join_lookup(
            orders,
            reduced("order_payments"),
            "order_id",
            salt_by="customer_id",
            keys_from=order_hot_keys,
        )

    if item_hot_keys.exist("order_id"):
        # Exact duplicates can only be salted evenly by file position, which is lost after the first join.
        items = items.withColumn("mark", row_hash(items, "product_id"))
    if CATEGORY_COLUMN in detail_columns:
        items = with_category(
            items, bronze("products"), bronze("category_translation"), item_hot_keys
        )
    if any(column in detail_columns for column in SELLER_LOCATION_COLUMNS):
        items = join_lookup(
            items,
            clean_sellers(bronze("sellers")),
            "seller_id",
            salt_by="order_id",
            keys_from=item_hot_keys,
        )

    sales = join_children(
        orders, items, "order_id", salt_by="mark", keys_from=item_hot_keys
    ).drop("mark")
    if not any(column in detail_columns for column in order_marks.MARKS):
        return sales
    # Computing the flags would reintroduce skew by shuffling all rows of a hot order into one task.
    has_hot_order = item_hot_keys.exist("order_id") or order_hot_keys.exist("order_id")
    return (
        order_marks.add_null_order_flags(sales)
        if has_hot_order
        else order_marks.add_order_flags(sales)
    )


def _filter_by_months(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Filter orders to the given months. A null month is treated as ''.

    Months have low cardinality at any scale, so shuffling by month would leave most tasks idle and overload the rest.
    """
    distinct_months = months.select(
        or_blank("year_month").alias("wanted_month")
    ).distinct()
    return orders.join(
        broadcast(distinct_months),
        or_blank("year_month") == col("wanted_month"),
        "semi",
    )


def _filter_by_sellers(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter orders and items to the given sellers. Orders without items are attributed to the seller ''."""
    seller_items = filter_by_keys(items, sellers, "seller_id")
    seller_orders = filter_by_keys(orders, seller_items, "order_id").join(
        seller_items.select("order_id").distinct(), "order_id", "semi"
    )
    if sellers.where(col("seller_id") == "").isEmpty():
        return seller_orders, seller_items
    return (
        seller_orders.unionByName(
            orders.join(items.select("order_id").distinct(), "order_id", "anti")
        ),
        seller_items,
    )


def fill_defaults(df: DataFrame, leave: Collection[str] = ()) -> DataFrame:
    """Fill null strings with '' and null numbers with 0, except in the columns listed in `leave`. Dates stay null."""
    columns = [column for column in df.columns if column not in leave]
    return df.fillna("", columns).fillna(0, columns)


def restore_null_delivery_days(
    orders_enriched: DataFrame, orders_clean: DataFrame
) -> DataFrame:
    """Restore nulls in days_to_deliver that were filled with 0. The lookup holds only the few orders with a null."""
    days = col("days_to_deliver")
    null_days_df = (
        orders_clean.where(days.isNull())
        .select("order_id", lit(True).alias("unmeasured"))
        .distinct()
    )
    joined_df = join_lookup(
        orders_enriched, null_days_df, "order_id", salt_by="product_id"
    )
    return joined_df.withColumn(
        "days_to_deliver", when(isnull("unmeasured") | (days != 0), days)
    ).drop("unmeasured")


def store_orders_enriched(
    tables: WarehouseTransaction,
    bronze: BronzeReader,
    reduced: BronzeReader | None = None,
) -> None:
    """Replace the enriched orders table. It is partitioned by purchase month, the unit of later incremental updates."""
    tables.replace(
        ORDERS_ENRICHED,
        enrich_orders(bronze, reduced, marks=True),
        MONTHLY_LAYOUT,
        gather=False,
    )
    tables.create(
        CHANGE_LOG,
        tables.schema(ORDERS_ENRICHED).add("merge_no", "long").add("sign", "integer"),
    )


def store_reviews_clean(tables: WarehouseTransaction, bronze: BronzeReader) -> None:
    """Replace the table of reviews that have a comment."""
    tables.replace(REVIEWS_CLEAN, clean_reviews(bronze("order_reviews")))


def refresh(
    tables: WarehouseTransaction,
    bronze: BronzeReader,
    reduced: BronzeReader | None = None,
) -> None:
    """Replace both Silver tables."""
    steps = [
        partial(store_orders_enriched, tables, bronze, reduced),
        partial(store_reviews_clean, tables, bronze),
    ]
    run_concurrently(tables.spark, steps)


def refresh_and_count(tables: WarehouseTransaction, bronze: BronzeReader) -> DataFrame:
    """Run `refresh` and return the row counts after each cleaning stage and of the two stored tables.

    The two stages that shuffle are materialized for reuse, so every count except orders comes from Parquet footers.
    """
    sources = ("customers", "order_payments")
    steps = [partial(materialize, reduce_source(bronze, source)) for source in sources]
    reduced = dict(zip(sources, run_concurrently(tables.spark, steps)))
    refresh(tables, bronze, reduced.get)
    stages = {
        "orders": bronze("orders").where(is_delivered()),
        "customers": reduced["customers"],
        "order_items": bronze("order_items"),
        "products": bronze("products"),
        "sellers": bronze("sellers"),
        "payments": reduced["order_payments"],
        "orders_enriched": tables.read(ORDERS_ENRICHED),
        "reviews_clean": tables.read(REVIEWS_CLEAN),
    }
    return row_counts(stages, "stage")
