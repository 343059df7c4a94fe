"""Declared schemas for all marketplace source data.

Timestamps and zip prefixes are deliberately strings: Bronze preserves the raw input, including unparseable values and
leading zeros.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
AMOUNT = DoubleType()
TIME = TimestampNTZType()

CATEGORY_COLUMN = "product_category_name_english"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "order_items": _build_schema(
        order_id=TEXT,
        order_item_id=WHOLE,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "order_payments": _build_schema(
        order_id=TEXT,
        payment_sequential=WHOLE,
        payment_type=TEXT,
        payment_installments=WHOLE,
        payment_value=AMOUNT,
    ),
    "order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=WHOLE,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_photos_qty=WHOLE,
        product_weight_g=WHOLE,
        product_length_cm=WHOLE,
        product_height_cm=WHOLE,
        product_width_cm=WHOLE,
    ),
    "sellers": _build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "category_translation": _build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

# The change feed: each row is the full state of an order after one change.
ORDER_UPDATES_SCHEMA = StructType(
    _build_schema(update_id=WHOLE).fields
    + SOURCE_SCHEMAS["orders"].fields
    + _build_schema(changed_at=TIME, received_at=TIME).fields
)

# One row per landing CSV file, with its full content as a string.
LANDING_FILES_SCHEMA = _build_schema(
    file_id=WHOLE, source_table=TEXT, arrived_at=TIME, content=TEXT
)
