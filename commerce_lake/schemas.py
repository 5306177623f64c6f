"""Declared schemas of the raw marketplace tables and of the silver outputs.

Raw tables are always read with these schemas, never inferred, so a stray
file cannot change a column's type and an empty dataset still has columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", L),
    ("payment_type", S),
    ("payment_installments", L),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", L),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_photos_qty", L),
    ("product_weight_g", L),
    ("product_length_cm", L),
    ("product_height_cm", L),
    ("product_width_cm", L),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

PRODUCT_CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Feed of the payment provider; not part of the raw drop.
PAYMENT_NOTICES = _schema(
    ("order_id", S),
    ("paid_at", TS),
    ("received_at", TS),
)

# The nine raw tables in ingest order, by their stored names.
RAW_TABLES: dict[str, StructType] = {
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "product_category_translation": PRODUCT_CATEGORY_TRANSLATION,
}

# Silver outputs: the declared schema of each cleaned table.
CLEAN_ORDERS = _schema(
    *[(f.name, f.dataType) for f in ORDER_HEADERS.fields],
    ("approval_time_minutes", L),
    ("year", IntegerType()),
    ("month", IntegerType()),
)

CLEAN_ORDER_ITEMS = _schema(
    ("order_id", S),
    ("item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_deadline", TS),
    ("price", D),
    ("freight_cost", D),
    ("total_value", D),
)

CLEAN_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_method", S),
    ("payment_amount", D),
    ("payment_installments", L),
)

CLEAN_PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_weight_g", L),
    ("product_volume_cm3", L),
    ("product_size_category", S),
)

CLEAN_SELLERS = _schema(
    ("seller_id", S),
    ("city", S),
    ("state", S),
    ("region", S),
)

CUSTOMER_PROFILE = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("city", S),
    ("state", S),
    ("region", S),
    ("total_orders", L),
    ("delivered_orders", L),
    ("average_ticket", D),
    ("payments_credit_card", L),
    ("payments_boleto", L),
    ("payments_voucher", L),
    ("payments_debit_card", L),
)

CLEAN_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", L),
)

AUDIT = StructType(
    [StructField("table_name", S, True), StructField("row_count", L, True)]
)

BOOLEAN = BooleanType()
