"""Schemas of the eight raw shop tables.

Readers cast what they load to these types and pass any further columns through, so a file
that carries more columns than the jobs name still loads completely.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("login_successful", T.BooleanType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
])

COUPONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("discount_percent", T.LongType()),
    T.StructField("code", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
])

PRODUCT_CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SUPPLIERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
])

BY_TABLE = {
    "customers": CUSTOMERS,
    "login_attempts": LOGIN_ATTEMPTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "coupons": COUPONS,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "suppliers": SUPPLIERS,
}
