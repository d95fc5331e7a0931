"""Loading the raw shop inputs into warehouse tables, one job per table.

Each loader reads its files, types them to the declared schema and replaces its table, so a
re-run leaves one copy. Files are never staged through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.avro import read_avro
from tallyhouse.sources.csv_shards import read_csv_shards
from tallyhouse.sources.json_documents import read_json_documents
from tallyhouse.sources.workbooks import read_workbooks
from tallyhouse.functions.conform import conform

# File-name pattern of the login feed's shards inside their folder.
LOGIN_SHARDS = "login_attempts_[0-9]*.json"


def ingest_customers(spark: SparkSession, pattern: str, warehouse: Warehouse) -> DataFrame:
    """Stack every customer CSV export matching ``pattern`` into the customers table."""
    return warehouse.replace("customers", read_csv_shards(spark, pattern, schemas.CUSTOMERS))


def ingest_coupons(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the coupon master, a JSON document laid out by column, into the coupons table."""
    return warehouse.replace("coupons", read_json_documents(spark, path, schemas.COUPONS))


def ingest_login_attempts(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Stack the ``login_attempts_<n>.json`` shards of ``folder``, in either JSON layout."""
    attempts = read_json_documents(spark, folder, schemas.LOGIN_ATTEMPTS, LOGIN_SHARDS)
    return warehouse.replace("login_attempts", attempts)


def ingest_orders(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load order headers from Parquet, every column kept and nothing cleaned."""
    return warehouse.replace("orders", conform(spark.read.parquet(path), schemas.ORDERS))


def ingest_order_items(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load order lines from Avro container files, whatever their block codec."""
    return warehouse.replace("order_items", conform(read_avro(spark, path), schemas.ORDER_ITEMS))


def ingest_products(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the product catalogue from the first sheet of every workbook at ``path``."""
    return warehouse.replace("products", read_workbooks(spark, path, schemas.PRODUCTS))


def ingest_product_categories(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the category list from workbooks."""
    return warehouse.replace("product_categories",
                             read_workbooks(spark, path, schemas.PRODUCT_CATEGORIES))


def ingest_suppliers(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the supplier list from workbooks."""
    return warehouse.replace("suppliers", read_workbooks(spark, path, schemas.SUPPLIERS))


# Reference SQL (DuckDB): loading the order headers changes nothing in them.
INGEST_ORDERS_SQL = "SELECT * FROM shop_orders"
