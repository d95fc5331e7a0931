"""The eight raw shop tables, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# File name (without .parquet) of each raw table inside a source folder.
FILE_NAMES = {
    "customers": "customers",
    "login_attempts": "login_attempts",
    "orders": "shop_orders",
    "order_items": "order_items",
    "coupons": "coupons",
    "products": "products",
    "product_categories": "product_categories",
    "suppliers": "suppliers",
}


@dataclass
class ShopTables:
    """Lazy handles on the raw tables of one source folder.

    Each property is a plain Parquet scan, so column pruning and filter pushdown reach the
    files through whatever plan uses it.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = f"{self.folder.rstrip('/')}/{FILE_NAMES[name]}.parquet"
            self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def login_attempts(self) -> DataFrame:
        return self.table("login_attempts")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def product_categories(self) -> DataFrame:
        return self.table("product_categories")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")
