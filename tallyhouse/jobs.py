"""Jobs: each reads the raw shop tables from a source folder, runs one plan and returns it.

A job whose table is part of the warehouse replaces that table and returns what was stored.
Every job takes ``(spark, source_dir)``; the folder holds one Parquet file per raw table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import ingest, refresh, schemas
from tallyhouse.functions.conform import conform
from tallyhouse.plans import (anomalies, baskets, cancellations, customers, distribution, lifetime_value, login_effects, logins,
                              mailing, marts, models, orders, privacy, profiling, quality, recommendations, reports, star_schema)
from tallyhouse.sinks import exports
from tallyhouse.session import checkpoint_root
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import exists
from tallyhouse.sources.shop import FILE_NAMES, ShopTables


def _lines(shop: ShopTables) -> DataFrame:
    return orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)


def _values(shop: ShopTables) -> DataFrame:
    return orders.order_values(_lines(shop))


def finished_orders_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the finished_orders table: orders with status exactly FINISHED."""
    shop = ShopTables(spark, source_dir)
    return Warehouse(spark).replace("finished_orders", orders.finished_orders(shop.orders))


def successful_logins_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the successful_logins table: login attempts that succeeded, re-sends kept."""
    shop = ShopTables(spark, source_dir)
    return Warehouse(spark).replace("successful_logins", marts.successful_logins(shop.login_attempts))


def customer_login_count_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the customer_login_count table."""
    shop = ShopTables(spark, source_dir)
    counts = marts.customer_login_count(marts.successful_logins(shop.login_attempts), shop.customers)
    return Warehouse(spark).replace("customer_login_count", counts)


def order_lines_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every priced line of the finished orders."""
    return orders.order_lines_priced(_lines(ShopTables(spark, source_dir)))


def finished_order_value_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the finished_order_value table: each finished order priced after coupons."""
    values = orders.finished_order_value(_values(ShopTables(spark, source_dir)))
    return Warehouse(spark).replace("finished_order_value", values)


def finished_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each finished order priced after coupons, without storing it."""
    return orders.finished_order_value(_values(ShopTables(spark, source_dir)))


def _best_customers(spark: SparkSession, source_dir: str, order: tuple[str, ...]) -> DataFrame:
    shop = ShopTables(spark, source_dir)
    counts = marts.customer_login_count(marts.successful_logins(shop.login_attempts), shop.customers)
    return marts.best_customers(counts, shop.customers, _lines(shop), order)


def best_customers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the best_customers table: ranked by logins, then spend, then id."""
    return Warehouse(spark).replace("best_customers",
                                    _best_customers(spark, source_dir, marts.SPEND_ORDER))


def best_customers_login_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer ranking ordered by logins then id, ignoring spend."""
    return _best_customers(spark, source_dir, marts.LOGIN_ORDER)


def best_sellers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the best_sellers table: units sold per product in valued finished orders."""
    shop = ShopTables(spark, source_dir)
    return Warehouse(spark).replace("best_sellers", marts.best_sellers(_lines(shop)))


def best_suppliers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the best_suppliers table: forte category and units sold per supplier."""
    shop = ShopTables(spark, source_dir)
    profiles = marts.best_suppliers(shop.suppliers, shop.products, shop.product_categories,
                                    marts.best_sellers(_lines(shop)))
    return Warehouse(spark).replace("best_suppliers", profiles)


# Reports over the priced lines and order values.
def coupon_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Use of each coupon id on finished-order lines."""
    return reports.coupon_usage(_lines(ShopTables(spark, source_dir)))


def supplier_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, discount and net value per supplier."""
    shop = ShopTables(spark, source_dir)
    return reports.supplier_revenue(_lines(shop), shop.suppliers)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, orders and net value per product category."""
    shop = ShopTables(spark, source_dir)
    return reports.category_sales(_lines(shop), shop.product_categories)


def supplier_category_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and net value per supplier and category."""
    shop = ShopTables(spark, source_dir)
    return reports.supplier_category_units(_lines(shop), shop.product_categories)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred products with the highest net value."""
    return reports.top_products_by_revenue(_lines(ShopTables(spark, source_dir)))


def top_suppliers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling suppliers of each country."""
    shop = ShopTables(spark, source_dir)
    return reports.top_suppliers_per_country(shop.suppliers, shop.products,
                                             marts.best_sellers(_lines(shop)))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished orders, spend and average order value per buyer."""
    shop = ShopTables(spark, source_dir)
    return reports.customer_order_summary(shop.orders, _values(shop))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money of valued finished orders per month of placement."""
    shop = ShopTables(spark, source_dir)
    return reports.monthly_revenue(_values(shop))


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net value with a running total."""
    shop = ShopTables(spark, source_dir)
    return reports.daily_revenue_running_total(_values(shop))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valued orders per number of priced lines."""
    return reports.basket_size_distribution(_lines(ShopTables(spark, source_dir)))


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per raw status text."""
    return reports.order_status_counts(ShopTables(spark, source_dir).orders)


def unresolved_coupon_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose discounting coupon cannot be resolved."""
    return reports.unresolved_coupon_lines(_lines(ShopTables(spark, source_dir)))


def finished_orders_without_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished orders that get no value row, with the reason."""
    shop = ShopTables(spark, source_dir)
    return reports.finished_orders_without_value(shop.orders, shop.order_items, _values(shop))


# Customers and logins.
def customers_latest_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated customer table: the latest export row per id."""
    latest = customers.customers_latest(ShopTables(spark, source_dir).customers)
    return Warehouse(spark).replace("customers_latest", latest)


def customer_address_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dated history of customer details."""
    history = customers.customer_address_history(ShopTables(spark, source_dir).customers)
    return Warehouse(spark).replace("customer_address_history", history)


def dormant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with neither a successful login nor a finished order."""
    shop = ShopTables(spark, source_dir)
    return customers.dormant_customers(shop.customers, shop.login_attempts, shop.orders)


def buyers_without_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of valued orders who never logged in successfully."""
    shop = ShopTables(spark, source_dir)
    return customers.buyers_without_logins(_values(shop), shop.login_attempts)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each finished order with the buyer's previous one and the time between."""
    return customers.customer_order_gaps(ShopTables(spark, source_dir).orders)


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of buyers by month of first finished order."""
    return customers.first_purchase_cohorts(ShopTables(spark, source_dir).orders)


def login_attempts_deduplicated_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated login table: one row per attempt id."""
    deduped = logins.login_attempts_deduplicated(ShopTables(spark, source_dir).login_attempts)
    return Warehouse(spark).replace("login_attempts_deduplicated", deduped)


def daily_login_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily login attempts by outcome and success rate."""
    return logins.daily_login_success_rate(ShopTables(spark, source_dir).login_attempts)


def login_outcomes_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login outcomes and first and last attempt per account."""
    return logins.login_outcomes_per_customer(ShopTables(spark, source_dir).login_attempts)


def approx_daily_active_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts with a successful login per day."""
    return logins.approx_daily_active_logins(ShopTables(spark, source_dir).login_attempts)


# Data quality.
def order_items_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean and quarantined order lines; return every line with its reason."""
    shop = ShopTables(spark, source_dir)
    classified = quality.classify_order_items(shop.order_items, shop.orders, shop.products, shop.coupons)
    warehouse = Warehouse(spark)
    clean = warehouse.replace("order_items_clean", classified.where(classified.reason.isNull()))
    rejected = warehouse.replace("order_items_quarantine", classified.where(classified.reason.isNotNull()))
    return clean.unionByName(rejected)


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphaned references per foreign key of the shop tables."""
    shop = ShopTables(spark, source_dir)
    names = [r[0] for r in quality.RELATIONS] + [r[2] for r in quality.RELATIONS]
    return quality.orphan_reference_audit({n: shop.table(n) for n in names})


# Baskets and distributions.
def product_pair_copurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least five finished orders."""
    return baskets.product_pair_copurchase(_lines(ShopTables(spark, source_dir)))


def copurchase_product_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of products linked by shared baskets."""
    return baskets.copurchase_product_components(_lines(ShopTables(spark, source_dir)))


def final_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of order net value."""
    return distribution.final_value_percentiles(_values(ShopTables(spark, source_dir)))


def approx_final_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of order net value."""
    return distribution.approx_final_value_quantiles(_values(ShopTables(spark, source_dir)))


def approx_distinct_buyers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    shop = ShopTables(spark, source_dir)
    return distribution.approx_distinct_buyers_per_product(_lines(shop))


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least one percent of units sold."""
    return distribution.top_products_by_units(marts.best_sellers(_lines(ShopTables(spark, source_dir))))


# Loads and exports that need no input preparation.
def ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order-header Parquet file into the orders table, every column kept."""
    return ingest.ingest_orders(spark, f"{source_dir.rstrip('/')}/shop_orders.parquet", Warehouse(spark))


def export_customers_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export customers as a headed CSV folder in the warehouse and read it back."""
    folder = Warehouse(spark).path("exports/customers_csv")
    return exports.export_customers_csv(ShopTables(spark, source_dir).customers, folder)


def export_login_attempts_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the login feed as JSON Lines in the warehouse and read it back."""
    folder = Warehouse(spark).path("exports/login_attempts_json")
    return exports.export_login_attempts_json(ShopTables(spark, source_dir).login_attempts, folder)


def refresh_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all fifteen warehouse tables from the raw Parquet inputs in ``source_dir``."""
    shop = ShopTables(spark, source_dir)
    loaders = {name: (lambda n=name: conform(shop.table(n), schemas.BY_TABLE[n])) for name in refresh.LOADS}
    return refresh.refresh_all_tables(spark, loaders, Warehouse(spark), uuid.uuid4().hex)


# Learned and forecast views.
def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers clustered by recency, frequency and spend."""
    shop = ShopTables(spark, source_dir)
    return models.customer_segments(shop.orders, _values(shop))


def login_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login attempt scored with its probability of failing."""
    return models.login_failure_model(ShopTables(spark, source_dir).login_attempts)


def weekly_product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next week's units per product from recent weekly sales."""
    shop = ShopTables(spark, source_dir)
    return models.weekly_product_demand_forecast(_lines(shop))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: buyers who bought it again and the days between their purchases."""
    shop = ShopTables(spark, source_dir)
    return customers.repeat_purchase_interval(_lines(shop))


def coupon_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket size and value of orders per coupon used, against orders without a coupon."""
    return reports.coupon_effectiveness(_lines(ShopTables(spark, source_dir)))


# What follows a login.
def login_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins, orders and net value per login channel."""
    shop = ShopTables(spark, source_dir)
    return login_effects.login_channel_sales(shop.login_attempts, shop.orders, _values(shop))


def account_takeovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the orders to review after probable account takeovers; return the takeovers."""
    shop = ShopTables(spark, source_dir)
    warehouse = Warehouse(spark)
    takeovers = warehouse.replace("account_takeovers", login_effects.orders_per_takeover(
        login_effects.account_takeovers(shop.login_attempts), shop.orders))
    warehouse.replace("takeover_orders_to_review", login_effects.orders_to_review(takeovers, shop.orders))
    return takeovers


# The reporting model and the profile of the raw tables.
def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales facts and their dimensions; return them joined, one row per sale."""
    shop = ShopTables(spark, source_dir)
    warehouse = Warehouse(spark)
    return star_schema.sales_report(
        warehouse.replace("sales_facts", star_schema.sales_facts(_lines(shop))),
        warehouse.replace("customer_dimension", star_schema.customer_dimension(shop.customers)),
        warehouse.replace("product_dimension", star_schema.product_dimension(shop.products, shop.product_categories, shop.suppliers)),
        warehouse.replace("coupon_dimension", star_schema.coupon_dimension(shop.coupons)))


def raw_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, blanks, distinct values and extremes of every column of the raw tables."""
    shop = ShopTables(spark, source_dir)
    return profiling.profile_tables({file: shop.table(name) for name, file in FILE_NAMES.items()})


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every buyer that they have not bought yet."""
    return recommendations.recommend_products(_lines(ShopTables(spark, source_dir)))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each buyer will probably spend over the next quarter."""
    return lifetime_value.customer_lifetime_value(_values(ShopTables(spark, source_dir)))


# Daily checks and customer care.
def sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a product sold far more or far less than in the four weeks before."""
    return anomalies.sales_anomalies(_lines(ShopTables(spark, source_dir)))


def order_cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each pending order is to be cancelled or refunded."""
    shop = ShopTables(spark, source_dir)
    return cancellations.order_cancellation_risk(shop.orders, shop.order_items, shop.products)


def mailing_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one recipient per household, and apart from them the customers that no letter can reach."""
    checkpoint_root(spark)
    details = mailing.postal_details(ShopTables(spark, source_dir).customers).checkpoint()
    warehouse = Warehouse(spark)
    warehouse.replace("mailing_list_quarantine", mailing.unreachable_customers(details))
    return warehouse.replace("mailing_list", mailing.mailing_list(details))


def _takeovers(shop: ShopTables) -> DataFrame:
    return login_effects.orders_per_takeover(login_effects.account_takeovers(shop.login_attempts), shop.orders)


# Tables of other jobs that name customers, each built from the raw tables.
CUSTOMER_TABLES = {
    "customers_latest": lambda shop: customers.customers_latest(shop.customers),
    "customer_address_history": lambda shop: customers.customer_address_history(shop.customers),
    "login_attempts_deduplicated": lambda shop: logins.login_attempts_deduplicated(shop.login_attempts),
    "account_takeovers": _takeovers,
    "takeover_orders_to_review": lambda shop: login_effects.orders_to_review(_takeovers(shop), shop.orders),
    "sales_facts": lambda shop: star_schema.sales_facts(_lines(shop)),
    "customer_dimension": lambda shop: star_schema.customer_dimension(shop.customers),
    "mailing_list": lambda shop: mailing.mailing_list(mailing.postal_details(shop.customers)),
    "mailing_list_quarantine": lambda shop: mailing.unreachable_customers(mailing.postal_details(shop.customers)),
}


def purge_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all tables without the customers inactive for half a year; return who was removed.

    Their customer and login rows go, their orders stay without a buyer. The derived tables of a
    refresh that name customers are rebuilt, and so is every such table and export of other jobs
    that exists. The list of removed ids itself is not stored as a table.
    """
    checkpoint_root(spark)
    raw, warehouse = ShopTables(spark, source_dir), Warehouse(spark)
    purged = privacy.inactive_customers(raw.customers, raw.login_attempts, raw.orders).checkpoint()
    kept = ShopTables(spark, source_dir, {
        "customers": warehouse.replace("customers", privacy.without_customers(raw.customers, "id", purged)),
        "login_attempts": warehouse.replace("login_attempts", privacy.without_customers(raw.login_attempts, "customer_id", purged)),
        "orders": warehouse.replace("orders", privacy.unlink_orders(raw.orders, purged))})
    rebuilt = {}
    for name, build in refresh.derived_steps(lambda name: rebuilt[name] if name in rebuilt else kept.table(name)):
        if name in refresh.NAMING_CUSTOMERS:
            rebuilt[name] = warehouse.replace(name, build())
    for name, build in CUSTOMER_TABLES.items():
        if exists(spark, warehouse.path(name)):
            warehouse.replace(name, build(kept))
    for folder, export, table in (("exports/customers_csv", exports.export_customers_csv, kept.customers),
                                  ("exports/login_attempts_json", exports.export_login_attempts_json, kept.login_attempts)):
        if exists(spark, warehouse.path(folder)):
            export(table, warehouse.path(folder))
    return purged
