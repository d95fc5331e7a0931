"""Postal mailings: one recipient per household, and the customers that no letter can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import tidy
from tallyhouse.plans.customers import CUSTOMERS_LATEST_SQL, customers_latest

POSTAL = ("first_name", "last_name", "address", "zip_code")


def postal_details(customers: DataFrame) -> DataFrame:
    """The latest names and address of every customer, cleaned, with ``problem``: why no letter reaches them.

    White space is tidied and empty text becomes NULL. Zip codes of up to five digits get their
    leading zeros back; anything else is no zip code. ``problem`` is NULL for a usable address.
    """
    cleaned = customers_latest(customers).select(F.col("id").alias("customer_id"), *[tidy(F.col(c)).alias(c) for c in POSTAL])
    digits = F.col("zip_code").rlike("^[0-9]{1,5}$")
    cleaned = cleaned.withColumn("zip_code", F.when(digits, F.lpad("zip_code", 5, "0")))
    return cleaned.withColumn("problem", F.when(F.col("address").isNull(), "no address").when(F.col("zip_code").isNull(), "no zip code"))


def mailing_list(details: DataFrame) -> DataFrame:
    """One row per household: the customer with the smallest id, and how many ``members`` it has.

    A household is a usable address, whatever its case or zip code. The groups are combined before
    they are shuffled, so an address that many customers share costs one row per task.
    """
    return (details.where("problem IS NULL").groupBy(F.lower("address").alias("household"))
            .agg(F.min(F.struct("customer_id", *POSTAL)).alias("recipient"), F.count(F.lit(1)).alias("members"))
            .select("recipient.*", "members"))


def unreachable_customers(details: DataFrame) -> DataFrame:
    """Customers without a usable address or zip code, with the reason."""
    return details.where("problem IS NOT NULL")


# Reference SQL (DuckDB). Its regular expressions know ASCII blanks only, so others are listed.
_TIDY = r"nullif(trim(regexp_replace({0}, '[[:space:]\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')), '') AS {0}"
MAILING_LIST_SQL = "WITH latest AS (" + CUSTOMERS_LATEST_SQL + """),
cleaned AS (SELECT id, """ + ", ".join(_TIDY.format(c) for c in POSTAL) + """ FROM latest),
usable AS (SELECT id, first_name, last_name, address, lpad(zip_code, 5, '0') AS zip_code, lower(address) AS household
           FROM cleaned WHERE address IS NOT NULL AND regexp_full_match(zip_code, '[0-9]{1,5}')),
households AS (SELECT household, min(id) AS id, count(*) AS members FROM usable GROUP BY household)
SELECT u.id AS customer_id, u.first_name, u.last_name, u.address, u.zip_code, h.members
FROM households h JOIN usable u ON u.id = h.id"""
