"""Distributions of order values and sales: exact and sketched quantiles, distinct buyers,
heavy-hitter products."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.plans.orders import ORDER_VALUES_CTE
from tallyhouse.session import checkpoint_root

FRACTIONS = ("0.5", "0.9", "0.99")


def final_value_percentiles(values: DataFrame, fractions: tuple[str, ...] = FRACTIONS,
                            accuracy: int = 10_000) -> DataFrame:
    """Exact percentiles: the sorted net value at 1-based position ceil(fraction x N).

    Each round sketches the values that may still hold a wanted position, then counts how many
    values lie below and at the guesses. That either confirms a guess or narrows the range to a
    few ten-thousandths of its rows, so two or three rounds of plain aggregates settle every
    position. Nothing is sorted or numbered, and only single figures reach the driver.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    units = values.select(F.col("final_units").alias("v")).checkpoint()
    v, margin = F.col("v"), 3.0 / accuracy
    n, least, most = units.agg(F.count("v"), F.min("v"), F.max("v")).first()
    wanted = {f: max(1, math.ceil(Decimal(f) * n)) for f in fractions}
    ranges = {f: (least, most, 0, n) for f in fractions if n}  # lowest, highest, rows below, rows inside
    found = []
    while ranges:
        near = [(wanted[f] - below) / inside for f, (_, _, below, inside) in ranges.items()]
        # Positions that share a range also share its sketch.
        probes = sorted({min(1.0, max(0.0, at + d)) for at in near for d in (-margin, 0.0, margin)})
        guesses = units.agg(*[F.percentile_approx(F.when(v.between(low, high), v), probes, accuracy).alias(f)
                              for f, (low, high, _, _) in ranges.items()]).first()
        guesses = {f: sorted(set(own)) for f, own in zip(ranges, guesses, strict=True)}
        counts = iter(units.agg(*[F.count_if(c) for own in guesses.values() for g in own for c in (v < g, v <= g)]).first())
        for f, own in guesses.items():
            low, high, below, inside = ranges[f]
            above = below + inside  # rows up to the highest value
            for g, under, upto in [(g, next(counts), next(counts)) for g in own]:
                if under < wanted[f] <= upto:
                    found.append((float(f), g))
                    del ranges[f]
                    break
                if wanted[f] <= under:
                    high, above = g - 1, under
                    break
                low, below = g + 1, upto
            if f in ranges:
                ranges[f] = (low, high, below, above - below)
    found_type = f"array<struct<fraction:double,units:{units.schema['v'].dataType.simpleString()}>>"
    rows = F.array(*[F.struct(F.lit(f), F.lit(g)) for f, g in found]).cast(found_type)
    return spark.range(1, numPartitions=1).select(F.inline(rows)).select(
        "fraction", pricing.to_money(F.col("units")).alias("value"))


def approx_final_value_quantiles(values: DataFrame, fractions: tuple[str, ...] = FRACTIONS,
                                 accuracy: int = 10_000) -> DataFrame:
    """Sketched percentiles; the rank error is at most N / ``accuracy``."""
    probes = F.array(*[F.lit(float(f)) for f in fractions])
    estimate = values.agg(F.percentile_approx(pricing.to_money(F.col("final_units")), probes, accuracy)
                          .alias("v"))
    return estimate.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(probes, F.col("i") + 1).alias("fraction"), "value")


def approx_distinct_buyers_per_product(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog sketches, exact for small groups)."""
    return (lines.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).cast("double")
                 .alias("buyers_estimate")))


def top_products_by_units(sellers: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold.

    Per-product totals combine on the map side and there is one per product, so the report
    uses exact totals; the estimate it reports is the exact figure.
    """
    total = sellers.agg(F.sum("product_purchased")).scalar()
    return (sellers.where(F.col("product_purchased") >= total * F.lit(share))
            .select("product_id", F.col("product_purchased").cast("bigint").alias("units_estimate")))


# Reference SQL (DuckDB).
FINAL_VALUE_PERCENTILES_SQL = "WITH " + ORDER_VALUES_CTE + """,
ranked AS (SELECT final_value, row_number() OVER (ORDER BY final_value) AS pos,
                  count(*) OVER () AS n FROM order_values),
fractions AS (SELECT * FROM (VALUES (0.5), (0.9), (0.99)) t(fraction))
SELECT CAST(f.fraction AS DOUBLE) AS fraction, CAST(r.final_value AS DOUBLE) AS value
FROM fractions f JOIN ranked r ON r.pos = greatest(1, CAST(ceil(f.fraction * r.n) AS BIGINT))"""
