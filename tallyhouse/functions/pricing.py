"""Pricing of order lines: labels, gross value, coupon discount and net value.

Money is exact: every amount is carried as a whole number of ten-thousandths of the
currency unit in a 64-bit integer. Prices have two decimals and percents are whole, so gross,
discount and net of a line are all whole in that unit, and integer arithmetic keeps the work
inside Spark's generated code (decimal arithmetic above 18 digits falls back to
``java.math.BigDecimal`` per row). Sums, whose totals over a large shop can pass the 64-bit
range, accumulate as 38-digit decimals (``money_sum``). ANSI mode turns any overflow into an
error, never into a wrong total. Only published results are converted to double, once, at the
end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS_PER_CURRENCY = 10_000
# Only these coupon ids grant a discount; any other id on a line is ignored.
DISCOUNTING_COUPONS = (1, 10)


def price_cents(price: Column) -> Column:
    """A stored unit price as whole cents (its two-decimal amount, exactly)."""
    return (price.cast(T.DecimalType(18, 2)) * F.lit(100)).cast(T.LongType())


def line_label(name: Column, amount: Column) -> Column:
    """``name(amount)``, with ``?`` standing in for a missing part."""
    return F.concat(F.coalesce(name, F.lit("?")), F.lit("("),
                    F.coalesce(amount.cast(T.StringType()), F.lit("?")), F.lit(")"))


def line_total(amount: Column, cents: Column) -> Column:
    """Gross line value in money units: units x price."""
    return amount * cents * F.lit(UNITS_PER_CURRENCY // 100)


def coupon_discounts(coupon_id: Column, bounds: tuple[int, int] = DISCOUNTING_COUPONS) -> Column:
    """True when the line's coupon id is one that grants a discount; NULL ids never do."""
    return F.coalesce(coupon_id.between(bounds[0], bounds[1]), F.lit(False))


def line_discount(amount: Column, cents: Column, coupon_id: Column, discount_percent: Column,
                  bounds: tuple[int, int] = DISCOUNTING_COUPONS) -> Column:
    """Percent x 0.01 x gross, in money units, when the coupon discounts; else 0.

    A discounting id whose coupon row or percent is missing gives NULL, so the line drops out
    of the net total while still counting in the gross total.
    """
    # percent x 0.01 x (amount x cents / 100) currency = percent x amount x cents units.
    return F.when(coupon_discounts(coupon_id, bounds), discount_percent * amount * cents) \
        .otherwise(F.lit(0).cast(T.LongType()))


def money_sum(units: Column | str) -> Column:
    """Exact sum of money units, wide enough for the totals of a whole shop (38 digits)."""
    column = F.col(units) if isinstance(units, str) else units
    return F.sum(column.cast(T.DecimalType(38, 0)))


def to_money(units: Column) -> Column:
    """Published money: money units as a double of the currency.

    Below 2^53 units (about 9 x 10^11 currency) both the integer and the power of ten are
    exact doubles, so the one division is correctly rounded: the same double an exact
    decimal would convert to, at the cost of a floating-point division.
    """
    return units.cast(T.DoubleType()) / F.lit(float(UNITS_PER_CURRENCY))
