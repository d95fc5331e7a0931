"""What each buyer will spend over the next quarter, from how often, how lately and how much they bought.

Time before the forecast is cut into periods of a third of a quarter. In each period a buyer either
buys or doesn't, with a chance of their own, and after each they may leave for good, again with a
chance of their own. Both chances follow beta distributions over all buyers, whose four parameters
are fitted to the histories (a beta-geometric / beta-binomial model). A buyer's expected periods with a
purchase are multiplied by their spend per such period, drawn towards the mean of all buyers.

Histories are alike if they have the same first and last period and number of periods with a
purchase. Spark counts the buyers of each kind. There are fewer than ``PERIODS`` cubed kinds, whatever the
number of buyers, and only those counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.session import checkpoint_root

PERIOD_DAYS = 365.25 / 12
AHEAD = 3  # periods in a quarter
PERIODS = 36  # older purchases count as the oldest period
_TYPICAL = 2.0  # periods of typical spend that a buyer's own are averaged with


def _histories(history: DataFrame, as_of: Column) -> DataFrame:
    """Per buyer: ``bought`` periods after the first one, ``last`` of them, all periods ``n`` since, and spend."""
    days = F.expr("cast(cast(_as_of - created_at as interval second) as bigint)") / 86_400
    age = F.least(F.floor(days / PERIOD_DAYS), F.lit(PERIODS - 1)).cast("int")
    periods = (history.withColumn("_as_of", as_of).where("created_at < _as_of").groupBy("customer_id", age.alias("age"))
               .agg(F.count("*").alias("orders"), pricing.money_sum("final_units").alias("units"), F.max("created_at").alias("at")))
    return periods.groupBy("customer_id").agg(
        (F.count("*") - 1).cast("int").alias("bought"), (F.max("age") - F.min("age")).alias("last"), F.max("age").alias("n"),
        F.sum("orders").alias("valued_orders"), F.max("at").alias("last_order_at"), F.sum("units").cast("decimal(38,0)").alias("units"))


def _log_gamma(offset: float, count: int) -> np.ndarray:
    return np.array([math.lgamma(offset + i) for i in range(count)])


class PurchaseModel:
    """Chances of buying and of leaving, fitted to counts of histories ``(bought, last, n)``."""

    def __init__(self, bought: np.ndarray, last: np.ndarray, n: np.ndarray):
        self._bought, self._last, self._n = bought, last, n

    def _chances(self, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each history, and of it together with staying and buying in each later period, added up."""
        a, b, c, d = np.exp(logs)
        size = int(self._n.max(initial=0)) + AHEAD + 3
        lg_a, lg_b, lg_ab, lg_d, lg_cd = (_log_gamma(v, size) for v in (a, b, a + b, d, c + d))
        start = lg_a[0] + lg_b[0] - lg_ab[0]
        stay = lambda periods: np.exp(lg_d[periods] - lg_cd[periods] - lg_d[0] + lg_cd[0])
        buy = lambda bought, periods: np.exp(lg_a[bought] + lg_b[periods - self._bought] - lg_ab[periods + bought - self._bought] - start)
        # Buying in a later period adds one purchase and one period.
        total = buy(self._bought, self._n) * stay(self._n)
        ahead = buy(self._bought + 1, self._n) * sum(stay(self._n + i) for i in range(1, AHEAD + 1))
        for i in range(int((self._n - self._last).max(initial=0))):  # left i periods after the last purchase
            at = np.minimum(self._last + i, self._n)
            total = total + np.where(at < self._n, buy(self._bought, at) * (stay(at) - stay(at + 1)), 0.0)
        return total, ahead

    def fit(self, buyers: np.ndarray) -> np.ndarray:
        """Logarithms of the four parameters, by trying ever smaller steps from a neutral start."""
        fit = lambda logs: float(buyers @ np.log(np.maximum(self._chances(logs)[0], 1e-300)))
        best = np.array([0.0, 0.0, 0.0, 2.0])
        value, step = fit(best), 1.0
        # Also both parameters of a distribution at once, which keeps its mean.
        ways = np.vstack([np.eye(4), [1, 1, 0, 0], [0, 0, 1, 1]])
        while step > 0.005:
            tries = [np.clip(best + step * side * way, -5, 7) for way in ways for side in (1, -1)]
            values = [fit(t) for t in tries]
            top = int(np.argmax(values))
            if values[top] > value + 1e-9:
                best, value = tries[top], values[top]
            else:
                step /= 2
        return best

    def expected(self, logs: np.ndarray) -> np.ndarray:
        """Periods with a purchase in the coming quarter, per history."""
        total, ahead = self._chances(logs)
        return ahead / total


def _forecast(buyers: DataFrame) -> DataFrame:
    """Add ``spend``, in money units, for the coming quarter."""
    kinds = buyers.groupBy("bought", "last", "n").agg(
        F.count("*").alias("buyers"), F.sum("units").cast("double").alias("units")).orderBy("bought", "last", "n").collect()
    if not kinds:
        return buyers.withColumn("spend", F.lit(0.0))
    bought, last, n, count, units = (np.array(column) for column in zip(*kinds))
    model = PurchaseModel(bought, last, n)
    periods = model.expected(model.fit(count.astype(float)))
    typical = float(np.sum(units.astype(float)) / np.sum(count * (bought + 1)))
    table = buyers.sparkSession.createDataFrame(
        list(zip(bought.tolist(), last.tolist(), n.tolist(), periods.tolist())), "bought int, last int, n int, periods double")
    each = (F.col("units").cast("double") + _TYPICAL * typical) / (F.col("bought") + 1 + _TYPICAL)
    return buyers.join(F.broadcast(table), ["bought", "last", "n"]).withColumn(
        "spend", F.greatest(each * F.col("periods"), F.lit(0.0))).drop("periods")


def customer_lifetime_value(values: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per buyer of valued orders before ``as_of``: their history and expected spend in the quarter after.

    ``as_of`` is by default the first midnight after the latest order. If the history allows, the last
    quarter is forecast from what came before it, and the forecast is scaled by how far that was off.
    """
    checkpoint_root(values.sparkSession)
    history = values.where("customer_id IS NOT NULL").select("customer_id", "created_at", "final_units")
    if as_of is None:
        newest = history.agg(F.max("created_at")).first()[0]
        as_of = dt.datetime.combine((newest or dt.datetime(1970, 1, 1)).date() + dt.timedelta(days=1), dt.time())
    history = history.where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz")).checkpoint()
    forecast = _forecast(_histories(history, F.lit(as_of).cast("timestamp_ntz")))

    before = F.lit(as_of - dt.timedelta(days=AHEAD * PERIOD_DAYS)).cast("timestamp_ntz")
    known = _histories(history, before)
    later = history.where(F.col("created_at") >= before).join(known.select("customer_id"), "customer_id", "left_semi")
    oldest = history.where(F.col("created_at") < before - F.expr(f"INTERVAL {int(AHEAD * PERIOD_DAYS)} DAY")).limit(1)
    scale = 1.0
    if not oldest.isEmpty():
        spent = later.agg(F.sum("final_units").cast("double")).first()[0] or 0.0
        guessed = _forecast(known).agg(F.sum("spend")).first()[0] or 0.0
        scale = min(max(spent / guessed, 0.5), 2.0) if guessed else 1.0
    return forecast.select(
        "customer_id", "valued_orders", "last_order_at",
        (pricing.to_money(F.col("units")) / F.col("valued_orders")).alias("average_order_value"),
        pricing.to_money(F.col("spend") * scale).alias("expected_spend"))
