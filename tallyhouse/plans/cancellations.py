"""How likely each pending order is to be cancelled or refunded."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import coupon_discounts
from tallyhouse.operators.partitions import partitioned_by
from tallyhouse.session import checkpoint_root

GOOD, BAD, PENDING = ("FINISHED",), ("CANCELLED", "REFUNDED"), "PENDING"
FOLDS = 5
PRIOR_ORDERS = 20  # a buyer or product with this many decided orders counts as much as the shop's average
FEATURES = ("buyer", "known_buyer", "product", "riskiest_product", "lines", "value", "coupons", "hour_sin", "hour_cos")


def _track_record(decided: DataFrame, key: str) -> DataFrame:
    """Decided and bad orders per ``key``, for each fold those of the other folds.

    Stored before it is joined, so that Spark can split the rows of a buyer or product with a large
    share of all orders.
    """
    other = lambda fold, value: F.sum(F.when(F.col("fold") != fold, value).otherwise(0))
    counts = [F.struct(other(fold, F.lit(1)).alias("n"), other(fold, F.col("bad")).alias("bad")) for fold in range(FOLDS)]
    return decided.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*counts).alias("others")).checkpoint()


def _log_odds(share: float) -> Column:
    """Log odds of a bad end by the track record in ``others``, drawn towards the shop's ``share``."""
    record = F.get("others", F.col("fold"))
    bad = F.coalesce(record["bad"], F.lit(0)) + PRIOR_ORDERS * share
    return F.log(bad / (F.coalesce(record["n"], F.lit(0)) + PRIOR_ORDERS - bad))


def _features(orders: DataFrame, order_items: DataFrame, products: DataFrame, share: float) -> DataFrame:
    decided = orders.where("bad IS NOT NULL")
    lines = partitioned_by(order_items.select("order_id", "product_id", "amount", "coupon_id"), "order_id").join(
        orders.select("order_id", "fold", "bad"), "order_id")
    by_product = _track_record(lines.where("bad IS NOT NULL").select("order_id", "product_id", "fold", "bad").distinct(), "product_id")
    value = F.coalesce(F.col("amount") * F.col("price"), F.lit(0.0))
    rated = (lines.join(by_product, "product_id", "left").join(products.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
             .select("order_id", _log_odds(share).alias("odds"), "amount", "price", "coupon_id"))
    baskets = partitioned_by(rated, "order_id").groupBy("order_id").agg(
        F.avg("odds").alias("product"), F.max("odds").alias("riskiest_product"), F.log1p(F.count(F.lit(1))).alias("lines"),
        F.log1p(F.greatest(F.sum(value), F.lit(0.0))).alias("value"),
        F.avg(coupon_discounts(F.col("coupon_id")).cast("double")).alias("coupons"))
    usual = F.lit(share)
    hour = 2 * F.pi() * F.hour("created_at") / 24
    return (orders.join(_track_record(decided, "customer_id"), "customer_id", "left").withColumn("buyer", _log_odds(share))
            .join(baskets, "order_id", "left")
            .select("order_id", "customer_id", "created_at", "bad", "buyer", F.col("customer_id").isNotNull().cast("double").alias("known_buyer"),
                    *[F.coalesce(F.col(c), F.log(usual / (1 - usual))).alias(c) for c in ("product", "riskiest_product")],
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("lines", "value", "coupons")],
                    F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos")))


def order_cancellation_risk(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, customer_id, created_at, risk`` of every pending order.

    A logistic regression learns from all finished, cancelled and refunded orders how the track
    records of buyer and products, the basket and the hour relate to the end of an order. Orders are
    dealt into folds by id, and a track record never counts orders of the same fold. So an order's
    own end is no part of its features, and pending orders get theirs in the same way as those that
    the model learns from. If no order is decided yet, or all ended alike, every risk is the share
    of bad ends so far, with one order of each kind added.
    """
    checkpoint_root(orders.sparkSession)
    end = F.when(F.col("status").isin(*BAD), 1).when(F.col("status").isin(*GOOD), 0)
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")
    known = orders.where(F.col("status").isin(*GOOD, *BAD, PENDING)).select(
        F.col("id").alias("order_id"), "customer_id", "created_at", end.alias("bad"), fold.alias("fold")).checkpoint()
    n, bad = known.agg(F.count("bad"), F.coalesce(F.sum("bad"), F.lit(0))).first()
    if bad in (0, n):
        return known.where("bad IS NULL").select("order_id", "customer_id", "created_at", F.lit((bad + 1) / (n + 2)).alias("risk"))
    features = _features(known, order_items, products, bad / n).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="bad", maxIter=50),
    ]).fit(features.where("bad IS NOT NULL"))
    return model.transform(features.where("bad IS NULL")).select(
        "order_id", "customer_id", "created_at", vector_to_array("probability")[1].alias("risk"))
