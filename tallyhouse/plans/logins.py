"""The login feed: de-duplication of re-sent events and outcome summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _outcome() -> F.Column:
    return F.col("login_successful")


def login_attempts_deduplicated(login_attempts: DataFrame) -> DataFrame:
    """One row per attempt id. Rows sharing an id are identical re-sends; late rows stay."""
    return login_attempts.dropDuplicates(["id"])


def _outcome_counts() -> list:
    outcome = _outcome()
    return [F.count(F.lit(1)).alias("attempts"),
            F.count_if(outcome).alias("successes"),
            F.count_if(~outcome).alias("failures"),
            F.count_if(outcome.isNull()).alias("unknown_outcome")]


def daily_login_success_rate(login_attempts: DataFrame) -> DataFrame:
    """Attempts per calendar day by outcome, with successes / (successes + failures)."""
    daily = (login_attempts_deduplicated(login_attempts)
             .groupBy(F.to_date("attempted_at").alias("day")).agg(*_outcome_counts()))
    decided = F.col("successes") + F.col("failures")
    return daily.withColumn("success_rate",
                            F.when(decided > 0, F.col("successes") / decided))


def login_outcomes_per_customer(login_attempts: DataFrame) -> DataFrame:
    """Per account (NULL its own row): distinct attempts by outcome, first and last attempt."""
    return (login_attempts_deduplicated(login_attempts).groupBy("customer_id")
            .agg(*_outcome_counts(), F.min("attempted_at").alias("first_attempt_at"),
                 F.max("attempted_at").alias("last_attempt_at")))


def approx_daily_active_logins(login_attempts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct accounts with a successful login per day (HyperLogLog sketches)."""
    return (login_attempts.where(_outcome() & F.col("customer_id").isNotNull())
            .groupBy(F.to_date("attempted_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).cast("double")
                 .alias("active_accounts")))


# Reference SQL (DuckDB).
LOGIN_ATTEMPTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM login_attempts"

DAILY_LOGIN_SUCCESS_RATE_SQL = """
SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE login_successful) AS successes,
       count(*) FILTER (WHERE NOT login_successful) AS failures,
       count(*) FILTER (WHERE login_successful IS NULL) AS unknown_outcome,
       CASE WHEN count(login_successful) > 0
            THEN count(*) FILTER (WHERE login_successful) / count(login_successful) END AS success_rate
FROM (SELECT DISTINCT * FROM login_attempts) GROUP BY 1"""

LOGIN_OUTCOMES_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS attempts,
       count(*) FILTER (WHERE login_successful) AS successes,
       count(*) FILTER (WHERE NOT login_successful) AS failures,
       count(*) FILTER (WHERE login_successful IS NULL) AS unknown_outcome,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM (SELECT DISTINCT * FROM login_attempts) GROUP BY customer_id"""
