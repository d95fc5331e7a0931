"""Streaming views of the login feed.

An attempt is *late* when it arrives more than an hour after it happened. Windowed counts
exclude late attempts, so when the feed arrives in order of ``received_at`` (up to an hour of
disorder) no counted attempt can be older than event time minus two hours, and a window
closes once the watermark passes it. Re-sent events are identical rows, so de-duplication
keys on the id and the event time and its state is dropped once the watermark passes.

Windows are emitted when the watermark passes their end. A finite replay therefore ends with
an end-of-input marker: a row without an id whose event time lies past the data. It moves the
watermark and is never counted, because every job drops rows without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.streaming import runner

LATENESS = "1 hour"
WINDOW_DELAY = "2 hours"


def as_instant(wall_clock: str) -> F.Column:
    """A wall-clock timestamp read as a UTC instant, whatever the session time zone.

    Watermarks need instants; converting by microsecond arithmetic keeps window boundaries
    on whole clock units and never shifts with daylight saving.
    """
    seconds = f"cast(cast({wall_clock} - TIMESTAMP_NTZ'1970-01-01 00:00:00' as interval second) as decimal(20, 6))"
    return F.timestamp_micros(F.expr(f"cast({seconds} * 1000000 as bigint)"))


def as_wall_clock(instant: F.Column) -> F.Column:
    """The inverse of ``as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def is_late() -> F.Column:
    """True for an attempt that reached the collector more than an hour after it happened."""
    return F.col("received_at") > F.col("attempted_at") + F.expr(f"INTERVAL {LATENESS}")


def above_watermark(condition: F.Column, event_time: str = "event_time") -> F.Column:
    """``condition`` as a filter that stays above the watermark.

    Spark moves filters that do not read the event-time column below the watermark, where an
    id-less marker would be dropped before it moved event time. Reading the column keeps the
    filter in place.
    """
    return F.when(F.col(event_time).isNotNull(), condition).otherwise(F.lit(False))


def _on_time_attempts(feed: DataFrame, with_account: bool = False) -> DataFrame:
    """Attempts with an id that arrived in time, each id once, on an event-time watermark."""
    keep = F.col("id").isNotNull() & ~is_late()
    if with_account:
        keep = keep & F.col("customer_id").isNotNull()
    return (feed.withColumn("event_time", as_instant("attempted_at"))
            .withWatermark("event_time", WINDOW_DELAY)
            .where(above_watermark(keep))
            .dropDuplicates(["id", "event_time"]))


def _outcomes() -> list[F.Column]:
    outcome = F.col("login_successful")
    return [F.count(F.lit(1)).alias("attempts"), F.count_if(outcome).alias("successes"),
            F.count_if(~outcome).alias("failures"), F.count_if(outcome.isNull()).alias("unknown_outcome")]


SUCCESSFUL_COUNTS = T.StructType([T.StructField("customer_id", T.LongType()),
                                  T.StructField("login_count", T.LongType())])


def successful_login_counts(feed: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running count of successful logins per account, re-sends counted as in the batch table.

    An update-mode aggregation writes the changed counts of each micro-batch; the table is
    the last count written per account. The checkpoint makes a restart resume at the first
    unprocessed file, neither skipping nor recounting rows.
    """
    counts = (feed.where(F.col("login_successful") & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("login_count")))
    runner.run_to_end(counts.writeStream.outputMode("update")
                      .foreachBatch(runner.batch_writer(output)), checkpoint)
    return runner.latest_per_key(feed.sparkSession, output, ["customer_id"], SUCCESSFUL_COUNTS)


HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()), T.StructField("attempts", T.LongType()),
    T.StructField("successes", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("unknown_outcome", T.LongType())])


def login_outcomes_hourly(feed: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Outcomes per channel in clock-hour windows of event time, each window written once."""
    hourly = (_on_time_attempts(feed)
              .groupBy(F.window("event_time", "1 hour"), "channel").agg(*_outcomes())
              .select(as_wall_clock(F.col("window.start")).alias("window_start"),
                      as_wall_clock(F.col("window.end")).alias("window_end"),
                      "channel", "attempts", "successes", "failures", "unknown_outcome"))
    runner.run_to_end(hourly.writeStream.outputMode("append").format("parquet").option("path", output),
                      checkpoint)
    return runner.append_output(feed.sparkSession, output, HOURLY)


SESSIONS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("attempts", T.LongType()),
    T.StructField("successes", T.LongType())])


def login_sessions(feed: DataFrame, output: str, checkpoint: str, gap: str = "30 minutes") -> DataFrame:
    """Per-account sessions of on-time attempts separated by more than ``gap`` of idle time.

    A session ends ``gap`` after its last attempt and is written once the watermark passes.
    Each task merges the attempts that it holds before they are shuffled by account, so an
    attacked account sends a few rows per task and not its whole share of the feed.
    """
    sessions = (_on_time_attempts(feed, with_account=True)
                .groupBy("customer_id", F.session_window("event_time", gap))
                .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("login_successful")).alias("successes"))
                .select("customer_id", as_wall_clock(F.col("session_window.start")).alias("session_start"),
                        as_wall_clock(F.col("session_window.end")).alias("session_end"),
                        "attempts", "successes"))
    conf, setting = feed.sparkSession.conf, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        runner.run_to_end(sessions.writeStream.outputMode("append").format("parquet").option("path", output),
                          checkpoint)
    finally:
        conf.set(setting, before)
    return runner.append_output(feed.sparkSession, output, SESSIONS)


ALERTS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("failures", T.LongType())])


def brute_force_alerts(feed: DataFrame, output: str, checkpoint: str, threshold: int = 20,
                       span: str = "10 minutes") -> DataFrame:
    """An alert per account and ``span`` window holding at least ``threshold`` failed logins."""
    alerts = (_on_time_attempts(feed, with_account=True)
              .groupBy("customer_id", F.window("event_time", span))
              .agg(F.count_if(~F.col("login_successful")).alias("failures"))
              .where(F.col("failures") >= threshold)
              .select("customer_id", as_wall_clock(F.col("window.start")).alias("window_start"),
                      as_wall_clock(F.col("window.end")).alias("window_end"), "failures"))
    runner.run_to_end(alerts.writeStream.outputMode("append").format("parquet").option("path", output),
                      checkpoint)
    return runner.append_output(feed.sparkSession, output, ALERTS)


def dedupe_login_attempts(feed: DataFrame, output: str, checkpoint: str,
                          resend_horizon: str | None = None) -> DataFrame:
    """The feed with re-sent events removed, appended as first occurrences arrive.

    By default every id seen is remembered, so the result is exact in any arrival order, at
    the cost of one state row per attempt id (keep such state in the RocksDB state store).
    With ``resend_horizon`` (say ``"1 day"``) ids are forgotten once arrival time has moved
    that far past them; re-sends share the arrival time of the original, so this stays exact
    as long as the feed arrives in order up to that horizon. Late attempts are kept either
    way: lateness is about event time.
    """
    schema = feed.schema
    rows = feed.where(F.col("id").isNotNull())
    if resend_horizon is None:
        firsts = rows.dropDuplicates(["id"])
    else:
        firsts = (feed.withColumn("arrival", as_instant("received_at"))
                  .withWatermark("arrival", resend_horizon)
                  .where(above_watermark(F.col("id").isNotNull(), "arrival"))
                  .dropDuplicates(["id", "arrival"])
                  .drop("arrival"))
    runner.run_to_end(firsts.writeStream.outputMode("append").format("parquet").option("path", output),
                      checkpoint)
    return runner.append_output(feed.sparkSession, output, schema)


QUARANTINE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("delay_seconds", T.LongType())])


def late_attempts_quarantine(feed: DataFrame, main: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Divert attempts that arrive more than an hour late; on-time rows go on to ``main``.

    Both outputs of a micro-batch are written under its batch id, so a replayed batch
    replaces its own files.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("id").isNotNull())
        rows.where(~is_late()).write.mode("overwrite").parquet(f"{main}/batch_id={batch_id}")
        (rows.where(is_late())
         .select("id", "customer_id", "attempted_at", "received_at",
                 F.expr("cast(cast(received_at - attempted_at as interval second) as bigint)").alias("delay_seconds"))
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))

    runner.run_to_end(feed.writeStream.foreachBatch(split), checkpoint)
    return runner.append_output(feed.sparkSession, quarantine, QUARANTINE)

