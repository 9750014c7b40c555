"""Streaming jobs over the crawler's request log.

Copies of a log line share the req_id and the time of the request, so a batch
finds earlier copies among the stored lines of its own days. No job needs other
state: what a batch reads and writes doesn't grow with the history, and a line
may come late by any time. Sessions can reach over midnight; they are kept as
their parts in each day and put together when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.sequence import previous_row, running_sums
from estatelake.session import run_dir, shared_dir
from estatelake.sources import streams, tables
from estatelake.sources.fs import path_exists
from estatelake.streaming.common import put_parts, run_to_end

ALERT_RATE = 0.2
LINE_COLUMNS = "req_id long, source string, requested_at timestamp, outcome string"
RATES_SCHEMA = ("source string, window_start timestamp, requests long, failures long, error_rate double, "
                "alert boolean, day int")
PARTS_SCHEMA = "domain string, first timestamp, last timestamp, requests long, failures long, day int"
# Requests so many microseconds apart belong to two sessions.
SESSION_GAP = 30 * 60 * 1_000_000


def _log_stream(spark: SparkSession, base: str) -> DataFrame:
    return streams.parquet_stream(spark, tables.table_path(base, "crawl_log"), streams.LOG_SCHEMA)


def _failed():
    return F.col("outcome") != "success"


def store_new_lines(batch: DataFrame, batch_id: int, table: str) -> list[int]:
    """Add the lines that no earlier batch stored; return the days of the batch, in UTC days since 1970.

    A replay looks at earlier batches only and overwrites its own folders.
    Lines without a time are kept under day -1.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.expr("cast(floor(unix_micros(requested_at) / 86400000000) as int)"), F.lit(-1))
    lines = batch.dropDuplicates(["req_id"]).withColumn("day", day).withColumn("batch_id", F.lit(batch_id).cast("long"))
    days = [r["day"] for r in lines.select("day").distinct().collect()]
    if path_exists(spark, table):
        stored = spark.read.schema(lines.schema).parquet(table).filter(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        known = stored.select(F.col("req_id").alias("known"))
        lines = lines.join(known, F.col("req_id").eqNullSafe(F.col("known")), "left_anti").checkpoint()
    put_parts(lines, table, "day", "batch_id")
    return days


def run_windowed_error_rate(spark: SparkSession, log: DataFrame, out: str, available_now: bool = True):
    """Hourly error rate per source. Each batch works out the days it touches anew and emits their alerts."""
    shared_dir(spark)
    lines = log.select("req_id", "source", "requested_at", "outcome")

    def write(batch: DataFrame, batch_id: int) -> None:
        days = store_new_lines(batch, batch_id, f"{out}/lines")
        if not days:
            return
        stored = spark.read.schema(f"{LINE_COLUMNS}, day int, batch_id long").parquet(f"{out}/lines").filter(F.col("day").isin(days))
        rates = stored.groupBy("day", "source", F.window("requested_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(_failed()).alias("failures")
        ).select("source", F.col("w.start").alias("window_start"), "requests", "failures",
                 (F.col("failures") / F.col("requests")).alias("error_rate"), "day"
                 ).withColumn("alert", F.col("error_rate") > ALERT_RATE)
        put_parts(rates, f"{out}/rates", "day")
        rates.filter("alert").drop("day").write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    return run_to_end(lines.writeStream.foreachBatch(write), f"{out}/_checkpoint", available_now)


def windowed_error_rate(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "windowed_error_rate")
    run_windowed_error_rate(spark, _log_stream(spark, base), out)
    return spark.read.schema(RATES_SCHEMA).parquet(f"{out}/rates").drop("day")


def _joined_runs(spans: DataFrame, chunk: Column, within: list[str]) -> DataFrame:
    """Neighbouring spans (domain, first, last, requests, failures) as one where less than the gap lies between them.

    ``chunk`` cuts the timeline of a domain, so a busy one doesn't fill a task.
    """
    keys = ["domain", *within]
    spans = spans.withColumn("_chunk", chunk)
    before = previous_row(spans, keys, ["first", "last"], "_chunk", ["last"])
    apart = F.col("prev_last").isNull() | (F.unix_micros("first") - F.unix_micros("prev_last") >= SESSION_GAP)
    numbered = running_sums(before, keys, ["first", "last"], "_chunk", {"_run": F.when(apart, 1).otherwise(0)})
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
                                               F.sum("failures").alias("failures")).drop("_run")


def run_crawl_sessions(spark: SparkSession, log: DataFrame, out: str, available_now: bool = True):
    """Parts of sessions per domain and day. Each batch works out the days it touches anew."""
    shared_dir(spark)
    lines = log.select("req_id", "domain", "requested_at", "outcome").filter(F.col("requested_at").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        days = store_new_lines(batch, batch_id, f"{out}/lines")
        if not days:
            return
        stored = spark.read.schema("req_id long, domain string, requested_at timestamp, outcome string, day int, batch_id long").parquet(
            f"{out}/lines").filter(F.col("day").isin(days))
        # Requests of one moment count together, which leaves the order of the others clear.
        moments = stored.groupBy("day", "domain", F.col("requested_at").alias("first")).agg(
            F.first("requested_at").alias("last"), F.count(F.lit(1)).alias("requests"), F.count_if(_failed()).alias("failures"))
        parts = _joined_runs(moments, F.date_trunc("hour", "first"), ["day"]).select("domain", "first", "last", "requests", "failures", "day")
        put_parts(parts, f"{out}/parts", "day")

    return run_to_end(lines.writeStream.foreachBatch(write), f"{out}/_checkpoint", available_now)


def sessions_table(spark: SparkSession, out: str) -> DataFrame:
    """Sessions per domain: a gap of 30 minutes or more starts a new one."""
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{out}/parts")
    return _joined_runs(parts, F.date_trunc("month", "first"), []).select(
        "domain", F.col("first").alias("session_start"), (F.col("last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"), "requests", "failures")


def crawl_sessions(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "crawl_sessions")
    run_crawl_sessions(spark, _log_stream(spark, base), out)
    return sessions_table(spark, out)


def run_log_dedup(spark: SparkSession, log: DataFrame, out: str, available_now: bool = True):
    """Each request once, in a Parquet table by day."""
    shared_dir(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_lines(batch, batch_id, f"{out}/log")

    return run_to_end(log.writeStream.foreachBatch(write), f"{out}/_checkpoint", available_now)


def log_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "log_dedup")
    log = _log_stream(spark, base)
    run_log_dedup(spark, log, out)
    return spark.read.schema(log.schema).parquet(f"{out}/log").select(log.columns)
