"""Batch health metrics over the crawler's request log.

Lines shipped twice share a req_id and are identical, so each job starts
from one row per req_id (a shuffle on req_id, which no hot job or domain
can skew).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.quantiles import percentile_disc
from estatelake.operators.sequence import running_sums, trailing_count
from estatelake.sources import tables

ALERT_RATE = 0.2
BURST_LIMIT = 5


def unique_requests(spark: SparkSession, base: str) -> DataFrame:
    return tables.crawl_log(spark, base).dropDuplicates(["req_id"])


def _failed():
    return F.col("outcome") != "success"


def crawl_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per job: requests, outcomes, items, rates, duration and request rate."""
    log = unique_requests(spark, base)
    per = log.groupBy("job_id").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "success").alias("successes"),
        F.count_if(_failed()).alias("failures"),
        F.coalesce(F.sum("items_found"), F.lit(0)).cast("bigint").alias("items"),
        ((F.unix_micros(F.max("requested_at")) - F.unix_micros(F.min("requested_at"))) / F.lit(1e6)).alias("duration_s"),
    )
    return per.select(
        "job_id", "source", "requests", "successes", "failures", "items",
        (F.col("failures") / F.col("requests")).alias("error_rate"),
        (1 - F.col("failures") / F.col("requests")).alias("success_rate"),
        "duration_s",
        F.when(F.col("duration_s") > 0, F.col("requests") / F.col("duration_s")).alias("rps"),
    )


def source_error_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sources whose error rate is above 20 percent."""
    per = unique_requests(spark, base).groupBy("source").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_failed()).alias("failures")
    )
    rated = per.withColumn("error_rate", F.col("failures") / F.col("requests"))
    return rated.filter(F.col("error_rate") > ALERT_RATE)


def burst_audit(spark: SparkSession, base: str) -> DataFrame:
    """Requests sent while five or more earlier ones to the domain fell in the last second."""
    log = unique_requests(spark, base).select(
        "req_id", "domain", "requested_at", F.unix_micros("requested_at").alias("_us")
    )
    counted = trailing_count(log, "domain", "_us", 1_000_000, "_in_window")
    prior = (F.col("_in_window") - 1).cast("bigint")
    return counted.select("req_id", "domain", "requested_at", prior.alias("prior"),
                          (prior >= BURST_LIMIT).alias("flagged"))


def running_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Error rate of each job after every request (ordered by time, then req_id)."""
    log = unique_requests(spark, base).select(
        "req_id", "job_id", "requested_at", "outcome", F.date_trunc("hour", "requested_at").alias("_hour")
    )
    run = running_sums(
        log, ["job_id"], ["requested_at", "req_id"], "_hour",
        {"seen": F.lit(1).cast("bigint"), "failed": _failed().cast("bigint")},
    )
    rate = F.col("failed") / F.col("seen")
    return run.select("req_id", "job_id", "seen", "failed", rate.alias("running_error_rate"),
                      (rate > ALERT_RATE).alias("alert"))


def slow_requests_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Per source and outcome: requests, mean, 95th percentile and maximum latency."""
    log = unique_requests(spark, base).select("source", "outcome", "elapsed_ms").cache()
    per = log.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("elapsed_ms").alias("mean_ms"), F.max("elapsed_ms").alias("max_ms")
    )
    p95 = percentile_disc(log, ["source", "outcome"], "elapsed_ms", 19, 20, "p95_ms")
    out = per.join(p95, ["source", "outcome"], "left")
    return out.select("source", "outcome", "requests", "mean_ms", F.col("p95_ms").cast("int"), "max_ms")


def batch_window_check(spark: SparkSession, base: str) -> DataFrame:
    """Hourly error rate per source over the whole log, as one batch query."""
    log = unique_requests(spark, base)
    w = log.groupBy("source", F.window("requested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_failed()).alias("failures"))
    return w.select("source", F.col("w.start").alias("window_start"), "requests", "failures",
                    (F.col("failures") / F.col("requests")).alias("error_rate")).withColumn(
        "alert", F.col("error_rate") > ALERT_RATE)


