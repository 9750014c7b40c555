"""Batch readers of the stored tables.

Every reader takes the folder of the tables as an argument. Timestamps
stored without a zone are read as UTC instants, so that watermarks,
``unix_micros`` and date boundaries behave alike for every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.session import apply_job_conf


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to TIMESTAMP (UTC session zone)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table by name, timestamps as UTC instants.

    Every job starts here, so the settings that jobs rely on are made here:
    days begin at midnight UTC whatever the session's zone was.
    """
    apply_job_conf(spark)
    return as_utc_timestamps(spark.read.parquet(table_path(base, name)))


def snapshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_snapshots")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_feed")


def crawl_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_log")


def crawl_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_pages")


def listing_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_vectors")


def portal_config(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "portal_config")


def feature_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_rules")


def place_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "place_aliases")
