"""Exports of current listings and topic messages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import versions
from estatelake.operators.flatten import as_text_columns
from estatelake.operators.flatten import flatten_one_level as _flatten
from estatelake.session import run_dir
from estatelake.sources import tables

# Timestamps keep their microseconds in text form, so that a parsed line
# gives back the stored value.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def dated_folder(root: str, day: _dt.date | None = None) -> str:
    return f"{root}/{(day or _dt.date.today()).isoformat()}"


def current_rows(spark: SparkSession, base: str) -> DataFrame:
    """latest_version snapshots with every stored column, in stored order."""
    snap = tables.snapshots(spark, base)
    latest = versions.latest_snapshots(snap)
    return latest.select(*snap.columns)


def flatten_one_level(spark: SparkSession, base: str) -> DataFrame:
    """The listing history with struct columns flattened one level."""
    return _flatten(tables.snapshots(spark, base))


def csv_rows(current: DataFrame) -> DataFrame:
    return as_text_columns(_flatten(current))


def export_listings_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write current listings as CSV with a header into a dated folder."""
    rows = csv_rows(current_rows(spark, base))
    out = dated_folder(run_dir(spark, "export_csv"))
    (rows.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("timestampFormat", JSON_OPTIONS["timestampFormat"]).csv(out))
    return rows.select("snapshot_id", "source", "source_id", "title", "price_amount", "price_currency",
                       "location_district", "location_city", "location_coordinates", "media_images")


def json_lines(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS).alias("line"))


def export_listings_json(spark: SparkSession, base: str) -> DataFrame:
    """Write current listings as JSON lines (nested, non-ASCII as is) into a dated folder."""
    lines = json_lines(current_rows(spark, base), "snapshot_id")
    out = dated_folder(run_dir(spark, "export_json"))
    lines.select("line").write.mode("overwrite").text(out)
    return lines


def messages(snap: DataFrame) -> DataFrame:
    """Topic messages: key = source_id (null when ''), value = whole row as JSON."""
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in snap.columns]), JSON_OPTIONS)
    return snap.select("snapshot_id", F.when(F.col("source_id") != "", F.col("source_id")).alias("msg_key"),
                       value.alias("msg_value"))


def publish_to_kafka(msgs: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a Kafka topic (key and value as UTF-8)."""
    (msgs.selectExpr("msg_key as key", "msg_value as value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every stored snapshot as a message, written to a landing folder."""
    msgs = messages(tables.snapshots(spark, base))
    out = run_dir(spark, "topic_landing")
    msgs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
