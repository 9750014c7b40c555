"""Streaming readers: the feed and the crawl log as unbounded tables.

On a cluster the feed is a Kafka topic (``kafka_topic``); stored copies
are read as a file stream. A file stream watches a folder or a glob; a
path naming one file becomes a glob that matches only that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("items_found", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
])


# Stored size of the files that a micro-batch reads.
BATCH_BYTES = 512 * 1024 * 1024


def stream_glob(path: str) -> str:
    if path.endswith(".parquet"):
        return path + "*"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The files of a folder as a stream. A batch takes files up to ``batch_bytes``, one at least.

    So the number of batches follows from the amount of data, not from how many files it lies in.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(stream_glob(path)))


def kafka_topic(spark: SparkSession, servers: str, topic: str, jaas: str | None = None) -> DataFrame:
    """The feed topic in the same envelope as the stored feed table.

    SASL_SSL/PLAIN when a JAAS line is given; offsets live in the query's
    checkpoint, starting at the earliest offset on first run.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if jaas:
        reader = (reader.option("kafka.security.protocol", "SASL_SSL")
                  .option("kafka.sasl.mechanism", "PLAIN").option("kafka.sasl.jaas.config", jaas))
    raw = reader.load()
    return raw.selectExpr(
        "offset as kafka_offset", "cast(key as string) as msg_key", "cast(value as string) as msg_value",
        "topic", "partition as kafka_partition", "timestamp as published_at",
    )
