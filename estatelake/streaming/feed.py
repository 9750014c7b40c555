"""Streaming consumers of the listing feed.

Each job reads the feed as a stream (a Kafka topic on a cluster, or the
stored feed as a file stream), keeps its progress in a checkpoint under
the shared folder, and writes its output so that a restart or a replayed
micro-batch neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators import gate
from estatelake.plans.feed import merge_latest, upsert_candidates
from estatelake.session import run_dir, shared_dir
from estatelake.sources import streams, tables
from estatelake.sources.fs import glob_matches, path_exists
from estatelake.streaming.common import complete_table, put_parts, run_to_end, use_rocksdb_state


# Given when reading, since folder names such as source=007 would else be taken for numbers.
BRONZE_SCHEMA = "source_id string, kafka_offset long, title string, document string, source string, batch_id long"
KEYS_SCHEMA = "source string, source_id string, bucket int, batch_id long"
# Hash buckets of a table's keys, fixed for the life of the table.
KEY_BUCKETS = 64


def key_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("source", "source_id"), F.lit(buckets)).cast("int")


def bronze_batch_writer(spark: SparkSession, out: str, buckets: int = KEY_BUCKETS):
    """foreachBatch body: dead letters out, first message per new key into bronze.

    Stored keys are kept in a narrow table of their own, in hash buckets. A
    batch reads the buckets its keys fall in and skips the keys that earlier
    batches stored; it never reads bronze. All outputs lie in folders of the
    batch. A replay looks at earlier batches only, so it comes to the same rows
    and overwrites what a first attempt left.
    """
    shared_dir(spark)
    bronze, keys, dead = f"{out}/bronze", f"{out}/keys", f"{out}/dead_letters"

    def process(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, folder: str, by: str) -> None:
            put_parts(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), folder, by, "batch_id")

        decoded = gate.decode(batch).persist()
        try:
            put(decoded.filter(~F.col("gated")).select(
                "kafka_offset", gate.dead_letter_reason(decoded).alias("reason"), "msg_value"), dead, "reason")
            first = gate.first_per_key(decoded.filter("gated")).select(
                "source", "source_id", "kafka_offset", "title", F.col("msg_value").alias("document"), key_bucket(buckets).alias("bucket"))
            if path_exists(spark, keys):
                # At most `buckets` small numbers reach the driver.
                touched = [r["bucket"] for r in first.select("bucket").distinct().collect()]
                stored = spark.read.schema(KEYS_SCHEMA).parquet(keys).filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
                first = first.join(stored.select("source", "source_id"), ["source", "source_id"], "left_anti")
            first = first.checkpoint()
            put(first.drop("bucket"), bronze, "source")
            put(first.select("source", "source_id", "bucket"), keys, "bucket")
        finally:
            decoded.unpersist()

    return process


def run_topic_to_bronze(spark: SparkSession, feed: DataFrame, out: str, available_now: bool = True):
    """Start (or resume) the consumer from a streaming feed DataFrame."""
    writer = feed.writeStream.foreachBatch(bronze_batch_writer(spark, out))
    return run_to_end(writer, f"{out}/_checkpoint", available_now)


def topic_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Consume the stored feed as a stream into bronze; return the bronze table."""
    out = run_dir(spark, "topic_to_bronze")
    run_topic_to_bronze(spark, streams.parquet_stream(spark, tables.table_path(base, "listing_feed"), streams.FEED_SCHEMA), out)
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{out}/bronze").select("source", "source_id", "kafka_offset", "title", "document")


def run_source_counts(spark: SparkSession, feed: DataFrame, out: str, available_now: bool = True):
    """Two stateful queries: received/gated per source, and distinct stored keys."""
    use_rocksdb_state(spark)
    decoded = gate.decode(feed).filter("decodable")
    funnel = decoded.groupBy("source").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("gated").alias("gated")
    )
    stored = (decoded.filter("gated").dropDuplicates(["source", "source_id"])
              .groupBy("source").agg(F.count(F.lit(1)).alias("stored")))
    q1 = run_to_end(funnel.writeStream.outputMode("complete").foreachBatch(complete_table(f"{out}/funnel")),
                    f"{out}/_checkpoint_funnel", available_now)
    q2 = run_to_end(stored.writeStream.outputMode("complete").foreachBatch(complete_table(f"{out}/stored")),
                    f"{out}/_checkpoint_stored", available_now)
    return q1, q2


def source_counts_table(spark: SparkSession, out: str) -> DataFrame:
    funnel = spark.read.parquet(f"{out}/funnel")
    stored = spark.read.parquet(f"{out}/stored")
    joined = funnel.join(stored, funnel["source"].eqNullSafe(stored["source"]), "left").drop(stored["source"])
    return joined.select(
        "source", "received", "gated", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
        (F.col("gated") - F.coalesce("stored", F.lit(0))).cast("bigint").alias("duplicates"),
    )


def feed_source_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming funnel per source: received, gated, stored, duplicates."""
    out = run_dir(spark, "feed_source_counts")
    feed = streams.parquet_stream(spark, tables.table_path(base, "listing_feed"), streams.FEED_SCHEMA)
    run_source_counts(spark, feed, out)
    return source_counts_table(spark, out)


def upsert_batch_writer(spark: SparkSession, table: str, buckets: int = KEY_BUCKETS):
    """foreachBatch body of the current-listing merge.

    The table is partitioned by a hash bucket of the key. The batch is
    reduced to one row per key, the stored rows of the buckets it touches
    are read back, both are merged (latest crawled_at, ties to the smaller
    offset) and only those buckets are overwritten; the rest of the table
    is not read. The merged rows are checkpointed first, so the overwrite
    never reads the files it replaces. Merging is idempotent: a replayed
    batch, even after a write that stopped half way, leaves the same table.
    """
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = merge_latest(upsert_candidates(batch)).withColumn("bucket", key_bucket(buckets)).checkpoint()
        # At most `buckets` small numbers reach the driver.
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        if not touched:
            return
        merged = fresh
        # A dynamic partition overwrite leaves no marker at the table root;
        # stored bucket files are what show that the table holds rows.
        if glob_matches(spark, table + "/bucket=*/*.parquet"):
            stored = spark.read.parquet(table).filter(F.col("bucket").isin(touched))
            merged = merge_latest(stored.unionByName(fresh)).withColumn("bucket", key_bucket(buckets)).checkpoint()
        put_parts(merged, table, "bucket")

    return process


def run_listing_upsert(spark: SparkSession, feed: DataFrame, out: str, available_now: bool = True):
    writer = feed.writeStream.foreachBatch(upsert_batch_writer(spark, f"{out}/current"))
    return run_to_end(writer, f"{out}/_checkpoint", available_now)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/current").select("source", "source_id", "kafka_offset", "crawled_at", "document")


def listing_upsert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed into a current-listing table by key, batch by batch."""
    out = run_dir(spark, "listing_upsert")
    feed = streams.parquet_stream(spark, tables.table_path(base, "listing_feed"), streams.FEED_SCHEMA)
    run_listing_upsert(spark, feed, out)
    return current_table(spark, out)
