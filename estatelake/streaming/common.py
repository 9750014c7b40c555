"""Shared pieces of the streaming jobs: state store, runs, complete-mode sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state (seen ids, open windows) off the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def run_to_end(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a configured writer with its checkpoint; drain the input when asked."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def put_parts(rows: DataFrame, table: str, *by: str) -> None:
    """Replace the partitions that the rows fall in, each written by as few tasks as its size needs.

    Without this every task would write a small file into every partition.
    """
    (rows.hint("rebalance", by[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(table))


def complete_table(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode results: each batch replaces the table.

    The batch holds the whole current result, so writing it again on a
    replay gives the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write
