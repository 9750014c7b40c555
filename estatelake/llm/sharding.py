"""Dealing documents into shuffled shards, in two passes.

The first pass scatters the documents into buckets by seeded hashes. A bucket
fits in a worker's memory, so the second pass loads each one, shuffles it with
Fisher-Yates and writes it. A shard is a run of buckets; the place of a
document in its shard is its place in the bucket plus what the buckets before
it hold.

The shard follows from the document's key and the number of shards alone: one
shard more takes documents only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 8 * 1024 * 1024
# The table of buckets is broadcast up to so many rows of three numbers.
BROADCAST_BUCKETS = 500_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard of a key, even over the shards, and stable when shards are added.

    Going from i to i + 1 shards moves a key to the new shard with a chance of
    1 in i + 1, drawn from the key, i and the seed. So the shard is the last
    step at which the key moved. Null keys share one shard.
    """
    span = 1 << 31
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.when(
        F.pmod(F.xxhash64(F.lit(seed), i, key), F.lit(span)) * (i + 1) < span, i).otherwise(0)))


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text",
                 seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the documents as Parquet under ``folder``/shard=N and return what was written.

    The result has the columns of ``docs``, ``shard`` and ``slot`` (from 0,
    without gaps, in each shard); input columns of these two names are
    replaced. Every row is written once, equal rows and null or empty texts
    too. Reruns give the same order. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 100)).first()[0] or 0
    buckets = max(1, -(-size // (bucket_bytes * shards)))
    tie = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    kept = docs.columns
    dealt = docs.select(
        F.struct(*kept).alias("row"), tie.alias("tie"), shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), tie), F.lit(buckets)).alias("bucket"))
    schema = T.StructType([*dealt.schema.fields, T.StructField("place", T.LongType())])

    def shuffle(table: pa.Table) -> pa.Table:
        # Rows arrive in any order: sorted first, the same seed gives the same order again.
        table = table.take(pc.sort_indices(table["tie"]))
        rng = np.random.default_rng([seed, table["shard"][0].as_py(), table["bucket"][0].as_py()])
        order = np.arange(len(table))
        rng.shuffle(order)  # Fisher-Yates
        return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(table))))

    (dealt.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
     .select("row", "bucket", "place", "shard").write.partitionBy("shard").parquet(folder))
    written = spark.read.schema(T.StructType([
        T.StructField("row", dealt.schema["row"].dataType), T.StructField("bucket", T.LongType()),
        T.StructField("place", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(folder)
    ahead = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("start"))
    if shards * buckets <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return written.join(starts, ["shard", "bucket"]).select(
        "row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
