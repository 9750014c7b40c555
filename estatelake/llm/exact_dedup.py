"""Exact copies among documents, found through an extendible-hash index.

Every text gets a 64-bit hash. The index holds each hash once, with the number of
its documents, in buckets named by the first bits of the hash. A bucket with too
many hashes is split by one bit more, and the directory that leads from hashes to
buckets doubles with the deepest of them. The buckets lie as sorted key ranges in
files of the shared folder, each range written by the task that owns it.

Texts are only compared where the index holds several documents under one hash:
there they are chained, and each link of a chain is one text, told apart byte by
byte. Copies are counted before they leave a task, so that a text that fills a
third of the table costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.joins import lookup_side
from estatelake.session import run_dir

# Hashes in a bucket, and how many bits deeper than the average a bucket may be split.
BUCKET_ROWS, SPARE_BITS = 1_000_000, 4


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces, by far the most runs, need no change.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def directory(hashes: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """The directory of an extendible-hash index, and its depth in bits.

    One row for each ``cell`` (the first bits of a hash) that occurs: the first
    cell of its ``bucket``, and the bucket's own ``depth``. Buckets are split
    until they hold at most ``bucket_rows`` hashes or reach the directory's depth.
    """
    deepest = max(0, math.ceil(math.log2(max(1, hashes.count()) / bucket_rows))) + SPARE_BITS
    cells = hashes.groupBy(F.shiftrightunsigned("hash", 64 - deepest).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(cell, {deepest} - depth), {deepest} - depth)"))
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held")).filter(
        (F.col("held") <= bucket_rows) | (F.col("depth") == deepest))
    return levels.join(fitting, ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket")).alias("first")).select("cell", "first.bucket", "first.depth"), deepest


def write_index(hashed: DataFrame, folder: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the index of the column ``hash`` and return it: ``bucket``, ``depth``, ``hash`` and ``n``."""
    spark = hashed.sparkSession
    hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/hashes")
    hashes = spark.read.schema("hash long, n long").parquet(f"{folder}/hashes")
    cells, deepest = directory(hashes, bucket_rows)
    cells.write.parquet(f"{folder}/directory")
    cells = spark.read.schema("cell long, bucket long, depth int").parquet(f"{folder}/directory")
    (hashes.withColumn("cell", F.shiftrightunsigned("hash", 64 - deepest)).join(lookup_side(cells), "cell")
     .select("bucket", "depth", "hash", "n").repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
     .write.parquet(f"{folder}/buckets"))
    return spark.read.schema("bucket long, depth int, hash long, n long").parquet(f"{folder}/buckets")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS,
                hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row for each document: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they differ in nothing but the length and kind of their
    white space. Of equal texts, the row with the smallest key stays (``kept``)
    and ``keep_id`` names it. A null text counts as empty, and empty texts are
    equal. A null key is larger than all others. Rows that share key and text
    stay or go together. An empty table gives an empty result. Other columns are
    not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_copies")
    texts = docs.select(F.col(key).alias("key"), one_space(F.col(text)).alias("text")).withColumn("hash", hash_of(F.col("text")))
    hashed = texts.select("key", "hash", F.sha2("text", 256).alias("digest"))
    hashed.write.parquet(f"{folder}/documents")
    hashed = spark.read.schema(hashed.schema).parquet(f"{folder}/documents")

    several = write_index(hashed, folder, bucket_rows).filter(F.col("n") > 1).select("hash")
    chains = texts.join(lookup_side(several), "hash", "left_semi").groupBy("hash", "text").agg(
        F.min("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    chains = chains.select("hash", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    chains.write.parquet(f"{folder}/chains")
    chains = spark.read.schema(chains.schema).parquet(f"{folder}/chains")

    found = hashed.join(lookup_side(chains), ["hash", "digest"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return found.select(F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("key").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))
