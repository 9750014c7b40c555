"""Versions of a listing across crawls: newest, first stored, price history.

The stored history keeps one row per crawl. Choosing one row per listing
is an aggregation (``max_by`` / ``min`` of a struct), not a window, so the
work is combined map-side before the shuffle and a listing crawled very
often costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.sequence import previous_row

KEYS = ["source", "source_id"]


def latest_snapshots(snap: DataFrame) -> DataFrame:
    """Newest crawl per (source, source_id), all columns, plus versions.

    Latest crawled_at wins; ties go to the latest updated_at (null last),
    then the largest snapshot_id.
    """
    cols = [c for c in snap.columns]
    order = F.struct("crawled_at", "updated_at", "snapshot_id")
    agg = snap.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c not in KEYS]), order).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(*KEYS, "_row.*", "versions")


def latest_version(snap: DataFrame) -> DataFrame:
    return latest_snapshots(snap.select("source", "source_id", "snapshot_id", "crawled_at", "updated_at")).select(
        "source", "source_id", "snapshot_id", "crawled_at", "versions"
    )


def first_seen(snap: DataFrame) -> DataFrame:
    """Earliest ingested_at per key, ties to the smallest snapshot_id."""
    first = snap.groupBy(*KEYS).agg(
        F.min(F.struct("ingested_at", "snapshot_id", "crawled_at")).alias("_f")
    )
    return first.select(*KEYS, "_f.snapshot_id", "_f.crawled_at", "_f.ingested_at")


def price_changes(snap: DataFrame) -> DataFrame:
    """Crawls whose stored price amount differs from the previous crawl's.

    Null or 0 amounts are left out, and a crawl equal in crawled_at and
    amount to an earlier one (a row stored twice) counts once. The timeline
    is chunked by month so that one long-lived listing stays balanced.
    """
    priced = snap.select(*KEYS, "snapshot_id", "crawled_at", F.col("price.amount").alias("amount")).filter(
        F.col("amount").isNotNull() & (F.col("amount") != 0)
    )
    once = priced.groupBy(*KEYS, "crawled_at", "amount").agg(F.min("snapshot_id").alias("snapshot_id"))
    once = once.withColumn("_month", F.date_trunc("month", "crawled_at"))
    with_prev = previous_row(
        once, KEYS, ["crawled_at", "snapshot_id"], "_month", ["amount", "crawled_at"]
    )
    changed = with_prev.filter(F.col("prev_amount").isNotNull() & (F.col("prev_amount") != F.col("amount")))
    return changed.select(
        "snapshot_id", *KEYS, "prev_amount", "amount",
        (F.col("amount") - F.col("prev_amount")).alias("change"),
        ((F.col("amount") - F.col("prev_amount")) / F.col("prev_amount")).alias("pct"),
        "prev_crawled_at", "crawled_at",
    )
