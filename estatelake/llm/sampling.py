"""Bounded, repeatable samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learns_from(key: Column, folds: int, held_out: int = 1) -> Column:
    """Whether a row is in a training fold, by the CRC-32 of its key as text. Rows with a null key are."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds != held_out, F.lit(True))


def sample_rows(rows: DataFrame, most: int, key: str = "doc_id", by: str | None = None, seed: int = 5) -> DataFrame:
    """About ``most`` rows (for each value of ``by``), chosen by a hash of the key; all rows if there are fewer."""
    share = F.xxhash64(F.lit(seed), F.col(key)) / F.lit(float(1 << 64)) + 0.5
    if by is None:
        return rows.filter(share * max(1, rows.count()) < most)
    counts = rows.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("_of"))
    return rows.join(F.broadcast(counts.filter(F.col("_of") > 0)), by).filter(share * F.col("_of") < most).drop("_of")
