"""Join helpers: broadcast only behind a row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side whose planned size is above this is joined by shuffle instead.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def planned_size(df: DataFrame) -> int:
    """Upper bound of the side's size from the optimizer's statistics (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the side is proven small, else leave it to the planner.

    Meant for configuration and rule tables (portals, aliases, label
    rules) whose size does not grow with the data. The bound is the
    optimizer's size estimate (file sizes for a scan, never shrunk by a
    guess), so a grown table falls back to a shuffled join; AQE can still
    switch to a broadcast later from runtime sizes.
    """
    if planned_size(df) <= max_bytes:
        return F.broadcast(df)
    return df


def with_profile(df: DataFrame, portals: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Left-join portal settings by source (price_profile unless cols given)."""
    wanted = ["source"] + (cols or ["price_profile"])
    return df.join(lookup_side(portals.select(*wanted)), "source", "left")
