"""Silver listings: one current, validated, cleaned row per listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import price, text
from estatelake.operators import versions
from estatelake.operators.joins import with_profile
from estatelake.operators.places import with_canonical_places
from estatelake.operators.validate import is_valid_url
from estatelake.session import run_dir
from estatelake.sources import tables
from estatelake.sources.keyed import replace_rows


# Snapshot columns every current-listing view keeps: the key, the version
# order, and what the derived place and price columns read.
BASE_COLUMNS = ["source", "source_id", "snapshot_id", "crawled_at", "updated_at", "price", "location"]
# Further columns the silver and gold jobs read.
SILVER_COLUMNS = ["title", "url", "features", "property_type", "categories"]


def current_listings(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Latest crawl per listing with canonical places and price in VND.

    Every later job (silver, dimensions, facts, dedup) starts from this.
    ``columns`` names the snapshot columns the caller reads beyond
    BASE_COLUMNS (all columns when None): the newest row is chosen by an
    aggregation of a struct, which the optimizer cannot prune, so naming
    them keeps long texts such as descriptions out of the scan and shuffle.
    """
    snap = tables.snapshots(spark, base)
    if columns is not None:
        snap = snap.select(*dict.fromkeys(BASE_COLUMNS + list(columns)))
    return with_places_and_price(versions.latest_snapshots(snap), tables.portal_config(spark, base), tables.place_aliases(spark, base))


def with_places_and_price(crawls: DataFrame, portals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Crawls with canonical places and the price in whole VND."""
    crawls = with_profile(crawls, portals)
    crawls = with_canonical_places(crawls, aliases, F.col("location.district"), F.col("location.city"), "c_district", "c_city")
    return crawls.withColumns({
        "amount_vnd": price.amount_vnd(F.col("price.amount"), F.col("price_profile")),
        "c_ward": F.trim(F.col("location.ward")),
    })


def silver_split(current: DataFrame, extra: list[Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantined rows with a reason) from current listings; ``extra`` columns join the silver rows."""
    url_ok = is_valid_url(F.col("url"))
    reason = F.when(F.col("url").isNull(), "missing_url").when(~url_ok, "invalid_url")
    marked = current.withColumn("_reason", reason)
    silver = marked.filter(F.col("_reason").isNull()).select(
        "source", "source_id", "snapshot_id",
        text.strip_specials(F.col("title")).alias("title_clean"),
        "amount_vnd",
        F.col("c_city").alias("city"),
        F.col("c_district").alias("district"),
        F.col("features.area").alias("area"),
        "crawled_at", *(extra or []),
    )
    quarantine = marked.filter(F.col("_reason").isNotNull()).select(
        "source", "source_id", "snapshot_id", "url", F.col("_reason").alias("reason")
    )
    return silver, quarantine


def write_silver(silver: DataFrame, quarantine: DataFrame, table: str) -> DataFrame:
    """Put silver and quarantined rows into one table by source, told apart by ``reason``; return the table.

    A rerun replaces rows by key, so a listing whose url was mended moves from
    the quarantined rows to the others, and back.
    """
    rows = silver.unionByName(quarantine, allowMissingColumns=True)
    return replace_rows(rows, table, ["source", "source_id"], "source")


def bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Build, write and read back the silver listing table."""
    silver, quarantine = silver_split(current_listings(spark, base, SILVER_COLUMNS))
    written = write_silver(silver, quarantine, run_dir(spark, "silver"))
    return written.filter(F.col("reason").isNull()).select(
        "source", "source_id", "snapshot_id", "title_clean", "amount_vnd", "city", "district", "area", "crawled_at"
    )
