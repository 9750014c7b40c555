"""Real properties behind the listings, and the scheduled load that keeps them and the star schema up to date.

One property is often advertised several times, by one poster on several
portals. Counted by listings, it would weigh several times in every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import text
from estatelake.functions.price import price_per_m2
from estatelake.operators import versions
from estatelake.operators.quantiles import lower_median
from estatelake.operators.sequence import join_on
from estatelake.operators.validate import is_valid_url
from estatelake.operators.versions import KEYS
from estatelake.plans import gold
from estatelake.plans.silver import BASE_COLUMNS, SILVER_COLUMNS, with_places_and_price
from estatelake.session import run_dir
from estatelake.sources import tables
from estatelake.sources.fs import path_exists
from estatelake.sources.keyed import replace_rows

FILLED = ["property_type", "amount_vnd", "bedrooms", "bathrooms", "floors", "description"]
_VERSION = ["crawled_at", "updated_at", "snapshot_id"]


def listing_records(snap: DataFrame, portals: DataFrame, aliases: DataFrame) -> DataFrame:
    """The newest of these crawls for every listing as a flat record, with its first crawl.

    ``reason`` says why a listing is rejected, and is null for the others.
    """
    snap = snap.select(*dict.fromkeys(BASE_COLUMNS + SILVER_COLUMNS + ["contact_info", "description"]))
    # Every crawl carries its own time, so that one aggregation gives the newest crawl and the first time.
    newest = F.max_by(F.struct(*[c for c in snap.columns if c not in KEYS]), F.struct(*_VERSION))
    latest = snap.groupBy(*KEYS).agg(newest.alias("_row"), F.min("crawled_at").alias("first_crawl")).select(*KEYS, "first_crawl", "_row.*")
    return with_places_and_price(latest, portals, aliases).select(
        *KEYS, *_VERSION, "first_crawl",
        F.when(F.col("url").isNull(), "missing_url").when(~is_valid_url(F.col("url")), "invalid_url").alias("reason"),
        text.digits_phone(F.col("contact_info.phone")).alias("phone"),
        F.col("c_city").alias("city"), F.col("c_district").alias("district"), F.col("c_ward").alias("ward"),
        F.col("features.area").alias("area"), gold.is_rent().alias("is_rent"), "amount_vnd", "property_type",
        "features.bedrooms", "features.bathrooms", "features.floors", "description")


def merge_properties(listings: DataFrame) -> DataFrame:
    """One record for each property: listings with the same phone, place, area and kind of offer.

    A listing that lacks one of these is a property of its own. The property is
    named by the listing crawled first; each further field comes from the newest
    listing that has it.
    """
    same = ["phone", "city", "district", "area", "is_rent"]
    known = F.col("area") > 0
    for c in same:
        known = known & F.col(c).isNotNull()
    known = F.coalesce(known, F.lit(False))
    grouped = listings.groupBy(F.when(known, F.struct(*same)).alias("_shared"), F.when(~known, F.struct(*KEYS)).alias("_own"))

    def newest(name: str) -> Column:
        value = F.col(name)
        has = value.isNotNull()
        if name in ("property_type", "description"):
            has = has & (text.clean_text(value) != "")
        return F.min_by(value, F.when(has, F.struct(-F.unix_micros("crawled_at"), *KEYS))).alias(name)

    merged = grouped.agg(
        F.min(F.struct("first_crawl", *KEYS, "city", "district", "ward", "area", "is_rent")).alias("_first"),
        F.count(F.lit(1)).alias("listings"), F.size(F.collect_set("source")).cast("long").alias("portals"),
        F.min("amount_vnd").alias("min_amount_vnd"), F.max("amount_vnd").alias("max_amount_vnd"), *[newest(c) for c in FILLED])
    return merged.select("_first.*", "listings", "portals", "min_amount_vnd", "max_amount_vnd", *FILLED)


def property_master(spark: SparkSession, base: str) -> DataFrame:
    """One complete record for each real property, merged from its listings on all portals and written as a table."""
    listings = listing_records(tables.snapshots(spark, base), tables.portal_config(spark, base), tables.place_aliases(spark, base))
    out = run_dir(spark, "property_master")
    merge_properties(listings.filter(F.col("reason").isNull())).write.parquet(out)
    return spark.read.parquet(out).select(
        *KEYS, "city", "district", "area", "is_rent", "listings", "portals", "property_type", "amount_vnd",
        "min_amount_vnd", "max_amount_vnd", "bedrooms", "bathrooms", "floors", "description")


def load_crawls(snap: DataFrame, portals: DataFrame, aliases: DataFrame, warehouse: str, until: dt.datetime) -> DataFrame:
    """Bring the listing table of a warehouse up to the crawls ingested before ``until``; return it.

    Only crawls ingested since the last load are read. A stored listing gives way
    to a newer crawl alone, so crawls ingested late change nothing but the time of
    the first one. The mark of what is loaded is written last: a load that broke off
    is done again, and a load done twice leaves the same table. Rejected
    listings stay in the table, with the reason.
    """
    spark = snap.sparkSession
    table, marks = f"{warehouse}/listings", f"{warehouse}/loads"
    new = snap.filter(F.col("ingested_at") < F.lit(until))
    if path_exists(spark, marks):
        new = new.filter(F.col("ingested_at") >= F.lit(spark.read.parquet(marks).agg(F.max("until")).first()[0]))
    fresh = listing_records(new, portals, aliases)
    if path_exists(spark, table):
        fresh = fresh.checkpoint()
        stored = spark.read.schema(fresh.schema).parquet(table).select(fresh.columns)
        both = fresh.unionByName(stored.join(fresh.select(*KEYS), KEYS, "left_semi"))
        rest = [c for c in fresh.columns if c not in [*KEYS, "first_crawl"]]
        fresh = both.groupBy(*KEYS).agg(F.min("first_crawl").alias("first_crawl"), F.max_by(F.struct(*rest), F.struct(*_VERSION)).alias("_row")).select(
            *KEYS, "first_crawl", "_row.*").select(fresh.columns)
    listings = replace_rows(fresh, table, KEYS, "source")
    spark.range(1).select(F.lit(until).alias("until")).write.mode("append").parquet(marks)
    return listings


def publish_star(listings: DataFrame, folder: str) -> DataFrame:
    """Write properties, both dimensions and the facts, one for each property, to a new folder; return the facts."""
    spark = listings.sparkSession
    merge_properties(listings.filter(F.col("reason").isNull())).write.parquet(f"{folder}/properties")
    properties = spark.read.parquet(f"{folder}/properties")
    place = ["city", "district", "ward"]
    key = F.when(F.col("city").isNotNull(), gold.location_key(*map(F.col, place)))
    properties.filter(F.col("city").isNotNull()).groupBy(key.alias("location_key"), *place).agg(
        F.count(F.lit(1)).alias("properties")).write.parquet(f"{folder}/dim_location")
    gold.dim_time_frame(properties.select(F.col("first_crawl").alias("crawled_at"))).write.parquet(f"{folder}/dim_time")
    facts = properties.select(
        *KEYS, key.alias("location_key"), F.date_format("first_crawl", "yyyyMMdd").cast("int").alias("date_key"), "city", "district",
        "property_type", "is_rent", "listings", "amount_vnd", "area", price_per_m2(F.col("amount_vnd"), F.col("area")).alias("price_per_m2"))
    facts.write.parquet(f"{folder}/facts")
    return spark.read.parquet(f"{folder}/facts")


def property_kpis(facts: DataFrame) -> DataFrame:
    """Properties, their listings and median prices by place, type and kind of offer."""
    group = ["city", "district", "property_type", "is_rent"]
    counts = facts.groupBy(*group).agg(F.count(F.lit(1)).alias("properties"), F.sum("listings").alias("listings"), F.count("amount_vnd").alias("priced"))
    prices = lower_median(facts.withColumn("_price", F.col("amount_vnd").cast("double")), group, "_price", "median_price")
    return join_on(join_on(counts, prices, group), lower_median(facts, group, "price_per_m2", "median_ppm2"), group).select(
        *group, "properties", "listings", "priced", "median_price", "median_ppm2")


def bronze_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Load all stored crawls month by month as they were ingested, then publish the star schema and its metrics."""
    snap, warehouse = tables.snapshots(spark, base), run_dir(spark, "bronze_to_gold")
    portals, aliases = tables.portal_config(spark, base), tables.place_aliases(spark, base)
    month = F.trunc(F.to_date("ingested_at"), "month")
    ends = [r[0] for r in snap.select(F.add_months(month, 1).cast("timestamp").alias("end")).distinct().orderBy("end").collect()]
    # A first load without any crawl gives an empty table.
    for end in ends or [dt.datetime(1970, 1, 1)]:
        listings = load_crawls(snap, portals, aliases, warehouse, end)
    return property_kpis(publish_star(listings, f"{warehouse}/star"))
