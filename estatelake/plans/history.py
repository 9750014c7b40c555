"""How listings changed over time: versions, time on the market, and monthly supply.

Every job counts all stored crawls of a listing. Work along the timeline of a
listing goes through chunks of a month, so one that is crawled very often doesn't
fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.functions import text
from estatelake.operators import versions
from estatelake.operators.joins import lookup_side
from estatelake.operators.places import with_canonical_places
from estatelake.operators.quantiles import lower_median
from estatelake.operators.sequence import join_on, previous_row, running_sums
from estatelake.operators.versions import KEYS
from estatelake.plans.gold import fact_frame
from estatelake.plans.silver import SILVER_COLUMNS, current_listings
from estatelake.session import run_dir
from estatelake.sources import tables

# A listing not seen for longer than this, while its portal was, counts as withdrawn.
UNSEEN_DAYS = 30
_DAY = 86_400_000_000


def version_periods(snap: DataFrame, folder: str) -> DataFrame:
    """Periods in which a listing kept its title and price, written to ``folder`` as a table.

    Of several crawls at one time the one counts that would be the current
    version. A period ends where the next begins; the last one is open.
    """
    spark = snap.sparkSession
    amount = F.col("price.amount")
    once = snap.groupBy(*KEYS, "crawled_at").agg(F.max_by(
        F.struct("title", F.when(amount != 0, amount).alias("amount")), F.struct("updated_at", "snapshot_id")).alias("v"))
    crawls = once.select(*KEYS, "crawled_at", F.lower(text.strip_specials(F.col("v.title"))).alias("title"), "v.amount",
                         F.date_trunc("month", "crawled_at").alias("_month"))
    marked = previous_row(crawls, KEYS, ["crawled_at"], "_month", ["title", "amount", "crawled_at"])
    same = F.col("prev_crawled_at").isNotNull() & F.col("title").eqNullSafe(F.col("prev_title")) & F.col("amount").eqNullSafe(F.col("prev_amount"))
    numbered = running_sums(marked, KEYS, ["crawled_at"], "_month", {"version": F.when(same, 0).otherwise(1)})
    periods = numbered.groupBy(*KEYS, F.col("version").cast("int").alias("version")).agg(
        F.min("crawled_at").alias("valid_from"), F.first("title").alias("title"), F.first("amount").alias("amount"), F.count(F.lit(1)).alias("crawls"))
    periods.write.parquet(f"{folder}/starts")
    periods = spark.read.schema(periods.schema).parquet(f"{folder}/starts")
    following = periods.select(*KEYS, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    history = periods.join(following, [*KEYS, "version"], "left").select(
        *KEYS, "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "title", "amount", "crawls")
    history.write.partitionBy("is_current").parquet(f"{folder}/history")
    return spark.read.schema(history.schema).parquet(f"{folder}/history").select(history.columns)


def as_of(history: DataFrame, time: str) -> DataFrame:
    """The version of every listing that held at a time ("2024-06-30 12:00:00", UTC)."""
    at = F.lit(time).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Every listing as periods of unchanged title and price."""
    return version_periods(tables.snapshots(spark, base), run_dir(spark, "listing_history"))


def lifetimes(snap: DataFrame, aliases: DataFrame) -> DataFrame:
    """First and last crawl of every listing, and the place and type that its current version names."""
    spans = snap.groupBy(*KEYS).agg(
        F.min("crawled_at").alias("first_crawl"), F.max("crawled_at").alias("last_crawl"),
        F.max_by(F.struct("location.district", "location.city", "property_type", "snapshot_id"),
                 F.struct("crawled_at", "updated_at", "snapshot_id")).alias("now"))
    placed = with_canonical_places(spans, aliases, F.col("now.district"), F.col("now.city"))
    return placed.select(*KEYS, "first_crawl", "last_crawl", "city", "district", "now.property_type", "now.snapshot_id")


def time_on_market(spark: SparkSession, base: str) -> DataFrame:
    """Days that each listing stayed advertised, with the median of its district and property type."""
    lives = lifetimes(tables.snapshots(spark, base), tables.place_aliases(spark, base)).withColumn(
        "days", F.date_diff(F.to_date("last_crawl"), F.to_date("first_crawl")))
    group = ["city", "district", "property_type"]
    sizes = lives.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"))
    told = join_on(sizes, lower_median(lives, group, "days", "median_days"), group)
    return join_on(lives, lookup_side(told), group).select(
        *KEYS, "first_crawl", "last_crawl", "days", *group, "group_size", "median_days")


def unseen(lives: DataFrame, days: int = UNSEEN_DAYS) -> DataFrame:
    """The listings not crawled for more than ``days`` days while their portal was."""
    portals = lives.groupBy("source").agg(F.max("last_crawl").alias("portal_last_crawl"))
    gap = F.unix_micros("portal_last_crawl") - F.unix_micros("last_crawl")
    return lives.join(lookup_side(portals), "source").filter(gap > days * _DAY).withColumn("days_unseen", F.floor(gap / _DAY).cast("int"))


def stale_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings that are probably sold or withdrawn, since later crawls of their portal no longer found them."""
    newest = versions.latest_version(tables.snapshots(spark, base)).withColumnRenamed("crawled_at", "last_crawl")
    return unseen(newest).select(*KEYS, "snapshot_id", "last_crawl", "portal_last_crawl", "days_unseen")


def monthly_flow(lives: DataFrame, cuts: DataFrame) -> DataFrame:
    """Active, new, withdrawn and price-cut listings per city and month.

    Each listing adds one to its first month and takes one from the month after
    its last; summed along the calendar, these changes give the active listings.
    ``cuts``: keys and ``crawled_at`` of every lowered price.
    """
    month = lambda time: F.trunc(F.to_date(time), "month")
    # A portal's last crawl may be that of a listing without a city.
    gone = unseen(lives).filter(F.col("city").isNotNull())
    lives = lives.filter(F.col("city").isNotNull())
    none = {c: F.lit(0) for c in ("change", "new_listings", "withdrawn", "price_cuts")}
    event = lambda rows, at, **counts: rows.select("city", at.alias("month"), *[F.lit(v).alias(c) for c, v in (none | counts).items()])
    cut_months = cuts.select(*KEYS, month("crawled_at").alias("cut")).distinct().join(lives.select(*KEYS, "city"), KEYS)
    events = [event(lives, month("first_crawl"), change=1, new_listings=1), event(lives, F.add_months(month("last_crawl"), 1), change=-1),
              event(gone, month("last_crawl"), withdrawn=1), event(cut_months, F.col("cut"), price_cuts=1)]
    changes = events[0].unionAll(events[1]).unionAll(events[2]).unionAll(events[3]).groupBy("city", "month").agg(
        *[F.sum(c).alias(c) for c in none])
    # One row per city and month from here on.
    calendar = changes.groupBy("city").agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        "city", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    dense = calendar.join(changes, ["city", "month"], "left").fillna(0, list(none)).withColumn("active", F.sum("change").over(so_far))
    return dense.filter(F.col("active") > 0).select("city", "month", "active", "new_listings", "withdrawn", "price_cuts")


def market_flow(spark: SparkSession, base: str) -> DataFrame:
    """Monthly supply balance of every city."""
    snap = tables.snapshots(spark, base)
    cuts = versions.price_changes(snap).filter(F.col("change") < 0)
    lives = lifetimes(snap, tables.place_aliases(spark, base))
    return monthly_flow(lives, cuts)


def city_price_index(snap: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly price index of every city, from listings priced in two neighbouring months.

    ``cities``: the listings that count, with their city. A listing's price in a
    month is that of its newest priced crawl. Months without such a pair keep the index.
    """
    amount = F.col("price.amount")
    prices = snap.filter(amount > 0).groupBy(*KEYS, F.trunc(F.to_date("crawled_at"), "month").alias("month")).agg(
        F.max_by(amount, F.struct("crawled_at", "updated_at", "snapshot_id")).alias("amount")).join(cities.select(*KEYS, "city"), KEYS)
    # A price is taken into its own month and, as the earlier one, into the next: one shuffle instead of a join.
    both = prices.select(*KEYS, "city", F.explode(F.array(
        F.struct("month", F.col("amount").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("now"), F.col("amount").alias("before")))).alias("p"))
    pairs = both.groupBy(*KEYS, "city", "p.month").agg(F.max("p.now").alias("now"), F.max("p.before").alias("before"))
    months = pairs.filter(F.col("now").isNotNull()).groupBy("city", "month").agg(
        F.count("before").alias("matched"), F.avg(F.log(F.col("now") / F.col("before"))).alias("step"))
    # One row per city and month from here on.
    calendar = months.groupBy("city").agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        "city", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(months, ["city", "month"], "left").select(
        "city", "month", F.coalesce("matched", F.lit(0)).alias("matched"), F.exp("step").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(so_far))).alias("price_index"))


def price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly asking-price index of the sale listings of every city."""
    sales = fact_frame(current_listings(spark, base, SILVER_COLUMNS)).filter(~F.col("is_rent") & F.col("city").isNotNull())
    return city_price_index(tables.snapshots(spark, base), sales)
