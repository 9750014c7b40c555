"""Current supply and prices per district, kept up to date from the listing feed.

A listing counts once, by its newest crawl. When a newer one arrives, what the
listing added before is taken back: every batch writes how often each (place,
price) gained or lost a listing, and the sums over all batches are the state of
the market. Median prices can't be corrected by a difference, but these counts
can, and the median follows from them.

All tables are only added to, in folders of the batch. A batch looks at earlier
batches alone, so a replay comes to the same rows and overwrites what a first
attempt left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.markup import unicode_trim
from estatelake.functions.price import vnd_factor
from estatelake.functions.text import nfc
from estatelake.operators import gate
from estatelake.operators.places import with_canonical_places
from estatelake.operators.quantiles import lower_median
from estatelake.operators.sequence import join_on
from estatelake.plans.crawl import harmonise
from estatelake.session import run_dir, shared_dir
from estatelake.sources import streams, tables
from estatelake.sources.fs import path_exists
from estatelake.streaming.common import put_parts, run_to_end
from estatelake.streaming.feed import KEY_BUCKETS, key_bucket

GROUP = ["city", "district", "is_rent"]
RENTED = "cho thuê"
# The newest crawl of each listing as the market counts it, and the changes of these counts.
STATE_SCHEMA = ("source string, source_id string, crawled_at timestamp, kafka_offset long, city string, district string, "
                "is_rent boolean, amount double, bucket int, batch_id long")
CHANGES_SCHEMA = "city string, district string, is_rent boolean, amount double, n long, batch_id long"


def _typed(path: str, kind: str) -> Column:
    """The value of the message at that path if its JSON type fits the pattern."""
    found = F.try_variant_get(F.col("_v"), path, "variant")
    return F.when(F.schema_of_variant(found).rlike(f"^(?:{kind})"), found)


def _text(path: str) -> Column:
    return F.try_variant_get(_typed(path, "STRING"), "$", "string")


def market_fields() -> list[Column]:
    """District, city, amount and rent of a message, read strictly: what is not text or a number counts as missing."""
    parts = F.split(_text("$.location"), ",")
    filled = lambda name: F.when(unicode_trim(name) != "", name)
    amount = F.try_variant_get(_typed("$.price.amount", "BIGINT|DECIMAL|DOUBLE|FLOAT"), "$", "double")
    rent = F.coalesce(_text("$.price.period") == "monthly", F.lit(False)) | F.lower(nfc(F.col("title"))).contains(RENTED)
    return [filled(F.coalesce(_text("$.location.district"), F.try_element_at(parts, F.lit(-2)))).alias("m_district"),
            filled(F.coalesce(_text("$.location.city"), F.try_element_at(parts, F.lit(-1)))).alias("m_city"),
            F.when(amount > 0, amount * vnd_factor(F.col("price_profile"))).alias("amount"), rent.alias("is_rent")]


def market_batch_writer(spark: SparkSession, portals: DataFrame, aliases: DataFrame, out: str, buckets: int = KEY_BUCKETS):
    """foreachBatch body: dead letters, typed listings, and the changes they make to the market.

    A narrow table tells what each listing last counted as, in hash buckets of
    the key; a batch reads the buckets that its listings fall in.
    """
    shared_dir(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, name: str, *by: str) -> None:
            put_parts(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out}/{name}", *by, "batch_id")

        decoded = gate.decode(batch, keep_variant=True)
        crawled = F.try_to_timestamp(F.try_variant_get(F.col("_v"), "$.crawled_at", "string"))
        reason = F.coalesce(gate.dead_letter_reason(decoded), F.when(crawled.isNull(), "unreadable_time"))
        decoded = decoded.withColumn("reason", reason)
        put(decoded.filter(F.col("reason").isNotNull()).select("kafka_offset", "reason", "msg_value"), "dead_letters", "reason")

        read = harmonise(decoded.filter(F.col("reason").isNull()), portals, aliases, market_fields())
        newest = read.groupBy("source", "source_id").agg(F.max_by(
            F.struct(*[c for c in read.columns if c not in ("source", "source_id")]), F.struct("crawled_at", -F.col("kafka_offset"))).alias("_l"))
        # The place as the market counts it gives way to the one of the typed row where both are told.
        listings = with_canonical_places(newest.select("source", "source_id", "_l.*"), aliases, F.col("m_district"), F.col("m_city")).drop(
            "m_district", "m_city").withColumn("bucket", key_bucket(buckets)).checkpoint()
        counted = listings.select("source", "source_id", "crawled_at", "kafka_offset", *GROUP, "amount", "bucket")
        changes = counted.select(*GROUP, "amount", F.lit(1).alias("n"))
        if path_exists(spark, f"{out}/state"):
            # At most `buckets` small numbers reach the driver.
            touched = [r["bucket"] for r in counted.select("bucket").distinct().collect()]
            stored = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state").filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
            stored = stored.join(counted.select("source", "source_id"), ["source", "source_id"], "left_semi")
            before = stored.groupBy("source", "source_id").agg(F.max_by(
                F.struct(*GROUP, "amount", "crawled_at", "kafka_offset"), F.struct("crawled_at", -F.col("kafka_offset"))).alias("old"))
            both = listings.join(before, ["source", "source_id"], "left")
            later = (F.col("crawled_at") > F.col("old.crawled_at")) | (
                (F.col("crawled_at") == F.col("old.crawled_at")) & (F.col("kafka_offset") < F.col("old.kafka_offset")))
            both = both.filter(F.col("old").isNull() | later).checkpoint()
            listings = both.drop("old")
            counted = listings.select(counted.columns)
            gone = both.filter(F.col("old").isNotNull()).select(*[f"old.{c}" for c in (*GROUP, "amount")], F.lit(-1).alias("n"))
            changes = counted.select(*GROUP, "amount", F.lit(1).alias("n")).unionByName(gone)
        put(changes.groupBy(*GROUP, "amount").agg(F.sum("n").alias("n")).filter(F.col("n") != 0), "changes")
        put(listings, "listings", "bucket")
        # Last, so that the other tables are complete where a later batch finds the state.
        put(counted, "state", "bucket")

    return process


def run_topic_to_gold(spark: SparkSession, feed: DataFrame, portals: DataFrame, aliases: DataFrame, out: str, available_now: bool = True):
    """Start, or resume from its checkpoint, the stream from a streaming feed DataFrame."""
    writer = feed.writeStream.foreachBatch(market_batch_writer(spark, portals, aliases, out))
    return run_to_end(writer, f"{out}/_checkpoint", available_now)


def market_table(spark: SparkSession, out: str) -> DataFrame:
    """Listings, priced listings and lower median price per city, district and kind of offer."""
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{out}/changes")
    held = changes.groupBy(*GROUP, "amount").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    counts = held.groupBy(*GROUP).agg(F.sum("n").alias("listings"), F.sum(F.when(F.col("amount").isNotNull(), F.col("n")).otherwise(0)).alias("priced"))
    return join_on(counts, lower_median(held, GROUP, "amount", "median_price", times="n"), GROUP).select(
        *GROUP, "listings", "priced", "median_price")


def topic_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Read the stored feed as a stream and return the market it leaves."""
    out = run_dir(spark, "market")
    feed = streams.parquet_stream(spark, tables.table_path(base, "listing_feed"), streams.FEED_SCHEMA)
    run_topic_to_gold(spark, feed, tables.portal_config(spark, base), tables.place_aliases(spark, base), out)
    return market_table(spark, out)
