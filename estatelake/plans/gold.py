"""Gold star schema and the metrics built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelake.functions import dates, text
from estatelake.functions.price import price_per_m2
from estatelake.operators.quantiles import lower_median
from estatelake.operators.sequence import join_on
from estatelake.plans.silver import SILVER_COLUMNS, current_listings, silver_split
from estatelake.session import run_dir
from estatelake.sources import tables


def location_key(city: Column, district: Column, ward: Column) -> Column:
    """Stable 64-bit key of a (city, district, ward) triple; null parts are marked."""
    def part(c: Column) -> Column:
        return F.coalesce(F.concat(F.lit("s"), c), F.lit("n"))
    return F.xxhash64(F.concat_ws("\u0000", part(city), part(district), part(ward)))


def dim_location_frame(current: DataFrame) -> DataFrame:
    places = current.filter(F.col("c_city").isNotNull()).groupBy(
        F.col("c_city").alias("city"), F.col("c_district").alias("district"), F.col("c_ward").alias("ward")
    ).agg(F.count(F.lit(1)).alias("listings"))
    return places.select(
        location_key(F.col("city"), F.col("district"), F.col("ward")).alias("location_key"),
        "city", "district", "ward", "listings",
    )


def dim_location(spark: SparkSession, base: str) -> DataFrame:
    """Location dimension written as a table and read back."""
    out = run_dir(spark, "dim_location")
    dim_location_frame(current_listings(spark, base, SILVER_COLUMNS)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dim_time_frame(snap: DataFrame) -> DataFrame:
    bounds = snap.agg(F.to_date(F.min("crawled_at")).alias("lo"), F.to_date(F.max("crawled_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    return days.select(dates.date_key(F.col("day")).alias("date_key"), "day", *dates.date_parts(F.col("day")))


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension from the first to the last crawl day, written as a table."""
    out = run_dir(spark, "dim_time")
    dim_time_frame(tables.snapshots(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def is_rent() -> Column:
    """Whether a crawl offers the property for rent, by its price period or categories."""
    return (F.coalesce(F.col("price.period") == "monthly", F.lit(False))
            | F.coalesce(F.array_contains(F.col("categories"), "Cho thuê"), F.lit(False)))


def fact_frame(current: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Fact rows (one per silver listing) with the month used by the metrics, and ``extra`` columns of the listing."""
    more = current.select(*(extra or [])).columns
    fact, _ = silver_split(current, [F.col("property_type"), F.col("c_ward"), is_rent().alias("is_rent"), *(extra or [])])
    # The location dimension holds every place of the current listings under this same key.
    keyed = fact.withColumn("location_key", F.when(
        F.col("city").isNotNull(), location_key(F.col("city"), F.col("district"), F.col("c_ward"))))
    return keyed.select(
        "source", "source_id",
        dates.date_key(F.to_date("crawled_at")).alias("date_key"),
        "location_key", "property_type", "amount_vnd", "area",
        price_per_m2(F.col("amount_vnd"), F.col("area")).alias("price_per_m2"),
        "is_rent", "city", "district",
        F.trunc(F.to_date("crawled_at"), "month").alias("month"), *more,
    )


FACT_COLUMNS = ["source", "source_id", "date_key", "location_key", "property_type", "amount_vnd", "area",
                "price_per_m2", "is_rent"]


def fact_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing fact table, written partitioned by crawl month and read back."""
    out = run_dir(spark, "fact_listings")
    fact_frame(current_listings(spark, base, SILVER_COLUMNS)).write.mode("overwrite").partitionBy("month").parquet(out)
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return fact_frame(current_listings(spark, base, SILVER_COLUMNS)).filter(~F.col("is_rent"))


def listing_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and lower-median price and price per m² by city, district, month, type."""
    sales = _sales(spark, base).filter(F.col("city").isNotNull()).cache()
    groups = ["city", "district", "month", "property_type"]
    agg = sales.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("amount_vnd").alias("priced"),
        F.avg(F.col("amount_vnd").cast("double")).alias("avg_price"),
    )
    med = lower_median(sales.withColumn("_p", F.col("amount_vnd").cast("double")), groups, "_p", "median_price")
    ppm = lower_median(sales, groups, "price_per_m2", "median_ppm2")
    out = join_on(join_on(agg, med, groups), ppm, groups)
    return out.select(*groups, "listings", "priced", "avg_price", "median_price", "median_ppm2")


def kpi_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Listing counts and mean price by district, by city, and overall."""
    sales = _sales(spark, base)
    rolled = sales.rollup("city", "district").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("amount_vnd").cast("double")).alias("avg_price"),
    )
    level = F.when(F.col("_g") == 0, "district").when(F.col("_g") == 1, "city").otherwise("all")
    return rolled.select(level.alias("level"), "city", "district", "listings", "avg_price")


def top_districts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k districts with most current sale listings, with median price per m²."""
    sales = _sales(spark, base).filter(F.col("city").isNotNull() & F.col("district").isNotNull()).cache()
    counts = sales.groupBy("city", "district").agg(F.count(F.lit(1)).alias("listings"))
    top = counts.orderBy(F.col("listings").desc(), "city", "district").limit(k)
    med = lower_median(sales.join(top.select("city", "district"), ["city", "district"], "left_semi"),
                       ["city", "district"], "price_per_m2", "median_ppm2")
    ranked = top.join(med, ["city", "district"], "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("listings").desc(), "city", "district")).cast("int")
    )
    return ranked.select("rank", "city", "district", "listings", "median_ppm2")


def price_per_m2_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly lower-median price per m² by city, with month-over-month change."""
    sales = _sales(spark, base).filter(F.col("city").isNotNull() & F.col("price_per_m2").isNotNull()).cache()
    n = sales.groupBy("city", "month").agg(F.count(F.lit(1)).alias("n"))
    med = lower_median(sales, ["city", "month"], "price_per_m2", "median_ppm2")
    cur = n.join(med, ["city", "month"], "inner")
    prev = cur.select("city", F.add_months("month", 1).alias("month"), F.col("median_ppm2").alias("prev_median"))
    out = cur.join(prev, ["city", "month"], "left")
    return out.select("city", "month", "n", "median_ppm2", "prev_median",
                      (F.col("median_ppm2") / F.col("prev_median") - 1).alias("change_pct"))


def poster_listing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per poster phone: current listings, sources, and first crawl."""
    current = current_listings(spark, base, ["contact_info"]).withColumn("phone", text.digits_phone(F.col("contact_info.phone")))
    return current.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("source").alias("sources"),
        F.min("crawled_at").alias("first_crawl"),
    )


def approx_poster_counts(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct poster phones per source and month (HyperLogLog++)."""
    snap = tables.snapshots(spark, base).select(
        "source", F.trunc(F.to_date("crawled_at"), "month").alias("month"),
        text.digits_phone(F.col("contact_info.phone")).alias("phone"),
    ).filter(F.col("phone").isNotNull())
    return snap.groupBy("source", "month").agg(F.approx_count_distinct("phone", rsd).alias("phones"))


def cross_posted(spark: SparkSession, base: str) -> DataFrame:
    """Phone and canonical district pairs advertised on two portals."""
    current = current_listings(spark, base, ["contact_info"]).select(
        "source", text.digits_phone(F.col("contact_info.phone")).alias("phone"), F.col("c_district").alias("district")
    ).filter(F.col("phone").isNotNull() & F.col("district").isNotNull())
    per = current.groupBy("phone", "district", "source").agg(F.count(F.lit(1)).alias("n"))
    a = per.select("phone", "district", F.col("source").alias("source_a"), F.col("n").alias("n_a"))
    b = per.select("phone", "district", F.col("source").alias("source_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, ["phone", "district"]).filter(F.col("source_a") < F.col("source_b"))
    return pairs.select("phone", "district", "source_a", "source_b", "n_a", "n_b")
