"""What a listing is worth: compared with its surroundings, and by a model of all listings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.nearby import near_pairs
from estatelake.operators.quantiles import lower_median
from estatelake.plans.gold import fact_frame
from estatelake.plans.listings import coordinate_status
from estatelake.plans.silver import SILVER_COLUMNS, current_listings
from estatelake.session import run_dir, shared_dir

KEYS = ["source", "source_id"]
NEAR_METRES = 1000
ROOMS = ["bedrooms", "bathrooms", "floors"]
# With fewer priced listings than this, the median price per square metre is the whole model.
LEAST_TRAINED = 50


def compare_nearby(listings: DataFrame, metres: float = NEAR_METRES) -> DataFrame:
    """Each listing's price per m² next to the lower median of those of its type within ``metres``.

    Listings at one point have the same surroundings, so these are looked up once
    for each point, with how often each price occurs there: a tower with
    thousands of flats is a single row. The listing itself is taken out of the
    counts at the end: behind it, every price moves up one place.
    """
    point = ["property_type", "lat", "lon"]
    prices = listings.groupBy(*point, "price_per_m2").agg(F.count(F.lit(1)).alias("n"))
    points = prices.groupBy(*point).agg(F.collect_list(F.struct("price_per_m2", "n")).alias("prices"))
    around = near_pairs(points, metres, "property_type").select(*point, F.explode("other_prices").alias("p")).groupBy(*point, "p.price_per_m2").agg(
        F.sum("p.n").alias("n"))
    merged = around.groupBy(*point).agg(F.sum("n").alias("all"), F.array_sort(F.collect_list(F.struct("price_per_m2", "n"))).alias("prices"))
    rank = F.floor(F.col("all") / 2)  # of the lower median among the others

    def at(place: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("price"))
        return F.aggregate("prices", start, lambda s, p: F.struct(
            (s["seen"] + p["n"]).alias("seen"), F.when((s["seen"] < place) & (s["seen"] + p["n"] >= place), p["price_per_m2"]).otherwise(s["price"]).alias("price")),
            lambda s: s["price"])

    medians = merged.select(*point, (F.col("all") - 1).alias("comparables"), at(rank).alias("low"), at(rank + 1).alias("high"))
    own = F.when(F.col("comparables") > 0, F.when(F.col("price_per_m2") <= F.col("low"), F.col("high")).otherwise(F.col("low")))
    return listings.join(medians, point).select(*KEYS, "price_per_m2", "comparables", own.alias("median_ppm2"), (F.col("price_per_m2") / own).alias("ratio"))


def nearby_comparables(spark: SparkSession, base: str) -> DataFrame:
    """Price per m² of every current sale listing against its neighbours of the same type."""
    lat, lon = F.col("location.coordinates.latitude"), F.col("location.coordinates.longitude")
    facts = fact_frame(current_listings(spark, base, SILVER_COLUMNS), [lat.alias("lat"), lon.alias("lon")])
    listings = facts.filter(~F.col("is_rent") & F.col("price_per_m2").isNotNull() & F.col("property_type").isNotNull()
                            & (coordinate_status(F.col("lat"), F.col("lon")) == "ok"))
    shared_dir(spark)
    # -0.0 and 0.0 are one place.
    return compare_nearby(listings.select(*KEYS, "property_type", "price_per_m2", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon")).checkpoint())


def with_model_inputs(listings: DataFrame) -> DataFrame:
    """Add what the price model reads: log area, rooms with their gaps marked, place and type as text."""
    rooms = [c for r in ROOMS for c in (F.least(F.coalesce(F.col(r), F.lit(0)), F.lit(50)).cast("double").alias("_" + r),
                                        F.col(r).isNull().cast("double").alias("_no_" + r))]
    # Never empty, which no category may be.
    text = lambda *cols: F.concat_ws("/", F.lit(""), *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return listings.select("*", F.log("area").alias("_area"), *rooms, text("city").alias("_city"), text("city", "district").alias("_district"),
                           text("property_type").alias("_type"))


def fit_prices(priced: DataFrame) -> PipelineModel | None:
    """Robust regression of the log price per m², trained across the cluster. None with too few listings.

    Absurd prices count little (Huber loss), and places or types that are not in
    the training rows share a category of their own.
    """
    rows = with_model_inputs(priced).withColumn("_label", F.log(F.col("amount_vnd").cast("double") / F.col("area")))
    if rows.limit(LEAST_TRAINED).count() < LEAST_TRAINED:
        return None
    named = ["_city", "_district", "_type"]
    indexed, encoded = [c + "_at" for c in named], [c + "_is" for c in named]
    inputs = ["_area", *[p + r for r in ROOMS for p in ("_", "_no_")], *encoded]
    return Pipeline(stages=[
        StringIndexer(inputCols=named, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded), VectorAssembler(inputCols=inputs, outputCol="_inputs"),
        LinearRegression(featuresCol="_inputs", labelCol="_label", predictionCol="_log", loss="huber", regParam=0.01, maxIter=60),
    ]).fit(rows)


def estimate_prices(listings: DataFrame, folder: str) -> DataFrame:
    """Estimated price of every listing with an area, from a model that never sees the test listings' prices.

    A tenth of the listings, by id, is set aside as test. ``folder`` receives the
    fitted model (``model``) and the median relative error on the priced test
    listings, next to that of the plain guess, area times the median price per m²
    (``errors``). Without any priced listing to learn from, a square metre counts as 1 VND.
    """
    spark = listings.sparkSession
    listings = listings.withColumn("is_test", F.col("source_id").endswith("0")).checkpoint()
    priced = listings.filter(F.col("amount_vnd") > 0)
    training = priced.filter(~F.col("is_test"))
    per_m2 = lower_median(training.withColumn("_all", F.lit(1)).withColumn("_p", F.col("amount_vnd").cast("double") / F.col("area")), ["_all"], "_p", "m").first()
    plain = F.col("area") * (per_m2["m"] if per_m2 else 1.0)
    model = fit_prices(training)
    rows, estimate = with_model_inputs(listings), plain
    if model is not None:
        model.write().save(f"{folder}/model")
        span = training.agg(*[f(F.log(F.col("amount_vnd").cast("double") / F.col("area"))) for f in (F.min, F.max)]).first()
        rows = PipelineModel.load(f"{folder}/model").transform(rows)
        # Never beyond the prices per m² seen in training, however odd the listing.
        estimate = F.exp(F.least(F.greatest(F.col("_log"), F.lit(span[0])), F.lit(span[1]))) * F.col("area")
    told = rows.select(*KEYS, "amount_vnd", "is_test", estimate.alias("estimate"), plain.alias("plain")).checkpoint()
    amount = F.col("amount_vnd").cast("double")
    errors = told.filter(F.col("is_test") & (amount > 0)).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("guess"), (F.abs(F.col(c) - amount) / amount).alias("error")) for c in ("estimate", "plain")])).alias("e"))
    lower_median(errors.select("e.*"), ["guess"], "error", "median_error").write.parquet(f"{folder}/errors")
    return told.select(*KEYS, "amount_vnd", "is_test", "estimate", (amount / F.col("estimate") - 1).alias("gap"))


def price_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Estimated market price of every current sale listing, and how far its own price lies from it."""
    shared_dir(spark)
    facts = fact_frame(current_listings(spark, base, SILVER_COLUMNS), [F.col(f"features.{r}").alias(r) for r in ROOMS])
    return estimate_prices(facts.filter(~F.col("is_rent") & (F.col("area") > 0)), run_dir(spark, "price_model"))
