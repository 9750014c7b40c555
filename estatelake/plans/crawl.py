"""The batch crawl job end to end, and the record harmoniser of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import markup as M
from estatelake.functions import dates, price, text
from estatelake.operators import gate
from estatelake.operators.joins import lookup_side
from estatelake.operators.places import with_canonical_places
from estatelake.operators.validate import is_valid_url
from estatelake.plans import pages as P
from estatelake.plans.export import JSON_OPTIONS
from estatelake.session import run_dir
from estatelake.sources import tables


DETAILS = ("description", "contact_info", "coordinates", "media", "features")


def _tail_parts(text_col: Column):
    parts = F.transform(F.split(text_col, ","), lambda p: F.trim(p))
    n = F.size(parts)
    return [F.when(n >= k, F.element_at(parts, -k)) for k in (3, 2, 1)]


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per-portal card extracts appended into one table.

    Portals whose messages carry a structured place get district and city
    columns; portals with a plain place string keep only the text. Each
    column that only some portals have is null for the others. The extracts
    are built in one pass over the pages: the portal's shape and price
    profile arrive by a join, not by one scan per portal.
    """
    shapes = lookup_side(tables.portal_config(spark, base).select("source", "location_shape", "price_profile"))
    cards = P.cards(tables.crawl_pages(spark, base), lookup_side(tables.portal_config(spark, base))).join(shapes, "source", "left")
    structured = F.coalesce(F.col("location_shape") == "struct", F.lit(False))
    _, district, city = _tail_parts(F.col("location_text"))
    return cards.select(
        "page_id", "card_no", "run_id", "source", "source_id", "url", "title", "price_text", "is_vip", "is_verified",
        price.read_price(F.col("price_text"), F.col("price_profile")).alias("price"),
        F.when(structured, district).alias("district"),
        F.when(structured, city).alias("city"),
        F.when(~structured, F.col("location_text")).alias("location_text"),
    )


def _detail_fields(details: DataFrame) -> DataFrame:
    """Title, price text, address and breadcrumb place of detail pages."""
    html = F.col("html")
    crumbs = M.all_matches(M.element_inner(html, "breadcrumb"), "(?s)<a\\b[^>]*>(.*?)</a>", 1)
    n = F.size(crumbs)
    return details.select(
        "page_id", "source", "url", "fetched_at",
        F.coalesce(M.text_of(M.first_match(html, "(?s)<h1\\b[^>]*>(.*?)</h1>", 1)), F.lit("")).alias("d_title"),
        M.text_of(M.element_inner(html, "price")).alias("d_price"),
        M.text_of(M.element_inner(html, "address")).alias("d_address"),
        F.when(n >= 4, M.unicode_trim(M.strip_tags(F.element_at(crumbs, -2)))).alias("d_city"),
        F.when(n >= 4, M.unicode_trim(M.strip_tags(F.element_at(crumbs, -1)))).alias("d_district"),
    )


def _detail_records(spark: SparkSession, base: str) -> DataFrame:
    """Description, contact, coordinates, media and features of every detail page."""
    out = P.page_descriptions(spark, base).select("page_id", "description")
    for name, job in (("contact_info", P.page_contacts), ("coordinates", P.page_coordinates),
                      ("media", P.page_media), ("features", P.page_features)):
        fields = job(spark, base)
        out = out.join(fields.select("page_id", F.struct(*[c for c in fields.columns if c != "page_id"]).alias(name)), "page_id", "left")
    return out.withColumnRenamed("page_id", "detail_page_id")


def merged_listings(spark: SparkSession, base: str) -> DataFrame:
    """Cards merged with their best detail page; a detail value wins only when present."""
    pages, portals = tables.crawl_pages(spark, base), lookup_side(tables.portal_config(spark, base))
    cards = P.cards(pages, portals)
    fields = _detail_fields(P.usable_details(pages))
    best = fields.groupBy("source", "url").agg(F.max_by(F.struct(*[c for c in fields.columns if c not in ("source", "url")]),
                                                        F.struct("fetched_at", "page_id")).alias("d"))
    joined = cards.join(best, ["source", "url"], "inner")
    _, card_district, card_city = _tail_parts(F.col("location_text"))
    present = lambda c: F.when(F.col(c) != "", F.col(c))
    staged = joined.select(
        "page_id", "card_no", "source", "source_id", "url", F.col("d.page_id").alias("detail_page_id"),
        F.coalesce(present("d.d_title"), F.col("title")).alias("title"),
        F.coalesce(present("d.d_price"), F.col("price_text")).alias("price_text"),
        F.col("d.d_address").alias("address"),
        F.coalesce(present("d.d_district"), card_district).alias("raw_district"),
        F.coalesce(present("d.d_city"), card_city).alias("raw_city"),
        "is_vip", "is_verified", F.col("d.fetched_at").alias("crawled_at"),
    )
    placed = with_canonical_places(staged, tables.place_aliases(spark, base), F.col("raw_district"), F.col("raw_city"))
    return placed.drop("raw_district", "raw_city")


def enrich_listings_coalesce(spark: SparkSession, base: str) -> DataFrame:
    """Card and detail merged field by field, keeping card places a plain override loses."""
    return merged_listings(spark, base).join(_detail_records(spark, base), "detail_page_id", "left")


def crawl_messages(spark: SparkSession, base: str) -> DataFrame:
    """Crawl job body: valid cards, cleaned, enriched, as topic messages, one for each listing.

    A listing on several pages is sent once, from its first card. Cards
    without an id are told apart by their URL.
    """
    merged = enrich_listings_coalesce(spark, base)
    profiles = lookup_side(tables.portal_config(spark, base).select("source", "price_profile"))
    valid = merged.filter((F.col("title") != "") & is_valid_url(F.col("url"))).join(profiles, "source", "left")
    record = F.struct(
        "source", "source_id", "url",
        text.strip_specials(F.col("title")).alias("title"),
        F.struct(price.read_price(F.col("price_text"), F.col("price_profile")).alias("p"),
                 F.col("price_text").alias("original_text")).alias("_price"),
        F.struct("address", "district", "city").alias("location"),
        "is_vip", "is_verified", "crawled_at", *DETAILS,
    )
    shaped = valid.select("page_id", "card_no", "source", "source_id", record.alias("r")).select(
        "page_id", "card_no", "source", "source_id",
        F.struct(
            "r.source", "r.source_id", "r.url", "r.title",
            F.struct("r._price.p.amount", "r._price.p.currency", "r._price.p.unit", "r._price.p.period",
                     "r._price.original_text").alias("price"),
            "r.location", "r.is_vip", "r.is_verified", "r.crawled_at", *[f"r.{c}" for c in DETAILS],
        ).alias("rec"),
    )
    listing = F.coalesce(F.when(F.col("source_id") != "", F.col("source_id")), F.col("rec.url"))
    first = shaped.groupBy("source", listing.alias("listing")).agg(
        F.min_by(F.struct("page_id", "card_no", "source_id", "rec"), F.struct("page_id", "card_no")).alias("first"))
    return first.select("source", "first.*").select(
        "page_id", "card_no", "source", "source_id",
        F.when(F.coalesce(F.col("source_id"), F.lit("")) != "", F.col("source_id")).alias("msg_key"),
        F.to_json("rec", JSON_OPTIONS).alias("msg_value"),
    )


def crawl_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch crawl over stored pages and land one message per listing."""
    msgs = crawl_messages(spark, base)
    out = run_dir(spark, "crawl_topic")
    msgs.write.mode("overwrite").partitionBy("source").parquet(out)
    return spark.read.schema(msgs.schema).parquet(out)


def source_funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per portal: cards found, valid, enriched, and messages sent to the feed."""
    pages, portals = tables.crawl_pages(spark, base), lookup_side(tables.portal_config(spark, base))
    cards = P.cards(pages, portals)
    found = cards.groupBy("source").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if((F.col("title") != "") & is_valid_url(F.col("url"))).alias("valid"))
    enriched = P.enriched(pages, portals).groupBy("source").agg(F.count(F.lit(1)).alias("enriched"))
    sent = tables.feed(spark, base).select(gate.top_text(F.col("msg_value"), "source").alias("source")).filter(
        F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("sent"))
    out = portals.select("source").join(found, "source", "left").join(enriched, "source", "left").join(sent, "source", "left")
    return out.select("source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("found", "valid", "enriched", "sent")])


# ---- harmonising the feed's record shapes -------------------------------

def _v(path: str, typ: str = "string") -> Column:
    return F.try_variant_get(F.col("_v"), path, typ)


def _first_number(c: Column) -> Column:
    n = F.regexp_replace(F.regexp_extract(c, "[0-9]+(?:[.,][0-9]+)?", 0), ",", ".")
    return F.when(n != "", n.cast("double"))


def _feature(label_words: list[str]) -> Column:
    feats = F.try_variant_get(F.col("_v"), "$.features", "map<string,string>")
    hits = F.map_filter(feats, lambda k, v: F.exists(
        F.array(*[F.lit(w) for w in label_words]), lambda w: F.lower(k).contains(w)))
    return F.try_element_at(F.map_values(hits), F.lit(1))


def harmonise(gated: DataFrame, portals: DataFrame, aliases: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Gated feed messages, with their parsed value ``_v``, mapped onto one typed listing row, whatever the portal's shape.

    District and city are canonical, and ``posted_date`` is the day that the
    posted text names, seen from the day of the crawl. ``extra`` columns over
    the message join the row.
    """
    gated = gated.join(lookup_side(portals.select("source", "price_profile")), "source", "left")
    loc_is_object = F.coalesce(F.schema_of_variant(_v("$.location", "variant")).startswith("OBJECT"), F.lit(False))
    loc_text = F.when(~loc_is_object, _v("$.location"))
    ward_s, district_s, city_s = _tail_parts(loc_text)
    images = F.coalesce(
        _v("$.media.images", "array<string>"), _v("$.image_url", "array<string>"),
        F.when(_v("$.image_url").isNotNull(), F.array(_v("$.image_url"))),
        F.when(_v("$.thumbnail").isNotNull(), F.array(_v("$.thumbnail"))),
    )
    amount = _v("$.price.amount", "double")
    area = F.coalesce(_v("$.area", "double"), _first_number(_v("$.raw_area")), _first_number(_feature(["diện tích"])))
    rows = gated.select(
        "kafka_offset", "source", "source_id", _v("$.url").alias("url"), "title",
        _v("$.description").alias("description"),
        F.coalesce(_v("$.basic_info.property_type"), _v("$.metadata.property_type")).alias("property_type"),
        F.struct(amount.alias("amount"), _v("$.price.currency").alias("currency"), _v("$.price.unit").alias("unit"),
                 _v("$.price.period").alias("period"), _v("$.price.original_text").alias("original_text")).alias("price"),
        price.amount_vnd(amount, F.col("price_profile")).alias("amount_vnd"),
        F.struct(
            F.coalesce(_v("$.location.address"), F.lit(None)).alias("address"),
            F.coalesce(_v("$.location.ward"), ward_s).alias("ward"),
            F.coalesce(_v("$.location.district"), district_s).alias("district"),
            F.coalesce(_v("$.location.city"), city_s).alias("city"),
            F.coalesce(_v("$.location.full_text"), _v("$.location.full_address"), loc_text).alias("full_text"),
            F.struct(
                F.coalesce(_v("$.location.coordinates.latitude", "double"), _v("$.map.lat", "double")).alias("latitude"),
                F.coalesce(_v("$.location.coordinates.longitude", "double"), _v("$.map.lon", "double")).alias("longitude"),
            ).alias("coordinates"),
            _v("$.map.method").alias("method"),
        ).alias("location"),
        F.struct(
            area.alias("area"),
            F.floor(_first_number(_feature(["phòng ngủ"]))).cast("int").alias("bedrooms"),
            F.floor(_first_number(_feature(["toilet", "phòng tắm"]))).cast("int").alias("bathrooms"),
            F.floor(_first_number(_feature(["tầng", "lầu"]))).cast("int").alias("floors"),
            _feature(["hướng"]).alias("direction"),
            _first_number(_feature(["đường", "lộ giới"])).alias("road_width"),
            _first_number(_feature(["mặt tiền"])).alias("frontage"),
        ).alias("features"),
        F.struct(
            F.coalesce(_v("$.contact_info.name"), _v("$.contact_name")).alias("name"),
            F.coalesce(_v("$.contact_info.phone"), _v("$.contact_phone")).alias("phone"),
            F.coalesce(_v("$.contact_info.email"), _v("$.contact_email")).alias("email"),
        ).alias("contact_info"),
        F.struct(images.alias("images"), _v("$.media.videos", "array<string>").alias("videos")).alias("media"),
        _v("$.categories", "array<string>").alias("categories"),
        _v("$.is_vip", "boolean").alias("is_vip"),
        _v("$.is_verified", "boolean").alias("is_verified"),
        F.coalesce(_v("$.posted_time"), _v("$.basic_info.posted_time"), _v("$.metadata.posted_date")).alias("posted_text"),
        F.try_to_timestamp(_v("$.crawled_at")).alias("crawled_at"), *(extra or []),
    )
    # An ISO time counts by its date.
    posted = F.regexp_replace("posted_text", "^([0-9]{4}-[0-9]{2}-[0-9]{2})T.*$", "$1")
    rows = rows.withColumn("posted_date", dates.posted_on(posted, F.to_date("crawled_at")))
    placed = with_canonical_places(rows, aliases, F.col("location.district"), F.col("location.city"), "_district", "_city")
    return placed.withColumn("location", F.col("location").withField("district", F.col("_district")).withField(
        "city", F.col("_city"))).drop("_district", "_city")


def harmonise_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every gated feed record as one canonical typed listing row."""
    return harmonise(gate.gated_messages(tables.feed(spark, base), keep_variant=True), tables.portal_config(spark, base), tables.place_aliases(spark, base))
