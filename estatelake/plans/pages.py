"""Crawled pages to tables: usable listing pages, cards, detail fields.

The crawl's HTML is a bronze table (one row per fetched page). Each job
prunes the ``html`` column away as soon as its fields are extracted, so
shuffles and joins move only small typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions import markup as M
from estatelake.functions.text import collapse_ws, nfc
from estatelake.operators.joins import lookup_side
from estatelake.session import run_dir
from estatelake.sources import tables

PAGE_COLS = ["page_id", "run_id", "source", "kind", "page_no", "url", "fetched_at", "http_status"]


def _portals(spark: SparkSession, base: str) -> DataFrame:
    return lookup_side(tables.portal_config(spark, base))


def listing_page_flags(pages: DataFrame, portals: DataFrame) -> DataFrame:
    """Listing pages of configured portals with an ``unusable`` flag."""
    listing = pages.filter(F.col("kind") == "listing").join(
        portals.select("source", "card_class", "max_pages"), "source", "inner"
    )
    html = F.col("html")
    unusable = (
        F.coalesce(F.col("http_status") != 200, F.lit(True))
        | html.isNull() | (html == "")
        | M.is_challenge(html)
        | ~M.has_class(html, F.col("card_class"))
    )
    return listing.select(*PAGE_COLS, "max_pages", unusable.alias("unusable"))


def crawlable(pages: DataFrame, portals: DataFrame) -> DataFrame:
    """Pages within the page cap and before the first unusable page of their run.

    The stop point is an aggregate per run (smallest unusable page number),
    not an ordered scan, so a run of any length costs one small group.
    """
    flags = listing_page_flags(pages, portals)
    first_bad = flags.filter("unusable").groupBy("run_id").agg(F.min("page_no").alias("_first_bad"))
    kept = flags.join(first_bad, "run_id", "left").filter(
        ~F.col("unusable") & (F.col("page_no") <= F.col("max_pages"))
        & (F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad")))
    )
    return kept.select("page_id", "run_id", "source", "page_no")


def crawlable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages a crawl would use."""
    return crawlable(tables.crawl_pages(spark, base), _portals(spark, base))


def challenge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Bot-check pages, marking the first of each run."""
    pages = tables.crawl_pages(spark, base).filter(M.is_challenge(F.col("html"))).select(
        "page_id", "run_id", "source", "kind", "page_no", "fetched_at"
    )
    per_run = pages.groupBy("run_id").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("_first"),
        F.min(F.when(F.col("kind") == "listing", F.col("page_no"))).alias("_min_no"),
    )
    marked = pages.join(per_run, "run_id")
    earliest = (F.col("fetched_at") == F.col("_first.fetched_at")) & (F.col("page_id") == F.col("_first.page_id"))
    by_no = (F.col("kind") != "listing") | F.col("_min_no").isNull() | (F.col("page_no") <= F.col("_min_no"))
    return marked.select("page_id", "run_id", "source", "kind", "fetched_at", (earliest & by_no).alias("first_in_run"))


def _card_pattern(cc: Column) -> Column:
    start = F.concat(F.lit("<[a-zA-Z][a-zA-Z0-9]*\\b[^>]*\\sclass=\""), M.quoted(cc), F.lit("\"[^>]*>"))
    return F.concat(F.lit("(?s)"), start, F.lit("(.*?)(?="), start, F.lit("|</main>|$)"))


def _class_text(seg: Column, cls: Column) -> Column:
    """Text of the first element with that class, '' when absent."""
    pat = F.concat(
        F.lit("(?s)<([a-zA-Z][a-zA-Z0-9]*)\\b[^>]*\\sclass=\""), M.quoted(cls), F.lit("\"[^>]*>(.*?)</\\1>")
    )
    plain = M.first_match(seg, pat, 2)
    # Only an element that holds others can go on behind its first closing tag.
    return F.coalesce(M.text_of(F.when(plain.contains("<"), M.element_inner(seg, cls)).otherwise(plain)), F.lit(""))


def cards(pages: DataFrame, portals: DataFrame) -> DataFrame:
    """One row per listing card of the crawlable pages (cards without a link dropped)."""
    kept = crawlable(pages, portals)
    html = pages.select("page_id", "html")
    cfg = portals.select("source", "base_url", "card_class", "title_class", "price_class", "location_class")
    staged = kept.join(html, "page_id").join(cfg, "source")
    segs = F.regexp_extract_all(F.col("html"), _card_pattern(F.col("card_class")), F.lit(1))
    parsed = F.transform(segs, lambda s: F.struct(
        M.attr(M.first_match(s, "(?s)<a\\b([^>]*)>", 1), "href").alias("href"),
        _class_text(s, F.col("title_class")).alias("title"),
        _class_text(s, F.col("price_class")).alias("price_text"),
        _class_text(s, F.col("location_class")).alias("location_text"),
        M.holds_class(s, "badge-vip").alias("is_vip"),
        M.holds_class(s, "icon-verified").alias("is_verified"),
    ))
    linked = F.filter(parsed, lambda c: c["href"].isNotNull() & (c["href"] != ""))
    exploded = staged.select(
        "page_id", "run_id", "source", "base_url", F.posexplode(linked).alias("pos", "c")
    )
    url = M.absolutise(F.col("c.href"), M.host_of(F.col("base_url")))
    out = exploded.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("card_no"), "run_id", "source",
        url.alias("url"), "c.title", "c.price_text", "c.location_text", "c.is_vip", "c.is_verified",
    )
    sid = F.regexp_extract(F.col("url"), "^.*-([0-9]+)\\.html", 1)
    return out.withColumn("source_id", F.when(sid != "", sid)).select(
        "page_id", "card_no", "run_id", "source", "source_id", "url", "title", "price_text", "location_text",
        "is_vip", "is_verified",
    )


def pages_to_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing cards of crawlable pages, written as the listing table and read back."""
    rows, out = cards(tables.crawl_pages(spark, base), _portals(spark, base)), run_dir(spark, "listing_table")
    write_listing_table(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def card_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per source: cards found on crawlable pages and cards kept (with a link)."""
    pages, portals = tables.crawl_pages(spark, base), _portals(spark, base)
    kept = crawlable(pages, portals).join(pages.select("page_id", "html"), "page_id").join(
        portals.select("source", "card_class"), "source")
    found = kept.select("source", F.size(F.regexp_extract_all(
        F.col("html"), _card_pattern(F.col("card_class")), F.lit(1))).alias("n"))
    found = found.groupBy("source").agg(F.sum("n").cast("bigint").alias("found"))
    rows = cards(pages, portals).groupBy("source").agg(F.count(F.lit(1)).alias("kept"))
    return found.join(rows, "source", "left").fillna(0, ["kept"])


def write_listing_table(listing_rows: DataFrame, out: str) -> None:
    listing_rows.write.mode("overwrite").partitionBy("source").parquet(out)


# ---- detail pages -------------------------------------------------------

def usable_details(pages: DataFrame) -> DataFrame:
    """Detail pages fetched with status 200 whose h1 carries the title class."""
    html = F.col("html")
    ok = (
        (F.col("kind") == "detail") & F.coalesce(F.col("http_status") == 200, F.lit(False))
        & F.coalesce(html.rlike("(?s)<h1\\b(?:(?!</h1>).)*?\\sclass=\"title\""), F.lit(False))
    )
    return pages.filter(ok)


def best_detail_per_url(details: DataFrame) -> DataFrame:
    """One detail page per (source, url): latest fetched_at, ties to the larger page_id."""
    title = M.text_of(M.first_match(F.col("html"), "(?s)<h1\\b[^>]*>(.*?)</h1>", 1))
    slim = details.select("source", "url", "page_id", "fetched_at", F.coalesce(title, F.lit("")).alias("title"))
    best = slim.groupBy("source", "url").agg(F.max(F.struct("fetched_at", "page_id", "title")).alias("_d"))
    return best.select("source", "url", F.col("_d.page_id").alias("detail_page_id"), F.col("_d.title").alias("detail_title"),
                       F.col("_d.fetched_at").alias("detail_fetched_at"))


def enriched(pages: DataFrame, portals: DataFrame) -> DataFrame:
    listing_cards = cards(pages, portals)
    best = best_detail_per_url(usable_details(pages))
    joined = listing_cards.join(best, ["source", "url"], "inner")
    return joined


def enrich_listings(spark: SparkSession, base: str) -> DataFrame:
    """Cards with their detail page, landed as topic messages; the detail title overrides the card title."""
    joined = enriched(tables.crawl_pages(spark, base), _portals(spark, base))
    rows = joined.select(
        "page_id", "card_no", "source", "source_id", "url", "detail_page_id", F.col("detail_title").alias("title")
    )
    key = F.when(F.col("source_id") != "", F.col("source_id"))
    messages = rows.select("*", key.alias("msg_key"), F.to_json(F.struct(*rows.columns)).alias("msg_value"))
    out = run_dir(spark, "enriched_topic")
    messages.write.parquet(out)
    return spark.read.parquet(out).select(rows.columns)


def unenriched_listings(spark: SparkSession, base: str) -> DataFrame:
    """Cards whose detail page is missing or unusable, with the reason."""
    pages, portals = tables.crawl_pages(spark, base), _portals(spark, base)
    listing_cards = cards(pages, portals)
    usable = usable_details(pages).select("source", "url").distinct()
    fetched = pages.filter(F.col("kind") == "detail").select("source", "url").distinct().withColumn("_fetched", F.lit(True))
    missing = listing_cards.join(usable, ["source", "url"], "left_anti").join(fetched, ["source", "url"], "left")
    reason = F.when(F.col("_fetched"), "unusable").otherwise("never_fetched")
    return missing.select("page_id", "card_no", "source", "url", reason.alias("reason"))


def _details(spark: SparkSession, base: str) -> DataFrame:
    return usable_details(tables.crawl_pages(spark, base))


def description(html: Column) -> Column:
    """Description text of a page, line breaks as spaces."""
    return collapse_ws(M.strip_tags(F.regexp_replace(M.element_inner(html, "description"), "(?i)<br\\s*/?>", " ")))


def page_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Description text with line breaks as separators."""
    return _details(spark, base).select("page_id", description(F.col("html")).alias("description")).withColumn(
        "n_chars", F.length("description").cast("int"))


def metadata(html: Column) -> list[Column]:
    """Listing code, posted date and listing class from a page's meta line."""
    meta = nfc(M.text_of(M.element_inner(html, "meta")))
    code = F.regexp_extract(meta, "Mã tin:\\s*(\\S+)", 1)
    day = F.regexp_extract(meta, "Ngày đăng:\\s*([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})", 1)
    cls = M.unicode_trim(F.regexp_extract(meta, "Loại tin:([^·]*)", 1))
    has_cls = meta.contains("Loại tin:")
    return [
        F.when(code != "", code).alias("listing_code"),
        F.when(day != "", F.try_to_timestamp(day, F.lit("d-M-yyyy")).cast("date")).alias("posted_date"),
        F.when(has_cls, cls).alias("listing_class"),
    ]


def page_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Listing code, posted date and listing class from the meta line."""
    return _details(spark, base).select("page_id", *metadata(F.col("html")))


def page_breadcrumbs(spark: SparkSession, base: str) -> DataFrame:
    """Ordered breadcrumb path; its last two steps name city and district."""
    inner = M.element_inner(F.col("html"), "breadcrumb")
    anchor = "(?s)<a\\b([^>]*)>(.*?)</a>"
    attrs = M.all_matches(inner, anchor, 1)
    texts = M.all_matches(inner, anchor, 2)
    crumbs = F.transform(F.arrays_zip(texts.alias("t"), attrs.alias("a")), lambda z: F.struct(
        M.unicode_trim(M.strip_tags(z["t"])).alias("title"), M.attr(z["a"], "href").alias("url")))
    out = _details(spark, base).select("page_id", crumbs.alias("crumbs"))
    n = F.size("crumbs")
    return out.select(
        "page_id", "crumbs",
        F.when(n >= 4, F.element_at("crumbs", -2)["title"]).alias("city"),
        F.when(n >= 4, F.element_at("crumbs", -1)["title"]).alias("district"),
    )


def contacts(html: Column) -> list[Column]:
    """Phone, masked phone, name and e-mail of a page's poster."""
    text = M.page_text(html)
    tel = M.first_match(html, "href=\"tel:([0-9]+)", 1)
    in_text = M.first_match(text, "(0[0-9]{9,10})", 1)
    phone = F.coalesce(tel, in_text)
    masked = M.first_match(text, "(0[0-9]*\\*+)", 1)
    contact = M.element_inner(html, "contact")
    name = M.unicode_trim(M.strip_tags(M.first_match(contact, "(?s)<span\\b[^>]*\\sclass=\"name\"[^>]*>(.*?)</span>", 1)))
    email_tag = M.first_match(html, "(<[a-zA-Z][^>]*\\sclass=\"email\"[^>]*>)", 1)
    user, domain = M.attr(email_tag, "data-user"), M.attr(email_tag, "data-domain")
    email = F.when((F.coalesce(user, F.lit("")) != "") & (F.coalesce(domain, F.lit("")) != ""),
                   F.concat(user, F.lit("@"), domain))
    return [phone.alias("phone"), masked.alias("masked_phone"), F.when(name != "", name).alias("name"), email.alias("email")]


def page_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Poster phone (tel link, else a phone in the text), masked phone, name, e-mail."""
    out = _details(spark, base).select("page_id", *contacts(F.col("html")))
    return out.withColumn("phone_hash", F.when(F.col("phone").isNotNull(), F.sha2("phone", 256)))


_NUM = "(-?[0-9]+(?:\\.[0-9]+)?)"


def _pair(lat: Column, lon: Column, method: str) -> Column:
    la, lo = lat.try_cast("double"), lon.try_cast("double")
    ok = la.between(-90, 90) & lo.between(-180, 180)
    return F.when(F.coalesce(ok, F.lit(False)), F.struct(la.alias("latitude"), lo.alias("longitude"), F.lit(method).alias("method")))


# A JSON member "geo" with its object, at any depth of the text.
_GEO = "\"geo\"\\s*:\\s*(\\{(?:[^{}]|\\{[^{}]*\\})*\\})"


def _linked_data_pair(html: Column) -> Column:
    """The first usable pair in a "geo" object of any of the page's linked-data scripts, however deep it lies."""
    scripts = F.regexp_extract_all(html, F.lit("(?is)<script\\b[^>]*type=\"application/ld\\+json\"[^>]*>(.*?)</script>"), F.lit(1))
    valid = F.filter(scripts, lambda s: F.try_parse_json(s).isNotNull())
    places = F.flatten(F.transform(valid, lambda s: F.regexp_extract_all(s, F.lit(_GEO), F.lit(1))))
    pairs = F.transform(places, lambda g: _pair(F.get_json_object(g, "$.latitude"), F.get_json_object(g, "$.longitude"), "json_ld"))
    return F.try_element_at(F.filter(pairs, lambda p: p.isNotNull()), F.lit(1))


def coordinates(html: Column) -> Column:
    """First (latitude, longitude, method) found by the ordered marker cascade."""
    map_iframe_src = M.first_match(html, "(?s)<iframe\\b(?=[^>]*(?:\\sclass=\"map\"|map))[^>]*\\ssrc=\"([^\"]*)\"", 1)
    decoded = F.try_url_decode(map_iframe_src)
    q = lambda g: M.first_match(decoded, f"[?&]q={_NUM}\\s*,\\s*{_NUM}", g)
    at_href = M.first_match(html, "<a\\b[^>]*\\shref=\"([^\"]*@-?[0-9][^\"]*)\"", 1)
    at = lambda g: M.first_match(at_href, f"@{_NUM},{_NUM}", g)
    data_lat = M.first_match(html, f"\\sdata-lat=\"{_NUM}\"", 1)
    data_lng = M.first_match(html, f"\\sdata-lng=\"{_NUM}\"", 1)
    text = M.page_text(html)
    dms_pat = ("([0-9]+)°\\s*([0-9]+)['′]\\s*([0-9]+(?:\\.[0-9]+)?)[\"″]\\s*([NS])\\s*,?\\s*"
               "([0-9]+)°\\s*([0-9]+)['′]\\s*([0-9]+(?:\\.[0-9]+)?)[\"″]\\s*([EW])")
    d = lambda g: M.first_match(text, dms_pat, g)

    def dms(deg, mins, secs, hemi, neg):
        v = deg.cast("double") + mins.cast("double") / 60 + secs.cast("double") / 3600
        return F.when(hemi == neg, -v).otherwise(v)

    mc = lambda g: M.first_match(html, f"mapcenter\\s*=\\s*\\[\\s*{_NUM}\\s*,\\s*{_NUM}\\s*\\]", g)
    return F.coalesce(
        _pair(q(1), q(2), "iframe_q"),
        _pair(at(1), at(2), "@pattern"),
        _pair(data_lat, data_lng, "data_attr"),
        _linked_data_pair(html),
        _pair(dms(d(1), d(2), d(3), d(4), "S"), dms(d(5), d(6), d(7), d(8), "W"), "dms"),
        _pair(mc(2), mc(1), "mapcenter"),
    )


def page_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Latitude, longitude and the method that found them, per detail page."""
    out = _details(spark, base).select("page_id", coordinates(F.col("html")).alias("c"))
    return out.select("page_id", F.col("c.latitude"), F.col("c.longitude"), F.col("c.method"))


def media(html: Column, base_url: Column) -> list[Column]:
    """Absolute, de-duplicated image and video links of a page."""
    host = M.host_of(base_url)
    gallery = M.element_inner(html, "gallery")
    tags = M.all_matches(gallery, "(<img\\b[^>]*>)", 1)
    raw = F.transform(tags, lambda t: F.coalesce(
        F.when(F.coalesce(M.attr(t, "data-src"), F.lit("")) != "", M.attr(t, "data-src")), M.attr(t, "src")))

    def tidy(links: Column) -> Column:
        present = F.filter(links, lambda u: u.isNotNull() & (u != ""))
        absolute = F.transform(present, lambda u: M.absolutise(u, host))
        return F.array_distinct(F.filter(absolute, lambda u: ~u.endswith("blank.gif")))

    video_tags = M.all_matches(html, "(<iframe\\b[^>]*\\sclass=\"video\"[^>]*>)", 1)
    videos = F.transform(video_tags, lambda t: M.attr(t, "src"))
    return [tidy(raw).alias("images"), tidy(videos).alias("videos")]


def page_media(spark: SparkSession, base: str) -> DataFrame:
    """Absolute, de-duplicated gallery images and videos, plus a preview of three."""
    details = _details(spark, base).join(_portals(spark, base).select("source", "base_url"), "source", "left")
    out = details.select("page_id", *media(F.col("html"), F.col("base_url")))
    return out.select("page_id", "images", "videos", F.slice("images", 1, 3).alias("preview"),
                      F.size("images").cast("int").alias("n_images"))


FEATURE_FIELDS = ["area", "bedrooms", "bathrooms", "floors", "direction", "road_width", "frontage", "property_id"]
_DOUBLE_FIELDS = {"area", "road_width", "frontage"}
_INT_FIELDS = {"bedrooms", "bathrooms", "floors"}


def spec_pairs(html: Column, style: Column) -> Column:
    """Label/value pairs of the specs block in document order, cleaned."""
    block = M.element_inner(html, "specs")
    table = "(?s)<th\\b[^>]*>(.*?)</th>\\s*<td\\b[^>]*>(.*?)</td>"
    listing = ("(?s)<span\\b[^>]*\\sclass=\"label\"[^>]*>(.*?)</span>\\s*"
               "<span\\b[^>]*\\sclass=\"value\"[^>]*>(.*?)</span>")
    labels = F.when(style == "list", M.all_matches(block, listing, 1)).otherwise(M.all_matches(block, table, 1))
    values = F.when(style == "list", M.all_matches(block, listing, 2)).otherwise(M.all_matches(block, table, 2))
    pairs = F.transform(F.arrays_zip(labels.alias("l"), values.alias("v")), lambda z: F.struct(
        F.regexp_replace(M.unicode_trim(M.strip_tags(z["l"])), ":$", "").alias("label"),
        M.unicode_trim(M.strip_tags(z["v"])).alias("value"),
    ))
    return F.filter(pairs, lambda p: (p["label"] != "") & (p["value"] != ""))


def _last_wins(pairs: Column) -> Column:
    """Drop a pair when the same label occurs again later."""
    return F.filter(pairs, lambda p, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(1))), lambda q: q["label"] == p["label"]
    ) | (i + 1 == F.size(pairs)))


def features_by_page(spark: SparkSession, base: str) -> DataFrame:
    """page_id, source, the typed canonical features and features_raw of usable detail pages."""
    details = _details(spark, base).join(_portals(spark, base).select("source", "spec_style"), "source", "left")
    paired = details.select("page_id", "source", spec_pairs(F.col("html"), F.col("spec_style")).alias("pairs"))
    return routed_features(paired, tables.feature_rules(spark, base))


def routed_features(paired: DataFrame, feature_rules: DataFrame) -> DataFrame:
    """Typed canonical features of pages (page_id, source, pairs), with features_raw.

    One pass over the pages: each spec pair is exploded with the page's raw
    label map beside it, offered to the rules it matches (a left theta join
    with the broadcast rule table), and the page is put back together by
    aggregation; nothing is cached or joined back.
    """
    pairs = F.col("pairs")
    staged = paired.select("page_id", "source", F.map_from_entries(_last_wins(pairs)).alias("features_raw"),
                           F.posexplode_outer(pairs).alias("pos", "p"))
    rules = lookup_side(feature_rules.select("rule_id", "pattern", "field", "priority"))
    matched = staged.join(rules, F.lower(F.col("p.label")).contains(F.col("pattern")), "left")
    # Per pair, the matching rule of lowest priority, ties to the lowest rule_id.
    routed = matched.groupBy("page_id", "source", "pos").agg(
        F.first("features_raw").alias("features_raw"),
        F.min_by(F.struct(F.col("field"), F.col("p.value").alias("value")),
                 F.when(F.col("field").isNotNull(), F.struct("priority", "rule_id"))).alias("r"))
    # Per field, the value of its last routed pair.
    number = lambda c: F.regexp_replace(F.regexp_extract(c, "[0-9]+(?:[.,][0-9]+)?", 0), ",", ".")
    picks = [F.max_by(F.col("r.value"), F.when(F.col("r.field") == f, F.col("pos"))).alias(f) for f in FEATURE_FIELDS]
    wide = routed.groupBy("page_id", "source").agg(F.first("features_raw").alias("features_raw"), *picks)
    typed = []
    for f in FEATURE_FIELDS:
        n = number(F.col(f))
        if f in _DOUBLE_FIELDS:
            typed.append(F.when(n != "", n.cast("double")).alias(f))
        elif f in _INT_FIELDS:
            typed.append(F.when(n != "", F.floor(n.cast("double")).cast("int")).alias(f))
        else:
            typed.append(F.col(f).alias(f))
    return wide.select("page_id", "source", *typed, "features_raw")


def page_features(spark: SparkSession, base: str) -> DataFrame:
    """Typed canonical features routed by the label rule table."""
    return features_by_page(spark, base).select("page_id", *FEATURE_FIELDS, "features_raw")


def feature_fill_by_portal(spark: SparkSession, base: str) -> DataFrame:
    """Per portal and canonical feature: usable detail pages, pages that gave it, and the share.

    A share that drops for one portal while the others hold steady points
    at a spec label the rule table no longer routes.
    """
    feats = features_by_page(spark, base)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).isNotNull().alias("found")) for f in FEATURE_FIELDS])
    stacked = feats.select("source", F.explode(cells).alias("c")).select("source", "c.field", "c.found")
    counts = stacked.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("found").alias("found"))
    return counts.withColumn("share", F.col("found") / F.col("pages"))


def extraction_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source crawl health: pages, blocked, missing, empty, cards and empty fields."""
    pages, portals = tables.crawl_pages(spark, base), _portals(spark, base)
    html = F.col("html")
    staged = pages.join(portals.select("source", "card_class"), "source", "left").select(
        "source", "kind",
        M.is_challenge(html).alias("blocked"),
        (html.isNull() | (html == "")).alias("no_html"),
        F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("ok"),
        F.when(F.col("card_class").isNotNull(), M.has_class(html, F.col("card_class"))).alias("has_card"),
    )
    per = staged.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("kind") == "listing").alias("listing_pages"),
        F.count_if(F.col("kind") == "detail").alias("detail_pages"),
        F.count_if("blocked").alias("blocked"),
        F.count_if((~F.col("ok") & ~F.col("blocked")) | F.col("no_html")).alias("missing"),
        F.count_if((F.col("kind") == "listing") & F.col("ok") & ~F.col("no_html") & ~F.col("blocked")
                   & ~F.coalesce(F.col("has_card"), F.lit(True))).alias("empty"),
    )
    c = cards(pages, portals).groupBy("source").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("title") == "").alias("_et"),
        F.count_if(F.col("price_text") == "").alias("_ep"),
    )
    out = per.join(c, "source", "left").fillna(0, ["cards"])
    share = lambda col: F.when(F.col("cards") > 0, F.col(col) / F.col("cards"))
    return out.select("source", "pages", "listing_pages", "detail_pages", "blocked", "missing", "empty",
                      F.col("cards").cast("bigint"), share("_et").alias("empty_title_share"),
                      share("_ep").alias("empty_price_share"))


