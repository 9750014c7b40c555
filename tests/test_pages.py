"""Page extraction on small made-up pages (invented portal markup)."""

import datetime as dt

from pyspark.sql import functions as F

from estatelake.plans import pages as P

PORTAL = [("demo", "https://demo.test", "https://demo.test/p{}", 3, 1.0, 30, 3, "d-card", "d-title", "d-price",
           "d-place", "table", "vnd", "last_dash_before_dot", "struct")]
PORTAL_SCHEMA = ("source string, base_url string, listings_url string, max_pages int, delay_s double, timeout_s int, "
                 "retry_attempts int, card_class string, title_class string, price_class string, location_class string, "
                 "spec_style string, price_profile string, id_rule string, location_shape string")
PAGE_SCHEMA = ("page_id long, run_id long, source string, kind string, page_no int, url string, "
               "fetched_at timestamp, http_status int, html string")

CARD = ('<div class="d-card"><a href="{href}"><h3 class="d-title"> {title} </h3></a>'
        '<div class="d-price">{price}</div><div class="d-place">Q1, HCM</div>{extra}</div>')


def listing_page(cards):
    return "<html><body><main>" + "".join(cards) + "</main><footer>f</footer></body></html>"


def detail_page(body):
    return f"<html><body><main><h1 class=\"title\">  Nhà   đẹp </h1>{body}</main></body></html>"


def test_cards_cap_and_stop(spark):
    t = dt.datetime(2024, 1, 1)
    good = listing_page([CARD.format(href="/ban-nha-1-101.html", title="A", price="1 tỷ", extra='<span class="badge-vip">V</span>'),
                         CARD.format(href="https://demo.test/ban-2-102.html", title="B", price="", extra=""),
                         '<div class="d-card"><h3 class="d-title">no link</h3></div>'])
    pages = [
        (1, 7, "demo", "listing", 1, "u1", t, 200, good),
        (2, 7, "demo", "listing", 2, "u2", t, 200, good),
        (3, 7, "demo", "listing", 3, "u3", t, 403, "Verify you are human"),
        (4, 7, "demo", "listing", 4, "u4", t, 200, good),
        (5, 8, "demo", "listing", 1, "u5", t, 200, "<html>no cards</html>"),
    ]
    pdf = spark.createDataFrame(pages, PAGE_SCHEMA)
    portals = spark.createDataFrame(PORTAL, PORTAL_SCHEMA)
    kept = sorted(r.page_id for r in P.crawlable(pdf, portals).collect())
    assert kept == [1, 2]
    cards = P.cards(pdf, portals).orderBy("page_id", "card_no").collect()
    assert [(c.page_id, c.card_no, c.source_id, c.url, c.title, c.price_text, c.is_vip) for c in cards[:2]] == [
        (1, 1, "101", "https://demo.test/ban-nha-1-101.html", "A", "1 tỷ", True),
        (1, 2, "102", "https://demo.test/ban-2-102.html", "B", "", False),
    ]
    assert len(cards) == 4


def test_coordinate_cascade(spark):
    bodies = {
        1: '<iframe class="map" src="https://maps.test/embed?q=10.5%2C106.7&z=3"></iframe>',
        2: '<iframe class="map" src="https://maps.test/embed?q=95.0,106.7"></iframe>'
           '<a class="map-link" href="https://maps.test/place/@21.02,105.85,17z">x</a>',
        3: '<div id="map" data-lat="16.05" data-lng="108.2"></div>',
        4: '<script type="application/ld+json">{"geo":{"latitude":"21.5","longitude":105.1}}</script>',
        5: "<p>Tọa độ: 10°42'46.3\"N 106°43'13.5\"E</p>",
        6: "<script>var mapcenter=[108.20332,16.038979];</script>",
        7: "<p>none</p>",
    }
    df = spark.createDataFrame([(k, detail_page(v)) for k, v in bodies.items()], "page_id long, html string")
    got = {r.page_id: (r.c.method if r.c else None, round(r.c.latitude, 6) if r.c else None)
           for r in df.select("page_id", P.coordinates(F.col("html")).alias("c")).collect()}
    assert got == {1: ("iframe_q", 10.5), 2: ("@pattern", 21.02), 3: ("data_attr", 16.05), 4: ("json_ld", 21.5),
                   5: ("dms", round(10 + 42 / 60 + 46.3 / 3600, 6)), 6: ("mapcenter", 16.038979), 7: (None, None)}


def test_spec_pairs_both_styles(spark):
    table = ('<table class="specs"><tr><th>Diện tích</th><td>78,9 m²</td></tr><tr><th>Phòng ngủ</th><td></td></tr>'
             '<tr><th>Hướng</th><td> Tây </td></tr></table>')
    ul = ('<ul class="specs"><li><span class="label">Số tầng:</span> <span class="value">3</span></li>'
          '<li><span class="label">Số tầng:</span> <span class="value">4</span></li></ul>')
    df = spark.createDataFrame([(detail_page(table), "table"), (detail_page(ul), "list")], "html string, s string")
    rows = df.select(P.spec_pairs(F.col("html"), F.col("s")).alias("p")).collect()
    assert [(p.label, p.value) for p in rows[0].p] == [("Diện tích", "78,9 m²"), ("Hướng", "Tây")]
    assert [(p.label, p.value) for p in rows[1].p] == [("Số tầng", "3"), ("Số tầng", "4")]
