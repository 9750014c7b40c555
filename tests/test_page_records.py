"""The listing table rebuilt from pages: strict prices, basic records, reruns."""

import datetime as dt
import os
import re
import tempfile
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_pages import PAGE_SCHEMA, PORTAL, PORTAL_SCHEMA

from estatelake.functions import price
from estatelake.plans import pages as P

SCALE = {"tỷ": 10**9, "triệu": 10**6, "nghìn": 10**3}


def plain_amount(text):
    """(amount, currency, period) of a price text, read word by word."""
    t = "".join(unicodedata.normalize("NFC", text).lower().split())
    currency = "USD" if "usd" in t or "$" in t else "VND"
    period = "monthly" if t.endswith("/tháng") else None
    t = t.removesuffix("/tháng")

    def number(digits, scaled):
        if not re.fullmatch(r"[0-9]+([.,][0-9]+)*", digits) or ("." in digits and "," in digits):
            return None
        marks = re.sub("[0-9]", "", digits)
        return Decimal(digits.replace(",", ".") if scaled and len(marks) == 1 else re.sub("[.,]", "", digits))

    pieces = re.split("(tỷ|triệu|nghìn)", t)
    if len(pieces) > 1:
        read = [number(n, True) for n in pieces[:-1:2]]
        whole = pieces[-1] == "" and None not in read
        return (float(sum(n * SCALE[w] for n, w in zip(read, pieces[1::2]))) if whole else None), currency, period
    for sign in ("đ", "vnd", "usd", "$"):
        if t.startswith(sign) or t.endswith(sign):
            t = t.removeprefix(sign) if t.startswith(sign) else t.removesuffix(sign)
            break
    plain = number(t, False)
    return plain and float(plain), currency, period


TEXTS = ["8,9 tỷ", "3 tỷ 500 triệu", "3TỶ500", "1.234.567 đ", "$186,840", "12 usd", "1.5,3 tỷ", "1.234.567 triệu", "5 tỷ vnd", "Liên hệ", "",
         "10 triệu/tháng", "10 triệu /THÁNG", "7/tháng", "5.", ",5 tỷ", "giá 5 tỷ", "250 nghìn", "2.5 tr", "5 tỷ", "đ5đ", "850", "tỷ", "1..2 tỷ",
         unicodedata.normalize("NFD", "4,67 tỷ"), "5 tỷ/tháng/tháng"]


def test_price_text_reads_whole_or_not_at_all(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", price.read_amount(F.col("t")).alias("p")).select("t", "p.*")
    for t, *got in rows.collect():
        assert tuple(got) == pytest.approx(plain_amount(t)), t


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def page(number, html, day=1, url="https://demo.test/nha-7.html", kind="detail"):
    return (number, number, "demo", kind, 1 if kind == "listing" else None, url, dt.datetime(2024, 1, day), 200, html)


def test_text_behind_a_nested_tag_of_a_card_is_kept(spark):
    html = '<main><div class="d-card"><a href="/n-1.html">a</a><div class="d-price"><div>5</div> tỷ</div></div></main>'
    found = P.cards(spark.createDataFrame([page(1, html, kind="listing")], PAGE_SCHEMA), spark.createDataFrame(PORTAL, PORTAL_SCHEMA))
    assert [r.price_text for r in found.collect()] == ["5 tỷ"]


def test_coordinates_lie_in_any_script_at_any_depth(spark):
    script = '<script type="application/ld+json">{}</script>'.format
    deep = '{"a": [{"b": {"geo": {"@type": "GeoCoordinates", "latitude": "10.5", "longitude": 106.25}}}]}'
    pages = [script('{"name": "geo"}') + script(deep), script('{"geo": {"latitude": 95, "longitude": 1}}') + script(deep),
             script(deep[:-1]), script('{"text": "\\"geo\\": {\\"latitude\\": 1, \\"longitude\\": 2}"}')]
    got = spark.createDataFrame(list(enumerate(pages)), "k int, p string").orderBy("k").select(P.coordinates(F.col("p")).alias("c")).collect()
    assert [r.c and tuple(r.c) for r in got] == [(10.5, 106.25, "json_ld")] * 2 + [None, None]
