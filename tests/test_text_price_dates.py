import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.functions import dates, price, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [("100 m2", 1002.0), ("100 m²", 100.0), ("8,9 tỷ", 89.0),
                                      ("2.5.1", None), ("", None), ("1.", 1.0)])
def test_extract_number(spark, raw, want):
    assert one(spark, price.extract_number, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("a / b²", "a  b²"),
    ("  Bán   nhà (quận 1)! ", "Bán nhà quận 1"),
    ("🔥 Căn hộ đẹp!!!", "Căn hộ đẹp"),
    (None, ""),
    ("", ""),
])
def test_strip_specials(spark, raw, want):
    assert one(spark, text.strip_specials, raw) == want


def test_strip_specials_normalises_decomposed_text(spark):
    decomposed = "Quận 1"
    assert one(spark, text.strip_specials, decomposed) == "Quận 1"


@pytest.mark.parametrize("raw,profile,want", [
    ("1.5 tỷ", "vnd", (1.5e9, "VND", "billion", None)),
    ("850 triệu", "vnd", (8.5e8, "VND", "million", None)),
    ("$500", "vnd", (500.0, "USD", "total", None)),
    ("2 tỷ", "million", (2000.0, "VND", "billion", None)),
    ("Thỏa thuận", "million", (0.0, "VND", "total", None)),
    ("Liên hệ", "vnd", (0.0, "VND", "total", None)),
    ("10 triệu/tháng", "vnd_period", (1e7, "VND", "million", "monthly")),
    ("10 triệu / tháng", "vnd_period", (1e7, "VND", "million", None)),
    ("5 nghìn", "vnd_no_thousand", (5.0, "VND", "total", None)),
    ("5 nghìn", "vnd", (5000.0, "VND", "thousand", None)),
    ("", "vnd", (0.0, "VND", "total", None)),
    ("8,9 tỷ", "vnd", (89e9, "VND", "billion", None)),
])
def test_parse_price(spark, raw, profile, want):
    df = spark.createDataFrame([(raw, profile)], "t string, p string")
    r = df.select(price.parse_price(F.col("t"), F.col("p")).alias("r")).first()["r"]
    assert (r.amount, r.currency, r.unit, r.period) == want


def test_amount_vnd_and_label(spark):
    df = spark.createDataFrame(
        [(9.1e9, None, "vnd"), (9100.0, None, "million"), (0.0, None, "vnd"), (1.45e7, "monthly", "vnd")],
        "a double, period string, p string")
    rows = df.select(price.amount_vnd(F.col("a"), F.col("p")).alias("v"),
                     price.price_label(F.col("a"), F.col("period"), F.col("p")).alias("l")).collect()
    assert [r.v for r in rows][:3] == [9100000000, 9100000000, None]
    assert rows[0].l == "giá khoảng 9 tỷ 100 triệu"
    assert rows[1].l == "giá khoảng 9 tỷ 100 triệu"
    assert rows[2].l is None
    assert rows[3].l == "giá khoảng 14 triệu/tháng"


@pytest.mark.parametrize("raw,want", [
    ("Đăng hôm nay", dt.date(2024, 3, 10)), ("Đăng hôm qua", dt.date(2024, 3, 9)),
    ("Đăng 3 ngày trước", dt.date(2024, 3, 7)), ("Đăng 2 tuần trước", dt.date(2024, 2, 25)),
    ("2024-01-31", dt.date(2024, 1, 31)), ("5/3/2024", dt.date(2024, 3, 5)), ("05-03-2024", dt.date(2024, 3, 5)),
    ("31/02/2024", None), ("12 tháng 03", None), (None, None),
])
def test_posted_on(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(dates.posted_on(F.col("t"), F.lit(dt.date(2024, 3, 10))).alias("d")).first()["d"]
    assert got == want


def test_phone_and_email_cleaning(spark):
    df = spark.createDataFrame([("+84 912-345-678", " A@B.Vn "), ("", ""), (None, None)], "p string, e string")
    rows = df.select(text.normalise_phone(F.col("p")).alias("p"), text.clean_email(F.col("e")).alias("e"),
                     text.digits_phone(F.col("p")).alias("d")).collect()
    assert (rows[0].p, rows[0].e, rows[0].d) == ("+84912345678", "a@b.vn", "0912345678")
    assert (rows[1].p, rows[1].e, rows[1].d) == (None, None, None)
    assert (rows[2].p, rows[2].e) == (None, None)


def test_date_parts_monday_is_one(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    rows = df.select(*dates.date_parts(F.col("d")), dates.date_key(F.col("d")).alias("k")).collect()
    assert [(r.day_of_week, r.week, r.k) for r in rows] == [(1, 1, 20240101), (7, 1, 20240107)]
