"""Prices as the text means them, values out of range, and one message for each listing."""

import csv
import datetime
import glob
import json

from pyspark.sql import functions as F

from estatelake.functions import dates, price
from estatelake.plans import crawl, export


def test_decimal_commas_and_sums_are_read(spark):
    cases = {("4,67 tỷ", "vnd"): 4.67e9, ("9 tỷ 100 triệu", "vnd"): 9.1e9, ("850 triệu", "million"): 850.0, ("8.9 tỷ", "million"): 8900.0,
             ("1.500.000.000 đ", "vnd"): 1.5e9, ("thỏa thuận", "vnd"): 0.0, ("12,5 triệu/tháng", "vnd_period"): 1.25e7, ("?", "vnd"): None}
    rows = spark.createDataFrame(list(cases), "t string, p string").select("t", "p", price.read_price(F.col("t"), F.col("p")).alias("r")).collect()
    for r in rows:
        want = cases[r.t, r.p]
        assert r.r.amount == want or abs(r.r.amount - want) < 1e-6 * want, r


def test_values_out_of_range_give_null(spark):
    row = spark.range(1).select(price.amount_vnd(F.lit(1e21), F.lit("vnd")).alias("a"),
                                dates.posted_on(F.lit("99999999999 ngày trước"), F.lit("2024-05-01").cast("date")).alias("d"),
                                dates.posted_on(F.lit("3 ngày trước"), F.lit("2024-05-01").cast("date")).alias("e")).first()
    assert row.a is None and row.d is None and row.e == datetime.date(2024, 4, 28)


def test_crawl_sends_each_listing_once_with_its_details(spark, small):
    rows = crawl.crawl_to_topic(spark, small).collect()
    records = [json.loads(r.msg_value) for r in rows]
    assert rows and len({(r["source"], r.get("source_id") or r["url"]) for r in records}) == len(rows)
    assert any(r.get("description") for r in records) and any((r.get("media") or {}).get("images") for r in records)


def test_csv_reads_back_with_a_standard_reader(spark, small, monkeypatch):
    folders = []
    monkeypatch.setattr(export, "dated_folder", lambda folder: folders.append(folder) or folder)
    count = export.export_listings_csv(spark, small).count()
    lines = []
    for path in glob.glob(folders[0] + "/*.csv"):
        with open(path, newline="", encoding="utf-8") as f:
            head, *rows = csv.reader(f)
            assert all(len(r) == len(head) for r in rows)
            lines += rows
    assert len(lines) == count
