"""Laws of listing periods, neighbours anywhere on the globe, and a price model that never sees test prices."""

import datetime as dt
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatelake.operators import nearby
from estatelake.operators.nearby import near_pairs
from estatelake.plans import history, valuation


def at(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_periods_have_no_gaps_and_return_to_earlier_values(spark):
    # Made-up crawls of one listing: title, price, and the time of the update.
    crawls = [("Nhà đẹp", 5.0, 0), ("NHÀ  đẹp!", 5.0, 1), ("Nhà đẹp", None, 40), ("Nhà đẹp", 0.0, 41), ("Nhà đẹp", 5.0, 80), ("Nhà", 5.0, 81)]
    rows = [(i, "a", "1", t, (p,), at(day), None) for i, (t, p, day) in enumerate(crawls)]
    rows += [(50, "a", "1", "later update", (5.0,), at(81), at(82)), (51, "a", "1", "Nhà", (5.0,), at(81), at(81)), (52, "a", "2", "x", (None,), at(3), None)]
    snap = spark.createDataFrame(rows, "snapshot_id long, source string, source_id string, title string, price struct<amount:double>, "
                                       "crawled_at timestamp, updated_at timestamp")
    periods = history.version_periods(snap, tempfile.mkdtemp(prefix="history-") + "/t")
    got = sorted((r.source_id, r.version, r.title, r.amount, r.crawls, r.is_current) for r in periods.collect())
    assert got == [("1", 1, "nhà đẹp", 5.0, 2, False), ("1", 2, "nhà đẹp", None, 2, False), ("1", 3, "nhà đẹp", 5.0, 1, False),
                   ("1", 4, "later update", 5.0, 1, True), ("2", 1, "x", None, 1, True)]
    assert [r.version for r in history.as_of(periods, "2024-02-15 00:00:00").orderBy("source_id").collect()] == [2, 1]
    assert history.as_of(periods, "2023-12-31 00:00:00").count() == 0


def test_exactly_thirty_days_unseen_is_not_withdrawn(spark):
    lives = spark.createDataFrame([("a", "1", at(0)), ("a", "2", at(0, 1)), ("a", "3", at(30, 1)), ("b", "4", at(0))],
                                  "source string, source_id string, last_crawl timestamp")
    assert [(r.source_id, r.days_unseen) for r in history.unseen(lives).collect()] == [("1", 30)]


def metres(a, b):
    (x, y), (u, v) = ((math.radians(p[1]), math.radians(p[2])) for p in (a, b))
    h = math.sin((x - u) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((y - v) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("far", [1000, 90_000])
def test_near_pairs_equal_all_pairs_also_at_poles_and_date_line(spark, far):
    draw = random.Random(far)
    span = far / 50_000
    around = [(10.7, 106.7), (0, 0), (59.99, 179.999), (60.0, -179.999), (89.99, 10), (-89.995, -120), (90, 5), (-45, 180)]
    points = [(i, max(-90.0, min(90.0, lat + draw.uniform(-span, span))), (lon + draw.uniform(-span, span) * 2 + 180) % 360 - 180)
              for i, (lat, lon) in enumerate(around * 12)]
    rows = spark.createDataFrame([(*p, "x" if p[0] % 3 else "y") for p in points], "id int, lat double, lon double, kind string")
    got = [(r.id, r.other_id) for r in near_pairs(rows, far, "kind").collect()]
    want = {(a[0], b[0]) for a in points for b in points if bool(a[0] % 3) == bool(b[0] % 3) and metres(a, b) <= far}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > len(points)


def test_many_pairs_of_few_points_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearby, "TASK_PAIRS", 10_000)
    points = spark.range(3000).select("id", F.lit("a").alias("kind"), (10 + F.col("id") % 60 / 500).alias("lat"), (106 + F.floor(F.col("id") / 60) / 500).alias("lon"))
    assert near_pairs(points, 1000, "kind").select(F.spark_partition_id()).distinct().count() > 16


def test_neighbours_of_a_crowded_point(spark):
    draw = random.Random(4)
    places = [(10.0, 106.0)] * 60 + [(10.0 + draw.uniform(0, 0.02), 106.0) for _ in range(60)]
    rows = [("s", str(i), draw.choice(["flat", "house"]), float(draw.randint(1, 9)), *p) for i, p in enumerate(places)]
    got = {r.source_id: tuple(r)[2:] for r in valuation.compare_nearby(spark.createDataFrame(
        rows, "source string, source_id string, property_type string, price_per_m2 double, lat double, lon double")).collect()}
    assert len(got) == len(rows)
    for r in rows:
        others = sorted(o[3] for o in rows if o[1] != r[1] and o[2] == r[2] and metres((0, *r[4:]), (0, *o[4:])) <= 1000)
        median = others[(len(others) + 1) // 2 - 1] if others else None
        assert got[r[1]] == (r[3], len(others), median, median and r[3] / median)


def offers(draw, n):
    """Made-up sale listings whose price follows area and district."""
    rows = []
    for i in range(n):
        area, district = draw.uniform(20, 300), draw.choice(["Q1", "Q7", None])
        cost = area * {"Q1": 9e7, "Q7": 4e7, None: 2e7}[district] * draw.uniform(0.9, 1.1) * (100 if i % 50 == 7 else 1)
        rows.append(["s", str(i), Decimal(round(cost)) if i % 11 else None, area, "HCM", district, draw.choice(["flat", None]), draw.choice([None, 2]), 1, None])
    return rows


SCHEMA = ("source string, source_id string, amount_vnd decimal(20,0), area double, city string, district string, property_type string, "
          "bedrooms int, bathrooms int, floors int")


def test_test_prices_never_change_an_estimate_and_the_model_beats_the_plain_guess(spark):
    rows = offers(random.Random(1), 900)
    rows[10][5], rows[20][6], rows[30][3] = "unseen", "castle", 1e-6

    def run(offered):
        folder = tempfile.mkdtemp(prefix="prices-") + "/m"
        found = {r.source_id: r for r in valuation.estimate_prices(spark.createDataFrame(offered, SCHEMA), folder).collect()}
        return found, {r.guess: r.median_error for r in spark.read.parquet(f"{folder}/errors").collect()}, folder

    first, errors, folder = run(rows)
    assert len(first) == len(rows) and all(0 < r.estimate < math.inf for r in first.values())
    assert errors["estimate"] < 0.1 < errors["plain"] and os.path.isdir(f"{folder}/model")
    assert first["11"].gap is None and first["12"].gap == pytest.approx(float(rows[12][2]) / first["12"].estimate - 1)
    changed = [[*r[:2], Decimal(10**15) if r[1].endswith("0") else r[2], *r[3:]] for r in rows]
    assert {k: r.estimate for k, r in run(changed)[0].items()} == pytest.approx({k: r.estimate for k, r in first.items()})


@pytest.mark.parametrize("n", [0, 3])
def test_few_listings_still_get_an_estimate(spark, n):
    rows = spark.createDataFrame(offers(random.Random(2), n), SCHEMA)
    assert rows.select(F.count("*")).first()[0] == n
    got = valuation.estimate_prices(rows, tempfile.mkdtemp(prefix="prices-") + "/m").collect()
    assert len(got) == n and all(r.estimate > 0 for r in got)
