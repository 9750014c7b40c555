"""Supply and prices from the feed stream against a plain reading of all messages."""

import datetime as dt
import json
import os
import random
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from estatelake.sources import streams
from estatelake.streaming import market

T0 = dt.datetime(2024, 1, 1)


def read_time(text):
    try:
        t = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def plain_market(messages, million, alias):
    """Rows of the market: each listing by its newest crawl, ties to the smaller offset."""
    newest = {}
    for offset, value in messages:
        try:
            m = json.loads(value or "")
        except ValueError:
            continue
        if not isinstance(m, dict) or not all(m.get(k) not in (None, "") for k in ("source", "source_id", "title")):
            continue
        at, key = read_time(m.get("crawled_at")), (str(m["source"]), str(m["source_id"]))
        if at and (key not in newest or (at, -offset) > newest[key][:2]):
            newest[key] = (at, -offset, m)
    groups = defaultdict(list)
    for (source, _), (_, _, m) in newest.items():
        place, cost = m.get("location"), m.get("price") if isinstance(m.get("price"), dict) else {}
        if isinstance(place, dict):
            district, city = place.get("district"), place.get("city")
        else:
            district, city = ([None, None, *place.split(",")][-2:]) if isinstance(place, str) else (None, None)
        tidy = lambda p: unicodedata.normalize("NFC", p.strip(" ")) if isinstance(p, str) and p.strip() else None
        district, city = tidy(district), tidy(city)
        rent = cost.get("period") == "monthly" or "cho thuê" in unicodedata.normalize("NFC", str(m["title"])).lower()
        amount = cost.get("amount")
        amount = amount * (1e6 if source in million else 1) if isinstance(amount, (int, float)) and not isinstance(amount, bool) and amount > 0 else None
        groups[alias.get(("city", city), city), alias.get(("district", district), district), rent].append(amount)
    out = {}
    for group, amounts in groups.items():
        priced = sorted(a for a in amounts if a is not None)
        out[group] = (len(amounts), len(priced), priced[(len(priced) + 1) // 2 - 1] if priced else None)
    return out


def result(table):
    rows = table.collect()
    found = {(r.city, r.district, r.is_rent): (r.listings, r.priced, r.median_price) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k]), k


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equals_a_plain_reading_of_the_feed(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    table = lambda name: spark.read.parquet(f"{base}/{name}.parquet").collect()
    want = plain_market([(r.kafka_offset, r.msg_value) for r in table("listing_feed")],
                        {r.source for r in table("portal_config") if r.price_profile == "million"},
                        {(r.level, r.alias): r.canonical for r in table("place_aliases")})
    assert_same(result(market.topic_to_gold(spark, base)), want)


def message(draw, offset):
    # Made-up listings that move, change their price and lose it.
    value = {"source": draw.choice(["a", "m"]), "source_id": str(draw.randint(1, 6)), "title": draw.choice(["Nhà", "CHO THUÊ nhà", "Nhà"]),
             "crawled_at": draw.choice([f"2024-01-{draw.randint(1, 28):02}T00:00:00", "2024-02-01T00:00:00Z", "soon"]),
             "location": draw.choice([{"district": "Q7", "city": "X"}, "w, Q7, X", "X", " , ", {"district": 5}, None]),
             "price": draw.choice([{"amount": draw.randint(0, 4)}, {"amount": "5"}, {"amount": 2.5, "period": "monthly"}, None])}
    text = draw.choice(["{", "[1]", None]) if draw.random() < 0.05 else json.dumps(value)
    return offset, None, text, "listings", 0, T0


def test_batches_restarts_and_replays_change_nothing(spark):
    draw = random.Random(6)
    rows = [message(draw, i) for i in range(120)]
    root = tempfile.mkdtemp(prefix="market-")
    portals = spark.createDataFrame([("a", "vnd"), ("m", "million")], "source string, price_profile string")
    aliases = spark.createDataFrame([("Q7", "Quận 7", "district")], "alias string, canonical string, level string")
    cuts = [0, 1, 40, 41, 90, 120]
    for first, end in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[first:end], streams.FEED_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{first}")
        market.run_topic_to_gold(spark, streams.parquet_stream(spark, f"{root}/landing/*", streams.FEED_SCHEMA), portals, aliases, f"{root}/out")
        want = plain_market([(r[0], r[2]) for r in rows[:end]], {"m"}, {("district", "Q7"): "Quận 7"})
        assert_same(result(market.market_table(spark, f"{root}/out")), want)
    write = market.market_batch_writer(spark, portals, aliases, f"{root}/out")
    write(spark.createDataFrame(rows[90:], streams.FEED_SCHEMA), 4)
    assert_same(result(market.market_table(spark, f"{root}/out")), want)
    dead = spark.read.parquet(f"{root}/out/dead_letters")
    assert dead.count() == sum("soon" in (r[2] or "soon") or r[2][0] != "{" or r[2] == "{" for r in rows)
    assert {r.reason for r in dead.select("reason").distinct().collect()} == {"malformed", "unreadable_time"}
