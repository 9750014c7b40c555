"""Laws of the scheduled load, and properties merged from reposts."""

import datetime as dt
import tempfile

import pytest

from estatelake.plans import properties
from estatelake.sources import tables


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def stored(frame):
    return sorted(map(str, frame.select(sorted(frame.columns)).collect()))


@pytest.fixture(scope="module")
def lookups(spark, small):
    return tables.portal_config(spark, small), tables.place_aliases(spark, small)


def test_cuts_and_repeated_loads_change_nothing(spark, small, lookups):
    snap = tables.snapshots(spark, small)
    tables_of = [tempfile.mkdtemp(prefix="load-") + "/w" for _ in range(2)]
    once = stored(properties.load_crawls(snap, *lookups, tables_of[0], day(800)))
    for until in (90, 93, 93, 300, 800, 800):
        found = properties.load_crawls(snap, *lookups, tables_of[1], day(until))
    assert stored(found) == once


def crawls(spark, small, rows):
    """Made-up crawls: id, source_id, crawl day, load day, url, description."""
    schema = tables.snapshots(spark, small).schema
    blank = dict.fromkeys(schema.names)
    place = {"district": "Quận 1", "city": "Hà Nội"}
    return spark.createDataFrame([blank | {
        "snapshot_id": n, "source": "a", "source_id": key, "title": "t", "crawled_at": day(crawled), "ingested_at": day(loaded), "url": url,
        "description": text, "location": place, "features": {"area": 50.0}, "contact_info": {"phone": "0912345678"}}
        for n, key, crawled, loaded, url, text in rows], schema)


def test_late_crawls_and_lost_urls(spark, small, lookups):
    good = "https://example.com/x"
    snap = crawls(spark, small, [(1, "1", 5, 5, good, "new"), (2, "1", 2, 9, good, "late"), (3, "2", 4, 5, good, " "), (4, "3", 3, 3, good, "x"), (5, "3", 8, 9, "no", "x")])
    folder = tempfile.mkdtemp(prefix="load-") + "/w"
    properties.load_crawls(snap, *lookups, folder, day(7))
    found = properties.load_crawls(snap, *lookups, folder, day(10))
    assert [(r.source_id, r.snapshot_id, r.first_crawl, r.reason) for r in found.orderBy("source_id").collect()] == [
        ("1", 1, day(2), None), ("2", 3, day(4), None), ("3", 5, day(3), "invalid_url")]
    merged = properties.merge_properties(found.filter("reason is null")).collect()
    assert [(r.source_id, r.listings, r.description) for r in merged] == [("1", 2, "new")]
    facts = properties.publish_star(found, folder + "/star")
    assert facts.join(spark.read.parquet(folder + "/star/dim_location"), "location_key").count() == facts.count() == 1
