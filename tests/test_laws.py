"""Conservation laws between related jobs over the smallest stored tables."""

from pyspark.sql import functions as F
from estatelake.plans import export, pages
from estatelake.sources import tables


def test_cards_are_enriched_or_not(spark, small):
    n_cards = pages.pages_to_listings(spark, small).count()
    assert pages.enrich_listings(spark, small).count() + pages.unenriched_listings(spark, small).count() == n_cards


def test_json_lines_round_trip(spark, small):
    lines = export.export_listings_json(spark, small)
    current = export.current_rows(spark, small)
    parsed = spark.read.schema(current.schema).json(lines.select("line").rdd.map(lambda r: r.line))
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, current.collect()))


def test_messages_decode_to_rows(spark, small):
    snap = tables.snapshots(spark, small)
    msgs = export.publish_messages(spark, small)
    decoded = msgs.select(F.from_json("msg_value", snap.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, snap.collect()))


def test_flatten_keeps_rows_and_types(spark, small):
    flat = export.flatten_one_level(spark, small)
    assert flat.count() == tables.snapshots(spark, small).count()
    types = dict(flat.dtypes)
    assert types["location_coordinates"] == "struct<latitude:double,longitude:double>"
    assert types["price_amount"] == "double" and types["media_images"] == "array<string>"
