"""Streaming consumers: equal to the batch result, restart-safe, replay-safe."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from estatelake.sources import streams
from estatelake.streaming import feed as feed_stream
from estatelake.streaming import log as log_stream
from estatelake.streaming.common import put_parts, run_to_end

T0 = dt.datetime(2024, 1, 1)


def _msg(offset, source, sid, title, crawled="2024-01-01T00:00:00"):
    # Made-up listing messages for the test.
    return (offset, sid, json.dumps({"source": source, "source_id": sid, "title": title, "crawled_at": crawled}),
            "listings", 0, T0 + dt.timedelta(minutes=offset))


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, streams.FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_batches_follow_the_size_of_files_not_their_number(spark):
    root = tempfile.mkdtemp(prefix="small-files-")
    for i in range(6):
        _write(spark, root + "/landing", f"f{i}", [_msg(i, "a", str(i % 4), "x")])

    def batches(name, **size):
        seen = []
        feed = streams.parquet_stream(spark, root + "/landing/*", streams.FEED_SCHEMA, **size)
        run_to_end(feed.writeStream.foreachBatch(lambda rows, _: seen.append(rows.count())), f"{root}/{name}")
        return seen

    assert batches("whole") == [6]
    assert batches("single", batch_bytes=1) == [1] * 6


def test_upsert_merge_is_batch_independent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    rows = [_msg(0, "a", "1", "v1", "2024-01-02T00:00:00"), _msg(1, "a", "1", "older", "2024-01-01T00:00:00"),
            _msg(2, "a", "1", "same time", "2024-01-02T00:00:00"), _msg(3, "a", "2", "bad time", "yesterday"),
            _msg(4, "a", "1", "newest", "2024-01-03T00:00:00Z")]
    for i, r in enumerate(rows):
        _write(spark, landing, f"f{i}", [r])
    feed_stream.run_listing_upsert(spark, streams.parquet_stream(spark, landing + "/*", streams.FEED_SCHEMA, batch_bytes=1), out)
    got = feed_stream.current_table(spark, out).select("source", "source_id", "kafka_offset").collect()
    assert [tuple(r) for r in got] == [("a", "1", 4)]
    writer = feed_stream.upsert_batch_writer(spark, out + "/current")
    writer(spark.createDataFrame([rows[4]], streams.FEED_SCHEMA), 4)
    again = feed_stream.current_table(spark, out).select("source", "source_id", "kafka_offset").collect()
    assert [tuple(r) for r in again] == [("a", "1", 4)]


def test_log_streams_equal_batch(spark, small):
    out = tempfile.mkdtemp(prefix="log-")
    log = streams.parquet_stream(spark, os.path.join(small, "crawl_log.parquet"), streams.LOG_SCHEMA)
    log_stream.run_log_dedup(spark, log, out)
    log_stream.run_log_dedup(spark, streams.parquet_stream(spark, os.path.join(small, "crawl_log.parquet"), streams.LOG_SCHEMA), out)
    stored = spark.read.parquet(out + "/log")
    distinct = spark.read.parquet(os.path.join(small, "crawl_log.parquet")).select("req_id").distinct().count()
    assert stored.count() == distinct == stored.select("req_id").distinct().count()
    log_stream.run_windowed_error_rate(spark, streams.parquet_stream(
        spark, os.path.join(small, "crawl_log.parquet"), streams.LOG_SCHEMA), out + "/w")
    rates = spark.read.parquet(out + "/w/rates")
    assert rates.agg(F.sum("requests")).first()[0] == distinct


def test_a_batch_writes_each_day_once_not_once_a_task(spark):
    table = tempfile.mkdtemp(prefix="log-files-") + "/log"
    lines = [(k, 1, "a", "a.test", "u", T0 + dt.timedelta(hours=k), 5, 200, "success", 1, None) for k in range(240)]
    put_parts(spark.createDataFrame(lines, streams.LOG_SCHEMA).withColumn("day", F.dayofyear("requested_at")).repartition(8), table, "day")
    assert [len([f for f in os.listdir(f"{table}/day={day}") if f.endswith(".parquet")]) for day in range(1, 11)] == [1] * 10
    assert spark.read.parquet(table).count() == 240


def test_log_copies_in_later_batches_and_replays_add_nothing(spark):
    out = tempfile.mkdtemp(prefix="log-batches-")
    line = lambda k, hours: (k, 1, "a", "a.test", "u", T0 + dt.timedelta(hours=hours), 5, 200, "success", 1, None)
    batches = [[line(1, 0), line(1, 0), line(2, 30)], [line(1, 0), line(3, 1)], [line(2, 30)]]
    frames = [spark.createDataFrame(b, streams.LOG_SCHEMA) for b in batches]
    for batch_id in (0, 1, 1, 2):
        log_stream.store_new_lines(frames[batch_id], batch_id, out + "/log")
    assert sorted(r["req_id"] for r in spark.read.parquet(out + "/log").collect()) == [1, 2, 3]


def test_bronze_of_a_feed_without_listings_is_empty(spark):
    root = tempfile.mkdtemp(prefix="feed-empty-")
    spark.createDataFrame([(3, None, "[1]", "t", 0, T0)], streams.FEED_SCHEMA).write.parquet(root + "/listing_feed.parquet")
    assert feed_stream.topic_to_bronze(spark, root).count() == 0


def test_sessions_reach_over_midnight_and_take_in_late_lines(spark):
    root = tempfile.mkdtemp(prefix="sessions-")
    start = dt.datetime(2024, 3, 1, 23, 0)
    # Made-up requests: minutes after 23:00, copies among them, the later batches filling gaps of the first.
    batches = [[0, 0, 29, 59, 61, 130, 170], [90, 61, 29], [3000], [150, 2970, 2940]]
    done: set[int] = set()

    def line(minute, domain="d"):
        return (minute, 1, "s", domain, "u", start + dt.timedelta(minutes=minute), 5, 200, "success" if minute % 2 else "timeout", None, None)

    for i, minutes in enumerate(batches):
        spark.createDataFrame([line(m) for m in minutes], streams.LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/{i}")
        log_stream.run_crawl_sessions(spark, streams.parquet_stream(spark, f"{root}/landing/*", streams.LOG_SCHEMA), f"{root}/out")
        done |= set(minutes)
        runs: list[list[int]] = []
        for m in sorted(done):
            if runs and m - runs[-1][-1] < 30:
                runs[-1].append(m)
            else:
                runs.append([m])
        want = [(start + dt.timedelta(minutes=r[0]), start + dt.timedelta(minutes=r[-1] + 30), len(r), sum(m % 2 == 0 for m in r)) for r in runs]
        got = [tuple(r)[1:] for r in log_stream.sessions_table(spark, f"{root}/out").orderBy("session_start").collect()]
        assert got == want
