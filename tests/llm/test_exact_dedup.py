"""Exact copies against a plain version, with hashes that collide on purpose."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estatelake.llm import exact_dedup

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def plain_copies(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[SPACE.sub(" ", text or "")].append(key)
    first = {t: min((k for k in keys if k is not None), default=None) for t, keys in groups.items()}
    return [(key, first[t], len(groups[t]), key == first[t], hashlib.sha256(t.encode()).hexdigest())
            for key, text in rows for t in [SPACE.sub(" ", text or "")]]


def odd_rows():
    draw = random.Random(3)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb", "a\xa0b", "A b", " a b", "a b ", "é", "é", "word " * 3000]
    texts += ["".join(draw.choice("ab \n") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "a b"), (4, "a b"), (4, "a b"), (None, "a b"), (None, "alone")]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("hash_of", [F.xxhash64, lambda text: F.shiftleft(F.length(text).cast("long"), 58), lambda text: F.lit(7).cast("long")])
def test_equals_the_plain_version(spark, hash_of):
    rows = odd_rows()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, hash string, group_size int")
    got = exact_dedup.find_copies(docs, bucket_rows=5, hash_of=hash_of)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    order = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(plain_copies(rows), key=order)


def test_overfull_buckets_split_and_the_others_stay_whole(spark):
    # Most hashes begin with the same bits.
    hashes = [(1 << 40) * i for i in range(1, 200)] + [-(1 << 62) + i for i in range(5)]
    cells, depth = exact_dedup.directory(spark.createDataFrame([(h,) for h in hashes], "hash long"), bucket_rows=10)
    found = {r["cell"]: (r["bucket"], r["depth"]) for r in cells.collect()}
    held = defaultdict(int)
    for h in hashes:
        held[found[(h % (1 << 64)) >> (64 - depth)]] += 1
    assert all(n <= 10 or own == depth for (_, own), n in held.items())
    assert {own for _, own in held} == {1, depth}


def test_an_empty_table_gives_an_empty_result(spark):
    assert exact_dedup.find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_no_python_in_the_plan(spark):
    plan = exact_dedup.find_copies(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
