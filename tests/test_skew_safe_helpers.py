"""The chunked helpers must equal their single-window forms, hot keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelake.operators.joins import lookup_side, planned_size
from estatelake.operators.quantiles import percentile_disc
from estatelake.operators.sequence import max_before, previous_row, running_sums, trailing_count


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        rows.append((i, key, rnd.randint(0, 5000), rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.randint(0, 3)))
    return rows


def test_previous_row_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t long, v double, g int")
    df = df.withColumn("chunk", F.floor(F.col("t") / 700))
    got = previous_row(df, ["k"], ["t", "id"], "chunk", ["v", "id"]).select("id", "prev_v", "prev_id")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).alias("prev_id"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sums_match_cumulative_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t long, v double, g int")
    df = df.withColumn("chunk", F.floor(F.col("t") / 500))
    got = running_sums(df, ["k"], ["t", "id"], "chunk", {"n": F.lit(1), "s": F.col("g")}).select("id", "n", "s")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.count(F.lit(1)).over(w).alias("n"), F.sum("g").over(w).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_max_before_matches_global_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t long, v double, g int")
    got = max_before(df.withColumn("chunk", F.floor(F.col("id") / 64)), "id", "chunk", "t", "hw").select("id", "hw")
    want = df.select("id", F.max("t").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)).alias("hw"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_trailing_count_matches_range_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k string, t long, v double, g int").withColumn("us", F.col("t") * 1000)
    got = trailing_count(df, "k", "us", 1_000_000, "c").select("id", "c")
    want = df.select("id", F.count(F.lit(1)).over(
        Window.partitionBy("k").orderBy("us").rangeBetween(-1_000_000, 0)).alias("c"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_percentile_disc_matches_sorting(spark):
    rows = _rows(800)
    df = spark.createDataFrame(rows, "id long, k string, t long, v double, g int")
    got = {(r.k, r.g): r.p for r in percentile_disc(df, ["k", "g"], "t", 19, 20, "p").collect()}
    groups = {}
    for _, k, t, _, g in rows:
        groups.setdefault((k, g), []).append(t)
    want = {key: sorted(vals)[-(-19 * len(vals) // 20) - 1] for key, vals in groups.items()}
    assert got == want


def test_percentile_disc_null_group_and_no_groups(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", None)], "k string, v double")
    got = {r.k: r.m for r in percentile_disc(df, ["k"], "v", 1, 2, "m").collect()}
    assert got == {None: 1.0, "a": 2.0}
    assert percentile_disc(df, [], "v", 1, 2, "m").first().m == 2.0


def test_only_a_side_of_proven_size_is_broadcast(spark, small):
    aliases = spark.read.parquet(f"{small}/place_aliases.parquet")
    assert 0 < planned_size(aliases) < 100_000
    plan = lambda most: lookup_side(aliases, most)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan(100_000) and "broadcast" not in plan(100)
