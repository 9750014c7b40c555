"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.
When one listing, job or domain holds a large share of the rows, that task
becomes the whole job. The helpers here cut each key's timeline into chunks
(an hour, a month, a block of offsets), do the ordered work inside each
chunk, and carry what crosses a chunk boundary through a small table with
one row per (key, chunk). Results equal the single-window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on cols where null matches null (group keys may be null)."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed["_r_" + c])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*["_r_" + c for c in cols])


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add prefix+value columns holding the previous row's values within keys.

    ``chunk`` must not decrease along ``order`` within a key.
    """
    w_in = Window.partitionBy(*keys, chunk).orderBy(*order)
    marked = df.withColumn("_pos", F.row_number().over(w_in))
    for v in values:
        marked = marked.withColumn(prefix + v, F.lag(v).over(w_in))
    last = df.groupBy(*keys, chunk).agg(
        F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_last")
    )
    w_chunks = Window.partitionBy(*keys).orderBy(chunk)
    carried = last.select(*keys, chunk, F.lag("_last").over(w_chunks).alias("_carry"))
    out = join_on(marked, carried, [*keys, chunk])
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_pos") == 1, F.col("_carry." + v)).otherwise(F.col(prefix + v)),
        )
    return out.drop("_pos", "_carry")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: str,
    sums: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums (name -> numeric expression) within keys."""
    base = df.select("*", *[expr.alias("_v_" + name) for name, expr in sums.items()])
    w_in = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in sums:
        base = base.withColumn("_in_" + name, F.sum("_v_" + name).over(w_in))
    totals = base.groupBy(*keys, chunk).agg(*[F.sum("_v_" + n).alias("_t_" + n) for n in sums])
    w_chunks = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, chunk, *[F.coalesce(F.sum("_t_" + n).over(w_chunks), F.lit(0)).alias("_o_" + n) for n in sums]
    )
    out = join_on(base, offsets, [*keys, chunk])
    for name in sums:
        out = out.withColumn(name, F.col("_in_" + name) + F.col("_o_" + name))
    drop = [p + n for n in sums for p in ("_v_", "_in_", "_o_")]
    return out.drop(*drop)


def max_before(df: DataFrame, order: str, chunk: str, value: str, name: str) -> DataFrame:
    """Add name = max of value over all rows with a smaller order (no key).

    The carry table has one row per chunk, so its single ordered window is
    over (rows / chunk size) rows only.
    """
    w_in = Window.partitionBy(chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_in", F.max(value).over(w_in))
    per_chunk = df.groupBy(chunk).agg(F.max(value).alias("_cmax"))
    w_chunks = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(chunk, F.max("_cmax").over(w_chunks).alias("_carry"))
    out = join_on(inside, carry, [chunk])
    return out.withColumn(name, F.greatest("_in", "_carry")).drop("_in", "_carry")


def trailing_count(
    df: DataFrame, key: str, micros: str, span_us: int, name: str
) -> DataFrame:
    """Add name = rows of the same key with micros in [t - span_us, t], self included.

    Rows are bucketed by span; each bucket also receives a shadow copy of
    the previous bucket, so a range frame inside (key, bucket) sees every
    row it needs while no task holds more than two spans of one key.
    """
    bucketed = df.withColumn("_b", F.floor(F.col(micros) / F.lit(span_us)))
    own = bucketed.withColumn("_shadow", F.lit(False))
    shadow = bucketed.select(
        F.col(key), F.col(micros), (F.col("_b") + 1).alias("_b"), F.lit(True).alias("_shadow")
    )
    both = own.unionByName(shadow, allowMissingColumns=True)
    w = Window.partitionBy(key, "_b").orderBy(micros).rangeBetween(-span_us, 0)
    counted = both.withColumn(name, F.count(F.lit(1)).over(w))
    return counted.filter(~F.col("_shadow")).drop("_b", "_shadow")
