"""Exact discrete percentiles that do not gather a group into one task.

``percentile_disc`` keeps every distinct value of a group in one
aggregation buffer. Here repeated values are first combined map-side to
(group, value, count), cumulative counts are taken along value chunks
(see ``sequence.running_sums``), and the first value whose cumulative
count reaches the target rank is the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.sequence import join_on, running_sums


def _value_chunk(v: Column) -> Column:
    # Monotone in v: about four chunks per doubling of |v|.
    return F.signum(v) * F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(4.0))


def percentile_disc(
    df: DataFrame, groups: Sequence[str], value: str, num: int, den: int, name: str, times: str | None = None
) -> DataFrame:
    """Per group, the value at rank ceil(num/den * n) in ascending order.

    With ``times``, a row counts as often as that column says.
    num/den = 1/2 is the lower median. Null values are ignored; groups with
    no value are absent from the result.
    """
    groups = list(groups)
    if not groups:
        df, groups = df.withColumn("_all", F.lit(1)), ["_all"]
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg((F.count(F.lit(1)) if times is None else F.sum(times)).alias("_c"))
        .withColumn("_chunk", _value_chunk(F.col(value).cast("double")))
    )
    cum = running_sums(counts, list(groups), [value], "_chunk", {"_cum": F.col("_c")})
    totals = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    target = F.floor((F.col("_n") * num + (den - 1)) / den)
    joined = join_on(cum, totals, groups, "inner")
    reached = joined.filter(F.col("_cum") >= target)
    out = reached.groupBy(*groups).agg(F.min(value).alias(name))
    return out.drop("_all") if "_all" in groups else out


def lower_median(df: DataFrame, groups: Sequence[str], value: str, name: str, times: str | None = None) -> DataFrame:
    return percentile_disc(df, groups, value, 1, 2, name, times)
