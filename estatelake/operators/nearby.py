"""Joining points that lie near each other on the globe, by grid cells and an exact distance check."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000.0
# About how many pairs of points a task compares.
TASK_PAIRS = 1_000_000


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between points in degrees, the same in both directions."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    share = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.asin(F.sqrt(F.least(share, F.lit(1.0)))) * (2 * EARTH_METRES)


def _columns_in(band: Column, height: float) -> Column:
    """How many cells a band of latitude has around the globe: cells narrow towards the poles, so they hold fewer degrees at the equator."""
    edge = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * height, F.lit(90.0))
    return F.greatest(F.lit(1.0), F.floor(F.cos(F.radians(edge)) * (360 / height)))


def _column(lon: Column, columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * columns).cast("long")


def near_pairs(points: DataFrame, metres: float, same: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs of points with equal ``same`` at most ``metres`` apart, each point also with itself.

    The columns of the first point keep their names, those of the second get the
    prefix ``other_``. Each point is filed under its own cell and looked up in all
    cells that its surroundings touch, over the date line and the poles too.
    The number of tasks follows the number of pairs: few points can make very many.
    """
    # A little more than the distance, so that rounding loses no pair.
    height = math.degrees(metres / EARTH_METRES) * 1.001
    band = F.floor(F.col(lat) / height).cast("long")
    filed = points.select(*[F.col(c).alias("other_" + c) for c in points.columns], band.alias("_band"),
                          F.pmod(_column(F.col(lon), _columns_in(band, height)), _columns_in(band, height).cast("long")).alias("_column"))
    # How many degrees of longitude the distance spans here; all of them at the poles.
    reach = F.sin(F.lit(math.radians(height))) / F.cos(F.radians(lat))
    degrees = F.when(F.abs(lat) + height >= 90, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(reach, F.lit(1.0)))))
    asked = points.select("*", F.explode(F.array(band - 1, band, band + 1)).alias("_band")).withColumn(
        "_columns", _columns_in(F.col("_band"), height))
    first, last = _column(F.col(lon) - degrees, F.col("_columns")), _column(F.col(lon) + degrees, F.col("_columns"))
    touched = F.array_distinct(F.transform(F.sequence(first, F.least(last, first + F.col("_columns").cast("long"))),
                                           lambda c: F.pmod(c, F.col("_columns").cast("long"))))
    asked = asked.withColumn("_column", F.explode(touched)).withColumnRenamed(same, "_same")
    cell = ["_same", "_band", "_column"]
    filed = filed.withColumn("_same", F.col("other_" + same))
    # A point meets those of its own cell and of about eight around it.
    held = filed.groupBy(*cell).agg(F.count("*").cast("double").alias("n"))
    tasks = math.ceil((held.agg(F.sum(9 * F.col("n") * F.col("n"))).first()[0] or 1) / TASK_PAIRS)
    pairs = asked.repartition(tasks, *cell).join(filed.repartition(tasks, *cell), cell)
    near = distance(F.col(lat), F.col(lon), F.col("other_" + lat), F.col("other_" + lon)) <= metres
    return pairs.filter(near).withColumnRenamed("_same", same).select(*points.columns, *["other_" + c for c in points.columns])
