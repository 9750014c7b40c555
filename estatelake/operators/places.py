"""Canonical place names through the alias table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.text import nfc
from estatelake.operators.joins import lookup_side


def place_key(col: Column) -> Column:
    """How a place name is compared with an alias: trimmed, NFC."""
    return nfc(F.trim(col))


def with_canonical_places(
    df: DataFrame,
    aliases: DataFrame,
    district: Column,
    city: Column,
    out_district: str = "district",
    out_city: str = "city",
) -> DataFrame:
    """Add canonical district and city columns (alias match, else trimmed text)."""
    staged = df.withColumn("_dk", place_key(district)).withColumn("_ck", place_key(city))
    for level, key, out in (("district", "_dk", out_district), ("city", "_ck", out_city)):
        table = lookup_side(
            aliases.filter(F.col("level") == level).select(
                F.col("alias").alias("_alias_" + level), F.col("canonical").alias("_canon_" + level)
            )
        )
        staged = staged.join(table, F.col(key) == F.col("_alias_" + level), "left")
        staged = staged.withColumn(out, F.coalesce(F.col("_canon_" + level), F.col(key))).drop(
            "_alias_" + level, "_canon_" + level
        )
    return staged.drop("_dk", "_ck")
