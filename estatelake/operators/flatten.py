"""Struct columns to parent_child columns, one level deep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_one_level(df: DataFrame) -> DataFrame:
    """Each struct column s becomes s_f per field f (in field order); others stay.

    A field that is itself a struct stays a struct; a null struct gives
    nulls in all of its columns.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                cols.append(F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}_{sub.name}"))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, for flat file formats."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)
