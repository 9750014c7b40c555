"""Removing contact data from running text.

Letters and white space are Unicode's, digits 0-9.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "\\p{IsWhite_Space}"
_LOCAL = "[\\p{L}0-9._%+-]"
# An address starts where its characters do, or where the last address ended. So a long word is read once.
EMAIL = f"(?:(?<!{_LOCAL})|\\G){_LOCAL}++@(?:[\\p{{L}}0-9-]+\\.)+[\\p{{L}}0-9-]+"
PHONE = f"(?<![0-9])(?:0|\\+84)(?:[{_SPACE}.-]?[0-9]){{9,10}}(?![0-9])"


def without_name(col: Column, name: Column) -> Column:
    """The text with a name, as a whole word in any case, replaced by '[name]'. A null or blank name changes nothing."""
    trimmed = F.regexp_replace(name, f"^{_SPACE}+|{_SPACE}+$", "")
    quoted = F.concat(F.lit("\\Q"), F.replace(trimmed, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.concat(F.lit("(?iu)(?<![\\p{L}0-9])"), quoted, F.lit("(?![\\p{L}0-9])"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", col).otherwise(F.regexp_replace(col, pattern, F.lit("[name]")))


def without_contacts(col: Column, name: Column) -> Column:
    """The text with e-mail addresses, phone numbers and the poster's name replaced by marks, in this order."""
    return without_name(F.regexp_replace(F.regexp_replace(col, EMAIL, "[email]"), PHONE, "[phone]"), name)


def pseudonym(col: Column, secret: bytes) -> Column:
    """A name for a value that only holders of the secret can work out from it; null stays null.

    The secret travels inside the function, so no query plan or log shows it.
    """

    @F.arrow_udf("string")
    def keyed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if v is None else hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in batch.to_pylist()], pa.string())

    return keyed(col)
