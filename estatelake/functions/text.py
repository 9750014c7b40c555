"""Text cleaning as Column expressions.

Spark's Java regex classes are ASCII by default, so every class below names
the Unicode ranges it means. Text is NFC-normalised first, because crawled
Vietnamese arrives both composed and decomposed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Every code point that str.split() treats as white space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
# What the listing validator keeps: letters, digits, underscore, white
# space, hyphen, dot and comma.
NOT_KEPT_CLASS = "[^\\p{L}\\p{N}_\\s.,\\-]"


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def nfc(col: Column) -> Column:
    """NFC form of a string.

    Only text holding a combining mark is sent to Python; every other row
    crosses as a null, so the Arrow batches stay small and the result is
    the column itself.
    """
    needs = col.rlike("[\\u0300-\\u036F]")
    return F.coalesce(_nfc(F.when(needs, col)), col)


# The same set as single characters: every code point whose str.isspace()
# holds (all lie below U+3001).
WHITESPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def collapse_ws(col: Column) -> Column:
    """White space runs to one space, then trimmed; null stays null.

    Every white-space character becomes a plain space by a per-character
    map, and only runs of two or more spaces go through the regex: most
    gaps between words are single spaces, and a regex replacing each of
    them costs several times more on long descriptions.
    """
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def clean_text(col: Column) -> Column:
    """Null or '' gives ''; otherwise white space collapsed and trimmed."""
    return F.coalesce(collapse_ws(col), F.lit(""))


def strip_specials(col: Column) -> Column:
    """clean_text, then delete all but letters, digits, _ white space - . , and trim.

    Deletion can leave two spaces side by side ("a / b" gives "a  b"); they stay.
    """
    return F.trim(F.regexp_replace(clean_text(nfc(col)), NOT_KEPT_CLASS, ""))


def normalise_phone(col: Column) -> Column:
    """Keep digits and '+'; null when the input is null or ''."""
    return F.when(F.coalesce(col, F.lit("")) != "", F.regexp_replace(col, "[^0-9+]", ""))


def clean_email(col: Column) -> Column:
    """Lower-cased and trimmed; null when the input is null or ''."""
    return F.when(F.coalesce(col, F.lit("")) != "", F.lower(F.trim(col)))


def digits_phone(col: Column) -> Column:
    """Poster phone as a comparable key: digits only, leading 84 read as 0.

    Null when fewer than ten digits remain.
    """
    digits = F.regexp_replace(col, "[^0-9]", "")
    local = F.when(digits.startswith("84"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(F.length(local) >= 10, local)


def title_preview(col: Column, n: int = 30) -> Column:
    """First n characters followed by '...'."""
    return F.concat(F.substring(col, 1, n), F.lit("..."))


def tokens(col: Column) -> Column:
    """Distinct lower-cased words of the cleaned text, in first-seen order."""
    cleaned = F.lower(strip_specials(col))
    return F.array_distinct(F.filter(F.split(cleaned, " "), lambda t: t != ""))
