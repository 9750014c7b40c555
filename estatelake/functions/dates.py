"""Posted-date text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative words of Vietnamese portals: today, yesterday, N days, N weeks.
TODAY, YESTERDAY, DAYS, WEEKS = "hôm nay", "hôm qua", "ngày", "tuần"
# Absolute forms tried in order when no relative word matches.
DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy", "d-M-yyyy")


def _try_date(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(text, F.lit(fmt)).cast("date")


def _few(digits: Column) -> Column:
    """A count of up to five digits; null for a longer run of digits, which no date is away from today."""
    return F.when(F.length(digits) <= 5, digits.try_cast("int"))


def posted_on(text: Column, as_of: Column) -> Column:
    """Calendar date of a posted-date text, relative to the date as_of."""
    t = F.lower(text)
    n_days = F.regexp_extract(t, f"([0-9]+)\\s*{DAYS}", 1)
    n_weeks = F.regexp_extract(t, f"([0-9]+)\\s*{WEEKS}", 1)
    absolute = F.coalesce(*[_try_date(F.trim(t), f) for f in DATE_FORMATS])
    return (
        F.when(t.isNull(), F.lit(None).cast("date"))
        .when(t.contains(TODAY), as_of)
        .when(t.contains(YESTERDAY), F.date_sub(as_of, 1))
        .when(n_days != "", F.date_sub(as_of, _few(n_days)))
        .when(n_weeks != "", F.date_sub(as_of, _few(n_weeks) * 7))
        .otherwise(absolute)
    )


def parse_date(text: Column, fmt: str = "d/M/yyyy") -> Column:
    """Date in the given format; null when it does not parse or is impossible."""
    return _try_date(text, fmt)


def date_key(day: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_parts(day: Column) -> list[Column]:
    """year, quarter, month, ISO week, day of month, day of week (Monday = 1)."""
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day_of_month"),
        ((F.dayofweek(day) + 5) % 7 + 1).alias("day_of_week"),
    ]
