"""Comparing a job's result with reference rows, for tests and checks."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

SIGNIFICANT = 9


def norm(v):
    """A value in a form where engines agree: floats to 9 digits, UTC instants, tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 1e15:
            return int(f)
        return float(f"{f:.{SIGNIFICANT}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records: Iterable[Sequence]) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def compare(result: DataFrame, expected_rows: list, expected_cols: list[str]) -> tuple[bool, str]:
    """Multiset equality of result (projected to expected_cols) and the expected rows."""
    missing = [c for c in expected_cols if c not in result.columns]
    if missing:
        return False, f"result lacks columns {missing}"
    got = rows_of(result.select(*expected_cols).collect())
    want = rows_of(expected_rows)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra, lost = got - want, want - got
    return False, (f"got {sum(got.values())} rows, want {sum(want.values())}; "
                   f"{sum(extra.values())} unexpected e.g. {list(extra)[:2]}; "
                   f"{sum(lost.values())} missing e.g. {list(lost)[:2]}")


def duckdb_views(con, base: str, names: Iterable[str]) -> None:
    """Register stored tables as DuckDB views under their own names."""
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
