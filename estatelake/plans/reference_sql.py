"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<name>.sql`` file computes what the job of that name returns,
over the stored tables registered as views under their own names. A file
may start with ``-- uses: <fragment>`` lines; a fragment file holds named
common table expressions that are put in front of the query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
FRAGMENTS = {"current_listings", "gated_feed", "feed_errors", "lifetimes", "properties"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(name: str) -> str:
    text = _read(name)
    uses = [ln.split(":", 1)[1].strip() for ln in text.splitlines() if ln.startswith("-- uses:")]
    body = _body(text)
    if not uses:
        return body
    ctes = ",\n".join(_body(_read(u)) for u in uses)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


QUERIES = {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in FRAGMENTS}
