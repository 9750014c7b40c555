"""Pieces of crawled HTML as Column expressions.

Portal pages are machine-written with one fixed markup per portal, so
the fields sit behind stable markers (a class attribute, a tag). Regular
expressions over those markers run inside the JVM, in whole-stage code,
without a Python parser per page. Patterns built from configuration
values quote them with \\Q...\\E.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelake.functions.text import WHITESPACE_CLASS

# Text a bot-check page shows instead of content.
CHALLENGE_MARKER = "Verify you are human"


def quoted(col: Column) -> Column:
    """A configuration value as a literal inside a pattern."""
    return F.concat(F.lit("\\Q"), col, F.lit("\\E"))


def first_match(text: Column, pattern: Column | str, group: int = 1) -> Column:
    """Group of the first match of a (possibly per-row) pattern, null when none."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.try_element_at(F.regexp_extract_all(text, pat, F.lit(group)), F.lit(1))


def all_matches(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def element_inner(html: Column, cls: Column | str) -> Column:
    """Inner markup of the first element whose class attribute is cls ('' when absent).

    Elements of the same name inside it are followed however deep they nest.
    Where tags are not closed in order, it ends at the first closing tag of its name.
    """
    # From the element to the end of the page; an element that is never closed has no content.
    start = F.concat(F.lit("(?s)<([a-zA-Z][a-zA-Z0-9]*)\\b[^>]*\\sclass=\""), quoted(F.lit(cls) if isinstance(cls, str) else cls),
                     F.lit("\"[^>]*>(?=.*?</\\1\\s*>).*+"))
    onwards = F.call_function("regexp_extract", F.coalesce(html, F.lit("")), start, F.lit(0))

    def inner(page: Column) -> Column:
        tag = F.concat(F.lit("/?"), F.regexp_extract(page, "^<([a-zA-Z0-9]+)", 1), F.lit("(?=[\\s/>])"))
        # Every tag of that name with what follows it up to the next one.
        parts = F.regexp_extract_all(page, F.concat(F.lit("<"), tag, F.lit("[^<]*+(?:<(?!"), tag, F.lit(")[^<]*+)*+")), F.lit(0))
        return F.transform(F.array(parts), _first_element)[0]

    return F.when(onwards == "", "").otherwise(F.transform(F.array(onwards), inner)[0])


def _first_element(parts: Column) -> Column:
    """Content of the element that the first part opens; each part begins with a tag of its name."""
    def step(seen: Column, part: Column) -> Column:
        at, closes = seen["at"] + 1, part.startswith("</")
        depth = seen["depth"] + F.when(closes, -1).otherwise(1)
        return F.struct(at.alias("at"), depth.alias("depth"),
                        F.when((seen["end"] == 0) & (depth == 0), at).otherwise(seen["end"]).alias("end"),
                        F.when((seen["closed"] == 0) & closes, at).otherwise(seen["closed"]).alias("closed"))

    none = F.struct(*[F.lit(0).alias(c) for c in ("at", "depth", "end", "closed")])
    end = F.aggregate(parts, none, step, lambda seen: F.when(seen["end"] > 0, seen["end"]).otherwise(seen["closed"]))
    return F.regexp_extract(F.array_join(F.slice(parts, 1, end - 1), ""), "(?s)^<[^>]*>(.*)", 1)


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, "<[^>]*>", "")


def unicode_trim(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def text_of(inner: Column) -> Column:
    """Visible text of a markup fragment: tags removed, white space collapsed."""
    return F.trim(F.regexp_replace(strip_tags(inner), WHITESPACE_CLASS + "+", " "))


def page_text(html: Column) -> Column:
    """Text of a page outside tags, scripts and styles."""
    no_code = F.regexp_replace(html, "(?is)<(script|style)\\b[^>]*>.*?</\\1>", "")
    return strip_tags(no_code)


def attr(tag: Column, name: str) -> Column:
    """Value of an attribute in an opening tag, null when absent."""
    return first_match(tag, f"\\s{name}=\"([^\"]*)\"", 1)


def has_class(html: Column, cls: Column | str) -> Column:
    """Some element's class attribute equals cls."""
    c = quoted(cls) if isinstance(cls, Column) else F.lit(f"\\Q{cls}\\E")
    return F.regexp_like(F.coalesce(html, F.lit("")), F.concat(F.lit("\\sclass=\""), c, F.lit("\"")))


def holds_class(fragment: Column, cls: str) -> Column:
    """Some element carries cls among its classes."""
    return F.coalesce(
        fragment.rlike(f"\\sclass=\"(?:[^\"]*\\s)?\\Q{cls}\\E(?:\\s[^\"]*)?\""), F.lit(False)
    )


def is_challenge(html: Column) -> Column:
    return F.coalesce(html.contains(CHALLENGE_MARKER), F.lit(False))


def host_of(base_url: Column) -> Column:
    """Scheme and host of a base URL."""
    return F.regexp_extract(base_url, "^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)", 1)


def absolutise(link: Column, host: Column) -> Column:
    """A link not starting with http gets the portal's scheme and host in front."""
    return F.when(link.startswith("http"), link).otherwise(
        F.concat(host, F.when(link.startswith("/"), link).otherwise(F.concat(F.lit("/"), link)))
    )
