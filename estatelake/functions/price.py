"""Vietnamese price text and price amounts.

Portals write prices as "4,67 tỷ", "850 triệu", "10 triệu/tháng" or a
word meaning "negotiable". Each portal has a price profile (see the
portal configuration table) that says how its text reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelake.functions.text import WHITESPACE_CLASS, nfc

# Scale words, tried in this order: billion, million, thousand.
TY, TRIEU, NGHIN = "tỷ", "triệu", "nghìn"
# Text that means the price is negotiable or on request.
NEGOTIABLE = ("thỏa thuận", "thương lượng")
ON_REQUEST = "liên hệ"
MONTHLY = "/tháng"


def extract_number(col: Column) -> Column:
    """Delete all but digits and '.', read as a double; null when unreadable.

    "100 m2" reads 1002 and "8,9" reads 89: the digits of every number fuse.
    """
    return _try_double(F.regexp_replace(col, "[^0-9.]", ""))


def _try_double(col: Column) -> Column:
    return F.when(col.rlike("^([0-9]+\\.?[0-9]*|\\.[0-9]+)$"), col.cast("double"))


def parse_price(text: Column, profile: Column) -> Column:
    """Price text to STRUCT<amount, currency, unit, period>.

    Negotiable words or exactly "liên hệ" give amount 0 with unit 'total';
    blank text gives 0. "/tháng" written together marks a monthly price and
    is removed. Profile 'million' keeps amounts in million VND; profile
    'vnd_no_thousand' has no thousand scale.
    """
    t = F.lower(text)
    monthly = t.contains(MONTHLY)
    body = F.replace(t, F.lit(MONTHLY), F.lit(""))
    n = extract_number(body)
    is_million = profile == "million"
    sentinel = (t == ON_REQUEST) | t.contains(NEGOTIABLE[0]) | t.contains(NEGOTIABLE[1])
    blank = F.trim(t) == ""
    thousand_ok = F.coalesce(profile, F.lit("")) != "vnd_no_thousand"
    unit = (
        F.when(sentinel | blank, F.lit("total"))
        .when(body.contains(TY), F.lit("billion"))
        .when(body.contains(TRIEU), F.lit("million"))
        .when(body.contains(NGHIN) & thousand_ok, F.lit("thousand"))
        .otherwise(F.lit("total"))
    )
    factor = (
        F.when(unit == "billion", F.when(is_million, F.lit(1000.0)).otherwise(F.lit(1e9)))
        .when(unit == "million", F.when(is_million, F.lit(1.0)).otherwise(F.lit(1e6)))
        .when(unit == "thousand", F.when(is_million, F.lit(1e-3)).otherwise(F.lit(1e3)))
        .otherwise(F.when(is_million, F.lit(1e-6)).otherwise(F.lit(1.0)))
    )
    amount = F.when(sentinel | blank, F.lit(0.0)).otherwise(n * factor)
    currency = F.when(t.contains("usd") | t.contains("$"), F.lit("USD")).otherwise(F.lit("VND"))
    period = F.when(monthly, F.lit("monthly"))
    return F.struct(
        amount.alias("amount"), currency.alias("currency"), unit.alias("unit"), period.alias("period")
    )


def read_price(text: Column, profile: Column) -> Column:
    """As ``parse_price``, but with the amount that the text really means.

    Numbers before tỷ, triệu and nghìn add up, and one '.' or ',' in them is
    the decimal point: "4,67 tỷ" is 4.67 billion. Without such a word the marks
    separate thousands.
    """
    parsed = parse_price(text, profile)
    t = F.lower(text)
    parts = [(F.regexp_extract(t, f"([0-9]+(?:[.,][0-9]+)?)\\s*{word}", 1), scale)
             for word, scale in ((TY, 1e9), (TRIEU, 1e6), (NGHIN, 1e3))]
    scaled = sum((F.coalesce(F.replace(n, F.lit(","), F.lit(".")).try_cast("double") * scale, F.lit(0.0)) for n, scale in parts),
                 F.lit(0.0))
    plain = F.regexp_replace(F.regexp_extract(t, "[0-9][0-9.,]*", 0), "[.,]", "").try_cast("double")
    vnd = F.when(F.concat(*[n for n, _ in parts]) != "", scaled).otherwise(plain)
    amount = F.when(parsed["amount"] == 0, F.lit(0.0)).otherwise(vnd / vnd_factor(profile))
    return F.struct(amount.alias("amount"), *[parsed[c].alias(c) for c in ("currency", "unit", "period")])


def vnd_factor(profile: Column) -> Column:
    """Multiplier from a stored amount to VND: 1e6 for profile 'million'."""
    return F.when(profile == "million", F.lit(1e6)).otherwise(F.lit(1.0))


def amount_vnd(amount: Column, profile: Column) -> Column:
    """Whole VND, rounded half up; null for a null or 0 amount and for one of more than 20 digits."""
    v = F.round(amount * vnd_factor(profile), 0)
    return F.when(amount.isNotNull() & (amount != 0), v.try_cast("decimal(20,0)"))


def price_label(amount: Column, period: Column, profile: Column) -> Column:
    """Spoken-style label such as "giá khoảng 9 tỷ 100 triệu", for amounts > 0."""
    v = amount * vnd_factor(profile)
    billions = F.floor(v / F.lit(1e9))
    millions_rest = F.floor((v % F.lit(1e9)) / F.lit(1e6))
    millions = F.floor(v / F.lit(1e6))
    big = F.concat(
        F.lit("giá khoảng "), billions.cast("string"), F.lit(" tỷ"),
        F.when(millions_rest > 0, F.concat(F.lit(" "), millions_rest.cast("string"), F.lit(" triệu"))).otherwise(F.lit("")),
    )
    small = F.concat(F.lit("giá khoảng "), millions.cast("string"), F.lit(" triệu"))
    base = F.when(v >= F.lit(1e9), big).otherwise(small)
    label = F.concat(base, F.when(period == "monthly", F.lit(MONTHLY)).otherwise(F.lit("")))
    return F.when(amount > 0, label)


def price_per_m2(amount: Column, area: Column) -> Column:
    """amount / area when both are positive, else null."""
    return F.when((amount > 0) & (area > 0), amount.cast("double") / area)


# A number with one kind of mark between its digits, and the scale words as powers of ten.
_NUMBER = "(?:[0-9]+(?:\\.[0-9]+)+|[0-9]+(?:,[0-9]+)*)"
_POWERS = {TY: "E9", TRIEU: "E6", NGHIN: "E3"}
_SCALED = f"({_NUMBER})({'|'.join(_POWERS)})"
_SIGN = "(?:đ|vnd|usd|\\$)"


def read_amount(text: Column) -> Column:
    """Price text to STRUCT<amount, currency, period>; the amount is null unless the whole text reads as one.

    Either numbers with scale words, which add up ("3 tỷ 500 triệu"), or a
    single number with at most one currency sign. Before a scale word a single
    '.' or ',' is the decimal point; all other marks separate thousands. Case
    and white space don't matter. A final "/tháng" marks a monthly price.
    """
    whole = F.regexp_replace(F.lower(nfc(text)), WHITESPACE_CLASS, "")
    monthly = whole.endswith(MONTHLY)
    rest = F.when(monthly, F.regexp_replace(whole, f"{MONTHLY}$", "")).otherwise(whole)

    def scaled(part: Column) -> Column:
        number = F.regexp_extract(part, _SCALED, 1)
        word = F.regexp_extract(part, _SCALED, 2)
        digits = F.when(F.regexp_count(number, F.lit("[.,]")) == 1, F.replace(number, F.lit(","), F.lit("."))).otherwise(
            F.regexp_replace(number, "[.,]", ""))
        # Read with its power of ten at once, "8.9" and "E9" give exactly 8.9e9.
        return F.concat(digits, F.element_at(F.create_map(*[F.lit(x) for pair in _POWERS.items() for x in pair]), word)).cast("double")

    parts = F.regexp_extract_all(rest, F.lit(_SCALED), F.lit(0))
    amount = F.when(rest.rlike(f"^(?:{_SCALED})+$"), F.aggregate(parts, F.lit(0.0), lambda total, part: total + scaled(part))).when(
        rest.rlike(f"^(?:{_SIGN}?{_NUMBER}|{_NUMBER}{_SIGN})$"), F.regexp_replace(rest, "[^0-9]", "").cast("double"))
    return F.struct(amount.alias("amount"), F.when(whole.contains("usd") | whole.contains("$"), "USD").otherwise("VND").alias("currency"),
                    F.when(monthly, "monthly").alias("period"))


def amount_verdict(read: Column, stored: Column) -> Column:
    """How a stored amount compares with the one its text gives: no_amount, missing, match (within 1 %) or mismatch."""
    return (F.when(read.isNull(), "no_amount").when(stored.isNull() | (stored == 0), "missing")
            .when(F.abs(read - stored) <= 0.01 * read, "match").otherwise("mismatch"))
