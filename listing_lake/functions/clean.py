"""Cleaning expressions for descriptions, titles, contacts, links, ids, dates, prices and places.

Each function maps columns to a column with native Spark functions, so a
cleaning step is a projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_lake.functions.timefmt import parse_wall, wall_to_epoch

# Province ids of the four municipalities; their province name stands in for the city.
MUNICIPALITY_PROVINCES = ["34", "35", "36", "37"]


def unwrap_description(c: Column) -> Column:
    """Inner markup of a description wrapped in one outer ``<div>`` (exact tag, padding trimmed)."""
    inner = F.regexp_replace(c, r"(?s)^\s*<div\b[^>]*>\s*", "")
    return F.regexp_replace(inner, r"(?s)\s*</div\s*>\s*$", "")


def split_title_count(c: Column, default: str = "不限"):
    """``title（n）`` split at the last parentheses: (title, n); no parentheses gives (title, default)."""
    pattern = r"^(.*)[（(]([^（()）]*)[）)]\s*$"
    has = c.rlike(pattern)
    return (F.when(has, F.regexp_extract(c, pattern, 1)).otherwise(c),
            F.when(has, F.regexp_extract(c, pattern, 2)).otherwise(F.lit(default)))


def join_phones(landline: Column, mobile: Column) -> Column:
    """Landline and mobile joined with ',' (empty parts left out)."""
    return F.concat_ws(",", F.when(landline != "", landline), F.when(mobile != "", mobile))


def first_email(c: Column) -> Column:
    """The first of ';'-separated e-mail addresses, trimmed."""
    return F.trim(F.substring_index(c, ";", 1))


def phones_with_bars(c: Column) -> Column:
    """Phone numbers separated by ``<br/>`` turned into a bar-separated list."""
    return F.regexp_replace(F.trim(c), r"(?i)\s*<br\s*/?>\s*", "|")


def absolute_url(base: str, path: Column) -> Column:
    """Base URL prefixed to a relative path; a null path gives ''; absolute URLs stay."""
    return (F.when(path.isNull(), F.lit(""))
            .when(path.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), path)
            .when(path.startswith("//"), F.concat(F.lit("http:"), path))
            .otherwise(F.concat(F.lit(base.rstrip("/") + "/"), F.regexp_replace(path, "^/", ""))))


def swap_in_urls(urls: Column, old: str, new: str) -> Column:
    """Rewrite a path part in every URL of an array, e.g. thumbnails to large images."""
    return F.transform(urls, lambda u: F.replace(u, F.lit(old), F.lit(new)))


def id_from(c: Column, pattern: str) -> Column:
    """Group 1 of a pattern, or '' on a miss."""
    return F.regexp_extract(c, pattern, 1)


def last_chars(c: Column, n: int) -> Column:
    return F.right(c, F.lit(n))


def prefixed_id(prefix: str, c: Column) -> Column:
    return F.concat(F.lit(prefix), c)


def requirement_line(number: Column, education: Column, experience: Column, sex: Column | None = None,
                     unit: str = "") -> Column:
    """``招{n}{unit}|学历{e}|经验{x}|性别{s}``; null parts render as ''."""
    def part(c):
        return F.coalesce(c.cast("string"), F.lit(""))
    sex = F.lit("不限") if sex is None else sex
    return F.concat(F.lit("招"), part(number), F.lit(unit), F.lit("|学历"), part(education), F.lit("|经验"),
                    part(experience), F.lit("|性别"), part(sex))


_ISO = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[T ](\d{1,2}:\d{1,2}(?::\d{1,2})?))?"


def any_timestamp(c: Column) -> Column:
    """Read the date formats job sites use, as a wall clock.

    ISO text (zone and fraction cut, not converted), ``23-June-2015``,
    ``13-Jul-2015``, ``05 Jul 15``, ``1st Jul 2015`` and ``2015-07-01``.
    """
    t = F.trim(c)
    day = F.regexp_extract(t, _ISO, 1)
    clock = F.regexp_extract(t, _ISO, 2)
    iso = F.when(day == "", F.lit(None)).when(clock == "", day).otherwise(F.concat_ws(" ", day, clock))
    ordinal = F.regexp_replace(t, r"^(\d{1,2})(st|nd|rd|th)\b", "$1")
    return F.coalesce(parse_wall(iso, "yyyy-M-d H:m:s", "yyyy-M-d H:m", "yyyy-M-d"),
                      parse_wall(ordinal, "d-MMMM-yyyy", "d-MMM-yyyy", "d MMM yy", "d MMM yyyy", "d MMMM yyyy"))


def announce_date(c: Column, as_of: str, sep: str = "."):
    """Posting date text: today or unreadable is ``as_of``; another date is its midnight.

    Returns (timestamp, epoch seconds at UTC+8).
    """
    fmt = f"yyyy{sep}M{sep}d"
    day = F.try_to_date(F.trim(c), fmt)
    now = F.lit(as_of).cast("timestamp_ntz")
    ts = F.when(day.isNull() | (day == F.to_date(now)), now).otherwise(day.cast("timestamp_ntz"))
    return ts, wall_to_epoch(ts)


def price_discount(sale: Column, original: Column) -> Column:
    """Price on a ten-point scale, ``floor(sale * 100 / original) / 10`` in decimals; null on a zero price."""
    s = sale.cast("decimal(18,4)")
    o = original.cast("decimal(18,4)")
    ratio = F.try_divide(s * 100, F.when(o != 0, o))
    return (F.floor(ratio) / 10).cast("decimal(6,1)")


def join_field(items: Column, field: str | None, sep: str, trailing: bool = False) -> Column:
    """Project a field of each element (or take the elements) and join them in order."""
    values = items if field is None else F.transform(items, lambda x: x[field])
    joined = F.array_join(values, sep)
    return F.when(trailing & (F.size(values) > 0), F.concat(joined, F.lit(sep))) if trailing else joined


def compose_address(address: Column, province_id: Column, province: Column, city: Column,
                    district: Column) -> Column:
    """The stated address, else province + city + district.

    For municipalities the province is left out of the address and stands in
    for a missing city.
    """
    muni = province_id.isin(*MUNICIPALITY_PROVINCES)
    city_or_prov = F.when(muni & (F.coalesce(city, F.lit("")) == ""), province).otherwise(city)
    built = F.when(muni, F.concat_ws("", city_or_prov, district)).otherwise(
        F.concat_ws("", province, city, district))
    return F.when(F.coalesce(address, F.lit("")) != "", address).otherwise(built)


def pattern_fields(c: Column, patterns: dict) -> dict:
    """One column per pattern: group 1, case-insensitive, '' on a miss; a tuple adds a fallback pattern."""
    out = {}
    for name, pat in patterns.items():
        first, fallback = (pat, None) if isinstance(pat, str) else pat
        v = F.regexp_extract(c, "(?is)" + first, 1)
        if fallback is not None:
            v = F.when(v == "", F.regexp_extract(c, "(?is)" + fallback, 1)).otherwise(v)
        out[name] = v
    return out


def embedded_json_html(c: Column, path: str) -> Column:
    """An HTML document held as a string inside JSON."""
    return F.get_json_object(c, path)


def embedded_encoded_html(c: Column, pattern: str) -> Column:
    """Percent-encoded HTML inside a script: extract, keep literal '+', then decode."""
    raw = F.regexp_extract(c, pattern, 1)
    return F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def embedded_list(c: Column, element_type: str = "STRING") -> Column:
    """A JSON list literal held in a string (read as data, never evaluated)."""
    return F.from_json(F.replace(c, F.lit("'"), F.lit('"')), f"ARRAY<{element_type}>")
