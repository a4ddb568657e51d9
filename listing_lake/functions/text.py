"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from company names: space, no-break space, '?', U+3B0C and
# the zero-width joiner; full-width parentheses become ASCII ones.
_NAME_FULLWIDTH = "\uff08\uff09"
_NAME_DELETED = " \u00a0?\u3b0c\u200d"


def clean_company_name(c: Column) -> Column:
    """Company name with stray spaces and joiners removed and ASCII parentheses."""
    return F.translate(c, _NAME_FULLWIDTH + _NAME_DELETED, "()")


def company_key(c: Column) -> Column:
    """Case-insensitive grouping key of a company name."""
    return F.lower(clean_company_name(c))


def strip_ends(c: Column) -> Column:
    """Trim white space (ASCII and Unicode spaces) at both ends."""
    return F.regexp_replace(c, r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$", "")


def delete_tabs_and_breaks(c: Column) -> Column:
    return strip_ends(F.regexp_replace(c, r"[\t\r\n]", ""))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def first_non_empty(*cols: Column) -> Column:
    """First value that is neither null nor ``''``; ``''`` when there is none."""
    return F.coalesce(*[empty_to_null(c) for c in cols], F.lit(""))


def blank_if_equal(c: Column, other: Column) -> Column:
    """``''`` where a section repeats another one verbatim."""
    return F.when(c.eqNullSafe(other), F.lit("")).otherwise(c)


def after_label(c: Column, sep: str = "：") -> Column:
    """Text after the first label separator, or the whole value when there is none."""
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + F.length(F.lit(sep)), 1 << 30)).otherwise(c)


def md5_hex(c: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(F.encode(c, "UTF-8"))


def sql_quote(c: Column) -> Column:
    """SQL literal: NULL, or the text in single quotes with quotes and backslashes doubled."""
    doubled = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), doubled, F.lit("'")))
