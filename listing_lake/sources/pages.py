"""Field extraction from arbitrary web pages by simple selectors.

A selector names a tag, optionally a class or attribute, and what to take:
the first element's text, an attribute of the first element, or all
matches.  Script, style and comment blocks are removed first so markup
inside them is not mistaken for elements.  Everything runs as native regular
expressions, one typed row per page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.sources.html import elements, inner_of, open_tag, strip_tags, unescape_basic

_NOISE = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"


@dataclass(frozen=True)
class Selector:
    tag: str
    cls: str | None = None
    attr: str | None = None
    take: str = "text"        # "text", "attr" or "all_text" / "all_attr"


def clean_markup(html: Column) -> Column:
    return F.regexp_replace(html, _NOISE, "")


def _text(fragment: Column) -> Column:
    return F.trim(F.regexp_replace(unescape_basic(strip_tags(fragment)), r"\s+", " "))


def _attr_pattern(tag: str, attr: str) -> str:
    return r"""(?is)<""" + tag + r"""\b[^>]*?\s""" + attr + r"""\s*=\s*["']([^"']*)["']"""


def extract(sel: Selector, html: Column) -> Column:
    if sel.take == "text":
        return _text(inner_of(html, sel.tag, sel.cls))
    if sel.take == "attr":
        pattern = _attr_pattern(sel.tag, sel.attr)
        return F.when(html.rlike(pattern), unescape_basic(F.regexp_extract(html, pattern, 1)))
    if sel.take == "all_text":
        return F.transform(elements(html, sel.tag, sel.cls),
                           lambda e: _text(F.regexp_replace(e, r"(?is)^" + open_tag(sel.tag) + r"|</" + sel.tag
                                                            + r"\s*>$", "")))
    if sel.take == "all_attr":
        return F.transform(F.regexp_extract_all(html, F.lit(_attr_pattern(sel.tag, sel.attr)), 1), unescape_basic)
    raise ValueError(f"unknown selector take {sel.take!r}")


def html_fields(pages: DataFrame, selectors: dict, html_col: str = "html", keep=("page_id", "url")) -> DataFrame:
    """One row per page with one column per named selector."""
    staged = pages.select(*keep, clean_markup(F.col(html_col)).alias("_html"))
    return staged.select(*keep, *[extract(sel, F.col("_html")).alias(name) for name, sel in selectors.items()])
