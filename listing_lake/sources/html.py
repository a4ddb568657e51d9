"""HTML field extraction with native regular expressions.

Fields are read inside the JVM, without Python.  A page is cut at the opening
and closing tags of the wanted name, and a fold over the pieces tracks their
depth, so an element reaches to its own closing tag whatever it holds.  The
patterns tolerate attribute order, extra attributes and either quote style.
Character references in text are decoded with :func:`unescape_basic`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character references decoded in extracted text, and their characters.
NAMED_REFERENCES = {"nbsp": " ", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "yen": "¥", "middot": "·",
                    "mdash": "—", "ndash": "–", "ldquo": "“", "rdquo": "”", "lsquo": "‘", "rsquo": "’",
                    "hellip": "…", "bull": "•", "times": "×", "copy": "©", "reg": "®", "trade": "™", "deg": "°",
                    "euro": "€", "pound": "£", "laquo": "«", "raquo": "»", "amp": "&"}


def _class_attr(cls: str) -> str:
    return r"""class\s*=\s*["'](?:[^"']*\s)?""" + cls + r"""(?:\s[^"']*)?["']"""


def open_tag(tag: str, cls: str | None = None, attr: str | None = None) -> str:
    """Pattern of an opening tag with an optional class name or attribute present."""
    inner = r"[^>]*"
    if cls is not None:
        inner = r"[^>]*" + _class_attr(cls) + r"[^>]*"
    elif attr is not None:
        inner = r"[^>]*\b" + attr + r"""\s*=\s*["'][^"']*["'][^>]*"""
    return r"<" + tag + r"\b" + inner + r">"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it.

    Without this an expression over text that is cut out of text repeats all its parts each time it is named, and grows
    with every step.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def _outer(html: Column, tag: str, opening: str) -> Column:
    """Outer HTML of the outermost elements whose opening tag matches the pattern, in order.

    The fold keeps only the numbers of the pieces where an element starts and ends; their text is joined once at the end.
    """
    opens, closing = r"(?i)^<" + tag + r"\b", r"(?is)^(</" + tag + r"\s*>).*"

    def step(done: Column, piece: Column) -> Column:
        open_ = done["depth"] > 0
        closes = open_ & piece.rlike(closing)
        depth = (F.when(closes, done["depth"] - 1).when(open_, done["depth"] + piece.rlike(opens).cast("int"))
                 .when(piece.rlike("(?is)^" + opening), F.lit(1)).otherwise(F.lit(0)))
        place = done["place"] + 1
        return F.struct(
            place.alias("place"), depth.alias("depth"), F.when(open_, done["start"]).otherwise(place).alias("start"),
            F.when(closes & (done["depth"] == 1), F.concat(done["found"], F.array(F.struct(
                done["start"].alias("start"), place.alias("end"))))).otherwise(done["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("depth"), F.lit(0).alias("start"),
                     F.array().cast("array<struct<start: int, end: int>>").alias("found"))

    def cut(pieces: Column) -> Column:
        return F.transform(F.aggregate(pieces, start, step, lambda done: done["found"]), lambda e: F.concat(
            F.array_join(F.slice(pieces, e["start"], e["end"] - e["start"]), ""),
            F.regexp_replace(F.element_at(pieces, e["end"]), closing, "$1")))

    return bound(html, lambda h: F.when(h.rlike("(?is)" + opening), bound(
        F.split(h, r"(?i)(?=<" + tag + r"\b|</" + tag + r"\s*>)", -1), cut))
        .when(h.isNotNull(), F.array().cast("array<string>")))


def _inner(outer: Column, tag: str) -> Column:
    """An element's HTML without its own tags."""
    return F.regexp_replace(outer, r"(?is)^<[^>]*>|</" + tag + r"\s*>$", "")


def elements(html: Column, tag: str, cls: str | None = None, attr: str | None = None) -> Column:
    """Array of the outer HTML of the outermost ``tag`` elements (with class ``cls``), in order."""
    return _outer(html, tag, open_tag(tag, cls, attr))


def section(html: Column, tag: str, cls: str | None = None) -> Column:
    """Inner HTML of the first ``tag`` element with class ``cls`` ('' when absent)."""
    return F.coalesce(inner_of(html, tag, cls), F.when(html.isNotNull(), F.lit("")))


def attribute(fragment: Column, name: str) -> Column:
    """Value of an attribute on the first tag of a fragment (null when absent)."""
    pattern = r"""(?is)^\s*<[a-z0-9]+\b[^>]*?\s""" + name + r"""\s*=\s*["']([^"']*)["']"""
    return F.when(fragment.rlike(pattern), F.regexp_extract(fragment, pattern, 1))


def inner_of(fragment: Column, tag: str, cls: str | None = None, attr: str | None = None) -> Column:
    """Inner HTML of the first ``tag`` element inside a fragment (null when absent)."""
    return _inner(F.try_element_at(elements(fragment, tag, cls, attr), F.lit(1)), tag)


def strip_tags(fragment: Column) -> Column:
    return F.regexp_replace(fragment, r"(?s)<[^>]*>", "")


def _character(reference: Column) -> Column:
    """The character of a numeric reference such as ``&#20803;`` or ``&#x5143;``; others stay as they are."""
    digits = F.regexp_extract(reference, r"(?i)^&#x?([0-9a-f]+);$", 1)
    code = F.when(reference.rlike("(?i)^&#x"), F.lpad(digits, 8, "0")).otherwise(
        F.lpad(F.hex(digits.try_cast("bigint")), 8, "0"))
    known = (code <= "0010FFFF") & (code > "00000000") & ~F.upper(code).between("0000D800", "0000DFFF")
    return F.when(known, F.decode(F.unhex(code), "UTF-32")).otherwise(reference)


def unescape_basic(text: Column) -> Column:
    """Decode numeric and common named character references, each once."""
    reference = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|" + "|".join(NAMED_REFERENCES) + ");"
    named = F.create_map(*[F.lit(x) for name, char in NAMED_REFERENCES.items() for x in (f"&{name};", char)])

    def decoded(t: Column) -> Column:
        found = F.transform(F.regexp_extract_all(t, F.lit(reference), 0), lambda r: F.coalesce(
            F.try_element_at(named, r), _character(r)))
        return F.array_join(F.zip_with(F.split(t, reference, -1), found, lambda gap, char: F.concat(
            gap, F.coalesce(char, F.lit("")))), "")

    return bound(text, lambda t: F.when(t.contains("&"), decoded(t)).otherwise(t))


def text_of(fragment: Column, tag: str, cls: str | None = None, attr: str | None = None) -> Column:
    """Text of the first matching element: tags stripped, entities decoded (null when absent)."""
    return unescape_basic(strip_tags(inner_of(fragment, tag, cls, attr)))


def _id_tag(tag: str, ident: str) -> str:
    return r"<" + tag + r"""\b[^>]*\bid\s*=\s*["']""" + ident + r"""["'][^>]*>"""


def text_by_id(html: Column, tag: str, ident: str) -> Column:
    """Text of the first ``tag`` element with the given id (null when absent)."""
    return unescape_basic(strip_tags(_inner(outer_by_id(html, tag, ident), tag)))


def outer_by_id(html: Column, tag: str, ident: str) -> Column:
    """Outer HTML of the first ``tag`` element with the given id (null when absent)."""
    return F.try_element_at(_outer(html, tag, _id_tag(tag, ident)), F.lit(1))


def attr_by_id(html: Column, tag: str, ident: str, name: str) -> Column:
    """An attribute of the first ``tag`` element with the given id (null when absent)."""
    return attribute(F.regexp_extract(html, r"(?is)(" + _id_tag(tag, ident) + ")", 1), name)


def labelled_lines(html: Column, tag: str, label_tag: str) -> Column:
    """Lines such as ``<li><span>label :</span>value</li>``: array of ``label`` (text) and ``value`` (inner HTML)."""
    label = r"(?is)<" + label_tag + r"\b[^>]*>(.*?)</" + label_tag + r"\s*>"
    return F.transform(elements(html, tag), lambda line: F.struct(
        unescape_basic(strip_tags(F.regexp_extract(line, label, 1))).alias("label"),
        _inner(F.regexp_replace(line, r"(?is)^(<[^>]*>)\s*<" + label_tag + r"\b.*?</" + label_tag + r"\s*>", "$1"), tag)
        .alias("value")))


def has_line(lines: str, label: str) -> Column:
    return F.coalesce(F.exists(lines, lambda line: line["label"].startswith(label)), F.lit(False))


def line_value(lines: str, label: str) -> Column:
    """Value of the first line whose label starts so (null when absent)."""
    return F.try_element_at(F.filter(lines, lambda line: line["label"].startswith(label)), F.lit(1))["value"]
