"""Payload extraction: JSON documents, XML documents and near-JSON repair.

All parsing stays inside the JVM (``from_json``, ``from_xml``,
``try_parse_json``, ``get_json_object``).  Element positions come from ``posexplode`` so that
order-dependent jobs can sort by ``(seq, position)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.sources.captures import decoded_text, json_is_wellformed, one_per_seq, unwrap_call

CONTEXT = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "url", "status",
           "fetched_at", "meta"]


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON text with a DDL schema; numbers read into string fields keep their text."""
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def json_pages(captures: DataFrame, source: str, kind: str | None, schema: str,
               context=None, status: int | None = 200, dedupe: bool = True) -> DataFrame:
    """Captures of one source and kind with their body parsed as JSON.

    Adds ``ok`` (decodable, well-formed JSON after removing a call wrapper) and
    ``doc`` (the document read with ``schema``; null when not ok).  Copies of a
    capture are collapsed after parsing, so the shuffle on ``seq`` carries the
    parsed fields rather than raw bodies.  Streams whose consumer is immune
    to copies pass ``dedupe=False`` to keep the plan free of unbounded state.
    """
    df = captures.filter(F.col("source") == source)
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    if status is not None:
        df = df.filter(F.col("status") == status)
    context = list(context or CONTEXT)
    staged = df.select(*context, unwrap_call(decoded_text()).alias("_text"))
    text = F.col("_text")
    ok = F.coalesce(json_is_wellformed(text), F.lit(False))
    out = staged.select(*context, ok.alias("ok"), F.when(ok, parse_json(text, schema)).alias("doc"))
    return one_per_seq(out) if dedupe else out


def explode_records(pages: DataFrame, array_col: Column | str, keep=None, alias: str = "rec") -> DataFrame:
    """One row per element of an array in each page, with its 0-based ``position``."""
    keep = list(keep or [c for c in pages.columns if c not in ("doc",)])
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return pages.select(*keep, F.posexplode(arr).alias("position", alias))


def xml_document(text: Column, schema: str) -> Column:
    """Parse XML text with a DDL schema; malformed text yields a struct whose
    ``_corrupt_record`` holds the text (the schema must declare it)."""
    return F.from_xml(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def repair_near_json(text: Column) -> Column:
    """Make near-JSON loadable.

    Strips a call wrapper (text before the first ``(`` and after the last
    ``)``), turns every single quote into a double quote and ``},]`` into
    ``}]``.
    """
    t = F.regexp_replace(text, r"^[\s]+|[\s]+$", "")
    first = F.instr(t, "(")
    last = F.length(t) - F.instr(F.reverse(t), ")") + 1
    inner = F.when((first > 0) & (F.instr(t, ")") > 0) & (last > first),
                   F.substring(t, first + 1, last - first - 1)).otherwise(t)
    return F.replace(F.replace(inner, F.lit("'"), F.lit('"')), F.lit("},]"), F.lit("}]"))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (not an array or scalar)."""
    return F.coalesce(json_is_wellformed(text) & text.rlike(r"^\s*\{"), F.lit(False))
