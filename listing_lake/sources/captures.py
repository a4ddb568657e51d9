"""Captured responses: reading, charset decoding, envelope unwrapping and validation.

A capture is one HTTP response with its crawl context.  The same capture may be
delivered twice (equal ``seq``); every job collapses such copies before it
counts or orders anything.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_lake.tables import CAPTURES_SCHEMA
from listing_lake.session import table_path

# Page formats that are not JSON, by source and page kind; ``None`` matches any kind.
XML_PAGES = [("wuyao", None)]
HTML_PAGES = [("chinahr", "list"), ("ganji", "category"), ("ganji", "review_list"), ("kanzhun", None), ("yyg", "round"),
              ("amazon", None), ("baic", "company"), ("baic", "detail"), ("baic", "map"), ("bgz", "salary"),
              ("efinancial", None), ("jingdong", "book"), ("jobstreet", None), ("monster", None), ("mytechlogy", None),
              ("recruit", None), ("wuba", "comment_list"), ("wuba", "phone"), ("wuba", "shop")]

GBK_NAMES = ("gbk", "gb2312", "cp936")
UTF8_NAMES = ("utf-8", "utf8")

# White space trimmed before an emptiness test: Unicode white space plus the
# ASCII separator controls \x1c-\x1f.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TRIM = rf"^{_SPACE}+|{_SPACE}+$"


def read_captures(spark: SparkSession, base: str, sources=None, kinds=None, table: str = "captures",
                  columns=None) -> DataFrame:
    """Read a captures table with its explicit schema, pruned by source and kind.

    The ``source``/``kind`` predicates reach the parquet scan as pushed filters,
    and selecting ``columns`` keeps the (large) body out of jobs that do not
    need it.
    """
    df = spark.read.schema(CAPTURES_SCHEMA).parquet(table_path(base, table))
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    if kinds is not None:
        df = df.filter(F.col("kind").isin(list(kinds)))
    if columns is not None:
        df = df.select(*columns)
    return df


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per ``seq``.

    Copies of a capture are identical, so any one of them may stand for it.
    Filters and projections should run before this step so that the shuffle
    on ``seq`` moves only the rows and columns a job needs.
    """
    return df.dropDuplicates(["seq"])


@F.pandas_udf(T.StringType())
def lenient_gbk(body: pd.Series) -> pd.Series:
    """GBK text without the bytes that cannot be decoded."""
    return body.map(lambda b: None if b is None else bytes(b).decode("gbk", "ignore"))


@F.pandas_udf(T.StringType())
def _gbk_strict(body: pd.Series) -> pd.Series:
    def dec(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("gbk")
        except UnicodeDecodeError:
            return None
    return body.map(dec)


def decoded_text(body: str = "body", charset: str = "charset") -> Column:
    """Body text decoded by its charset (null means UTF-8); null when undecodable.

    UTF-8 is validated and decoded inside the JVM.  GBK is decoded strictly in
    an Arrow batch only for GBK rows (other rows hand the UDF a null), so a bad
    byte rejects the capture instead of turning into a replacement character.
    """
    cs = F.lower(F.trim(F.coalesce(F.col(charset), F.lit("utf-8"))))
    as_text = F.col(body).cast("string")
    utf8 = F.when(F.is_valid_utf8(as_text), as_text)
    gbk = _gbk_strict(F.when(cs.isin(*GBK_NAMES), F.col(body)))
    return F.when(cs.isin(*UTF8_NAMES), utf8).when(cs.isin(*GBK_NAMES), gbk)


def trimmed(text: Column) -> Column:
    """Text without white space at its ends; only texts that have some there are searched for it."""
    ends = F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1))
    return F.when(ends.rlike(_SPACE), F.regexp_replace(text, _TRIM, "")).otherwise(text)


def unwrap_call(text: Column) -> Column:
    """Drop a call wrapper such as ``callback({...});``.

    Removes everything before the first ``(`` and from the last ``)`` on,
    unless the text already starts with ``{`` or ``[``.
    """
    t = trimmed(text)
    inner = F.regexp_extract(t, r"(?s)^[^(]*\((.*)\)[^)]*$", 1)
    return F.when(t.rlike(r"^[\{\[]"), t).otherwise(F.coalesce(F.nullif(inner, F.lit("")), t))


def repair_payload(text: Column) -> Column:
    """Make a payload valid JSON: no trailing root block and no comma before a closing bracket."""
    return F.regexp_replace(F.regexp_replace(text, r"(?s)<root>.*?</root>", ""), r",\s*\]", "]")


def page_format(source: Column | None = None, kind: Column | None = None) -> Column:
    """'xml', 'html' or 'json' for a capture, by source and page kind (exact match)."""
    source = F.col("source") if source is None else source
    kind = F.col("kind") if kind is None else kind

    def matches(pairs):
        cond = F.lit(False)
        for s, k in pairs:
            c = source == F.lit(s)
            if k is not None:
                c = c & (kind == F.lit(k))
            cond = cond | c
        return cond

    return (F.when(matches(XML_PAGES), F.lit("xml"))
            .when(matches(HTML_PAGES), F.lit("html"))
            .otherwise(F.lit("json")))


# One root element, with nothing but declarations and comments around it.
ONE_ROOT = (r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<![A-Za-z][^>]*>\s*)*"
            r"<([A-Za-z_][\w:.-]*)(?:\s[^>]*)?(?:/>|(?<!/)>.*</\1\s*>)\s*(?:<!--.*?-->\s*)*$")


def xml_is_wellformed(text: Column) -> Column:
    """True when the text parses as XML (native parser, no Python)."""
    parsed = F.from_xml(text, "result STRING, _corrupt_record STRING",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return text.isNotNull() & parsed["_corrupt_record"].isNull() & text.rlike(ONE_ROOT)


def json_is_wellformed(text: Column) -> Column:
    """True when the text is one strict JSON document.

    The parser stops after the first document, so the text is also tried as a list's only element and as a field's
    value: text after the document makes one of the two malformed.

    An object may name a key twice, which JSON allows but the strict parser refuses.  What it refuses is therefore read
    by the path reader too.  That one also takes single quotes and control characters in strings, so no quote may be
    left once well-formed strings are cut out.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"x":'), text, F.lit("}"))
    strict = F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull()
    no_strings = F.regexp_replace(F.regexp_replace(text, r"(?s)\\.", ""), r'"[^"\x00-\x1f]*+"', "")
    return F.when(strict, F.lit(True)).otherwise(
        F.get_json_object(wrapped[0], "$").isNotNull() & F.get_json_object(wrapped[1], "$").isNotNull()
        & ~no_strings.rlike("[\"']"))


def validate_captures(captures: DataFrame) -> DataFrame:
    """Decode and validate captures; the first failing check is the reason.

    Checks, in order: ``status`` (HTTP status not 200), ``empty`` (no body, or
    a body that trims to ``''`` or ``[]``), ``charset`` (not decodable by its
    charset) and ``malformed`` (not parseable in its page format; HTML always
    parses).  Returns the capture columns plus ``text``, ``accepted`` and
    ``reason``.
    """
    df = captures.withColumn("text", decoded_text())
    fmt = page_format()
    t = trimmed(F.col("text"))
    empty = (F.col("body").isNull() | (F.length("body") == 0)
             | (F.col("text").isNotNull() & t.isin("", "[]")))
    malformed = (F.when(fmt == "xml", ~xml_is_wellformed(F.col("text")))
                 .when(fmt == "json", ~json_is_wellformed(unwrap_call(
                     F.when(F.col("source") == "wuba", repair_payload(F.col("text"))).otherwise(F.col("text")))))
                 .otherwise(F.lit(False)))
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
              .when(empty, F.lit("empty"))
              .when(F.col("text").isNull(), F.lit("charset"))
              .when(malformed, F.lit("malformed")))
    # Rows leave through a generator, which a later filter on the reason stays above: moved below, it would run every
    # check anew wherever the reason mentions it.
    checked = df.withColumn("reason", reason).select(*captures.columns, F.inline_outer(F.array(F.struct("text", "reason"))))
    return checked.withColumn("accepted", F.col("reason").isNull())


def first_in_file_order(df: DataFrame) -> DataFrame:
    """One row per ``seq``: the first row in file order when copies differ.

    File order is (file path, row index within the file), taken from the
    parquet scan's hidden metadata column, so the choice does not depend on
    how Spark splits or schedules the files.
    """
    cols = [c for c in df.columns if c != "_metadata"]
    order = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
    return (df.groupBy("seq")
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols if c != "seq"]), order).alias("row"))
              .select("seq", "row.*"))


INGEST_COLUMNS = ["seq", "source", "kind", "run_id", "seed_id", "page", "entity_key", "fetched_at",
                  "text", "accepted", "reason"]


def ingest_captures(captures: DataFrame) -> DataFrame:
    """Validated captures, one row per distinct ``seq`` (see :func:`validate_captures`)."""
    return validate_captures(captures).select(*INGEST_COLUMNS)


def capture_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected captures of a tables folder with their reason."""
    captures = spark.read.schema(CAPTURES_SCHEMA).parquet(table_path(base, "captures"))
    return ingest_captures(first_in_file_order(captures.select("*", "_metadata")))


def write_ingested(ingested: DataFrame, accepted_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Write accepted rows partitioned by source and kind, and rejects with their reason."""
    ingested = ingested.persist()
    try:
        (ingested.filter("accepted").drop("accepted", "reason")
         .write.mode(mode).partitionBy("source", "kind").parquet(accepted_path))
        (ingested.filter("NOT accepted").drop("accepted")
         .write.mode(mode).partitionBy("source", "kind").parquet(quarantine_path))
    finally:
        ingested.unpersist()
