"""Places of passwords, keys and other random strings in text."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listing_lake.llm.tables import saved
from listing_lake.session import table_path

#: Known forms of secrets: kind, pattern, and which group must have how many characters.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = [form[0] for form in FORMS] + ["random"]

#: Unbroken strings, which may be keys of any other form.  An even draw of four characters is worth less than the
#: evidence that the lowest possible cut asks for.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{5,}+"

#: Letters of about the same frequency in English text, with the percentage of each.
LETTER_PERCENT = (("eta", 10.0), ("oinshr", 6.6), ("dlcumwfgy", 2.77), ("pbvk", 1.28), ("jxqz", 0.1))
#: Likelihood of each character of a number, and of each mark between words.
DIGIT, MARK = 0.1, 0.25
#: Likelihood that an ordinary name goes on with a word, a number or a mark where another of them could go on.
NEW_PART = 0.03
#: Where such parts begin.  Small letters follow a capital or a mark as a matter of course.
PART = r"(?<![A-Z])[A-Z]|(?<![A-Za-z+/_-])[a-z]|(?<![0-9])[0-9]|(?<![+/_-])[+/_-]"

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
UPPER = LOWER.upper()
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = (
    ("[0-9a-f]+", DIGITS + "abcdef"), ("[0-9A-F]+", DIGITS + "ABCDEF"), ("[a-z]+", LOWER), ("[A-Z]+", UPPER),
    ("[A-Z2-7]+", UPPER + "234567"), ("[a-z2-7]+", LOWER + "234567"), ("[a-z0-9]+", LOWER + DIGITS),
    ("[A-Z0-9]+", UPPER + DIGITS), ("[A-Za-z]+", UPPER + LOWER), ("[A-Za-z0-9]+", UPPER + LOWER + DIGITS))
BASE64 = UPPER + LOWER + DIGITS + "+/"
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"

#: 99.9th percentile of the sum of three squared standard normal deviates.
BATTERY_LIMIT = 16.27


def _may_hold(text: Column, kind: str) -> Column:
    """Whether the costlier search for spans of this kind can find any."""
    if kind == "assign":
        return (text.contains("=") | text.contains(":")) & text.rlike("(?i)passw|secret|token|api_?key")
    if kind == "access":
        return text.contains("AKIA")
    return text.rlike("[0-9a-f]{24}")


def spans_of(text: Column, pattern: str, group: int, when: Column, wanted_if: Callable[[Column], Column]) -> Column:
    """The wanted matches from left to right as (start, end, value), in code points; ``value`` is the wanted group.

    Rows for which ``when`` is false have none.  ``wanted_if`` judges each value.

    The pieces between the matches and the matches themselves alternate, so their lengths give the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    wanted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), wanted.alias("value"))
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")
    folded = F.aggregate(
        F.filter(parts, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("at"),
            F.when(wanted_if(p["value"]), F.concat(done["found"], F.array(F.struct(
                (done["at"] + F.length(p["gap"])).alias("start"),
                (done["at"] + F.length(p["gap"]) + F.length(p["hit"])).alias("end"),
                p["value"].alias("value"))))).otherwise(done["found"]).alias("found")),
        lambda done: done["found"])
    return F.when(when, folded).otherwise(empty)


def _counts(token: Column) -> Column:
    """Each distinct character of the token with its number of occurrences."""
    return F.transform(F.array_distinct(F.split(token, "")), lambda c: F.struct(
        c.alias("char"), (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double").alias("count")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _squared_deviates(token: Column, alphabet: Column) -> Column:
    """Sum of squared deviates of three tests that the characters are drawn evenly and independently.

    Chi-squared: how evenly the alphabet's characters occur.  Runs: how often neighbours change between the
    alphabet's halves.  Serial correlation: whether a character's place in the alphabet follows its neighbour's.
    """
    k, n = F.length(alphabet), F.length(token)
    squares = _total(F.transform(_counts(token), lambda c: c["count"] * c["count"]))
    even = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
    values = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    pairs = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: a * b)
    runs = (F.size(F.filter(pairs, lambda p: p < 0)) - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = _total(pairs) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    return even * even + runs * runs + serial * serial


def _plain(token: Column) -> Column:
    """The token's drawn characters: without a UUID's hyphens, and in the usual form of base64."""
    return F.when(token.rlike(UUID), F.replace(token, F.lit("-"), F.lit(""))).otherwise(F.translate(token, "-_", "+/"))


def _bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often the result names it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def _unusual(least: float) -> str:
    """Pattern of the strings but for words whose letters are too common to reach a surprise of ``least``.

    One of the letters of middling frequency adds at most 1.1 to a word's surprise, and the common ones lower it.
    """
    common, middling = (f"[{letters}]" for letters in ("etaoinshr", "dlcumwfgypbvk"))
    word = f"[A-IK-PR-WY]?(?:{common}*+{middling}){{0,{int(least / 1.11)}}}+{common}*+(?![A-Za-z0-9+/_-])"
    return STRING.replace(")[", f")(?!{word})[", 1)


def _alphabet(token: Column) -> Column:
    """The smallest alphabet that holds all characters of the token."""
    (pattern, first), *others = ALPHABETS
    found = F.when(token.rlike(f"^{pattern}$"), first)
    for pattern, alphabet in others:
        found = found.when(token.rlike(f"^{pattern}$"), alphabet)
    return found.otherwise(BASE64)


def _surprise(token: Column, alphabet: Column) -> Column:
    """Log likelihood ratio of an even draw from the alphabet against an ordinary name; it grows with the length.

    A name consists of words in either case, numbers and marks.  A number alone is no evidence: its digits are as even
    as a key's.
    """
    classes = [*LETTER_PERCENT, (DIGITS, 100 * DIGIT), ("+/_-", 100 * MARK)]
    signs = {c: str(i) for i, (characters, _) in enumerate(classes) for c in characters}
    signed = F.translate(F.lower(token), "".join(signs), "".join(signs.values()))
    ordinary = (F.regexp_count(token, F.lit(PART)) - 1) * math.log(NEW_PART)
    for i, (_, percent) in enumerate(classes):
        count = F.length(token) - F.length(F.replace(signed, F.lit(str(i)), F.lit("")))
        ordinary = ordinary + count * math.log(percent / 100)
    return -F.length(token) * F.log(F.length(alphabet).cast("double")) - ordinary


def random_strings(text: Column, least: float) -> Column:
    """How many strings were ``tried``, and as ``found`` those with a surprise of ``least`` or more: (start, end, surprise).

    The surprise is null if the string fails the tests for the encoding it looks like.
    """
    def surprise(token: Column) -> Column:
        return _bound(_plain(token), lambda plain: _bound(_alphabet(plain), lambda alphabet: _surprise(plain, alphabet)))

    def judged(span: Column) -> Column:
        even = _bound(_plain(span["value"]), lambda plain: _bound(
            _alphabet(plain), lambda alphabet: _squared_deviates(plain, alphabet) <= BATTERY_LIMIT))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.when(even, surprise(span["value"])).alias("surprise"))

    return F.struct(F.regexp_count(text, F.lit(STRING)).alias("tried"), F.transform(
        spans_of(text, _unusual(least), 0, F.lit(True), lambda token: surprise(token) >= least), judged).alias("found"))


def _known(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    hits = spans_of(text, pattern, group, _may_hold(text, kind), lambda value: F.length(value) >= least)
    return F.transform(hits, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def scan_secrets(rows: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """Spans of secrets in every row's whole text: ``key``, ``base`` and ``random`` as (kind, start, end).

    ``base`` holds the known forms.  ``random`` holds further strings that look like keys: among all such strings of
    the table, at most ``false_share`` of those reported are expected to be ordinary names.  A string's evidence is the
    likelihood ratio against ordinary names, so short strings need a purer draw than long ones.  The cut is the
    lowest at which the ratio exceeds tried / (false_share * reported), which holds for dependent strings too.

    A null or empty text has no spans.  Repeated rows are reported each.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = F.concat(*[_known(body, *form) for form in FORMS])
    # No cut is lower than the one at which all strings are reported.
    drawn = random_strings(body, -math.log(false_share))
    spans = saved(rows.select(F.col(f"`{key}`").alias(key), base.alias("base"), drawn.alias("drawn")))

    # Strings that fail the tests have no surprise; they count as tried, at the lowest level.
    surprise = F.coalesce("t.surprise", F.lit(-1.0))
    levels = spans.select(F.explode("drawn.found").alias("t")).groupBy(
        F.floor(F.greatest(F.least(surprise, F.lit(1000.0)), F.lit(-1.0))).alias("level")).count()
    tried = spans.agg(F.sum("drawn.tried")).first()[0] or 0
    down = Window.orderBy(F.desc_nulls_last("level"))
    cut = (levels.select("level", F.sum("count").over(down).alias("reported"))
           .where(F.col("level") >= F.log(F.lit(tried) / (F.lit(false_share) * F.col("reported"))))
           .agg(F.min("level")).first()[0])
    least = F.lit(math.inf if cut is None else float(cut))

    def reported(span: Column) -> Column:
        known = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return (span["surprise"] >= least) & ~known

    return spans.select(key, "base", F.transform(F.filter("drawn.found", reported), lambda s: F.struct(
        F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("random"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind."""
    order = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and all spans."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return scan_secrets(documents).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "random")).alias("spans"))
