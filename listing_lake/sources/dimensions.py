"""Lookup tables kept as text: ``code#name`` lines and exported ``prefix.key -> a#b#c`` pairs.

Crawlers often keep small lookups in key-value stores or flat files.  These
readers turn such text into typed lookup tables with native string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_SEPARATOR = "\t"


def parse_coded_lines(lines: DataFrame, columns, text_col: str = "value", sep: str = "#") -> DataFrame:
    """``code#name#...`` lines to columns; missing parts are ''; blank lines are skipped."""
    parts = F.split(F.col(text_col), sep, -1)
    t = lines.filter(F.trim(F.col(text_col)) != "")
    return t.select(*[F.coalesce(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(c)
                      for i, c in enumerate(columns)])


def parse_exported_pairs(lines: DataFrame, prefix: str, key_col: str, columns, text_col: str = "value",
                         pair_sep: str = PAIR_SEPARATOR, sep: str = "#") -> DataFrame:
    """Exported ``prefix.key<TAB>a#b#c`` pairs to a table ``key_col, columns...``.

    Only keys under ``prefix`` are kept; the prefix is stripped from the key.
    """
    key = F.substring_index(F.col(text_col), pair_sep, 1)
    value = F.substring(F.col(text_col), F.length(key) + F.length(F.lit(pair_sep)) + 1, 1 << 30)
    lead = prefix + "."
    kept = lines.filter(key.startswith(lead)).select(
        F.substring(key, len(lead) + 1, 1 << 30).alias(key_col), value.alias("_v"))
    parts = F.split(F.col("_v"), sep, -1)
    return kept.select(key_col, *[F.coalesce(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(c)
                                  for i, c in enumerate(columns)])


def read_dimension(spark: SparkSession, path: str, columns, prefix: str | None = None,
                   key_col: str = "key") -> DataFrame:
    """Read lookup text files: exported pairs when ``prefix`` is given, else ``code#name`` lines."""
    lines = spark.read.text(path)
    if prefix is None:
        return parse_coded_lines(lines, columns)
    return parse_exported_pairs(lines, prefix, key_col, columns)
