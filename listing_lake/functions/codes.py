"""Code tables and classification rules stated as literal values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Employment terms and their codes, in the order they are tested (longer terms
# first so that "Contract-to-Perm" is not read as "Contract").
EMPLOYMENT_TERMS = [
    ("Contract-to-Perm", 8),
    ("Temp-to-Perm", 9),
    ("Full Time", 1),
    ("Part Time", 2),
    ("Permanent", 3),
    ("Temporary", 4),
    ("Contract", 5),
    ("Internship", 6),
    ("Freelance", 7),
]

# Review score words and their scores (five-point scale).
REVIEW_SCORES = {"很不满意": 1, "不满意": 2, "一般": 3, "满意": 4, "很满意": 5}

# Chinese numerals one to nine, for "N年" (N years ago).
CHINESE_DIGITS = {"一": 1, "二": 2, "三": 3, "四": 4, "五": 5, "六": 6, "七": 7, "八": 8, "九": 9}


def employment_type(term: Column, default: int = 1) -> Column:
    """First listed term contained (case-sensitive) in the text gives the code."""
    expr = None
    for word, code in EMPLOYMENT_TERMS:
        cond = F.coalesce(F.contains(term, F.lit(word)), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def review_score(word: Column, default: int = 3) -> Column:
    """Exact word match to a score; anything else gives the default."""
    lookup = F.create_map(*[x for k, v in REVIEW_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, word), F.lit(default))


def flag_not_zero(c: Column) -> Column:
    """True when a present value is not the text '0'."""
    return F.coalesce(c != F.lit("0"), F.lit(False))


def flag_is_one(c: Column) -> Column:
    return F.coalesce(c == F.lit("1"), F.lit(False))
