"""Time helpers: epoch seconds, wall clocks and text dates.

Wall clocks are ``timestamp_ntz`` values in the sites' zone (UTC+8 unless a
job says otherwise).  Conversions are arithmetic on the epoch, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHINA_OFFSET_SECONDS = 8 * 3600
_EPOCH = "1970-01-01 00:00:00"


def epoch_zero() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def as_long(c: Column) -> Column:
    """Whole number from text or number; null when unreadable."""
    return F.coalesce(c.cast("string").try_cast("bigint"),
                      c.cast("string").try_cast("decimal(38,6)").try_cast("bigint"))


def epoch_to_wall(epoch: Column, offset_seconds: int = CHINA_OFFSET_SECONDS) -> Column:
    """Epoch seconds (text or number) to a wall clock ``timestamp_ntz`` at a fixed offset."""
    return F.timestamp_add("SECOND", as_long(epoch) + F.lit(offset_seconds), epoch_zero())


def wall_to_epoch(ts: Column, offset_seconds: int = CHINA_OFFSET_SECONDS) -> Column:
    """Wall clock ``timestamp_ntz`` at a fixed offset to epoch seconds."""
    return F.timestamp_diff("SECOND", epoch_zero(), ts.cast("timestamp_ntz")) - F.lit(offset_seconds)


def wall_seconds(ts: Column) -> Column:
    """Seconds of a wall clock since 1970-01-01 00:00 on the same clock (for differences)."""
    return F.timestamp_diff("SECOND", epoch_zero(), ts.cast("timestamp_ntz"))


def parse_wall(text: Column, *formats: str) -> Column:
    """First format that reads the text, as ``timestamp_ntz``; null when none does."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats])


def parse_date(text: Column, *formats: str) -> Column:
    """First format that reads the text, as ``date``; null when none does."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def as_of_literal(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")
