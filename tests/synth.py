"""Builders for small capture tables whose pages are made up for the tests."""

import datetime as dt
import json

from listing_lake.tables import CAPTURES_SCHEMA

T0 = dt.datetime(2015, 7, 1, 10, 0, 0)


def capture(seq, source, kind, body, run_id=1, seed_id=None, page=0, entity_key=None, url=None, status=200,
            fetched_at=None, charset=None, meta=None):
    if not isinstance(body, (bytes, bytearray)) and body is not None:
        body = (body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)).encode(charset or "utf-8")
    return (seq, source, kind, run_id, seed_id, page, entity_key, url or f"http://{source}.example.com/{seq}", status,
            fetched_at or T0 + dt.timedelta(minutes=seq), charset, body, meta)


def frame(spark, rows):
    return spark.createDataFrame(rows, CAPTURES_SCHEMA)
