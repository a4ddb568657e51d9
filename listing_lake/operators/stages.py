"""User extension points: custom sources and ordered record stages.

A source is added either by a *spec* (a JSON records path plus field paths,
evaluated natively) or by an *extractor* (a Python function from one response
text to any number of records, run over Arrow batches with ``mapInPandas``).
Record stages are DataFrame transforms applied in priority order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listing_lake.sources.captures import decoded_text, one_per_seq, unwrap_call


@dataclass
class SourceSpec:
    """A JSON source: records at ``records_path`` and output fields at paths inside each record."""

    source: str
    kind: str | None
    records_path: str
    fields: dict = field(default_factory=dict)


def _texts(captures: DataFrame, source: str, kind: str | None) -> DataFrame:
    df = captures.filter((F.col("source") == source) & (F.col("status") == 200))
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    return one_per_seq(df.select("seq", unwrap_call(decoded_text()).alias("text")))


def run_spec(captures: DataFrame, spec: SourceSpec) -> DataFrame:
    """Records of a spec source: one row per element at ``records_path``, fields by JSON path."""
    pages = _texts(captures, spec.source, spec.kind)
    recs = pages.select("seq", F.posexplode(F.from_json(F.get_json_object("text", spec.records_path),
                                                        "ARRAY<STRING>")).alias("position", "rec"))
    return recs.select("seq", "position",
                       *[F.get_json_object("rec", path).alias(name) for name, path in spec.fields.items()])


def run_extractor(captures: DataFrame, source: str, kind: str | None,
                  extractor: Callable[[str], list], schema: str) -> DataFrame:
    """Records of a custom extractor: ``extractor(text)`` returns dicts with the ``schema`` fields.

    Output rows carry the capture's ``seq`` and the record's ``position``.
    """
    pages = _texts(captures, source, kind)
    fields = captures.sparkSession.createDataFrame([], schema).schema.fields
    out_schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("position", T.IntegerType())]
                              + list(fields))
    names = [f.name for f in out_schema.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for seq, text in zip(pdf["seq"], pdf["text"]):
                if text is None:
                    continue
                for i, rec in enumerate(extractor(text) or []):
                    rows.append({"seq": int(seq), "position": i, **{k: rec.get(k) for k in names[2:]}})
            yield pd.DataFrame(rows, columns=names)

    return pages.mapInPandas(run, out_schema)


def apply_stages(df: DataFrame, stages) -> DataFrame:
    """Apply ``(priority, transform)`` stages in ascending priority; each sees the previous output."""
    out = df
    for _priority, stage in sorted(stages, key=lambda s: s[0]):
        out = out.transform(stage)
    return out
