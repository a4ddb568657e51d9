"""Licence notices in text, found by their rarest words and the distances between them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.text_arrays import NOT_ALPHANUMERIC, hash_text, text_slices, word_hashes
from listing_lake.session import table_path

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which works state their licence: label, text, and the phrase that must be present.
NOTICES = (
    ("mit", "Released under the MIT License.", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache license version 2 0"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License.", "apache license version 2 0"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License",
     "gnu general public license"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3.",
     "general public license version 3"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0.", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License", "attribution noncommercial 4 0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0.", "cc by 4 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     "mozilla public license v 2 0"),
)
#: How many of a notice's words, the rarest that a file holds, are looked up there, and the share of a notice
#: that must stand in its place.
RARE_WORDS = 8
LEAST_SHARE = 0.6
#: Most characters that a table of notices may hold, since every task gets all of them.
MOST_NOTICE_CHARS = 32 << 20

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def _split(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)[0].tolist()


class NoticeIndex:
    """Postings of licence words: each word with the notices that hold it and its places there.

    ``notices`` are (label, text, key phrase).  Words are looked up from the one that is rarest among the scanned files
    to the commonest.  A notice without a key phrase must stand whole; one without words is left out.
    """

    def __init__(self, notices: Iterable[tuple[str, str, str]], rarity: dict[int, float]):
        split = [(label, _split(text), _split(key or "")) for label, text, key in notices]
        self.notices = [(label, np.array(words, np.uint64), key or words) for label, words, key in split if words]
        self.postings: dict[int, list[tuple[int, np.ndarray, bool]]] = {}
        self.led: dict[int, list[int]] = {}
        for notice, (_, words, key) in enumerate(self.notices):
            for word in np.unique(words).tolist():
                self.postings.setdefault(word, []).append((notice, np.flatnonzero(words == np.uint64(word)), word in key))
            # The key phrase must be present, so its rarest word leads to all files that can hold the notice.
            self.led.setdefault(max(key, key=lambda w: rarity.get(w, 0.0)), []).append(notice)
        self.leads = np.array(sorted(self.led), np.uint64)
        self.vocabulary = np.array(sorted(self.postings), np.uint64)
        self.rank = {w: i for i, w in enumerate(sorted(self.postings, key=lambda w: (-rarity.get(w, 0.0), w)))}

    def find(self, words: np.ndarray) -> dict[str, float]:
        """Labels of the notices in a file, each with the largest share of its words that stand in their places."""
        keys = {notice: at for lead in np.unique(words[np.isin(words, self.leads)]).tolist() for notice in self.led[lead]
                if (at := _places(words, self.notices[notice][2])).size}
        if not keys:
            return {}
        starts: dict[int, list[np.ndarray]] = {notice: [] for notice in keys}
        licence_words = np.flatnonzero(np.isin(words, self.vocabulary))
        held, group = np.unique(words[licence_words], return_inverse=True)
        places = np.split(licence_words[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1])
        for word, at in sorted(zip(held.tolist(), places, strict=True), key=lambda pair: self.rank[pair[0]]):
            for notice, own, in_key in self.postings[word]:
                # The key phrase's words are looked up too, so each of its places is tried.
                if notice in keys and (len(starts[notice]) < RARE_WORDS or in_key):
                    starts[notice].append(np.unique(at[:, None] - own))
        found: dict[str, float] = {}
        for notice, key_at in keys.items():
            label, wanted, _ = self.notices[notice]
            share = _share_in_place(words, wanted, np.unique(np.concatenate([np.zeros(0, np.int64), *starts[notice]])), key_at)
            if share >= LEAST_SHARE and share > found.get(label, 0.0):
                found[label] = share
        return found


def _share_in_place(words: np.ndarray, wanted: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> float:
    """Largest share of a notice's words in their places, over all starts near a place of its key phrase."""
    after = keys[np.minimum(np.searchsorted(keys, starts), len(keys) - 1)]
    starts = starts[(after >= starts) & (after <= starts + len(wanted))]
    in_place = np.zeros(len(starts), np.int64)
    for place, word in enumerate(wanted):
        at = starts + place
        in_place += (at >= 0) & (at < len(words)) & (words[np.clip(at, 0, len(words) - 1)] == word)
    return float(in_place.max(initial=0)) / len(wanted)


def _places(words: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the phrase's words stand one after the other."""
    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == np.uint64(phrase[0]))
    for step, word in enumerate(phrase[1:], 1):
        at = at[words[at + step] == np.uint64(word)]
    return at


def read_notices(table: DataFrame) -> list[tuple[str, str, str]]:
    """The distinct notices of a table with the columns label, text and phrase; rows without label or text are left out.

    Fails if the table holds more than MOST_NOTICE_CHARS.
    """
    notices = table.where("label is not null and text is not null").select("label", "text", "phrase").distinct()
    size = notices.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MOST_NOTICE_CHARS:
        raise ValueError(f"the notices hold {size} characters; at most {MOST_NOTICE_CHARS} can go to every task")
    return sorted((tuple(r) for r in notices.collect()), key=lambda n: (n[0], n[1], n[2] or ""))


def word_rarity(rows: DataFrame, notices: Iterable[tuple[str, str, str]] = NOTICES, text: str = "text") -> dict[int, float]:
    """Inverse document frequency of every notice word over all rows; one number per notice word is gathered."""
    vocabulary = np.unique(np.array([w for _, notice, key in notices for w in _split(f"{notice} {key or ''}")], np.uint64))
    if not len(vocabulary):
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(0)):
                words, starts = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                held = np.flatnonzero(vocabulary[at] == words)
                row = np.searchsorted(starts, held, "right") - 1
                files[:-1] += np.bincount(np.unique(row * len(vocabulary) + at[held]) % len(vocabulary),
                                          minlength=len(vocabulary))
                files[-1] += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(files))), pa.array(files)], ["word", "files"])

    counted = rows.select(f"`{text}`").mapInArrow(count, "word long, files long").groupBy("word").sum("files").collect()
    files = dict(counted)
    total = files.get(len(vocabulary), 0)
    return {int(w): math.log((total + 1) / (files.get(i, 0) + 0.5)) for i, w in enumerate(vocabulary)}


def scan_licenses(rows: DataFrame, key: str = "doc_id", text: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """Licence phrases and notices in every row's whole text.

    ``n_base`` counts all places of a licence phrase, ``first_word`` and ``last_word`` are the outermost of them;
    ``base_labels`` are the licences named so.  ``labels`` adds the notices that are found whole or nearly so and
    ``score`` is the largest share of a notice's words in place (half for a phrase outside any notice, else 0).

    ``notices`` is a table of notices to look for (``read_notices``); without it, NOTICES are.

    A null or empty text has no words and no labels.  Repeated rows are reported each.  An empty table gives an empty
    result.
    """
    known = NOTICES if notices is None else read_notices(notices)
    index = NoticeIndex(known, word_rarity(rows, known, text))
    phrases = [([hash_text(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]
    leads = np.unique(np.concatenate((index.leads, np.array([words[0] for words, _ in phrases], np.uint64))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                words, starts = word_hashes(data, offsets, NOT_ALPHANUMERIC)
                out = [(0, None, None, "", "", 0.0)] * (last - first)
                lead = np.flatnonzero(np.isin(words, leads))
                for row in np.unique(np.searchsorted(starts, lead, "right") - 1).tolist():
                    own = words[starts[row]:starts[row + 1]]
                    named = [(at, label) for phrase, label in phrases for at in _places(own, phrase).tolist()]
                    base, found = {label for _, label in named}, index.find(own)
                    places = [at for at, _ in named]
                    out[row] = (len(named), min(places, default=None), max(places, default=None),
                                ",".join(sorted(base)), ",".join(sorted(base | set(found))),
                                max(found.values(), default=0.5 if base else 0.0))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()), pa.array(np.diff(starts)),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(),
                                                                pa.string(), pa.float64()), strict=True))],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return rows.select(f"`{key}`", f"`{text}`").mapInArrow(scan, RESULT)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or carries a notice of."""
    return scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
