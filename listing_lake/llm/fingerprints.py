"""Merkle trees of documents: pieces, paragraphs, sections and a root."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.llm.text_arrays import SPACE, hash_spans, mix, spans, text_slices
from listing_lake.session import table_path

RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, removed_paragraphs array<int>, added_paragraphs array<int>")

#: Texts hashed together.
GROUP = 256


def _closed(values: np.ndarray, groups: np.ndarray, one_in: int) -> np.ndarray:
    """Number the runs of values within each group; one value in ``one_in``, by its own hash, ends a run.

    So an edit moves no run's borders but its own.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    ends = (values >> np.uint64(20)) % np.uint64(one_in) == 0
    return np.concatenate(([0], np.cumsum(ends[:-1] | (groups[1:] != groups[:-1]))))


def _parents(values: np.ndarray, parent: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each parent's children in order, and their number."""
    sizes = np.bincount(parent, minlength=count)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    total = np.zeros(count, np.uint64)
    np.add.at(total, parent, mix(values + mix(place.astype(np.uint64) + np.uint64(1))))
    return mix(total + sizes.astype(np.uint64)), sizes


def merkle_trees(texts: list[str]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Fingerprint, sorted leaf hashes and leaf weights (in words) of each text.

    Leaves are runs of about four words, which paragraphs (lines) and sections (runs of about four paragraphs) hold.
    The fingerprint lists root, sections, paragraphs and leaves, separated by dots, in hexadecimal; sections and
    paragraphs carry their number of children, so the tree can be walked from the root down.  Texts that differ in any
    byte, white space and empty lines included, have different roots.
    """
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        count = len(offsets) - 1
        starts, ends, first = spans(data, offsets, SPACE)
        words = hash_spans(data, starts, ends)
        line_ends = np.flatnonzero(data == 10)
        row = np.repeat(np.arange(count), np.diff(first))
        line = np.searchsorted(line_ends, starts) + row  # a line's number; rows start new lines
        leaf = _closed(words, line, 4)
        leaf_at = np.flatnonzero(np.diff(leaf, prepend=-1))
        leaves, weights = _parents(words, leaf, len(leaf_at))
        # Every line is a paragraph, and its exact bytes, white space included, are part of its hash.
        exact = hash_spans(data, np.sort(np.concatenate((offsets[:-1], line_ends + 1))),
                           np.sort(np.concatenate((line_ends, offsets[1:]))))
        paragraphs, paragraph_sizes = _parents(leaves, line[leaf_at], len(exact))
        paragraphs = mix(paragraphs + mix(exact))
        paragraph_row = np.repeat(np.arange(count), np.diff(np.searchsorted(line_ends, offsets)) + 1)
        section = _closed(paragraphs, paragraph_row, 4)
        section_at = np.flatnonzero(np.diff(section, prepend=-1))
        sections, section_sizes = _parents(paragraphs, section, len(section_at))
        section_row = paragraph_row[section_at]
        roots, _ = _parents(sections, section_row, count)

        def node(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return np.stack((hashes >> np.uint64(32), sizes.astype(np.uint64)), 1).astype(">u4")

        levels = [roots.astype(">u8"), node(sections, section_sizes), node(paragraphs, paragraph_sizes),
                  (leaves >> np.uint64(32)).astype(">u4")]
        cuts = [np.arange(count + 1)] + [np.searchsorted(rows, np.arange(count + 1))
                                         for rows in (section_row, paragraph_row, row[leaf_at])]
        for i in range(count):
            own = slice(cuts[3][i], cuts[3][i + 1])
            out.append((".".join(level[cut[i]:cut[i + 1]].tobytes().hex()
                                 for level, cut in zip(levels, cuts, strict=True)), leaves[own], weights[own]))
    return out


def likeness(a: tuple[str, np.ndarray, np.ndarray], b: tuple[str, np.ndarray, np.ndarray]) -> float:
    """Share of words, from 0 to 1, that stand in leaves which both trees hold; 1 if the roots are equal."""
    if a[0] == b[0]:
        return 1.0
    total = int(a[2].sum() + b[2].sum())
    if not total:
        return 1.0
    hashes, place = np.unique(np.concatenate((a[1], b[1])), return_inverse=True)
    left = np.bincount(place[:len(a[1])], a[2], len(hashes))
    right = np.bincount(place[len(a[1]):], b[2], len(hashes))
    return float(2 * np.minimum(left, right).sum() / total)


def _nodes(level: str) -> list[tuple[str, int]]:
    """Hash (with the number of children) and number of children of each node of a level."""
    return [(level[i:i + 16], int(level[i + 8:i + 16], 16)) for i in range(0, len(level), 16)]


def _equal_ends(a: list, b: list) -> tuple[int, int]:
    """How many values two lists share at their start, and how many of the others at their end."""
    most = min(len(a), len(b))
    first = next((i for i in range(most) if a[i] != b[i]), most)
    return first, next((i for i in range(most - first) if a[-1 - i] != b[-1 - i]), most - first)


def paragraph_edits(a: str, b: str) -> tuple[list[int], list[int]]:
    """Paragraphs (lines, from 0) to remove from ``a``, and those of ``b`` to put in, to turn ``a`` into ``b``.

    Both are fingerprints.  Sections that are equal at both ends are not opened.  The paragraphs between them that occur
    in both texts in the same order stay; one that moved is removed at its old place and put in at its new one.
    """
    if a == b:
        return [], []
    (_, sections, paragraphs, _), (_, other_sections, other_paragraphs, _) = a.split("."), b.split(".")
    sides = [_nodes(sections), _nodes(other_sections)]
    first, last = _equal_ends(*sides)
    skipped = [(sum(n for _, n in side[:first]), sum(n for _, n in side[len(side) - last:])) for side in sides]
    own, other = ([(level[i:i + 16]) for i in range(16 * low, len(level) - 16 * high, 16)]
                  for level, (low, high) in zip((paragraphs, other_paragraphs), skipped, strict=True))
    start, end = _equal_ends(own, other)
    places: dict[str, list[int]] = {}
    for i in range(len(own) - end - 1, start - 1, -1):
        places.setdefault(own[i], []).append(i)
    pairs = [(places[p].pop(), j) for j, p in enumerate(other[start:len(other) - end], start) if places.get(p)]

    # The longest run of pairs that ascend on both sides: tails[n] ends the best run of n + 1 pairs.
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, (i, _) in enumerate(pairs):
        n = bisect_left(tails, i)
        before.append(ends[n - 1] if n else -1)
        tails[n:n + 1], ends[n:n + 1] = [i], [at]
    at, kept, other_kept = ends[-1] if ends else -1, set(), set()
    while at >= 0:
        kept.add(pairs[at][0])
        other_kept.add(pairs[at][1])
        at = before[at]
    return ([skipped[0][0] + i for i in range(start, len(own) - end) if i not in kept],
            [skipped[1][0] + j for j in range(start, len(other) - end) if j not in other_kept])


def fingerprint_edits(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness and that to the next text.

    ``removed_paragraphs`` and ``added_paragraphs`` locate the edit (``paragraph_edits``).

    The edit replaces the last third of a text's code points by the first as many of the next row's, in descending
    order of ``key``; the last row is followed by the first.  Rows are dealt into ranges of ``key``, and each range
    also gets the one row that follows its last, so each text is moved once and neighbours meet in one task.

    A null text counts as empty.  Rows with a null key are left out; of rows with the same key each is kept, next to
    each other.  A single row follows itself.  An empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
                       ).where("key is not null")
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    part = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda c: F.col("key") > c))
    ends = rows.groupBy(part.alias("part")).agg(F.max("key").alias("top")).orderBy("part").collect()
    # The row after a range's last one has the largest key of the range below; below the lowest comes the highest.
    guest_of = {ends[i - 1]["top"]: ends[i]["part"] for i in range(len(ends))}
    guests = F.create_map(*[F.lit(x) for pair in guest_of.items() for x in pair]) if guest_of else F.create_map()
    home = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(guests.cast("map<bigint, int>")[F.col("key")].alias("part"), F.lit(True).alias("guest"))
    dealt = (rows.select("key", "text", F.explode(F.array(home, guest)).alias("to")).where("to.part is not null")
             .select("to.part", "to.guest", "key", "text")
             .repartition(ranges, "part").sortWithinPartitions("part", "guest", F.desc("key")))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of() -> Iterator[tuple[int, bool, int, str]]:
            for batch in batches:
                for low in range(0, len(batch), GROUP):
                    yield from zip(*(c.to_pylist() for c in batch.slice(low, GROUP).columns), strict=True)

        def made(held: list[tuple[int, bool, int, str]]) -> pa.RecordBatch:
            """Results for all held rows but those whose follower is still to come."""
            texts, edited = [r[3] for r in held], []
            for (_, _, _, own), (_, _, _, following) in zip(held, held[1:], strict=False):
                third = len(own) // 3
                edited.append(own[:len(own) - third] + following[:third])
            own, other = merkle_trees(texts), merkle_trees(edited)
            out = [(a[2], len(a[3]), hashlib.sha256(e.encode()).hexdigest(), own[i][0], other[i][0],
                    likeness(own[i], other[i]), likeness(own[i], own[i + 1]), *paragraph_edits(own[i][0], other[i][0]))
                   for i, (a, b, e) in enumerate(zip(held, held[1:], edited, strict=False))
                   if a[0] == b[0] and not a[1]]
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema)

        held: list[tuple[int, bool, int, str]] = []
        for row in rows_of():
            if not row[1] or not held or not held[-1][1]:  # of guests with the same key one is enough
                held.append(row)
            if len(held) > GROUP or sum(len(r[3]) for r in held[-2:]) > 1 << 20:
                yield made(held)
                held = held[-1:]
        if len(held) > 1:
            yield made(held)

    names = [part.split()[0] for part in RESULT.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(n, types[part.split()[1]]) for n, part in zip(names, RESULT.split(", "), strict=True)])
    return dealt.mapInArrow(trees, RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return fingerprint_edits(spark.read.parquet(table_path(tables_dir, "documents")))
