"""Test items of benchmarks inside training text, found with BM25 and block-max WAND."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from listing_lake.llm.text_arrays import NOT_ALPHANUMERIC, text_slices, word_hashes
from listing_lake.session import table_path

K1, B = 1.2, 0.75

#: Items in one index; a larger benchmark is searched index by index, so what a task holds stays bounded.
INDEX_ITEMS = 20_000

#: Items per block of a posting list, each with its own largest weight.
BLOCK = 2

#: Sums of half passages by blocks of items that are held at a time.
REACH_CELLS = 1 << 20

#: Share of an item's own BM25 score that a passage must reach to be compared with it word by word.
LEAST_SCORE = 0.7

#: Share of the five-word shingles of question and answer that must stand in the passage.
LEAST_OVERLAP = 0.75

RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence of an item is its answer; an item of one sentence has none."""
    parts = re.findall(r"[^.?!\n]*[^\s.?!][^.?!\n]*[.?!\n]*", text)
    return ("".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _words(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)[0].tolist()


def overlap(part: list[int], passage: list[int]) -> float:
    """Share of the part's five-word shingles that the passage holds; shorter parts count as one shingle."""
    size = min(5, len(part))
    if not size:
        return 1.0
    held = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
    wanted = {tuple(part[i:i + size]) for i in range(len(part) - size + 1)}
    return len(wanted & held) / len(wanted)


class ItemIndex:
    """Inverted lists of the items' words.  A weight is a word's share of its item's own BM25 score."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = []
        for item, text in items:
            question, answer = map(_words, question_and_answer(text))
            if question or answer:
                self.items.append((item, question, answer))
        counts = [Counter(question + answer) for _, question, answer in self.items]
        files = Counter(word for own in counts for word in own)
        mean = sum(sum(own.values()) for own in counts) / max(len(counts), 1)
        lists = defaultdict(list)
        for number, own in enumerate(counts):
            length = K1 * (1 - B + B * sum(own.values()) / mean)
            weights = {w: math.log(1 + (len(counts) - files[w] + 0.5) / (files[w] + 0.5)) * n * (K1 + 1) / (n + length)
                       for w, n in own.items()}
            total = sum(weights.values())
            for word, weight in weights.items():
                lists[word].append((number, weight / total))
        self.vocabulary = np.array(sorted(lists), np.uint64)
        self.lists = [([n for n, _ in lists[w]], [x for _, x in lists[w]]) for w in self.vocabulary.tolist()]
        self.blocks = [[max(x[i:i + BLOCK]) for i in range(0, len(x), BLOCK)] for _, x in self.lists]
        self.most = np.array([max(x) for _, x in self.lists] + [0.0])
        # Block maxima by item block, for the bound over a whole passage.
        tops: list[dict[int, float]] = []
        for numbers, weights in self.lists:
            own: dict[int, float] = {}
            for number, weight in zip(numbers, weights, strict=True):
                own[number // BLOCK] = max(own.get(number // BLOCK, 0.0), weight)
            tops.append(own)
        self.top_starts = np.concatenate(([0], np.cumsum([len(own) for own in tops]), [0]))
        self.top_starts[-1] = self.top_starts[-2]
        self.top_blocks = np.array([b for own in tops for b in own], np.int64)
        self.top_weights = np.array([w for own in tops for w in own.values()])
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=0)
        # Words that many items share weigh little in each; what all of them can add to any one item is bounded once.
        self.common = np.append(np.array([len(n) for n, _ in self.lists]) * 20 > len(self.items), False)
        shared = np.zeros(len(self.items))
        for word in np.flatnonzero(self.common).tolist():
            np.add.at(shared, self.lists[word][0], self.lists[word][1])
        self.common_most = np.maximum.reduceat(shared, np.arange(0, len(shared), BLOCK)) if len(shared) else shared

    def search(self, words: list[int]) -> list[tuple[int, float]]:
        """All items whose score for these words reaches LEAST_SCORE, by block-max WAND.

        Lists are kept in order of their next item.  The first item at which the largest weights so far reach the
        limit is the pivot: no item before it can qualify.  If the weights of the blocks at the pivot stay below the
        limit, it is passed over unscored.
        """
        found = []
        open_ = [(self.lists[w][0][0], 0, w) for w in words]
        while open_:
            open_.sort()
            reach, pivot = 0.0, None
            for item, _, word in open_:
                reach += self.most[word]
                if reach >= LEAST_SCORE - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                break
            score, block_reach, moved = 0.0, 0.0, []
            for item, at, word in open_:
                numbers = self.lists[word][0]
                while at < len(numbers) and numbers[at] < pivot:
                    at += 1
                if at < len(numbers):
                    moved.append((numbers[at], at, word))
                    if numbers[at] == pivot:
                        block_reach += self.blocks[word][at // BLOCK]
            if block_reach >= LEAST_SCORE - 1e-9:
                score = sum(self.lists[word][1][at] for item, at, word in moved if item == pivot)
                if score >= LEAST_SCORE:
                    found.append((pivot, score))
            open_ = []
            for item, at, word in moved:
                at += item == pivot
                if at < len(self.lists[word][0]):
                    open_.append((self.lists[word][0][at], at, word))
        return found

    def _reachable(self, place: np.ndarray, starts: np.ndarray, first_half: np.ndarray, half: np.ndarray,
                   double: np.ndarray) -> np.ndarray:
        """Passages whose words can reach the limit in some block of items.

        ``half`` is the first half passage of each, ``double`` tells whether it has a second one.  The largest weights
        of each block of items are summed over each half passage, for so many halves at a time that the sums stay small
        however long the text is.
        """
        at = np.flatnonzero((place < len(self.vocabulary)) & ~self.common[place])
        row = np.searchsorted(starts, at, "right") - 1
        half_of = first_half[row] + (at - starts[row]) // self.longest
        blocks = -(-len(self.items) // BLOCK)
        group = max(1, REACH_CELLS // blocks)
        found = []
        for low in range(0, int(half[-1]) + 1 if len(half) else 0, group):
            own = slice(*np.searchsorted(half_of, (low, low + group + 1)))
            first, size = self.top_starts[place[at[own]]], np.diff(self.top_starts)[place[at[own]]]
            picks = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            reach = np.bincount(np.repeat(half_of[own] - low, size) * blocks + self.top_blocks[picks], self.top_weights[picks],
                                minlength=(group + 1) * blocks).reshape(-1, blocks)
            passages = np.arange(*np.searchsorted(half, (low, low + group)))
            bound = reach[half[passages] - low] + np.where(double[passages, None], reach[half[passages] - low + 1], 0.0)
            found.append(passages[(bound + self.common_most).max(axis=1, initial=0.0) >= LEAST_SCORE - 1e-6])
        return np.concatenate(found) if found else np.zeros(0, int)

    def leaks(self, words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, float, float, float, int]]:
        """Items in the rows of a slice: row, item, score, both overlaps, and the passage's first word.

        Every run of twice the longest item's length is a passage; each starts half a passage after the last, so any
        item stands whole in one.  Passages whose words cannot reach the limit in any block of items are not searched.
        """
        if not len(self.vocabulary):
            return []
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        place = np.where(self.vocabulary[place] == words, place, len(self.vocabulary))
        step, sizes = self.longest, np.diff(starts)
        halves = -(-sizes // step)
        first_half = np.cumsum(halves) - halves

        count = np.where(sizes > 0, np.maximum(1, halves - 1), 0)
        row = np.repeat(np.arange(len(count)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[row] + step * number
        end = np.minimum(begin + 2 * step, starts[row + 1])
        half = first_half[row] + number
        open_ = self._reachable(place, starts, first_half, half, halves[row] > 1)
        best: dict[tuple[int, int], tuple[float, float, float, int]] = {}
        for i in open_.tolist():
            own = np.unique(place[begin[i]:end[i]])
            own = own[own < len(self.vocabulary)]
            for number, score in self.search(own.tolist()):
                item, question, answer = self.items[number]
                passage = words[begin[i]:end[i]].tolist()
                overlaps = overlap(question, passage), overlap(answer, passage)
                if min(overlaps) >= LEAST_OVERLAP:
                    key = int(row[i]), item
                    best[key] = max(best.get(key, (0.0,)), (score, *overlaps, int(begin[i] - starts[row[i]])))
        return [(*key, *value) for key, value in best.items()]


def item_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes of all test items, INDEX_ITEMS at a time."""
    part = []
    for row in benchmark.select(f"`{item}`", f"`{text}`").toLocalIterator():
        if row[0] is not None and row[1]:
            part.append((row[0], row[1]))
        if len(part) == INDEX_ITEMS:
            yield ItemIndex(part)
            part = []
    if part:
        yield ItemIndex(part)


def find_leaks(rows: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each pair of a row and a test item that its text holds: question and answer both.

    Every passage of every whole text is a query.  A null or empty text or item holds nothing; repeated rows are
    reported each.  Empty tables give an empty result.
    """
    found = rows.sparkSession.createDataFrame([], RESULT)
    for index in item_indexes(benchmark):
        shared = rows.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).cast(pa.int64())
                for first, _, data, offsets in text_slices(batch.column(1)):
                    leaks = shared.value.leaks(*word_hashes(data, offsets, NOT_ALPHANUMERIC))
                    columns = list(zip(*leaks, strict=True)) or [()] * 6
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([first + row for row in columns[0]], pa.int64())),
                         pa.array(columns[1], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[2:5]),
                         pa.array(columns[5], pa.int64())], names)

        names = [part.split()[0] for part in RESULT.split(", ")]
        found = found.unionByName(rows.select(f"`{key}`", f"`{text}`").mapInArrow(search, RESULT))
    return found


def without_leaks(rows: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose texts hold no test item, with all their columns; no text is moved between tasks."""
    at = rows.columns.index(text)
    for index in item_indexes(benchmark):
        shared = rows.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, _, data, offsets in text_slices(batch.column(at)):
                    leaks = shared.value.leaks(*word_hashes(data, offsets, NOT_ALPHANUMERIC))
                    clean[np.array([first + leak[0] for leak in leaks], int)] = False
                yield batch.filter(pa.array(clean))

        rows = rows.mapInArrow(keep, rows.schema)
    return rows


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
