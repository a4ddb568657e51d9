"""Byte-level BPE over whole tables, by an index of where each symbol pair occurs."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from listing_lake.session import table_path

#: How byte-level BPE splits text before merging: contractions, words, numbers, other signs and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Splitting never joins text across a space before a sign, so texts are cut there first and each distinct unit is
#: split once.  Texts with a space before other white space are split whole.
SPACED = " [\\s\\v\\x{1c}-\\x{1f}\\x{85}\\pZ]"

#: Bytes of text worked through together.
TEXT_BYTES = 16 << 20


def gather(flat: np.ndarray, begin: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``flat`` one after the other, and where each starts; run i is begin[i] to begin[i + 1]."""
    sizes = begin[picks + 1] - begin[picks]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.repeat(begin[picks] - starts[:-1], sizes) + np.arange(starts[-1])], starts


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encodes and decodes with a vocabulary file's merges and special tokens."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            token_bytes[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.byte_starts = np.concatenate(([0], np.cumsum(list(map(len, token_bytes)))))
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                           or r"(?!)")
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([[ids[a], ids[b], ids[a + b]] for a, b in merges], np.int64)
        self.merges = pairs
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and where each piece starts in it.

        ``places`` maps the rank of every pair that occurs to all its positions.  Ranks are applied in ascending
        order: a merge makes new pairs only with its own new symbol, whose merges rank later.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        count = len(symbols)
        symbols = np.append(symbols, -1)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        after[starts[1:] - 1] = count  # the last entry stands for the end of any piece
        before[starts[:-1]] = count
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self._ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at) > 1:
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                groups = zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts), strict=True)
            else:
                groups = zip(ranks.tolist(), [at], strict=False)
            for rank, own in groups:
                if rank in places:
                    places[rank].append(own)
                else:
                    places[rank] = [own]
                    heapq.heappush(waiting, rank)

        add(np.arange(count))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right, merged = self.merges[rank].tolist()
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                at = self._apart(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at] = merged
            symbols[gone] = -1
            after[at] = following
            inner = following < count
            before[following[inner]] = at[inner]
            previous = before[at]
            add(np.concatenate((previous[previous < count], at[inner])))
        kept = symbols[:-1] >= 0
        return symbols[:-1][kept].astype(np.uint32), np.concatenate(([0], np.cumsum(kept)))[starts]

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs of equal symbols that overlap, every other one from the left."""
        kept, taken = [], -1
        for place, following in zip(at.tolist(), after[at].tolist(), strict=True):
            if place != taken:
                kept.append(place)
                taken = following
        return np.array(kept, np.int64)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all units in one array, and where each unit starts in it."""
        used, ends = [], [0]
        for unit in units:
            used += self._pieces(unit) if self.special_split.search(unit) else SPLIT.findall(unit)
            ends.append(len(used))
        coded = pa.array(used, pa.large_string()).dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        ids, begin = self.merge([p.encode() for p in pieces])
        picks = coded.indices.to_numpy().astype(np.int64)
        for special, token in self.special.items():
            if special in pieces:  # no ordinary piece looks like one, and it is a token of its own
                ids, begin = np.append(ids, np.uint32(token)), np.append(begin, len(ids) + 1)
                picks[picks == pieces.index(special)] = len(begin) - 2
        flat, starts = gather(ids, begin, picks)
        return flat, starts[np.array(ends)]

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text that may hold special tokens."""
        out, done = [], 0
        for match in self.special_split.finditer(text):
            out += [*SPLIT.findall(text, done, match.start()), match[0]]
            done = match.end()
        return out + SPLIT.findall(text, done)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text starts in it."""
        whole = pc.match_substring_regex(texts, SPACED)
        for special in self.special:  # a text with a special token is split whole too
            whole = pc.or_(whole, pc.match_substring(texts, special))
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = parts.flatten().dictionary_encode()
        opening = np.zeros(len(coded), bool)
        first = parts.offsets.to_numpy()
        opening[first[:-1]] = True
        distinct = len(coded.dictionary)
        picks = coded.indices.to_numpy().astype(np.int64) + distinct * opening
        held = np.flatnonzero(np.bincount(picks, minlength=2 * distinct))
        words = coded.dictionary.to_pylist()
        units = [words[i - distinct] if i >= distinct else " " + words[i] for i in held.tolist()]
        picks = np.searchsorted(held, picks)
        whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        picks[first[whole]] = len(units) + np.arange(len(whole))
        units += texts.take(pa.array(whole)).to_pylist()
        flat, starts = gather(*self._encode_units(units), picks)
        return flat, starts[first]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[str]:
        """Texts of token ids; bytes that are no valid UTF-8 become replacement characters."""
        for low in range(0, len(starts) - 1, 200):
            cuts = starts[low:low + 201]
            data, begin = gather(self.bytes, self.byte_starts, ids[cuts[0]:cuts[-1]].astype(np.int64))
            places = begin[cuts - cuts[0]].tolist()
            data = data.tobytes()
            for start, end in zip(places, places[1:], strict=False):
                yield data[start:end].decode("utf-8", "replace")


def tokenize(rows: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every row's whole text and decode it again: ``key``, ``ids`` (array of int) and ``decoded``.

    A null or empty text has no tokens and decodes to an empty text.  A special token's string in a text becomes that
    token.  Repeated rows are encoded each.  An empty table gives an empty result.
    """
    return _tokenized(rows, vocabulary_file, key, text, f"`{key}` long, ids array<int>, decoded string",
                      lambda ids, starts, decoded: (
                          pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))),
                          pa.array(decoded, pa.string())))


def _tokenized(rows: DataFrame, vocabulary_file: str, key: str, text: str, schema: str, columns) -> DataFrame:
    pairs = rows.sparkSession.sparkContext.broadcast(BytePairs(vocabulary_file))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string())
            ends, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
            while first < len(texts):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + TEXT_BYTES, "right")))
                ids, starts = pairs.value.encode(texts.slice(first, last - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()),
                     *columns(ids, starts, pairs.value.decode(ids, starts))], names)
                first = last

    names = [part.split()[0].strip("`") for part in schema.split(", ")]
    return rows.select(f"`{key}`", f"`{text}`").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of the text that they decode to."""
    def digests(ids: np.ndarray, starts: np.ndarray, decoded: Iterator[str]) -> tuple[pa.Array, ...]:
        data = ids.astype("<u4").tobytes()
        cuts = (starts * 4).tolist()
        return (pa.array(np.diff(starts), pa.int64()),
                pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)],
                         pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string()))

    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return _tokenized(spark.read.parquet(table_path(tables_dir, "documents")), vocabulary_file, "doc_id", "text",
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
