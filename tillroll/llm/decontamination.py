"""Finding benchmark items inside training documents, word for word or slightly changed.

For every item, windows of the item's own size slide over a document. A window
and an item are compared by SimHash: the 64 bits are cut into eight blocks of
eight, and if two fingerprints differ in at most 23 bits, some block differs in
at most two. So an index of each item's blocks, with up to two bits flipped,
finds every fingerprint within that radius. What it finds is verified by the
exact weighted similarity of word shingles.

Windows that share no shingle with any item have similarity zero and are not
fingerprinted; that leaves a few per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import keep_rows, numbered_words, text_groups

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 23
# Item text that one pass over the documents carries to every task.
PASS_BYTES = 16_000_000

_PUNCTUATION = r"""[!-/:-@\[-`{-~\s]+"""
_FLIPS = np.array([v for v in range(256) if v.bit_count() <= 2], np.int64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """One row per document row and item found in it: doc_id, item_id, similarity, first_word, n_words.

    Texts are lower-cased, and ASCII punctuation counts as white space. The
    similarity of a window is the sum of the smaller over the sum of the larger
    shingle counts; the best window of each item is reported, the first of
    equals. A document shorter than an item is one window. An item under five
    words is one shingle, so it is found wherever its words follow each other.
    Null and empty texts neither hold nor match anything;
    null ids are kept. Other columns are not read.

    Items travel to every task, at most about ``pass_bytes`` of them at once: a
    larger benchmark takes several passes over the documents.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    parts = _item_parts(items, item_id, item_text, pass_bytes)
    return reduce(DataFrame.unionByName, [_scan(rows, some, min_similarity) for some in parts])


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The rows in which :func:`find_leaks` finds no item, with all their columns."""
    for some in _item_parts(items, item_id, item_text, pass_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndexSource(some, min_similarity))

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            marks = np.ones(len(texts), bool)
            marks[[row for row, *_ in shared.value.index.search(texts)]] = False
            return marks

        docs = keep_rows(docs, text_column, clean)
    return docs


def _item_parts(items: DataFrame, item_id: str, item_text: str, pass_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items with a text, in parts of about ``pass_bytes``; one empty part if there are none."""
    benchmark = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).filter(
        "text is not null"
    )
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // pass_bytes) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for number in range(passes):
        yield sorted(
            ((row.item_id, row.text) for row in benchmark.filter(part == number).distinct().collect()),
            key=lambda item: (item[0] is not None, item[0] or 0, item[1]),
        )


@dataclass
class ItemIndexSource:
    """Items on their way to the tasks; each Python worker builds their index once."""

    items: list[tuple[int, str]]
    min_similarity: float

    @cached_property
    def index(self) -> ItemIndex:
        return ItemIndex(self.items, self.min_similarity)


def _scan(rows: DataFrame, items: list[tuple[int, str]], min_similarity: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(ItemIndexSource(items, min_similarity))

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value.index
        for batch in batches:
            at = 0
            out = []
            for group in text_groups(batch.column(1)):
                out += [(batch.column(0)[at + row].as_py(), *hit) for row, *hit in index.search(group)]
                at += len(group)
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
            )

    return rows.mapInArrow(leaks, "doc_id long, item_id long, similarity double, first_word long, n_words long")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in a row, and where each text's words start."""
    plain = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, " "), characters=" ")
    numbers, words, offsets = numbered_words(pc.split_pattern(plain, " "))
    # Python's hash of a word is the same throughout one worker, which is all that is needed.
    by_word = np.fromiter((hash(word) for word in words.to_pylist()), np.int64, len(words)).view(np.uint64)
    return by_word[numbers], offsets


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of the ``size`` words from each word on.

    Near a text's end it covers words of the next one; callers leave those out.
    """
    hashed = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    mixed = np.zeros(len(words), np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashed[k : k + len(words)]) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def simhashes(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` neighbouring shingles."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits((sums[size:] - sums[:-size]) * 2 > size, axis=1).view(">u8").ravel().astype(np.uint64)


class ItemIndex:
    """Benchmark items by fingerprint blocks, with what is needed to verify a hit."""

    def __init__(self, items: list[tuple[int, str]], min_similarity: float) -> None:
        self._least = min_similarity
        self._ids = [item for item, _ in items]
        words, offsets = word_hashes(pa.array([text for _, text in items], pa.large_string()))
        hashes = shingle_hashes(words)
        self._words = np.diff(offsets)
        # Items of fewer words than a shingle are one shingle of their own size.
        self._short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self._counts: dict[int, dict[int, int]] = {}
        self._prints = np.zeros(len(items), np.uint64)
        self._blocks: dict[tuple[int, int], list[int]] = defaultdict(list)
        owners = []
        for i, (first, n_words) in enumerate(zip(offsets, self._words)):
            if n_words < SHINGLE_WORDS:
                if words[first]:  # no word has the hash 0 of an empty text
                    self._short[int(n_words)][int(shingle_hashes(words[first : first + n_words], n_words)[0])].append(i)
                continue
            own = hashes[first : first + n_words - SHINGLE_WORDS + 1]
            self._counts[i] = dict(zip(*(x.tolist() for x in np.unique(own, return_counts=True))))
            self._prints[i] = simhashes(own, len(own))[0]
            for block in range(8):
                for value in _FLIPS ^ (int(self._prints[i]) >> 8 * block & 0xFF):
                    self._blocks[block, int(value)].append(i)
            owners += [(shingle, i) for shingle in self._counts[i]]
        self._owners: dict[int, list[int]] = defaultdict(list)
        for shingle, i in owners:
            self._owners[shingle].append(i)
        self._shingles = np.sort(np.fromiter(self._owners, np.uint64, len(self._owners)))
        # A coarse table answers for nearly all shingles of a corpus that no item has.
        self._seen = np.zeros(1 << 22, bool)
        self._seen[self._shingles >> np.uint64(42)] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item id, similarity, first word, words) for each item found in each text."""
        words, offsets = word_hashes(texts)
        hashes = shingle_hashes(words)
        near = np.nonzero(self._seen[hashes >> np.uint64(42)])[0]
        near = near[np.isin(hashes[near], self._shingles)]
        rows = np.searchsorted(offsets, near, side="right") - 1
        near, rows = near[near + SHINGLE_WORDS <= offsets[rows + 1]], rows[near + SHINGLE_WORDS <= offsets[rows + 1]]
        found, begins = np.unique(rows, return_index=True)
        for row, places in zip(found, np.split(near, begins[1:])):
            first, last = offsets[row], offsets[row + 1] - SHINGLE_WORDS + 1
            yield from ((int(row), *hit) for hit in self._search_one(hashes[first:last], places - first))
        for size, items in self._short.items():
            hashes = shingle_hashes(words, size)
            near = np.nonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))[0]
            rows = np.searchsorted(offsets, near, side="right") - 1
            found = {}
            for row, place in zip(rows.tolist(), near.tolist()):
                if place + size <= offsets[row + 1]:
                    found.setdefault((row, int(hashes[place])), place - int(offsets[row]))
            yield from ((row, self._ids[i], 1.0, place, size) for (row, own), place in found.items() for i in items[own])

    def _search_one(self, shingles: np.ndarray, near: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Windows of one document around the places that share a shingle with an item."""
        at = defaultdict(list)
        for place in near.tolist():
            for i in self._owners[int(shingles[place])]:
                at[int(self._words[i]) - SHINGLE_WORDS + 1].append(place)
        best: dict[int, tuple[float, int, int]] = {}
        for item_size, places in at.items():
            size = min(item_size, len(shingles))
            places = np.unique(places)
            # Places closer than a window are searched as one stretch.
            for stretch in np.split(places, np.nonzero(np.diff(places) >= size)[0] + 1):
                low = max(0, int(stretch[0]) - size + 1)
                high = min(len(shingles), int(stretch[-1]) + size)
                prints = simhashes(shingles[low:high], size)
                for window, i in self._within_radius(prints, item_size):
                    start = low + window
                    similarity = self._similarity(shingles[start : start + size], i)
                    if similarity >= self._least and (i not in best or similarity > best[i][0]):
                        best[i] = (similarity, start, size + SHINGLE_WORDS - 1)
        for i, (similarity, start, n_words) in sorted(best.items()):
            yield self._ids[i], similarity, start, n_words

    def _within_radius(self, prints: np.ndarray, item_size: int) -> Iterator[tuple[int, int]]:
        blocks = prints[:, None] >> np.arange(0, 64, 8, dtype=np.uint64) & np.uint64(0xFF)
        for window, values in enumerate(blocks.tolist()):
            found = set().union(*(self._blocks.get((b, v), ()) for b, v in enumerate(values)))
            for i in sorted(found):
                if self._words[i] - SHINGLE_WORDS + 1 == item_size:
                    if int(prints[window] ^ self._prints[i]).bit_count() <= RADIUS:
                        yield window, i

    def _similarity(self, window: np.ndarray, i: int) -> float:
        own, counts = self._counts[i], defaultdict(int)
        for shingle in window.tolist():
            counts[shingle] += 1
        both = sum(min(n, own.get(shingle, 0)) for shingle, n in counts.items())
        return both / (len(window) + sum(own.values()) - both)
