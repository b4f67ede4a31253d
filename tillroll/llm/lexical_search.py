"""The best documents for each search text, ranked by weighted words, with bounds on pairs of words.

Documents are indexed in blocks. A block's index holds, for each word that is
searched for, the documents with that word and what it adds to their scores, and
its largest such impact. For pairs of words that are searched together it also
holds the largest joint impact within their intersection. Two words seldom have
their best document in common, so joint maxima bound a score more tightly than
the words' own maxima do.

A search goes through a block from its rarest words on. As soon as all words
that are left could not lift a document among the best, even by the pair bounds,
only documents found so far are looked up in the other lists, and each is given
up once its bound falls short.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import ascii_words, text_groups
from tillroll.operators.ordering import top_n_per_group
from tillroll.session import run_dir

# Bytes of search texts that one pass over the documents carries to every task, about.
PASS_BYTES = 4_000_000

# Letters and digits of ASCII, and all bytes of other characters, belong to words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_INDEX_SCHEMA = "ids array<long>, words binary, ends binary, docs binary, impacts binary, most binary, kth binary, joint binary, joint_kth binary"


@dataclass
class Query:
    """Distinct words (most frequent in the corpus first), how often each is asked for, and its pair with the next one."""

    item_id: int | None
    words: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


def search_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word numbers of all texts in a row, the distinct words, and where each text starts (plus the end).

    Words are runs of ASCII letters and digits and of any other characters beyond
    ASCII; only A-Z are lower-cased.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return ascii_words(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(_WORD_BYTES)
    starts = pa.py_buffer((offsets - offsets[0]).tobytes())
    return ascii_words(pa.LargeStringArray.from_buffers(len(texts), starts, pa.py_buffer(plain)))


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: item_id, rank from 1, doc_id, score.

    A word's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for ``N``
    documents with words, ``df`` of which hold it. A document scores, for every
    word of the item, the weight times ``(10^9 tf) div (1000 tf + 12 m)``, where
    ``m`` is 75 plus 25 times its length over the mean length. All documents
    with a score above 0 compete; equal scores go to the smaller id, and null
    ids come last. Null and empty texts match nothing. Repeated documents are
    ranked each on their own. Rows of items that share an id are one item, its
    different texts joined. Other columns are not read.

    Items travel to every task, about ``pass_bytes`` of text at a time: a larger
    set of items takes several passes over the documents.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical-search")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # One row per item, each search text once.
    asked = (
        items.select(F.col(item_id).cast("long").alias("item_id"), F.coalesce(item_text, F.lit("")).alias("text"))
        .groupBy("item_id")
        .agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    )
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    asked.withColumn("pass", F.pmod(F.monotonically_increasing_id(), F.lit(passes))).write.parquet(f"{folder}/items")
    for number in range(passes):
        some = spark.read.parquet(f"{folder}/items").filter(F.col("pass") == number).toArrow().combine_chunks()
        _search(rows, some, k, f"{folder}/{number}").write.parquet(f"{folder}/found/pass={number}")
    found = spark.read.schema("item_id long, doc_id long, score long").parquet(f"{folder}/found")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return top_n_per_group(found, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: pa.Table, k: int, folder: str) -> DataFrame:
    """Each task's best documents for the items: item_id, doc_id, score."""
    spark = docs.sparkSession
    numbers, vocabulary, offsets = search_terms(items["text"].cast(pa.large_string()).combine_chunks())
    vocabulary = vocabulary.cast(pa.string())
    words = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(1)):
                yield _counted(batch.column(0).slice(at, len(group)), group, words.value)
                at += len(group)

    docs.mapInArrow(
        count, "ids array<long>, lengths binary, found array<int>, holders array<long>, docs binary, times binary, texts long, total long"
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n, total = counts.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    # At most one row per word searched for.
    pairs = counts.select(F.explode(F.arrays_zip("found", "holders")).alias("w")).groupBy("w.found").agg(F.sum("w.holders"))
    for word, documents in pairs.collect():
        holders[word] = documents
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    queries, joint = _queries(items["item_id"].to_pylist(), numbers, offsets, weights)
    shared = spark.sparkContext.broadcast((weights, joint, queries))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _indexed(batch.slice(row, 1), n, total, *shared.value[:2], k)

    counts.select("ids", "lengths", "found", "holders", "docs", "times").mapInArrow(index, _INDEX_SCHEMA).write.parquet(f"{folder}/index")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in shared.value[2]]
        for batch in batches:
            for row in range(len(batch)):
                block = Block.read(batch.slice(row, 1), len(shared.value[0]))
                for query, found in zip(shared.value[2], best):
                    block.search(query, found)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([q.item_id for q, b in zip(shared.value[2], best) for _ in b.ids], pa.int64()),
                pa.array([i for b in best for i in b.ids.tolist()], pa.int64()),
                pa.array([s for b in best for s in b.scores.tolist()], pa.int64()),
            ],
            names=["item_id", "doc_id", "score"],
        )

    found = spark.read.parquet(f"{folder}/index").mapInArrow(search, "item_id long, doc_id long, score long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


# Stands for a null id while documents are compared, so that such documents come last.
NO_ID = np.iinfo(np.int64).max


def _queries(ids: list, numbers: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[list[Query], np.ndarray]:
    """The items' queries and the distinct pairs of neighbouring words in them."""
    queries, pairs = [], {}
    for item_id, start, end in zip(ids, offsets, offsets[1:]):
        times = Counter(numbers[start:end].tolist())
        words = sorted(times, key=lambda word: (weights[word], word))
        next_to = [pairs.setdefault(tuple(sorted(pair)), len(pairs)) for pair in zip(words, words[1:])]
        queries.append(Query(item_id, np.array(words, np.int64), np.array([times[w] for w in words], np.int64), np.array(next_to, np.int64)))
    return queries, np.array(sorted(pairs, key=pairs.get), np.int64).reshape(-1, 2)


def _counted(ids: pa.Array, texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """One block's counts: which of its documents hold which words of the vocabulary, and how often."""
    numbers, words, offsets = search_terms(texts)
    lengths = np.diff(offsets)
    word = pc.fill_null(pc.index_in(words.cast(pa.string()), vocabulary), -1).to_numpy()[numbers]
    doc = np.repeat(np.arange(len(texts)), lengths)[word >= 0]
    places, times = np.unique(word[word >= 0].astype(np.int64) * len(texts) + doc, return_counts=True)
    found, holders = np.unique(places // max(1, len(texts)), return_counts=True)
    listed = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind))
    return pa.RecordBatch.from_arrays(
        [
            listed(ids, pa.int64()), _packed(lengths), listed(pa.array(found), pa.int32()), listed(pa.array(holders), pa.int64()),
            _packed(places % max(1, len(texts)), np.int32), _packed(times, np.int32), pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
        ],
        names=["ids", "lengths", "found", "holders", "docs", "times", "texts", "total"],
    )


def _packed(values: np.ndarray, kind: type = np.int64) -> pa.Array:
    return pa.array([values.astype(kind).tobytes()], pa.binary())


def _unpacked(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(column[0].as_buffer(), kind)


def kth_largest(values: np.ndarray, k: int) -> int:
    """The ``k``-th largest value, 0 if there are fewer."""
    return int(np.partition(values, -k)[-k]) if len(values) >= k else 0


def _indexed(row: pa.RecordBatch, n: int, total: int, weights: np.ndarray, joint: np.ndarray, k: int) -> pa.RecordBatch:
    """Turn a block's counts into impacts, and walk the intersections of the pairs of words."""
    ids, lengths, found, holders, docs, times = (row.column(i) for i in range(6))
    words, held = found.flatten().to_numpy(), holders.flatten().to_numpy()
    docs, times = _unpacked(docs, np.int32), _unpacked(times, np.int32).astype(np.int64)
    # Exact for any size, as Python's integers have no limit.
    norm = np.array([75 + 25 * length * n // total if total else 75 for length in _unpacked(lengths).tolist()], np.int64)
    impacts = np.repeat(weights[words], held) * (1_000_000_000 * times // (1000 * times + 12 * norm[docs]))
    ends = np.concatenate([[0], np.cumsum(held)])
    lists = [slice(a, b) for a, b in zip(ends, ends[1:])]
    most = np.array([impacts[some].max() for some in lists], np.int64)
    kth = np.array([kth_largest(impacts[some], k) for some in lists], np.int64)

    place = np.full(len(weights), -1)
    place[words] = np.arange(len(words))
    pair_most, pair_kth = np.zeros((2, len(joint)), np.int64)
    here = np.nonzero((place[joint] >= 0).all(axis=1))[0]
    first = np.zeros(len(norm), np.int64)
    for pair in here[np.argsort(joint[here, 0], kind="stable")]:
        a, b = (lists[i] for i in place[joint[pair]])
        first[docs[a]] = impacts[a]
        both = first[docs[b]]
        both = (both + impacts[b])[both > 0]
        first[docs[a]] = 0
        if len(both):
            pair_most[pair], pair_kth[pair] = both.max(), kth_largest(both, k)
    return pa.RecordBatch.from_arrays(
        [ids, _packed(words), _packed(ends), _packed(docs, np.int32), *map(_packed, (impacts, most, kth, pair_most, pair_kth))],
        names=[column.split()[0] for column in _INDEX_SCHEMA.split(", ")],
    )


class Best:
    """The ``k`` best documents so far, best first, and the score that a document must reach."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty((2, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(self.least, int(self.scores[-1]))


@dataclass
class Block:
    """The index of one block of documents; ``place`` finds a word's list, -1 if it has none."""

    ids: np.ndarray
    place: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    most: np.ndarray
    kth: np.ndarray
    joint: np.ndarray
    joint_kth: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch, words: int) -> Block:
        ids, known, ends, docs, *rest = row.columns
        place = np.full(words, -1)
        place[_unpacked(known)] = np.arange(len(_unpacked(known)))
        # A last entry for words without a list.
        impacts, most, kth, joint, joint_kth = map(_unpacked, rest)
        return cls(
            pc.fill_null(ids.flatten(), int(NO_ID)).to_numpy(), place, _unpacked(ends), _unpacked(docs, np.int32),
            impacts, np.append(most, 0), np.append(kth, 0), joint, joint_kth,
        )

    def bounds(self, query: Query) -> tuple[np.ndarray, int]:
        """What the query's first 1, 2, ... words can add at most, and a score that k documents surely reach."""
        at, times = self.place[query.words], query.times
        most, least = times * self.most[at], times * self.kth[at]
        shared = np.minimum(times[1:], times[:-1])
        # Words asked for unequally often: the joint maximum as often as both, the rest by their own.
        both = shared * self.joint[query.pairs]
        both += np.where(both > 0, (times[1:] - shared) * self.most[at[1:]] + (times[:-1] - shared) * self.most[at[:-1]], 0)
        both = np.maximum(both, np.maximum(most[1:], most[:-1])).tolist()
        sums, before, last = [], 0, 0
        for i, own in enumerate(most.tolist()):
            before, last = last, min(last + own, before + both[i - 1]) if i else own
            sums.append(last)
        return np.array(sums), max([*least.tolist(), *(shared * self.joint_kth[query.pairs]).tolist()], default=0)

    def search(self, query: Query, best: Best) -> None:
        """Add this block's documents that are among the query's best."""
        bounds, reached = self.bounds(query)
        least = max(best.least, reached)
        # The first words can't lift a document among the best without one of the others.
        others = int(np.searchsorted(bounds, least))
        if others == len(bounds):
            return
        scores = np.zeros(len(self.ids), np.int64)
        lists = self.place[query.words]
        for i in range(others, len(lists)):
            if lists[i] >= 0:
                part = slice(*self.ends[lists[i] : lists[i] + 2])
                scores[self.docs[part]] += query.times[i] * self.impacts[part]
        docs = np.nonzero(scores)[0]
        scores = scores[docs]
        least = max(least, kth_largest(scores, best.k))
        for i in range(others - 1, -1, -1):
            able = scores + bounds[i] >= least
            docs, scores = docs[able], scores[able]
            if lists[i] >= 0 and len(docs):
                part = slice(*self.ends[lists[i] : lists[i] + 2])
                holding = self.docs[part]
                at = np.minimum(np.searchsorted(holding, docs), len(holding) - 1)
                scores += np.where(holding[at] == docs, query.times[i] * self.impacts[part][at], 0)
        able = scores >= least
        best.add(scores[able], self.ids[docs[able]])
