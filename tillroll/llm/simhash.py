"""Near-duplicates by SimHash: fingerprints linked by the bytes they share by position.

Two 64-bit fingerprints that differ in at most two bits agree in at least six of
their eight bytes. An inverted index lists fingerprints under every two of their
four byte pairs, so such fingerprints always meet in it. In each entry the bytes
that two fingerprints share by position are tallied, pairs that reach the guaranteed
minimum stay, and their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Shingles whose bits are counted at a time.
STEP = 50_000
# Fingerprints of one index entry whose shared bytes are tallied; larger entries are split by two more bytes.
ENTRY = 512

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a whole text; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z. Every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one run.
    A bit is set if it is set in more than half the runs' hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(starts), STEP):
        part = slice(first, first + STEP)
        hashes = [xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in zip(starts[part], ends[part])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row: its text's hash and SimHash, both as signed longs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64, len(batch)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["doc_id", "text_key", "fingerprint"]
            )

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    return rows.mapInArrow(of_batches, "doc_id long, text_key long, fingerprint long")


def _masks(choices: Iterable[Iterable[int]]) -> list[int]:
    """Each choice of byte positions as a signed 64-bit mask."""
    masks = [sum(0xFF << 8 * position for position in choice) for choice in choices]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, entry: int = ENTRY) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``max_bits`` may be 1 or 2. An index entry with more than ``entry``
    fingerprints is split by every two of its other four bytes. Fingerprints in
    one part share six bytes, so a part never holds more than 65,536 of them,
    however large the corpus. An entry with more links than members gives one
    edge per member instead, so edges never grow with the square of a group.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    spark = distinct.sparkSession
    # A set number of partitions: fingerprints are small, but each is listed six times and compared.
    spread = distinct.select("fingerprint").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    pairs = [(0, 1), (2, 3), (4, 5), (6, 7)]
    shared = F.col("fingerprint").bitwiseAND(F.col("positions")).alias("shared")
    listed = spread.select("fingerprint", F.explode(F.array(*map(F.lit, _masks(a + b for a, b in combinations(pairs, 2))))).alias("positions"))
    listed = listed.select("fingerprint", "positions", shared)
    key = ["positions", "shared"]
    large = listed.groupBy(*key).count().filter(F.col("count") > entry).select(*key)
    split = F.array(*map(F.lit, _masks(combinations(range(8), 6))))
    parts = (
        listed.join(large, key, "left_semi")
        # Those of the six-byte choices that hold the entry's own four.
        .select("fingerprint", F.explode(F.filter(split, lambda mask: mask.bitwiseAND(F.col("positions")) == F.col("positions"))).alias("positions"))
        .distinct()
        .select("fingerprint", "positions", shared)
    )
    entries = (
        listed.join(large, key, "left_anti")
        .unionByName(parts)
        .groupBy(*key)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("positions", "members")
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _links(members.values.to_numpy(), positions.as_py(), max_bits, entry)
                for positions, members in zip(batch.column(0), batch.column(1))
            ]
            edges = np.concatenate(found or [np.empty((0, 2), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    return entries.mapInArrow(verified, "a long, b long").distinct()


def _tallied(members: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``members`` that share at least ``least`` bytes by position."""
    tally = np.zeros((len(members), len(members)), np.int8)
    for column in members.view(np.uint8).reshape(-1, 8).T:
        tally += column[:, None] == column
    return np.nonzero(np.triu(tally >= least, 1))


def _links(members: np.ndarray, positions: int, max_bits: int, entry: int = ENTRY) -> np.ndarray:
    """Edges that connect whatever verified links connect within one index entry."""
    members = np.sort(members)
    if len(members) <= entry:
        a, b = _tallied(members, 8 - max_bits)
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        near = np.bitwise_count((members[a] ^ members[b]).view(np.uint64)) <= max_bits
        a, b = a[near], b[near]
    else:
        # All share six bytes. Flip every choice of up to max_bits free bits and look the result up.
        free = [bit for bit in range(64) if not positions >> bit & 1]
        flips = [sum(1 << bit for bit in bits) for k in range(1, max_bits + 1) for bits in combinations(free, k)]
        pairs = []
        for flip in np.array(flips, np.uint64).view(np.int64):
            other = members ^ flip
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            hit = np.nonzero((members[at] == other) & (members < other))[0]
            pairs.append((hit, at[hit]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
    if len(a) < len(members):
        return np.stack([members[a], members[b]], axis=1)
    # Dense entries: every member hangs on the smallest one it is connected to.
    root, before = np.arange(len(members)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
    moved = np.nonzero(root != np.arange(len(members)))[0]
    return np.stack([members[moved], members[root[moved]]], axis=1)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest id reachable over links, the row's own
    included. Null texts and texts without words share the fingerprint 0. A row
    with a null id joins a component but never names one that has other ids.
    Other columns are not read. Only distinct fingerprints are compared, so
    copies cost nothing, however many there are.
    """
    return _grouped(docs, shingle_words, max_bits, id_column, text_column).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """Every row's doc_id, text_key and fingerprint, its component and the smallest id in that."""
    spark = docs.sparkSession
    stored = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words, id_column, text_column).write.parquet(stored)
    marked = spark.read.parquet(stored)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(linked_fingerprints(distinct, max_bits))
    grouped = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = grouped.join(named, "component").select("fingerprint", "component", "component_id")
    return marked.join(of_fingerprint, "fingerprint")


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    That is the row with the smallest id, or one without an id if no row of the
    group has any. Of different texts under that id the one with the smallest
    hash stays, and rows that agree in id and text count as one.
    """
    groups = _grouped(docs, shingle_words, max_bits, id_column, text_column)
    first = (
        groups.filter("doc_id <=> component_id")
        .groupBy("component", "component_id")
        .agg(F.min("text_key").alias("text_key"))
    )
    chosen = docs[id_column].cast("long").eqNullSafe(first["component_id"]) & (F.xxhash64(docs[text_column]) == first["text_key"])
    return docs.join(first, chosen, "left_semi").dropDuplicates([id_column, text_column])
