"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, which a fixed random
projection takes to a few dimensions. Documents are sorted by their position on
a Hilbert curve through that space, so neighbours on the curve have similar
words, and packed in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import binary_column, text_encoder
from tillroll.session import run_dir

SEQUENCE_TOKENS = 1024
# Hashed token counts, and the curve's dimensions with the bits of each.
BUCKETS = 512
DIMENSIONS = 4
BITS = 15

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with unsigned coordinates of ``bits`` bits.

    Each level of the curve keeps its cell's corner, reflected or swapped so
    that the next cell starts where the last one ended; the coordinates' bits
    are then interleaved and read as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            reflected = (x[d] >> level & 1).astype(bool)
            swap = np.where(reflected, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(reflected, low, swap)
            x[d] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            gray = gray << 1 | (x[d] >> level & 1)
    shift = 1
    while shift < bits * dims:  # from Gray code to a plain number
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A curve position for each document from its token ids; 0 for one without tokens."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    keys = np.zeros(n, np.int64)
    project = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))
    for first in range(0, n, 2000):
        part = sizes[first : first + 2000]
        rows = np.repeat(np.arange(len(part)), part)
        # A multiplicative hash spreads neighbouring ids over the buckets.
        hashed = ids[offsets[first] : offsets[first + len(part)]].astype(np.uint32) * np.uint32(2654435769) >> np.uint32(23)
        counts = np.bincount(rows * BUCKETS + hashed, minlength=len(part) * BUCKETS).reshape(-1, BUCKETS)
        vectors = np.log1p(counts)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        # A unit vector's projections are about standard normal: 4 each way covers them.
        cells = np.clip((vectors @ project + 4) / 8, 0, 1) * ((1 << BITS) - 1)
        keys[first : first + len(part)] = np.where(part > 0, hilbert_key(cells), 0)
    return keys


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    spaced: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Cut and pack every document's ids into sequences; one row per piece.

    ``sequence_tokens`` must be a power of two. Each task fills sequences one
    after the other, cutting documents at their ends, and divides what is left
    in its last one into sequences whose lengths are powers of two. So no
    sequence needs padding, and each id lies in exactly one piece.

    Null texts are empty and have the end id alone. Equal texts lie at one point
    of the curve and are told apart by id, so any number of copies is spread
    over tasks; rows that agree in id and text are all packed. Other columns are
    not read. Pieces have doc_id, start (the document's ids before the piece),
    length, doc_tokens, sequence_id, offset in the sequence and the ids as
    little-endian unsigned 32-bit numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, spaced)
        for batch in batches:
            at = 0
            for ids, offsets in encoder.encode(batch.column(1)):
                n = len(offsets) - 1
                keys = curve_keys(ids, offsets)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(n + 1)
                # Two bytes hold the ids of the usual vocabularies.
                narrow = ids.astype("<u2") if not len(ids) or ids.max() < 1 << 16 else ids
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        pa.array(keys),
                        pa.array(np.full(n, narrow.itemsize, np.int32)),
                        binary_column(narrow, offsets),
                    ],
                    names=["doc_id", "curve", "width", "ids"],
                )
                at += n

    # Written once: range partitioning reads its input twice, and ids are dear.
    stored = run_dir(spark, "packing")
    rows.mapInArrow(encoded, "doc_id long, curve long, width int, ids binary").write.option(
        "compression", "zstd"
    ).parquet(stored)
    order = ["curve", "doc_id"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        used = 0
        open_pieces: list[tuple] = []
        ready: list[tuple] = []
        for batch in batches:
            for doc_id, width, ids in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                doc_id, start = doc_id.as_py(), 0
                while start < len(ids):
                    length = min(sequence_tokens - used, len(ids) - start)
                    open_pieces.append((doc_id, start, length, len(ids), sequence, used, ids[start : start + length].tobytes()))
                    start, used = start + length, used + length
                    if used == sequence_tokens:
                        ready += open_pieces
                        open_pieces, used, sequence = [], 0, sequence + 1
                if len(ready) >= 2000:
                    yield _pieces(ready)
                    ready = []
        yield _pieces(ready + divide(open_pieces, sequence))

    return (
        spark.read.parquet(stored)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "ids")
        .select("doc_id", "width", "ids")
        .mapInArrow(pieces, PIECE_SCHEMA)
    )


def divide(pieces: list[tuple], sequence: int) -> list[tuple]:
    """Cut one unfilled sequence's pieces into sequences of falling powers of two."""
    left = sum(piece[2] for piece in pieces)
    out, room, size = [], 0, 0
    for doc_id, start, length, total, _, _, ids in pieces:
        while length:
            if not room:
                size = room = 1 << left.bit_length() - 1
                left -= size
            part = min(room, length)
            out.append((doc_id, start, part, total, sequence, size - room, ids[: 4 * part]))
            start, length, ids, room = start + part, length - part, ids[4 * part :], room - part
            sequence += not room
    return out


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
