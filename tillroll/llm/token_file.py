"""Token files: frequency-ranked ids, one to four bytes each, with separate control bytes.

A token file is a Parquet table with one row per block of documents, in
ascending order of document id. Every block carries the ids that occur in it,
most frequent first. A document's ids are stored as ranks in that list: the 256
most frequent ids of a block take one byte, the next 65,280 two. How many bytes
each rank takes is kept apart, two bits a rank, so a whole block is decoded by
table lookup instead of byte by byte.

Each block can be read alone, so a lost task is repeated without any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import binary_column, text_encoder

# Ids gathered before a block is written; one document is never split.
BLOCK_IDS = 2_000_000

BLOCK_SCHEMA = (
    "shard int, block int, shard_start long, n_ids long, doc_ids array<bigint>, sizes array<bigint>, "
    "ranked binary, control binary, data binary"
)
# For each control byte: which of the sixteen bytes of four 32-bit ranks are stored.
_STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
_STORED = _STORED.reshape(256, 16)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by falling frequency (ties: smaller id first), the control bytes and the data bytes."""
    counts = np.bincount(ids) if len(ids) else np.empty(0, np.int64)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranked] = np.arange(len(ranked))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank_of[ids]
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 16)[_STORED[control]]
    return ranked.tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, n_ids: int) -> np.ndarray:
    """The ids that :func:`pack_ids` stored."""
    stored = _STORED[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(stored.shape, np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4").ravel()[:n_ids]]


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    spaced: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every whole text, append ``end_id`` and write a new token file at ``path``.

    ``tokenizer`` is the path of a vocabulary for the tokenizers library;
    ``spaced`` is true for byte-level ones. Null texts are empty and so have
    the end id alone. Rows with the same document id are all kept, ordered by
    text; null ids come first. Other columns are not read. Texts are dealt out
    by ranges of (id, text hash), so neither a repeated id nor a repeated text
    ends up in one task.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, spaced)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        held = 0

        def full() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            ranked, control, data = pack_ids(ids)
            row = {
                "shard": shard, "block": block, "shard_start": start, "n_ids": len(ids),
                "doc_ids": pa.concat_arrays(doc_ids).to_pylist(), "sizes": np.concatenate(sizes).tolist(),
                "ranked": ranked, "control": control, "data": data,
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            at = 0
            for ids, offsets in encoder.encode(batch.column(1)):
                counts = np.diff(offsets)
                first = 0
                while first < len(counts):
                    # As many documents as the block still takes, one at least.
                    room = np.searchsorted(offsets, offsets[first] + block_ids - held, side="right") - 1
                    last = max(int(room), first + 1)
                    doc_ids.append(batch.column(0).slice(at + first, last - first))
                    sizes.append(counts[first:last] + 1)
                    parts.append(np.insert(ids[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first], end_id))
                    held += len(parts[-1])
                    first = last
                    if held >= block_ids:
                        yield full()
                        block, start, held = block + 1, start + held, 0
                        doc_ids, sizes, parts = [], [], []
                at += len(counts)
        if parts:
            yield full()

    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: doc_id, start (ids before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. Starts follow from one
    total per written shard, so their table is as small as the shard count.
    """
    stored = spark.read.parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, n_ids, doc_ids, sizes, *packed = (batch.column(i)[row] for i in range(7))
                ids = unpack_ids(*(x.as_py() for x in packed), n_ids.as_py())
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                for some in range(0, len(sizes), 1000):
                    part = slice(some, some + 1000)
                    first = int(ends[some] - sizes[some])
                    bounds = np.concatenate([[0], ends[part] - first])
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids.values.slice(some, len(bounds) - 1),
                            pa.array(ends[part] - sizes[part] + start.as_py()),
                            pa.array(sizes[part]),
                            binary_column(ids[first : first + bounds[-1]], bounds),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return (
        stored.join(F.broadcast(shards), "shard")
        .select(
            (F.col("before") + F.col("shard_start")).alias("start"),
            "n_ids", "doc_ids", "sizes", "ranked", "control", "data",
        )
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )


_ARROW = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
    ]
)
