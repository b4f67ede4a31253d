"""Text quality by compression: does a text shrink more next to good or to bad examples?

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text is compressed with each, block by block so that every part of it
is held against the examples and not against the text's own beginning. The
difference of the two sizes over their sum, calibrated on other labelled texts,
gives the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import keep_rows

# Labelled documents of each class that a model is fitted on, about.
SAMPLE_DOCS = 3000
# Blocks of one document that may enter a dictionary, spread over its length.
BLOCKS_PER_DOC = 8
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 110_000
LEVEL = 3
# Texts below this probability of being good are rejected.
LEAST_SCORE = 0.3


@dataclass
class QualityModel:
    """Dictionary contents for good and bad text, and the calibration's weights."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """Made where they are first used, so each Python worker keeps one pair between its tasks."""
        made = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content) if content else None
            if dictionary:
                dictionary.precompute_compress(level=LEVEL)
            made.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        return made

    def difference(self, text: str | None) -> float:
        """How much smaller the text gets with good examples than with bad ones, from -1 to 1."""
        data = (text or "").encode()
        good, bad = self._compressors
        by_good = by_bad = 0
        for start in range(0, len(data), BLOCK_BYTES):
            block = data[start : start + BLOCK_BYTES]
            by_good += len(good.compress(block))
            by_bad += len(bad.compress(block))
        return (by_bad - by_good) / max(1, by_bad + by_good)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probabilities that the texts are good."""
        differences = np.fromiter((self.difference(text.as_py()) for text in texts), float, len(texts))
        return 1 / (1 + np.exp(-_features(differences) @ self.weights))


def _features(differences: np.ndarray) -> np.ndarray:
    x = np.clip(np.asarray(differences, float) * 10, -5, 5)
    return np.stack([np.ones_like(x), x, np.minimum(x, 0) ** 2], axis=1)


def fit(
    labelled: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Learn from rows with a text and a label of 1 (good) or 0 (bad); others are left out.

    About ``sample_docs`` documents of each class are drawn by a hash of their
    id and text: half of them give the dictionaries, the others calibrate the score.
    With one class only, or none, every score is that class's share.
    """
    rows = labelled.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).filter("text is not null and label in (0, 1)")
    sizes = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    shares = [min(1.0, sample_docs / max(1, sizes.get(label, 0))) for label in (0, 1)]
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("label") == 1, shares[1]).otherwise(shares[0])
    # Another hash than the draw's, so both halves are alike at any share.
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 1
    # The first filter needs no label, so it also thins out texts before they meet their labels.
    sample = rows.filter(draw < max(shares)).filter(draw < share).select("label", "text", calibrates.alias("calibrates"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, kept = [], []
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode()
                starts = range(0, len(data), BLOCK_BYTES)
                for i in np.unique(np.linspace(0, len(starts) - 1, BLOCKS_PER_DOC).astype(int)) if starts else ():
                    labels.append(label)
                    kept.append(data[starts[i] : starts[i] + BLOCK_BYTES])
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(kept, pa.binary())], names=["label", "block"])

    examples = sample.filter(~F.col("calibrates")).select(F.col("label").cast("int"), "text")
    found = examples.mapInArrow(blocks, "label int, block binary").sort("label", F.xxhash64("block"), "block").collect()
    good, bad = (_dictionary([bytes(row.block) for row in found if row.label == label]) for label in (1, 0))
    model = QualityModel(good, bad, np.zeros(3))

    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.difference(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["label", "difference"])

    measured = (
        sample.filter("calibrates").select(F.col("label").cast("int"), "text")
        .mapInArrow(differences, "label int, difference double").collect()
    )
    labels = np.array([row.label for row in measured], float)
    # Each class counts as often as in all labelled rows.
    weight = np.where(labels == 1, 1 / shares[1], 1 / shares[0])
    model.weights = _logistic(_features(np.array([row.difference for row in measured])), labels, weight)
    return model


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        # Too few examples to choose from: all of them are the dictionary.
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _logistic(features: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a small pull to zero."""
    found = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ found))
        gradient = features.T @ (weight * (labels - p)) - 0.1 * found
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(found))
        found = found + np.linalg.solve(curve, gradient)
    return found


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is good.

    Null and empty texts get the score of a text that no example speaks for or
    against. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = LEAST_SCORE, text_column: str = "text") -> DataFrame:
    """The rows with a score of at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_column, lambda texts: shared.value.score(texts) >= least)
