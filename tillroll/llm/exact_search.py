"""The exact best inner products of query vectors with all vectors, by score bounds.

A dimension is a search word, and a vector's number there its impact. In a block of
vectors, a dimension can add to a query's score at most the query's number times
the block's largest or smallest one. Dimensions whose bounds together fall short
of the k-th best score so far are not essential: no vector gets among the best by
them alone. The essential ones are summed for all vectors of the block. In the others
only vectors still in reach are looked up, widest dimension first, and a vector is
given up as soon as its bound falls short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import top_n_per_group
from tillroll.session import run_dir

# Numbers in the query vectors that one pass over all vectors carries to every task, about.
PASS_VALUES = 2_000_000
# Products of a query's and a vector's numbers for one task, about.
TASK_PRODUCTS = 2_000_000_000
# Queries compared with one block of vectors at a time.
QUERIES = 128

# Below any score, and a query's score with itself, below that.
_LEAST, _NEVER = -(1 << 62), -(1 << 63)


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pass_values: int = PASS_VALUES,
) -> DataFrame:
    """The ``k`` largest inner products for each query row: query_id, rank from 1, vec_id, score.

    Every component ``x`` counts as the integer ``floor(scale * x)``, so scores are
    exact integers; they must fit in 63 bits. All rows but those with the query's
    id compete, ties go to the smaller id, and zero vectors take part. Vectors
    that are null, of another length than most, or hold a null or non-finite
    number take no part, nor do rows without an id. Other columns are not read.

    Queries travel to every task, about ``pass_values`` numbers at a time: a
    larger set of queries takes several passes over the vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    if common is None or not common["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.filter(F.size("vector") == common["size"])
    folder = run_dir(spark, "exact-search")
    passes = 1 + common["queries"] * common["size"] // pass_values
    part = F.pmod(F.monotonically_increasing_id(), F.lit(passes))
    rows.filter("asks").select("vec_id", "vector", part.alias("pass")).write.parquet(f"{folder}/queries")
    # Vectors are few bytes for much work, so they are dealt out by the work they make.
    tasks = 1 + common["rows"] * common["queries"] * common["size"] // passes // TASK_PRODUCTS
    for number in range(passes):
        asked = spark.read.parquet(f"{folder}/queries").filter(F.col("pass") == number).toArrow()
        if not len(asked):
            continue
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), _integers(asked["vector"].combine_chunks(), scale)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = BestProducts(*shared.value, k)
            for batch in batches:
                if len(batch):
                    found.read(batch.column(0).to_numpy(), _integers(batch.column(1), scale))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (found.ids[found.query], found.vec_id, found.score)],
                names=["query_id", "vec_id", "score"],
            )

        rows.select("vec_id", "vector").repartition(tasks).mapInArrow(search, "query_id long, vec_id long, score long").write.parquet(
            f"{folder}/found/pass={number}"
        )
        shared.destroy()
    best = spark.read.schema("query_id long, vec_id long, score long").parquet(f"{folder}/found")
    return top_n_per_group(best, ["query_id"], [F.desc("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers, still stored as doubles."""
    return np.floor(scale * vectors.flatten().to_numpy()).reshape(len(vectors), -1)


class BestProducts:
    """The ``k`` best vectors so far of each query, as three columns: query number, vector id, score."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.query, self.vec_id, self.score = np.empty((3, 0), np.int64)
        # The score that a vector must reach.
        self.least = np.full(len(ids), _LEAST)

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block of vectors into account."""
        if not len(self.ids):
            return
        largest = np.abs(self.queries).max() * np.abs(vectors).max() * vectors.shape[1]
        # Doubles are exact, and much faster, as long as no sum needs more than 53 bits.
        kind = np.float64 if largest < 1 << 53 else np.int64
        vectors, queries = vectors.astype(kind), self.queries.astype(kind)
        high, low = np.maximum(vectors.max(axis=0), 0), np.minimum(vectors.min(axis=0), 0)
        found = [self._search(first, queries[first : first + QUERIES], ids, vectors, high, low) for first in range(0, len(queries), QUERIES)]
        query, vec_id, score = (np.concatenate(parts) for parts in zip((self.query, self.vec_id, self.score), *found))
        order = np.lexsort((vec_id, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.k], place[place < self.k]
        self.query, self.vec_id, self.score = query[order], vec_id[order], score[order]
        full = place == self.k - 1
        self.least[self.query[full]] = self.score[full]

    def _search(
        self, first: int, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's vectors that are among a query's best: query numbers, vector ids, scores."""
        n, size = queries.shape
        rows = np.arange(n)
        least = self.least[first : first + n].astype(queries.dtype)
        most, worst = np.maximum(queries * high, queries * low), np.minimum(queries * high, queries * low)
        # Narrowest dimension first; ``bounds`` is what the first 0, 1, 2, ... can add.
        order = np.argsort(most, axis=1, kind="stable")
        bounds = np.cumsum(np.take_along_axis(most, order, axis=1), axis=1)
        others = (bounds < least[:, None]).sum(axis=1)
        bounds = np.hstack([np.zeros((n, 1), bounds.dtype), bounds])
        essential = np.empty((n, size), bool)
        np.put_along_axis(essential, order, np.arange(size) >= others[:, None], axis=1)
        scores = (queries * essential) @ vectors.T
        scores[self.ids[first : first + n, None] == ids] = _NEVER
        if len(ids) >= self.k:
            # At least k vectors get this far, whatever the other dimensions take away.
            reached = np.partition(scores, -self.k, axis=1)[:, -self.k] + (worst * ~essential).sum(axis=1)
            least = np.maximum(least, reached)
        query, at = np.nonzero(scores >= np.maximum(least - bounds[rows, others], _LEAST)[:, None])
        score, left = scores[query, at], others[query]
        while (probe := left > 0).any():
            left = left - probe
            dimension = order[query, left]
            score = score + np.where(probe, queries[query, dimension] * vectors[at, dimension], 0)
            able = score + bounds[query, left] >= least[query]
            query, at, score, left = query[able], at[able], score[able], left[able]
        return query + first, ids[at], score.astype(np.int64)
