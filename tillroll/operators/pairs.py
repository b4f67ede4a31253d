"""The pairs of products most often found in the same basket, exact for baskets of any size.

A small basket lists its pairs. A large one would list too many, so large baskets
are counted in blocks: products are numbered, and a task takes two blocks of
products, marks which large baskets hold which of them, and gets all their joint
counts by multiplying the two tables of marks. To these it adds the pairs from
small baskets and returns its best ones. No large basket's pairs are ever
written down, and a task holds one table of counts however long the log is.

The work in large baskets grows with the square of the number of products that can
still be in the result: those in at least as many baskets as the last of the best
pairs from small baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import running_totals, top_n
from tillroll.session import shared_dir

# Products of a basket that lists its pairs, at most.
LISTED_PRODUCTS = 40
# Products in one block: a task counts this number squared.
BLOCK = 1024


def top_pairs(items: DataFrame, basket: list[str], product: str, n: int, listed: int = LISTED_PRODUCTS, block: int = BLOCK) -> DataFrame:
    """The ``n`` pairs of products in the most baskets: product_a, product_b, baskets, best first.

    ``items`` has a row for each product in a basket; repeated rows and null
    products don't count. ``product_a`` is the smaller id, and pairs in equally
    many baskets come in order of their ids.
    """
    shared_dir(items.sparkSession)
    items = items.select(*basket, F.col(product).alias("product")).filter("product is not null").distinct().checkpoint()
    # An empty log or one of single products has no pairs, which the steps below find too.
    large = items.groupBy(*basket).count().filter(F.col("count") > listed).select(*basket)
    same = [F.col(f"i.{key}").eqNullSafe(F.col(f"l.{key}")) for key in basket]
    small = items.alias("i").join(large.alias("l"), same, "left_anti")
    counted = (
        small.groupBy(*basket)
        .agg(F.array_sort(F.collect_list("product")).alias("products"))
        .select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.lit(listed))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
        .checkpoint()
    )
    # One number: what a pair must reach at least.
    best = top_n(counted, [F.desc("baskets")], n).agg(F.count("*").alias("pairs"), F.min("baskets").alias("least")).first()
    least = best["least"] if best["pairs"] == n else 1
    able = items.groupBy("product").count().filter(F.col("count") >= least)
    numbered = running_totals(able, [F.col("product")], "count", position="place").select("product", (F.col("place") - 1).alias("place"))
    blocks = 1 + numbered.count() // block

    # Every product of a large basket meets each block once; of two blocks, the one with smaller ids comes first.
    own, other = F.floor(F.col("place") / block).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    marks = (
        items.alias("i").join(large.alias("l"), same, "left_semi").join(numbered, "product")
        .select("place", own.alias("own"), other.alias("other"), F.to_json(F.struct(*basket)).alias("basket"))
        .select(
            F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "basket", "place",
            F.lit(0).cast("long").alias("place_b"), F.lit(0).cast("long").alias("baskets"),
        )
    )
    a, b = (numbered.select(F.col("product").alias(f"product_{x}"), F.col("place").alias(f"place_{x}")) for x in "ab")
    known = counted.join(a, "product_a").join(b, "product_b").select(
        F.floor(F.col("place_a") / block).cast("int").alias("first"), F.floor(F.col("place_b") / block).cast("int").alias("second"),
        F.lit(None).cast("string").alias("basket"), F.col("place_a").alias("place"), "place_b", "baskets",
    )
    cells = known.unionByName(marks).repartition("first", "second").sortWithinPartitions("first", "second", "basket")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = None
        for batch in batches:
            first, second = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.nonzero((np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0))[0]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                blocks = int(first[start]), int(second[start])
                if cell is None or cell.blocks != blocks:
                    if cell:
                        yield cell.best(n)
                    cell = PairCounts(*blocks, block)
                cell.add(batch.slice(start, end - start))
        if cell:
            yield cell.best(n)

    found = cells.mapInArrow(count, "place_a long, place_b long, baskets long")
    pairs = found.join(a, "place_a").join(b, "place_b").select("product_a", "product_b", "baskets")
    return top_n(pairs, [F.desc("baskets"), F.col("product_a"), F.col("product_b")], n)


class PairCounts:
    """How many baskets hold each product of one block together with each of another."""

    def __init__(self, first: int, second: int, size: int) -> None:
        self.blocks, self.size = (first, second), size
        self.counts = np.zeros((size, size), np.int64)
        # The last basket so far, as its rows may go on.
        self.open: tuple[str | None, np.ndarray] = (None, np.empty(0, np.int64))

    def add(self, rows: pa.RecordBatch) -> None:
        """Rows of counted pairs, or of baskets; a basket's rows come one after the other."""
        names = rows.column(2).dictionary_encode()
        counted = names.indices.is_null().to_numpy(zero_copy_only=False)
        place, place_b, baskets = (rows.column(i).to_numpy() for i in (3, 4, 5))
        self.counts[place[counted] % self.size, place_b[counted] % self.size] += baskets[counted]
        numbers, names = names.indices.drop_null().to_numpy(), names.dictionary.to_pylist()
        if not len(numbers):
            return
        place = place[~counted]
        if self.open[0] == names[0]:
            numbers, place = np.concatenate([np.zeros(len(self.open[1]), np.int64), numbers]), np.concatenate([self.open[1], place])
        else:
            self._multiply(np.zeros(len(self.open[1]), np.int64), self.open[1])
        last = numbers == len(names) - 1
        self.open = names[-1], place[last]
        self._multiply(numbers[~last], place[~last])

    def _multiply(self, baskets: np.ndarray, places: np.ndarray) -> None:
        if not len(baskets):
            return
        marks = []
        for block in self.blocks:
            own = places // self.size == block
            marks.append(np.zeros((baskets.max() + 1, self.size), np.float32))
            marks[-1][baskets[own], places[own] % self.size] = 1
        # Sums of a batch's ones are exact in 24 bits.
        self.counts += (marks[0].T @ marks[1]).astype(np.int64)

    def best(self, n: int) -> pa.RecordBatch:
        """The ``n`` pairs with the largest counts, the smaller numbers first among equals."""
        self._multiply(np.zeros(len(self.open[1]), np.int64), self.open[1])
        counts = np.triu(self.counts, 1) if self.blocks[0] == self.blocks[1] else self.counts
        flat = counts.ravel()
        least = max(1, np.partition(flat, -min(n, len(flat)))[-min(n, len(flat))])
        at = np.nonzero(flat >= least)[0]
        # Places are in row order already, so a stable sort by count settles ties.
        at = at[np.argsort(-flat[at], kind="stable")][:n]
        first, second = (block * self.size for block in self.blocks)
        return pa.RecordBatch.from_arrays(
            [pa.array(first + at // self.size), pa.array(second + at % self.size), pa.array(flat[at])], names=["place_a", "place_b", "baskets"]
        )
