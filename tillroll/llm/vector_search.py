"""Nearest neighbours by inner product over balanced posting lists.

Vectors lie in posting lists of about equal size around centroids. A vector near
the border between lists is copied to each of them. A query finds its nearest
centroids by walking a graph of them in memory, and reads the lists whose
centroids are not much farther than the nearest one. How much farther is measured
on the sample that the lists are laid out on, so that recall holds at every size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import top_n_per_group
from tillroll.session import run_dir

# Numbers in the sample of vectors that the lists are laid out on, about.
SAMPLE_VALUES = 4_000_000
LISTS = 256
# Sampled vectors that a list is laid out on at least.
LEAST_VECTORS = 16
# Lists that hold a vector at most, and how much farther than the nearest they may be.
COPIES = 4
BORDER = 1.1
# Share of the sample's true neighbours that must lie in the lists a query reads,
# and the sampled queries it is measured with.
RECALL = 0.97
TRIALS = 500
# Vectors of one list, and queries, that one task compares at a time.
CHUNK = 20_000


@dataclass
class ListIndex:
    """Centroids with the graph between them; ``radius`` is the longest vector's length.

    A query reads the lists at most ``reach`` times as far away as the nearest one,
    and further ones until they hold ``wanted`` rows. ``held`` is the number of rows
    whose nearest list each one is.
    """

    centroids: np.ndarray
    links: np.ndarray
    radius: float
    reach: float = 1.0
    held: np.ndarray | None = None
    wanted: int = 0

    def lift(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Vectors with one more coordinate, so that the nearest one has the largest inner product."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            return np.hstack([vectors / length * self.radius, np.zeros_like(length)])
        return np.hstack([vectors, np.sqrt(np.maximum(self.radius**2 - length**2, 0))])

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The lists closest to each point, nearest first, and their distances, by a walk of the graph.

        Each point keeps its ``beam`` best centroids and goes on from the best
        one whose neighbours it has not seen, until there is none.
        """
        n, size = len(points), len(self.centroids)
        beam = min(beam, size)
        start = np.unique(np.linspace(0, size - 1, beam).astype(int))
        best = np.tile(start, (n, 1))
        gaps = ((points[:, None] - self.centroids[start]) ** 2).sum(axis=2)
        open_ = np.ones(best.shape, bool)
        rows = np.arange(n)
        while len(rows):
            at = np.where(open_[rows], gaps[rows], np.inf).argmin(axis=1)
            open_[rows, at] = False
            near = self.links[best[rows, at]]
            known = (near[:, :, None] == best[rows][:, None, :]).any(axis=2)
            away = ((points[rows][:, None] - self.centroids[near]) ** 2).sum(axis=2)
            all_ids = np.hstack([best[rows], near])
            all_gaps = np.hstack([gaps[rows], np.where(known, np.inf, away)])
            all_open = np.hstack([open_[rows], ~known])
            keep = np.argsort(all_gaps, axis=1, kind="stable")[:, :beam]
            best[rows], gaps[rows], open_[rows] = (
                np.take_along_axis(x, keep, axis=1) for x in (all_ids, all_gaps, all_open)
            )
            rows = rows[open_[rows].any(axis=1)]
        return best, np.sqrt(gaps)

    def homes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that hold each vector: the nearest one, and others about as near."""
        lists, away = self.nearest(self.lift(vectors), 16)
        lists, away = lists[:, :COPIES], away[:, :COPIES]
        return [row[some] for row, some in zip(lists, away <= away[:, :1] * BORDER + 1e-9)]

    def probes(self, queries: np.ndarray) -> list[np.ndarray]:
        """The lists that each query reads: all within reach that the graph leads to from the nearest ones."""
        points = self.lift(queries, queries=True)
        best, gaps = self.nearest(points, 16)
        limit = gaps[:, 0] * self.reach + 1e-9
        seen, chosen = (np.zeros((len(points), len(self.centroids)), bool) for _ in range(2))
        rows, at = np.repeat(np.arange(len(points)), best.shape[1]), best.ravel()
        while len(rows):
            seen[rows, at] = True
            close = np.linalg.norm(points[rows] - self.centroids[at], axis=1) <= limit[rows]
            rows, at = rows[close], at[close]
            chosen[rows, at] = True
            next_ = np.zeros_like(seen)
            next_[rows[:, None], self.links[at]] = True
            rows, at = np.nonzero(next_ & ~seen)
        for row in np.nonzero(chosen @ self.held < self.wanted)[0]:
            order = np.argsort(np.linalg.norm(points[row] - self.centroids, axis=1) + np.where(chosen[row], -np.inf, 0), kind="stable")
            chosen[row, order[: 1 + np.searchsorted(np.cumsum(self.held[order]), self.wanted)]] = True
        return [np.nonzero(row)[0] for row in chosen]


def balanced_centroids(points: np.ndarray, per_list: int) -> np.ndarray:
    """Halve the points along their widest direction until no part has more than ``per_list``; the parts' means."""
    parts, done = [points], []
    while parts:
        part = parts.pop()
        if len(part) <= per_list:
            done.append(part.mean(axis=0))
            continue
        centred = part - part.mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = np.argsort(centred @ axis, kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.array(done)


def centroid_links(centroids: np.ndarray, near: int = 16, far: int = 4) -> np.ndarray:
    """Each centroid's nearest others, and a few random ones that keep the graph in one piece."""
    n = len(centroids)
    lengths = (centroids**2).sum(axis=1)
    rows = []
    for first in range(0, n, 1000):
        part = centroids[first : first + 1000]
        rows.append(np.argsort(lengths - 2 * part @ centroids.T, axis=1)[:, : near + 1])
    chance = np.random.default_rng(1).integers(0, n, (n, far))
    return np.hstack([np.concatenate(rows), chance])


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    lists: int = LISTS,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, itself excepted.

    Returns query_id, rank from 1, vec_id and the score, computed in double
    precision on the vectors as given; ties go to the smaller id. Vectors that
    are null, zero, of another length than most, or hold a null or non-finite
    number take no part. Equal vectors are searched once, as only the k + 1
    smallest ids among them can be in a result; ids are taken to be unique.
    Other columns are not read. The lists are laid out on a sample and hold
    every vector. About ``lists`` of them are made; vectors in clear clusters gain
    from more. A query reads as many as it takes to find ``RECALL`` of the
    neighbours in the sample, and to have ``k`` candidates; there is no limit to
    their number.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asks")).filter(
        "vec_id is not null and vector is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # 128 bits name a vector, so equal names mean equal vectors.
    name = F.concat_ws("-", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    rows = rows.filter(F.size("vector") == common["size"]).withColumn("name", name)
    folder = run_dir(spark, "vector-search")
    top_n_per_group(rows.select("name", "vec_id", "vector"), ["name"], [F.col("vec_id")], k + 1).groupBy("name").agg(
        F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    index = _fit(distinct, common["size"], k, lists)

    def with_lists(choose: str):
        shared = spark.sparkContext.broadcast(index)

        def chosen(batches):
            for pdf in batches:
                for first in range(0, len(pdf), 500):
                    part = pdf.iloc[first : first + 500]
                    yield part.assign(lists=getattr(shared.value, choose)(np.stack(part["vector"])))

        return chosen

    distinct.mapInPandas(with_lists("homes"), "name string, vector array<double>, ids array<long>, lists array<long>").select(
        F.posexplode("lists").alias("nearness", "list"), "name", "vector", "ids"
    ).write.parquet(f"{folder}/lists")
    stored = spark.read.parquet(f"{folder}/lists")
    # One row per list. The query's own row is among those wanted.
    index.held, index.wanted = np.zeros(len(index.centroids), np.int64), k + 1
    for row in stored.filter("nearness = 0").groupBy("list").agg(F.sum(F.size("ids")).alias("rows")).collect():
        index.held[row["list"]] = row["rows"]
    postings = stored.drop("nearness")
    asking = rows.filter("asks").select("name", F.col("vec_id").alias("query_id"))
    asked_names = asking.select("name").distinct()
    # A task compares one chunk of a list with one block of queries; there is one row per list.
    chunks = postings.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    blocks = 1 + asked_names.count() // CHUNK
    postings = (
        postings.join(F.broadcast(chunks), "list")
        .withColumn("chunk", F.pmod(F.xxhash64("name"), "chunks"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    probes = (
        distinct.join(asked_names, "name", "left_semi")
        .select("name", "vector")
        .mapInPandas(with_lists("probes"), "name string, vector array<double>, lists array<long>")
        .select(F.col("name").alias("query"), "vector", F.explode("lists").alias("list"))
        .join(F.broadcast(chunks), "list")
        .select(
            "query", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
            F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"),
        )
    )

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names, found, near_ids = [], [np.empty(0)], [np.empty(0, object)]
        if len(asked) and len(held):
            candidates, ids = np.stack(held["vector"]), held["ids"].to_numpy()
            least_id, lengths = held["ids"].str[0].to_numpy(), np.linalg.norm(candidates, axis=1).max()
            for first in range(0, len(asked), 500):
                part = asked.iloc[first : first + 500]
                queries = np.stack(part["vector"])
                scores = queries @ candidates.T
                cut = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
                # Room for rounding, so that no vector that ties with the last one is missed.
                cut -= 1e-12 * lengths * np.linalg.norm(queries, axis=1)
                for name, query, row, least in zip(part["query"], queries, scores, cut):
                    near = np.nonzero(row >= least)[0]
                    # Summed anew in one fixed order, so a pair's score is the same from every list.
                    exact = (query * candidates[near]).sum(axis=1)
                    best = np.lexsort((least_id[near], -exact))[: k + 1]
                    names += [name] * len(best)
                    found.append(exact[best])
                    near_ids.append(ids[near[best]])
        return pd.DataFrame({"query": names, "score": np.concatenate(found), "ids": np.concatenate(near_ids)})

    by = ["list", "chunk", "block"]
    found = (
        probes.groupBy(*by).cogroup(postings.groupBy(*by)).applyInPandas(compare, "query string, score double, ids array<long>")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .distinct()
    )
    # One more than asked for, as a query's own row is among them.
    best = top_n_per_group(found, ["query"], [F.desc("score"), F.col("vec_id")], k + 1, rank="place")
    answers = asking.join(best, F.col("name") == F.col("query")).filter("vec_id <> query_id")
    return top_n_per_group(answers, ["query_id"], [F.col("place")], k).select("query_id", "rank", "vec_id", "score")


def _fit(distinct: DataFrame, dimensions: int, k: int, lists: int) -> ListIndex:
    """Lay out the lists on a bounded sample of the distinct vectors, and measure how far queries must reach."""
    size = distinct.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    share = min(1.0, SAMPLE_VALUES / dimensions / size[0])
    draw = F.pmod(F.xxhash64("name"), F.lit(1 << 20)) / float(1 << 20)
    sample = np.array([row.vector for row in distinct.filter(draw < share).select("name", "vector").sort("name").collect()])
    sample = sample.reshape(-1, dimensions)
    index = ListIndex(np.empty(0), np.empty(0), float(np.sqrt(size[1])))
    points = index.lift(sample) if len(sample) else np.zeros((1, dimensions + 1))
    index.centroids = balanced_centroids(points, max(LEAST_VECTORS, -(-len(points) // lists)))
    index.links = centroid_links(index.centroids)
    if len(sample) > 1:
        index.reach = _needed_reach(index, sample, k)
    return index


def _needed_reach(index: ListIndex, sample: np.ndarray, k: int) -> float:
    """How far queries must reach for ``RECALL`` of their true neighbours in the sample.

    Neighbours among all vectors are nearer than those in a sample, so more of them are found.
    """
    needed = []
    for at in np.array_split(np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int), 10):
        if not len(at):
            continue
        scores = sample[at] @ sample.T
        scores[np.arange(len(at)), at] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        points = index.lift(sample[at], queries=True)
        away = np.stack([np.linalg.norm(index.centroids - point, axis=1) for point in points])
        homes = index.homes(sample[near.ravel()])
        rows = np.repeat(np.arange(len(at)), near.shape[1])
        needed += [away[row, home].min() / max(away[row].min(), 1e-9) for row, home in zip(rows, homes)]
    return float(np.quantile(needed, RECALL))
