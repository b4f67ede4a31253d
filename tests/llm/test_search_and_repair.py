"""Ranked and exact search and conversation repair against plain Python.

Conversations, texts and vectors with odd rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import sys
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_search, lexical_search, queries, structure_repair
from tillroll.llm.structure_repair import RepairCosts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """The stated formula for every item and document."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, c, c.total()) for key, c in counts if c]
    n, total = len(counts), sum(size for *_, size in counts)
    holders = Counter(term for _, c, _ in counts for term in c)
    out = set()
    for item, text in items:
        asked = Counter(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in asked}
        scores = []
        for key, c, size in counts:
            m = 75 + 25 * size * n // total
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in asked.items() if t in c)
            if score:
                scores.append((-score, key is None, key or 0, key))
        out |= {(item, place + 1, key, -score) for place, (score, *_, key) in enumerate(sorted(scores)[:k])}
    return out


def test_ranked_documents_by_the_formula(spark, sf001):
    docs = [tuple(r) for r in queries.table(spark, sf001, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in queries.table(spark, sf001, "benchmark").select("item_id", "text").collect()]
    assert {tuple(r) for r in queries.ranked_documents(spark, sf001).collect()} == ranked(docs, items, 20)


def test_ranking_odd_texts_in_many_passes(spark):
    docs = [
        (1, "Ünder the OAK"), (2, None), (3, ""), (4, "... !!!"), (5, "oak oak oak 7x"), (6, "the the the oak"), (None, "oak\0tree"),
        (8, "tree " * 5000 + "oak"), (9, "Oak7 under"), (10, "birch"), (11, "birch"), (12, "birch"), (13, "ünder"), (14, "İstanbul oak's"),
    ]
    items = [(1, "oak tree"), (2, "OAK oak oak the"), (None, "birch"), (4, None), (5, "?"), (6, "unheard-of"), (7, "s İstanbul ünder 7X")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "rank": F.lit("x")})
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string").withColumn("doc_id", F.lit("x"))
    for size in (30, 10_000):
        got = lexical_search.rank_documents(rows, asked, k=3, pass_bytes=size).collect()
        assert {tuple(r) for r in got} == ranked(docs, items, 3) and len(got) == len(set(got))
    assert lexical_search.rank_documents(rows.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(rows, asked.limit(0)).count() == 0


def test_joint_maxima_bound_scores_more_tightly(spark):
    block = lambda joint: lexical_search.Block(
        np.arange(3), np.array([0, 1]), np.array([0, 2, 4]), np.array([0, 1, 1, 2]), np.array([9, 1, 1, 8]), np.array([9, 8, 0]),
        np.zeros(3, int), np.array([joint]), np.zeros(1, int),
    )
    query = lexical_search.Query(1, np.array([0, 1]), np.array([1, 1]), np.array([0]))
    assert block(2).bounds(query)[0].tolist() == [9, 9]
    assert block(17).bounds(query)[0].tolist() == [9, 17]


def products(rows, asks, k, scale=256):
    usable = {key: [math.floor(scale * x) for x in v] for key, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for query in filter(asks, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), key) for key, v in usable.items() if key != query)
        out |= {(query, place + 1, key, -score) for place, (score, key) in enumerate(scores[:k])}
    return out


def test_largest_products_by_brute_force(spark, sf001):
    rows = [tuple(r) for r in queries.table(spark, sf001, "embeddings").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in queries.largest_products(spark, sf001).collect()} == products(rows, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("values", [[0.0, 1.0], [0.0, 0.0, 0.0, -1.5, 2.0], [-3e5, 1.0, 2e5]])
def test_products_with_ties_zeros_and_large_numbers(spark, values, monkeypatch):
    monkeypatch.setattr(exact_search, "TASK_PRODUCTS", 2_000)
    monkeypatch.setattr(exact_search, "QUERIES", 3)
    rng = random.Random(4)
    rows = [(i, rng.choices(values, k=6)) for i in range(200)]
    rows += [(200, None), (201, [1.0, None] * 3), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + [(204, [1.0])], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    for size in (60, 10_000):
        got = exact_search.top_products(vectors, F.col("vec_id") % 10 == 0, k=4, pass_values=size).collect()
        assert {tuple(r) for r in got} == products(rows, lambda i: i % 10 == 0, 4)
    assert exact_search.top_products(vectors.limit(0), F.lit(True)).count() == 0
    assert exact_search.top_products(vectors, F.lit(False)).count() == 0


def repaired(turns, costs=RepairCosts()):
    """Gaps, faults, cost, audit and turns of one conversation, from every possible edit."""
    turns = sorted(((t is not None, t or 0, t, role or "", text or "") for t, role, text in turns))
    numbers = {t for _, _, t, *_ in turns if t is not None}
    seen, faults = set(), []
    for *_, role, text in turns:
        said = text.rstrip("\t\n\v\f\r ")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    next_role = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserts=0):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            found.append(edit("I", costs.insert, best(i, next_role[last], inserts + 1), (next_role[last], "")))
        if i < len(turns):
            *_, role, text = turns[i]
            found.append(edit("D", costs.delete, best(i + 1, last)))
            if faults[i] not in ("blank", "duplicate"):
                extra = costs.truncated if faults[i] else 0
                if role[:1] == next_role[last] or (role[:1] == "s" and not last):
                    found.append(edit("K", extra, best(i + 1, role[:1]), (role, text)))
                found.append(edit("R", extra + costs.rerole, best(i + 1, next_role[last]), (next_role[last], text)))
        return min(found, default=(10**9, "", ()))

    def edit(letter, cost, rest, turn=None):
        return cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]

    cost, audit, kept = best(0, "")
    full = {"u": "user", "a": "assistant"}
    said = "\n".join(f"{full.get(role, role)}:{text}" for role, text in kept)
    roles = [role[:1] for *_, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(said.encode()).hexdigest()


@pytest.mark.parametrize("costs", [RepairCosts(), RepairCosts(rerole=4, delete=3, insert=1, truncated=2), RepairCosts(1, 1, 1, 1)])
def test_cheapest_repairs_by_trying_every_edit(spark, costs):
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool"], ["Yes.", "No!", "and then", "", " \n", None, "Why?", "é…"]
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            rows.append((conv, rng.choice([None, turn, turn, turn + 1]), rng.choice(roles), text))
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    turns, reports = structure_repair.repair(given, costs)
    sums = {r.conv_id: r.sha256 for r in structure_repair.checksums(turns).collect()}
    want = {}
    for conv, *turn in rows:
        want.setdefault(conv, []).append(turn)
    want = {conv: repaired(turns, costs) for conv, turns in want.items()}
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, sums.get(r.conv_id, nothing)) for r in reports.collect()}
    assert got == want


def test_a_long_conversation_is_repaired_in_many_ranges(spark):
    rng = random.Random(8)
    rows = [(7, turn, rng.choice(["user", "assistant"]), rng.choice(["Yes.", f"Turn {turn}.", f"Turn {turn}", ""])) for turn in range(700)]
    given = spark.createDataFrame(rows + [(8, 0, "user", "Hello.")], "conv_id long, turn long, role string, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        turns, reports = structure_repair.repair(given)
        found = {r.conv_id: r for r in queries.conversation_repairs(given, given.select((F.col("conv_id") + 1).alias("conv_id"))).collect()}
        assert turns.select("place").filter(F.col("conv_id") == 7).distinct().select((F.col("place") / (1 << 33)).cast("int")).distinct().count() > 3
    finally:
        spark.conf.unset(setting)
    sys.setrecursionlimit(10_000)
    want = repaired([row[1:] for row in rows])
    assert {r.conv_id: tuple(r)[1:] for r in reports.collect()}[7] == want[:-1]
    # Conversation 9 has no rows, and 7 isn't asked for.
    assert set(found) == {8, 9} and tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (found[8].cost, found[8].audit) == (2, "D")
