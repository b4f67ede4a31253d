"""Cheapest repair of a conversation's structure: who speaks when, and no empty, repeated or cut-off turns.

A sound conversation is an optional system turn, then user and assistant in turns.
Every row is kept, given another role or deleted, and turns may be inserted. The
cheapest edits come from the last row backwards: the cost of repairing the rest,
for each state that the conversation can be in. These costs are stored only at
checkpoints, about the square root of the number of rows apart. On the way
forward the rows between two checkpoints are gone through again, and of equally
cheap edits the first in ASCII order is taken.

Rows are laid out in order over even ranges, so a very long conversation is repaired
by many tasks. Each one finds what its rows cost from any state to any other;
these tables, a few numbers for each range, carry the costs from one range to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_dir

# States of a conversation: nothing said yet, or the last turn's role. The next turn to insert leads on.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ALLOWED = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ENDS = (START, ASSISTANT)
INITIALS = "-sua"
# Faults of a row; a row is coded as a letter for its fault and its role.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
IMPOSSIBLE = 1 << 40


@dataclass(frozen=True)
class RepairCosts:
    """What each edit costs; ``truncated`` is added for a cut-off row that stays. Inserting must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def edits(self, row: str, state: int) -> Iterator[tuple[str, int, int]]:
        """What can be done with a row: edit, cost, next state; in ASCII order."""
        fault, role = divmod(ord(row) - 65, 4)
        yield "D", self.delete, state
        if fault < BLANK:
            extra = self.truncated if fault == TRUNCATED else 0
            if role in ALLOWED[state]:
                yield "K", extra, role
            yield "Ru" if FOLLOWS[state] == USER else "Ra", self.rerole + extra, FOLLOWS[state]


def with_inserts(costs: RepairCosts, own: list[int]) -> tuple[int, ...]:
    """The costs by state if turns may be inserted first."""
    for _ in range(3):
        own = [min(cost, costs.insert + own[FOLLOWS[state]]) for state, cost in enumerate(own)]
    return tuple(own)


@lru_cache(maxsize=100_000)
def _step(costs: RepairCosts, row: str, after: tuple[int, ...]) -> tuple[int, ...]:
    return with_inserts(costs, [min(cost + after[to] for _, cost, to in costs.edits(row, state)) for state in range(4)])


def costs_before(costs: RepairCosts, row: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cheapest repair from this row on, by state, given that of the rows after it."""
    least = min(after)
    # Taken relative to the least, few different costs occur, and each is worked out once.
    own = _step(costs, row, tuple(min(cost - least, IMPOSSIBLE) for cost in after))
    return tuple(min(cost + least, IMPOSSIBLE) for cost in own)


def checkpoints(costs: RepairCosts, rows: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], dict[int, tuple[int, ...]]]:
    """The costs before the first row, and those at every checkpoint."""
    apart, stored = isqrt(len(rows)) or 1, {len(rows): after}
    for i in range(len(rows) - 1, -1, -1):
        after = costs_before(costs, rows[i], after)
        if i % apart == 0:
            stored[i] = after
    return after, stored


def cheapest_edits(costs: RepairCosts, rows: str, stored: dict[int, tuple[int, ...]], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each row from ``state`` on, and the state they lead to.

    An edit is K for keep, D for delete, R for another role or I for an insertion
    before the row, the latter two with the new role's initial. Insertions after
    the ``last`` row stand behind its own edit.
    """
    out: list[str] = []
    marks = sorted(stored)
    for first, end in zip(marks, marks[1:]):
        between = [stored[end]]
        for row in reversed(rows[first:end]):
            between.append(costs_before(costs, row, between[-1]))
        for row in rows[first:end]:
            left, after, edit = between.pop(), between[-1], ""
            while True:
                found = {edit: to for edit, cost, to in costs.edits(row, state) if cost + after[to] == left[state]}
                if "D" in found or costs.insert + left[FOLLOWS[state]] != left[state]:
                    break
                state = FOLLOWS[state]
                edit += "I" + INITIALS[state]
            out.append(edit + min(found))
            state = found[min(found)]
    while last and out and state not in ENDS:
        state = FOLLOWS[state]
        out[-1] += "I" + INITIALS[state]
    return out, state


def repair(conversations: DataFrame, costs: RepairCosts = RepairCosts()) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report for each conversation that has rows.

    ``conversations`` has the columns conv_id, turn, role and text; others are not
    read. Rows are taken in order of turn (nulls first), then role and text. Null
    roles and texts are empty, and rows with a null conv_id are one conversation.
    A row's first fault counts: its text is blank, or the conversation has the
    same role and text before, or the text doesn't end in a full stop, question or
    exclamation mark. Blank and repeated rows must go.

    Turns are (conv_id, place, step, role, text), in order of place and step; an
    inserted one has an empty text. Reports are (conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit): turn numbers left out, rows by fault,
    neighbouring rows whose roles can't follow each other, and the cheapest edits
    by their initials.
    """
    folder = run_dir(conversations.sparkSession, "structure-repair")
    rows = _laid_out(conversations, f"{folder}/rows")
    _edited(_coded(rows), costs).write.parquet(f"{folder}/edits")
    edits = rows.sparkSession.read.parquet(f"{folder}/edits")

    # Each edit of a row makes one turn or none.
    steps = F.posexplode(F.split("edit.edits", "(?<=.)(?=[DIKR])")).alias("step", "edit")
    turns = (
        edits.select(F.explode(F.arrays_zip("places", "edits")).alias("edit"))
        .select(F.col("edit.places").alias("place"), steps)
        .filter("edit <> 'D'")
        .join(rows, "place")
        .select(
            "conv_id", "place", "step",
            F.when(F.col("edit") == "K", F.col("role")).when(F.endswith("edit", F.lit("u")), "user").otherwise("assistant").alias("role"),
            F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("text")).alias("text"),
        )
    )
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    audits = F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda part: part.audit)
    counts = edits.withColumn("audit", F.regexp_replace(F.array_join("edits", ""), "[a-z]", "")).groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")],
        F.min_by("cost", "part").alias("cost"),
        F.array_join(audits, "").alias("audit"),
    )
    reports = numbers.join(counts, numbers["conv_id"].eqNullSafe(counts["conv_id"])).drop(counts["conv_id"])
    return turns, reports


def _laid_out(conversations: DataFrame, path: str) -> DataFrame:
    """All rows in order, stored with their ``place`` and the range (``part``) they are in."""
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    # Ranges are divided by the first characters only, as samples of these keys go to the driver.
    start = [F.substring(name, 1, 50) for name in ("role", "text")]
    ordered = rows.repartitionByRange("conv_id", "turn", *start).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).write.parquet(path)
    return conversations.sparkSession.read.parquet(path)


def _coded(rows: DataFrame) -> DataFrame:
    """One row for each range of a conversation: its places in order, and a letter for each row's fault and role."""
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    # 128 bits name a text, so equal names mean equal texts.
    named = rows.select(
        "conv_id", "part", "place", "role", F.xxhash64("text").alias("name"), F.xxhash64(F.lit(1), "text").alias("more"),
        (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    keys = ["conv_id", "role", "name", "more"]
    repeated = named.groupBy(*keys).agg(F.min("place").alias("first"), F.count("*").alias("copies")).filter("copies > 1").alias("r")
    same = [F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) for key in keys]
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    )
    role = F.substring("l.role", 1, 1)
    state = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(START)
    coded = named.alias("l").join(repeated, same, "left").select("l.conv_id", "part", "place", F.char(65 + 4 * fault + state).alias("code"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "code")))
    return coded.groupBy("conv_id", "part").agg(ordered.alias("rows")).select(
        "conv_id", "part", F.col("rows.place").alias("places"), F.array_join("rows.code", "").alias("codes")
    )


def _edited(ranges: DataFrame, costs: RepairCosts) -> DataFrame:
    """Add each range's cheapest edits, the cost from its first row on, and its faults."""
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("part")

    def crossed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The cost from any state to any other; not needed where a conversation lies in one range.
        ends = [tuple(0 if s == end else IMPOSSIBLE for s in range(4)) for end in range(4)]
        for pdf in frames:
            table = [
                [list(checkpoints(costs, codes, end)[0]) for end in ends] if parts > 1 else []
                for codes, parts in zip(pdf["codes"], pdf["parts"])
            ]
            yield pdf.assign(table=table)

    fields = "conv_id long, part int, places array<long>, codes string"
    tables = ranges.withColumn("parts", F.count("*").over(whole)).mapInPandas(crossed, f"{fields}, parts long, table array<array<long>>")
    framed = tables.select(
        "conv_id", "part", "places", "codes",
        F.collect_list("table").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
        F.lag(F.right("codes", F.lit(1))).over(order).alias("before"),
    )

    def edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = with_inserts(costs, [0 if state in ENDS else IMPOSSIBLE for state in range(4)])
        for pdf in frames:
            out = []
            for codes, later, before in zip(pdf["codes"], pdf["later"], pdf["before"]):
                after = end
                for table in reversed(later):
                    after = with_inserts(costs, [min(int(table[to][state]) + after[to] for to in range(4)) for state in range(4)])
                cost, stored = checkpoints(costs, codes, after)
                # Where the range before will end is not known yet, so there is an answer for each state.
                found = [cheapest_edits(costs, codes, stored, state, not len(later)) for state in (range(4) if before else [START])]
                faults = [(ord(code) - 65) // 4 for code in codes]
                roles = [(ord(code) - 65) % 4 for code in (before or "") + codes]
                illegal = sum(pair not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in zip(roles, roles[1:]))
                out.append(
                    ([edits for edits, _ in found], [to for _, to in found], cost[START], illegal)
                    + tuple(faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED))
                )
            names = ["choices", "exits", "cost", "illegal", "blank", "duplicate", "truncated"]
            yield pd.concat([pdf[["conv_id", "part", "places"]], pd.DataFrame(out, columns=names, index=pdf.index)], axis=1)

    found = framed.mapInPandas(
        edited,
        "conv_id long, part int, places array<long>, choices array<array<string>>, exits array<int>, "
        "cost long, illegal long, blank long, duplicate long, truncated long",
    )
    earlier = F.collect_list("exits").over(order.rowsBetween(Window.unboundedPreceding, -1))
    state = F.aggregate(earlier, F.lit(START), lambda state, exits: F.get(exits, state))
    return found.withColumn("edits", F.get("choices", state)).drop("choices", "exits")


def checksums(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's turns, as lines of ``role:text``: conv_id, sha256.

    It can only be computed in order, so one task reads a conversation, turn by turn.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest, line = conv_id, hashlib.sha256(), f"{role}:{text}"
                else:
                    line = f"\n{role}:{text}"
                digest.update(line.encode())
            yield _hashes(done)
        if digest:
            yield _hashes([(current, digest.hexdigest())])

    return ordered.mapInArrow(summed, "conv_id long, sha256 string")


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    ids, hashes = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], names=["conv_id", "sha256"])
