"""Several accounts of one person: planted ones are found, chance likeness is not, and no likely pair is missed."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F

from tillroll.plans import accounts
from tillroll.schemas import SHOPPERS
from tillroll.sources.parquet import read_shop_table

DAY = dt.datetime(2024, 1, 1)


def shopper(customer_id, name, email="a@example.com", age=30, city="Horku", country="Rasis"):
    return (customer_id, name, email, age, city, country, DAY)


def test_second_accounts_with_misspelt_names_are_found(spark, sf001):
    table = read_shop_table(spark, sf001, "shoppers")
    rare = table.groupBy("name").count().filter("count = 1").select("name")
    people = (
        table.join(rare, "name").filter("length(name) >= 12 and name = trim(name) and age is not null and city is not null and country is not null")
        .orderBy("customer_id").limit(200).select(table.columns).collect()
    )
    # Second accounts made up for the test: two letters of the surname swapped, upper case, another address.
    second = []
    for person in people:
        name = person.name[:-4] + person.name[-3] + person.name[-4] + person.name[-2:]
        second.append((person.customer_id + 1_000_000, name.upper(), None, person.age, f" {person.city}", person.country, person.registration_date))
    found = accounts.duplicate_accounts(table.unionByName(spark.createDataFrame(second, SHOPPERS))).collect()
    person_of = {row.customer_id: row.person_id for row in found}
    caught = sum(person.customer_id + 1_000_000 in person_of and person_of[person.customer_id + 1_000_000] == person_of.get(person.customer_id) for person in people)
    assert caught >= 0.9 * len(people)
    # Nobody else was given a second account.
    others = set(person_of) - {i + d for i in (p.customer_id for p in people) for d in (0, 1_000_000)}
    assert len(others) <= 0.02 * table.count()


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(accounts, "ACCOUNTS_PER_TWIN", 2)
    draw = random.Random(5)
    firsts, lasts = ["Anna", "Anan", "Bo", "Carlo", "Carla", "Dörte", "Dorte"], ["Martor", "Matror", "Marto", "Ithel", "Ithal", "Urith", None]
    # Names made up for the test, many of them nearly alike.
    rows = [
        shopper(i, " ".join(filter(None, (draw.choice(firsts), draw.choice(lasts)))), f"x@{draw.choice('abcd')}.example",
                draw.choice([None, 20, 24, 40, 61]), draw.choice([None, "Horku", "Mitan", "Anbel", "Sahal"]), draw.choice(["Rasis", "Anhor", "Misa"]))
        for i in range(300)
    ]
    table = spark.createDataFrame(rows, SHOPPERS)
    # Every account is compared with every other of the same first or last name.
    everything = {(r.a, r.b): r.probability for r in accounts.same_person_links(table, 0.3, block=1000).collect()}
    profiles = accounts._profiles(table).groupBy(*accounts.DIFFERENT).agg(F.min("customer_id").alias("customer_id")).collect()
    shares = {field: {} for field in accounts.DIFFERENT}
    for row in profiles:
        for field in shares:
            shares[field][row[field]] = shares[field].get(row[field], 0) + 1
    want = {}
    for x, y in combinations(sorted(profiles, key=lambda row: row.customer_id), 2):
        if not any(x[name] and x[name] == y[name] for name in ("first", "last")):
            continue
        odds = 1 / (2 * len(profiles))
        for field, against in accounts.DIFFERENT.items():
            a, b = x[field], y[field]
            if a is None or b is None:
                continue
            if a == b:
                odds *= len(profiles) / shares[field][a]
            elif field == "age" and abs(a - b) <= 5:
                pass
            elif field in ("first", "last") and nearly(a, b):
                odds *= len(profiles) / max(shares[field][a], shares[field][b]) / 2**accounts.MISSPELT
            else:
                odds /= 2**against
        if odds / (1 + odds) >= 0.3:
            want[x.customer_id, y.customer_id] = odds / (1 + odds)
    first_ids = {row.customer_id for row in profiles}
    got = {pair: p for pair, p in everything.items() if set(pair) <= first_ids}
    assert want and got.keys() == want.keys()
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in want)


def nearly(a, b):
    if min(len(a), len(b)) < 4 or (a[:2] != b[:2] and a[-2:] != b[-2:]):
        return False
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and sorted(a) == sorted(b)) or is_shifted(a, b)
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def is_shifted(a, b):
    """Whether one letter stands in another place: one removed and one added."""
    return sorted(a) == sorted(b) and any(a[:i] + a[i + 1 :] == b[:j] + b[j + 1 :] for i in range(len(a)) for j in range(len(b)))


def test_a_third_of_all_accounts_are_copies_of_one(spark):
    # Accounts made up for the test: a crowd of copies among people who all have the same first name.
    rows = [shopper(i, "Xaku Ithel" if i % 3 else f"Xaku Name{i}", age=30 if i % 3 else 18 + i % 60, city="Horku" if i % 3 else f"City{i}") for i in range(3000)]
    links = accounts.same_person_links(spark.createDataFrame(rows, SHOPPERS), 0.0)
    copies = links.filter("a % 3 > 0 and b % 3 > 0")
    # One link for each copy, all to the first of them, and all sure.
    assert {(row.a, row.b) for row in copies.collect()} == {(1, i) for i in range(2, 3000) if i % 3}
    assert copies.agg(F.min("probability")).first()[0] > 0.5


def test_narrowed_groups_keep_every_link_and_store_little(spark, monkeypatch):
    monkeypatch.setattr(accounts, "ACCOUNTS_PER_TWIN", 2)
    draw = random.Random(7)
    parts = ["Mar", "Mra", "Ith", "Ithe", "Ur", "Sol", "Kan", "Knat", "Vel", None]
    # Names made up for the test, common ones that many accounts share.
    rows = [
        shopper(i, f"{draw.choice(parts[:5])}tor {draw.choice(parts[4:9])}{draw.choice(parts[:9])}", f"x@{draw.choice('abcd')}.example",
                draw.choice([None, *range(20, 60)]), draw.choice([None, *(f"City{c}" for c in range(40))]), draw.choice(["Rasis", "Anhor", None]))
        for i in range(3000)
    ]
    table = spark.createDataFrame(rows, SHOPPERS)

    def stored():
        return sum(file.stat().st_size for file in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if file.is_file())

    def links(block):
        before = stored()
        found = {(row.a, row.b): round(row.probability, 9) for row in accounts.same_person_links(table, 0.5, block).collect()}
        return found, stored() - before

    whole, least = links(3000)
    narrowed, most = links(16)
    assert whole and narrowed == whole
    assert most < 4 * least, (least, most)


def test_empty_null_and_repeated_rows(spark):
    assert accounts.duplicate_accounts(spark.createDataFrame([], SHOPPERS)).count() == 0
    rows = [shopper(1, "", None, None, None, None), shopper(2, "  ", "", None, "", ""), shopper(3, "Bo"), shopper(3, "Bo")]
    assert accounts.duplicate_accounts(spark.createDataFrame(rows, SHOPPERS)).count() == 0
