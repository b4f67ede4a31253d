"""Shoppers who probably hold more than one account, despite differences in spelling.

What two accounts share is weighed by how rarely it is shared by chance: a rare
surname says more than a common one. Evidence is counted in bits. A value that one
account in 1,024 has is worth 10 bits to two accounts that share it, and values that
differ count against the pair. The more accounts there are, the more of them look
alike by chance, so the evidence asked for grows with the table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import shared_dir

# Bits against a pair whose values differ. People move and change their mail provider.
DIFFERENT = {"first": 10, "last": 10, "age": 4, "city": 3, "country": 4, "domain": 1}
# Bits that a name is worth less if it is spelt in two ways.
MISSPELT = 6
# Accounts may have been opened this many years apart, each with the age of that time.
YEARS_APART = 5
# One account in so many is expected to have a twin.
ACCOUNTS_PER_TWIN = 100
# Accounts that are compared with each other because they share the same values.
BLOCK = 64


def _profiles(shoppers: DataFrame) -> DataFrame:
    """Accounts as (customer_id, first, last, age, city, country, domain), without case and stray spaces."""

    def plain(text: str | Column) -> Column:
        tidy = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
        return F.when(tidy != "", tidy)

    name = F.split(plain("name"), " ", 2)
    return shoppers.select(
        "customer_id", F.get(name, F.lit(0)).alias("first"), F.get(name, F.lit(1)).alias("last"), "age",
        plain("city").alias("city"), plain("country").alias("country"), plain(F.regexp_extract("email", "@(.*)", 1)).alias("domain"),
    )


def _misspelt(a: Column, b: Column) -> Column:
    """Whether names of four letters or more differ by one letter or by two letters in each other's place.

    One end of the name, two letters long, must be the same.
    """
    edits = F.levenshtein(a, b)
    swapped = (edits == 2) & (F.array_sort(F.split(a, "")) == F.array_sort(F.split(b, "")))
    same_end = (F.left(a, F.lit(2)) == F.left(b, F.lit(2))) | (F.right(a, F.lit(2)) == F.right(b, F.lit(2)))
    return (F.least(F.length(a), F.length(b)) >= 4) & same_end & ((edits == 1) | swapped)


def _evidence(a: str, b: str) -> Column:
    """Bits that speak for one person behind the accounts ``a`` and ``b``; unknown values count nothing."""
    total = F.lit(0.0)
    for field, against in DIFFERENT.items():
        x, y, bits = F.col(f"{a}.{field}"), F.col(f"{b}.{field}"), F.col(f"{a}.{field}_bits")
        found = F.when(x == y, bits)
        if field in ("first", "last"):
            found = found.when(_misspelt(x, y), F.least(bits, F.col(f"{b}.{field}_bits")) - MISSPELT)
        if field == "age":
            found = found.when(F.abs(x - y) <= YEARS_APART, 0.0)
        total += F.when(x.isNull() | y.isNull(), 0.0).otherwise(found.otherwise(-float(against)))
    return total


# Values that narrow a group of accounts down, in this order; ends are those of the name that differs.
FIRST, LAST, LEFT_END, RIGHT_END, AGE, CITY = (1 << i for i in range(6))


def _narrowed(groups: DataFrame, need: float) -> DataFrame:
    """The accounts of groups (who, key, shared) under each further value, as smaller groups.

    ``shared`` adds up the values that a group's accounts have in common. One that was
    passed over counts as different, so a pair has a single way down. Accounts that
    can't reach ``need`` bits with what is shared or still open are left out.
    """
    who, shared = F.col("who"), F.col("shared")
    names = shared.bitwiseAND(FIRST | LAST)
    other = F.when(names == FIRST, who["last"]).when(names == LAST, who["first"])
    values = {
        FIRST: who["first"], LAST: who["last"], LEFT_END: F.left(other, F.lit(2)), RIGHT_END: F.right(other, F.lit(2)),
        # Only accounts with a name in common are compared.
        AGE: F.when(names > 0, who["age"]), CITY: F.when(names > 0, who["city"]),
    }
    further = [
        F.when((shared < value) & column.isNotNull(), F.struct(F.lit(value).alias("value"), F.xxhash64("key", F.lit(value), column).alias("key")))
        for value, column in values.items()
    ]
    smaller = groups.select("who", "shared", F.explode(F.array_compact(F.array(*further))).alias("next")).select(
        "who", "next.key", (shared + F.col("next.value")).alias("shared")
    )

    def may_share(value: int) -> Column:
        return (shared < value) | (shared.bitwiseAND(value) > 0)

    def bits(field: str) -> Column:
        return F.coalesce(who[f"{field}_bits"], F.lit(0.0))

    def name_bits(field: str, value: int) -> Column:
        misspelt = F.when(may_share(LEFT_END) | may_share(RIGHT_END), F.greatest(bits(field) - MISSPELT, F.lit(0.0)))
        return F.when(may_share(value), bits(field)).otherwise(F.coalesce(misspelt, F.lit(0.0)))

    most = name_bits("first", FIRST) + name_bits("last", LAST) + bits("country") + bits("domain")
    for field, value in (("age", AGE), ("city", CITY)):
        most += F.when(may_share(value), bits(field)).otherwise(0.0)
    # Sums in another order may differ in their last digits.
    return smaller.filter(most >= need - 1e-6)


def same_person_links(shoppers: DataFrame, min_probability: float = 0.5, block: int = BLOCK) -> DataFrame:
    """Links between accounts that are probably one person's: (a, b, probability).

    Linked accounts share a first or a last name. Accounts that agree in every
    field are linked to the first of them only, so there are never more links
    than accounts from these.

    Accounts with the same name are compared if there are at most ``block``. Larger
    groups are narrowed down by the other name, its ends, age and city, in every
    combination that can still reach ``min_probability``. What more than ``block``
    different accounts still share is too common to tell a person by, so no pair is
    lost that could be told apart from chance.
    """
    shared_dir(shoppers.sparkSession)
    fields = list(DIFFERENT)
    accounts = _profiles(shoppers).checkpoint()
    # Equal accounts count once, or many copies would make their own values look common.
    profiles = accounts.groupBy(*fields).agg(F.min("customer_id").alias("customer_id")).checkpoint()
    total = max(1, profiles.count())
    for field in fields:
        bits = profiles.filter(F.col(field).isNotNull()).groupBy(field).agg((math.log2(total) - F.log2(F.count("*"))).alias(f"{field}_bits"))
        profiles = profiles.join(bits, field, "left")
    profiles = profiles.checkpoint()

    odds = F.pow(F.lit(2.0), F.col("evidence") - math.log2(total * ACCOUNTS_PER_TWIN))
    probability = (odds / (1 + odds)).alias("probability")
    known = reduce(Column.__add__, [F.coalesce(f"{field}_bits", F.lit(0.0)) for field in fields])
    sure = profiles.select(*fields, F.col("customer_id").alias("a"), known.alias("evidence")).alias("p")
    alike = reduce(Column.__and__, [F.col(f"p.{field}").eqNullSafe(F.col(f"c.{field}")) for field in fields])
    links = [accounts.alias("c").join(sure, alike).filter("a < customer_id").select("a", F.col("customer_id").alias("b"), probability)]

    need = math.log2(total * ACCOUNTS_PER_TWIN)
    need += math.log2(min_probability / max(1 - min_probability, 2**-53)) if min_probability > 0 else -math.inf
    groups = profiles.select(F.struct(*profiles.columns).alias("who"), F.lit(0).cast("long").alias("key"), F.lit(0).alias("shared"))
    while not groups.isEmpty():
        # Only accounts of large groups are stored; their smaller groups are made anew wherever they are read.
        groups = _narrowed(groups, need)
        large = groups.groupBy("key").count().filter(F.col("count") > block).select("key").checkpoint()
        pairs = (
            groups.join(large, "key", "left_anti")
            .groupBy("key")
            .agg(F.collect_list("who").alias("members"))
            .select("members", F.posexplode("members").alias("at", "x"))
            .select("x", F.explode(F.slice("members", F.col("at") + 2, F.lit(block))).alias("y"))
            .select(F.col("x.customer_id").alias("i"), F.col("y.customer_id").alias("j"), _evidence("x", "y").alias("evidence"))
        )
        links.append(pairs.select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b"), probability))
        groups = groups.join(large, "key", "left_semi").select("who", "key", "shared").checkpoint()
    likely = reduce(DataFrame.union, links).filter((F.col("probability") >= min_probability) & (F.col("a") != F.col("b")))
    return likely.groupBy("a", "b").agg(F.max("probability").alias("probability"))


def duplicate_accounts(shoppers: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Accounts that are probably not their owner's only one: customer_id, person_id, accounts, probability.

    ``person_id`` is the smallest customer_id among the owner's ``accounts``;
    ``probability`` is that of the account's surest link to another.
    """
    links = same_person_links(shoppers, min_probability).checkpoint()
    person = connected_components(links).toDF("customer_id", "person_id")
    accounts = person.groupBy("person_id").agg(F.count("*").alias("accounts"))
    surest = (
        links.select(F.explode(F.array("a", "b")).alias("customer_id"), "probability")
        .groupBy("customer_id")
        .agg(F.max("probability").alias("probability"))
    )
    return person.join(accounts, "person_id").join(surest, "customer_id").select("customer_id", "person_id", "accounts", "probability")
