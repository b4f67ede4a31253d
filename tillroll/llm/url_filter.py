"""Filtering URLs by host and path rules, and by word combinations mined from labels.

Explicit rules decide first. For all other URLs, frequent combinations of the
words in labelled URLs are mined with FP-growth; combinations that point to
blocked pages often enough and surely enough become rules. Before, words that
can't change a verdict are left out, and words that always occur together become
one item. An inverted index from each rule's rarest item finds the URLs it may match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.5
# A combination needs this many labelled URLs whatever their number.
MIN_URLS = 20

_BLOCKED = " blocked"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the ``host/path`` rules that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        own = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(own & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_words(url: Column) -> Column:
    """The distinct words of a whole URL after its ``://``, numbers left out."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)", 1)
    return F.coalesce(F.array_distinct(F.filter(F.split(F.lower(rest), r"[^\p{L}]+"), lambda w: w != "")), F.array().cast("array<string>"))


def mine_rules(
    labelled: DataFrame,
    url_column: str = "url",
    blocked_column: str = "blocked",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
) -> DataFrame:
    """Word combinations that mark blocked URLs: (items, keys, confidence, support).

    A URL fits if it has a word of each of the ``items``, which are lists of words
    that always occur together; ``keys`` is the rarest item. Rows without a label
    are left out. ``support`` is the share of all labelled URLs that fit and are
    blocked. Combinations that hold a smaller rule of one item are not listed.
    """
    known = labelled.filter(F.col(blocked_column).isNotNull()).select(
        url_words(F.col(url_column)).alias("words"), F.col(blocked_column).alias("blocked")
    )
    total, blocked = known.agg(F.count("*"), F.count_if("blocked")).first()
    least = max(min_urls, math.ceil(min_support * total), 1)
    # Words of the same URLs have equal sums of the URLs' hashes. Each half of a hash is summed alone, so no sum overflows.
    place = F.xxhash64("words")
    items = (
        known.select(
            F.explode("words").alias("word"), "blocked",
            F.shiftrightunsigned(place, 32).alias("high"), place.bitwiseAND(F.lit((1 << 32) - 1)).alias("low"),
        )
        .groupBy("word")
        .agg(F.count("*").alias("urls"), F.count_if("blocked").alias("bad"), F.sum("high").alias("high"), F.sum("low").alias("low"))
        # A word of every URL adds nothing to a combination.
        .filter((F.col("bad") >= least) & (F.col("urls") < total))
        .groupBy("urls", "bad", "high", "low")
        .agg(F.array_sort(F.collect_list("word")).alias("alike"))
        .select(F.col("alike")[0].alias("item"), "alike", "urls", "bad")
    )
    # Their number is bounded by the words of a URL over the least support.
    found = items.collect()
    items = labelled.sparkSession.createDataFrame(found, items.schema)
    mixed = [r.item for r in found if r.bad / r.urls < min_confidence or r.bad * total <= r.urls * blocked]
    alone = items.filter(~F.col("item").isin(mixed)).select(
        F.array("alike").alias("items"), F.col("alike").alias("keys"),
        (F.col("bad") / F.col("urls")).alias("confidence"), (F.col("bad") / F.lit(max(1, total))).alias("support"),
    )
    baskets = known.select(
        F.concat(
            F.filter("words", lambda word: word.isin(mixed)),
            F.when(F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>")),
        ).alias("items")
    )
    # Half a URL less, so that rounding can't ask for one more.
    support = min(1.0, (least - 0.5) / max(1, total))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    combined = (
        model.associationRules.filter(F.col("consequent")[0] == _BLOCKED)
        .filter("lift > 1")
        .select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.explode("antecedent").alias("item"), "confidence", "support")
        .join(items, "item")
        .groupBy("rule_id", "confidence", "support")
        .agg(F.collect_list("alike").alias("items"), F.min_by("alike", F.struct("urls", "item")).alias("keys"))
    )
    return alone.unionByName(combined.drop("rule_id"))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    id_column: str = "page_id",
    url_column: str = "url",
    **mining: float,
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rule`` is the longest explicit rule that fits; its list gives the verdict.
    Other URLs are blocked if a mined rule fits their words, and allowed
    otherwise; so is a null URL or one without ``://``. ``labelled`` has the
    columns url and blocked. Other columns are not read. URLs are matched once
    per distinct set of words, so a site with very many pages counts as a few.
    """
    url = F.col(url_column)
    parts = pages.select(
        F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), url_words(url).alias("words")
    )
    judged = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*block, *allow])).withColumn(
        "words", F.when(F.col("rule").isNull(), F.array_sort("words"))
    )
    rules = mine_rules(labelled, **mining).select("items", F.explode("keys").alias("key_word"))
    matched = (
        judged.filter("words is not null")
        .select("words")
        .distinct()
        .select("words", F.explode("words").alias("key_word"))
        .join(rules, "key_word")
        .filter(F.forall("items", lambda alike: F.arrays_overlap(alike, F.col("words"))))
        .select("words", F.lit(True).alias("matched"))
        .distinct()
    )
    verdict = (
        F.when(F.col("rule").isin(*block) | F.col("matched"), F.lit("block")).otherwise(F.lit("allow"))
    )
    return judged.join(matched, "words", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
