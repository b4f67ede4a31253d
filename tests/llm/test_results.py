"""Operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import decontamination, language_id, language_model, packing, queries, recurrent, simhash, token_file, url_filter, vector_search, words


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = queries.table(spark, sf001, "documents").select("doc_id", "text", "lang").collect()
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_equal_the_tokenizers_library(name, spaced):
    # Made-up texts that mix letters, marks and all kinds of white space.
    rng = random.Random(1)
    parts = [" ", " ", "\n", "a", "B", "é", "İ", "Σ", "'s", ".", ",", "!", "\t", "\x1c", "\xa0", "12", "<|endoftext|>", "世", "\r", "\0"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    plain = Tokenizer.from_file(queries.vocabulary(name))
    plain.encode_special_tokens = True
    encoder = words.TextEncoder(queries.vocabulary(name), spaced, remember=500)
    got = [ids[a:b].tolist() for ids, at in encoder.encode(pa.array(made)) for a, b in zip(at, at[1:])]
    assert got == [e.ids for e in plain.encode_batch(made, add_special_tokens=False)]


def test_ids_of_every_width_survive_packing():
    for ids in (np.arange(70_000), np.array([], np.int64), np.repeat([5, 3], [4, 9])):
        assert token_file.unpack_ids(*token_file.pack_ids(ids), len(ids)).tolist() == ids.tolist()


def test_token_file_and_packing_cover_every_id(spark, sf001, texts):
    encoded = {}
    for name, end in (("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 0)):
        found = Tokenizer.from_file(queries.vocabulary(name)).encode_batch([r.text for r in texts.values()], add_special_tokens=False)
        encoded[end] = {key: np.array([*e.ids, end], "<u4") for key, e in zip(texts, found)}
    start = 0
    for row in sorted(queries.token_file_round_trip(spark, sf001).collect()):
        ids = encoded[1][row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    pieces = queries.packed_documents(spark, sf001).collect()
    places, sequences = {}, {}
    for p in pieces:
        assert zlib.crc32(encoded[0][p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        places.setdefault(p.doc_id, []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts, size in [(places[key], len(ids)) for key, ids in encoded[0].items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for first, length in sorted(parts):
            assert first == end
            end += length
        assert end == size if size else end <= 1024 and end.bit_count() == 1


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = packing.hilbert_key(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_near_duplicates_by_brute_force(spark, sf001, texts):
    prints = {}
    for key, row in texts.items():
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text))
        runs = [" ".join(split[i : i + 3]) for i in range(max(1, len(split) - 2))]
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {key: key for key in prints}
    values = np.array([prints[key] for key in sorted(prints)], np.uint64)
    changed = True
    near = [np.nonzero(np.bitwise_count(values ^ value) <= 2)[0] for value in values]
    labels = np.array(sorted(prints))
    while changed:
        lower = np.array([labels[some].min() for some in near])
        changed, labels = (lower != labels).any(), lower
    group = dict(zip(sorted(prints), labels))
    got = queries.near_duplicate_documents(spark, sf001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{v:016x}", group[k]) for k, v in prints.items()}


@pytest.mark.parametrize("max_bits, entry", [(1, 512), (2, 512), (2, 3)])
def test_fingerprints_within_the_distance_are_connected(spark, max_bits, entry):
    # Made up: chains of changed bits, a crowd that shares four bytes, and unrelated values.
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(200)] + [0xABCD1234 << 32 | rng.getrandbits(8) << 8 | rng.getrandbits(3) for _ in range(150)]
    for _ in range(500):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values = np.unique(np.array(values, np.uint64)).view(np.int64)
    table = spark.createDataFrame([(v,) for v in values.tolist()], "fingerprint long")
    edges = np.array([tuple(row) for row in simhash.linked_fingerprints(table, max_bits, entry).collect()])

    def groups(a, b):
        labels, before = np.arange(len(values)), None
        while before is None or (labels != before).any():
            before = labels.copy()
            np.minimum.at(labels, a, before[b])
            np.minimum.at(labels, b, before[a])
        return labels.tolist()

    near = np.nonzero(np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_bits)
    places = [np.array([values.tolist().index(v) for v in side.tolist()]) for side in edges.T]
    assert groups(*places) == groups(*near)


def test_dense_index_entries_connect_what_pairs_connect():
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 1 << 12, 900))
    edges = simhash._links(members, ~0xFFFF, 2)
    near = np.bitwise_count(members[:, None] ^ members) <= 2
    reach = near.copy()
    for _ in range(12):
        reach = reach @ reach
    root = {m: m for m in members.tolist()}
    for a, b in edges.tolist():
        root[max(a, b)] = min(root[min(a, b)], root[max(a, b)])
    assert len(edges) < len(members) and len(set(root.values())) == len(np.unique(reach, axis=0))


def test_every_verbatim_and_slightly_changed_item_is_found(spark, sf001, texts):
    items = queries.table(spark, sf001, "benchmark").collect()
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()}
    assert got >= {(key, item.item_id) for item in items for key, row in texts.items() if item.text in row.text}
    # Made up: each item with one word changed, inside other words.
    changed = []
    for item in items:
        split = item.text.replace(",", " ;").split()
        split[0] = "changed"
        changed.append((item.item_id, " ".join(["before"] * 9 + split + ["after"] * 9)))
    docs = spark.createDataFrame(changed, "doc_id long, text string")
    found = decontamination.find_leaks(docs, queries.table(spark, sf001, "benchmark")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(item.item_id, item.item_id) for item in items}


def test_short_items_are_found_inside_documents_and_others_nowhere(spark):
    # Made up: items of one to six words, in documents with and without them.
    items = [(1, "Red deer run"), (2, "xylophone"), (3, "?!"), (4, "one two three four five six")]
    texts = ["a herd of red, deer run!", "red deer", "deer run red", "six xylophone s", "one two three four", "", "… ?!", "deer. red deer. Run", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1.0, 3, 3), (3, 2, 1.0, 1, 1), (7, 1, 1.0, 1, 3)}


def test_leaks_are_all_windows_as_similar_as_asked(spark, sf001, texts):
    """Every document and item compared in full, by the stated similarity."""
    items = {r.item_id: r.text for r in queries.table(spark, sf001, "benchmark").collect()}

    def shingles(text: str) -> list[tuple]:
        split = re.sub(r"[!-/:-@\[-`{-~\s]+", " ", text.lower()).split()
        return [tuple(split[i : i + 5]) for i in range(len(split) - 4)]

    wanted = {key: Counter(shingles(text)) for key, text in items.items()}
    owners: dict = {}
    for key, counts in wanted.items():
        for shingle in counts:
            owners.setdefault(shingle, set()).add(key)
    want = set()
    for doc, row in texts.items():
        own = shingles(row.text)
        for key in set().union(*(owners.get(s, ()) for s in own)):
            size = min(wanted[key].total(), len(own))
            windows = [Counter(own[i : i + size]) for i in range(len(own) - size + 1)]
            if max((w & wanted[key]).total() / (w | wanted[key]).total() for w in windows) >= 0.8:
                want.add((doc, key))
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf001).collect()} == want


def test_word_likelihoods_sum_over_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "bab"]
    chances = np.array([0.1, 0.2, 0.1, 0.1, 0.2, 0.2, 0.1, 1e-6])[:, None]
    model = language_id.LanguageModel(pieces, ["x"], chances)

    @lru_cache(None)
    def total(rest: str) -> float:
        if not rest:
            return 1.0
        known = [total(rest[len(p) :]) * chances[i, 0] for i, p in enumerate(pieces) if rest.startswith(p)]
        return sum(known) if rest[0] in pieces else sum(known) + 1e-6 * total(rest[1:])

    for text in ("ababab", "baba cab", "a", "ab" * 50, "ba" * 130 + " a", "abc" * 30):
        want = sum(np.log(total("▁" + word)) for word in text.split())
        assert model.scorer.score(pa.array([text], pa.large_string()))[0, 0] == pytest.approx(want)


def test_held_out_languages_and_quality(spark, sf001, texts):
    held = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == texts[r.doc_id].lang for r in held]) > 0.98
    labels = {r.doc_id: r.quality for r in queries.table(spark, sf001, "labels").collect()}
    held = [r for r in queries.document_quality(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.93


def test_likelihoods_by_plain_counting(spark, sf001, texts):
    docs = queries.table(spark, sf001, "documents")
    counts = language_model.counted_words(docs.filter("doc_id % 2 = 0"))
    # Few shared words, so that most counts come from the join.
    model = language_model.fit(docs.filter("doc_id % 2 = 0"), counts, shared_words=2000)
    tally: dict = {}
    split = {key: [*row.text.encode().lower().split(), None] for key, row in texts.items()}
    for key, tokens in split.items():
        for token in tokens if key % 2 == 0 else ():
            tally[token] = tally.get(token, 0) + 1
    room = sum(tally.values()) + len(tally) + 1
    better = []
    for r in language_model.score(docs, counts, model).collect():
        tokens = split[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(token in tally for token in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((tally.get(token, 0) + 1) / room) for token in tokens))
        if r.doc_id % 2:
            better.append(r.score > r.base_score)
    assert np.mean(better) > 0.9


def test_the_network_learns_from_every_document_beside_a_very_long_one(spark):
    # Made-up texts: the long one has words in any order, the other two words in turns.
    rng = random.Random(2)
    long = " ".join(rng.choices([f"w{i}" for i in range(50)], k=420_000))
    docs = spark.createDataFrame([(1, long), (4, "tick tock " * 20_000)], "doc_id long, text string")
    counts = language_model.counted_words(docs)
    asked = spark.createDataFrame([(3, "tick tock " * 50)], "doc_id long, text string")
    found = language_model.score(asked, counts, language_model.fit(docs, counts)).first()
    assert found.score > found.base_score / 2


def test_symbol_probabilities_sum_to_one():
    model = recurrent.new_model(np.arange(17.0), 4, 3, 5)
    states = np.repeat(np.random.default_rng(0).standard_normal((1, 5)), 17, axis=0)
    assert np.exp(recurrent.log_shares(model, states, np.arange(17))).sum() == pytest.approx(1)


def test_nearest_vectors_by_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = sorted(queries.table(spark, folder, "embeddings").select("vec_id", "embedding").collect())
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got: dict = {}
    for r in queries.similar_vectors(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for at in np.nonzero(ids % 20 == 0)[0]:
        scores = vectors @ vectors[at]
        scores[at] = -np.inf
        hits.append(len(set(ids[np.argsort(-scores)[:20]]) & got[ids[at]]) / 20)
    assert np.mean(hits) >= 0.9


def test_mined_words_block_the_urls_they_mark(spark):
    # Made up: every page with both words is bad, pages with one of them are not.
    kinds = [("win-casino", True), ("win-prizes", False), ("royal-casino", False), ("news", False)]
    urls = [(i, f"http://{kind}.example.org/{i}", bad) for i in range(400) for kind, bad in [kinds[i % 4]]]
    pages = spark.createDataFrame(urls, "page_id long, url string, blocked boolean")
    got = url_filter.judge_urls(pages, pages, ["net/"], [], min_confidence=0.8).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i, _, bad in urls if bad}


def test_words_late_in_a_path_or_in_the_query_string_are_mined(spark):
    # Made up: only both late words together, or one word of the query string, mark bad pages.
    path = "/".join(a * 3 for a in "abcdefghijklmnopqrst")
    kinds = [("win/casino", True), ("win/prizes", False), ("royal/casino", False), ("news?from=spam", True), ("news?from=feed", False), ("news", False)]
    urls = [(i, f"http://a.example.org/{path}/{kind}", bad) for i in range(600) for kind, bad in [kinds[i % 6]]]
    pages = spark.createDataFrame(urls, "page_id long, url string, blocked boolean")
    got = url_filter.judge_urls(pages, pages, ["net/"], [], min_confidence=0.8).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i, _, bad in urls if bad}


@pytest.mark.parametrize("kind", ["clusters", "ties"])
def test_every_query_gets_its_neighbours_in_order(spark, kind):
    # Made up: small clear clusters, so that near lists hold few vectors; or few different scores, so that most tie.
    rng = np.random.default_rng(9)
    if kind == "clusters":
        made = np.repeat(rng.standard_normal((120, 8)), 5, axis=0) + rng.standard_normal((600, 8)) * 0.01
    else:
        made = rng.integers(0, 2, (600, 12)).astype(float)
        made[:, 0] = 1
    ids = rng.permutation(600)
    vectors = spark.createDataFrame([(int(i), row.tolist()) for i, row in zip(ids, made)], "vec_id long, embedding array<double>")
    got: dict = {}
    # With one list the search is exact, so that ties must be right too.
    for r in vector_search.nearest_neighbours(vectors, F.col("vec_id") % 4 == 0, k=20, lists=1 if kind == "ties" else 256).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i in range(600) if i % 4 == 0}
    right = []
    for query, found in got.items():
        scores = (made[np.nonzero(ids == query)[0][0]] * made).sum(axis=1)
        want = [i for _, i in sorted((-s, i) for s, i in zip(scores, ids.tolist()) if i != query)][:20]
        found = [i for _, i, _ in sorted(found)]
        assert len(found) == 20
        right.append(found == want if kind == "ties" else len(set(found) & set(want)) / 20)
    assert np.mean(right) >= (1 if kind == "ties" else 0.9)


def test_long_and_short_documents_are_scored_step_by_step():
    rng = np.random.default_rng(7)
    model = recurrent.new_model(np.arange(20.0), 4, 4, 6)
    sizes = [700, 3, 0, 1, 40, 2]
    symbols, offsets = rng.integers(0, 20, sum(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    want = []
    for a, b in zip(offsets, offsets[1:]):
        h, total, before = np.zeros(6), 0.0, model.start
        for symbol in symbols[a:b]:
            z, r, new = np.split(model.inputs[before].astype(float), 3)
            from_z, from_r, from_new = np.split(h @ model.state, 3)
            z, r = 1 / (1 + np.exp(-z - from_z)), 1 / (1 + np.exp(-r - from_r))
            h = z * h + (1 - z) * np.tanh(new + r * from_new)
            outer = np.exp(np.append(h, 1) @ model.classes)
            number = symbol // 4 if symbol < 16 else symbol - 12
            total += np.log(outer[number] / outer.sum())
            if symbol < 16:
                inner = np.exp(np.append(h, 1) @ model.members[number])
                total += np.log(inner[symbol % 4] / inner.sum())
            before = symbol
        want.append(total / np.log(10))
    assert recurrent.score_documents(model, symbols, offsets, 4) == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_slopes_equal_the_change_of_the_loss():
    rng = np.random.default_rng(3)
    model = recurrent.new_model(np.arange(20.0), 4, 4, 6)
    inputs, targets = rng.integers(0, 21, (9, 5)), rng.integers(0, 20, (9, 5))
    h = np.zeros((5, 6))

    def loss(weights):
        states = recurrent.read_window(recurrent.RecurrentModel(*weights), inputs, h)
        return -recurrent.log_shares(recurrent.RecurrentModel(*weights), states.reshape(-1, 6), targets.ravel()).sum(dtype=float)

    kept: list = []
    grads = recurrent.RecurrentModel(*(np.zeros_like(w) for w in model.weights))
    states = recurrent.read_window(model, inputs, h.astype(np.float32), kept)
    slopes = recurrent.log_shares(model, states.reshape(-1, 6), targets.ravel(), grads)[1]
    recurrent._backward(model, grads, inputs, kept, slopes.reshape(states.shape))
    for number, grad in enumerate(grads.weights):
        step = rng.standard_normal(grad.shape)
        moved = [[w + (sign * 1e-2 * step if i == number else 0) for i, w in enumerate(model.weights)] for sign in (1, -1)]
        assert (loss(moved[0]) - loss(moved[1])) / 2e-2 == pytest.approx((grad * step).sum(), rel=0.02, abs=0.02)
