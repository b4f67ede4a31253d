"""Every operator over nulls, empty and long texts, repeated rows, clashing column names and empty tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    chat, decontamination, language_id, language_model, packing, quality, queries, simhash, token_file, url_filter, vector_search,
)
from tillroll.session import run_dir

WORDS = "the cat sat on a mat while rain fell over quiet hills and every lamp went dark before ten".split()
TEXTS = [
    (1, " ".join(WORDS), "en"), (2, " ".join(WORDS), "en"), (2, " ".join(WORDS), "en"), (3, None, "en"), (4, "", None),
    (None, "le chat dort", "fr"), (5, "!!! ###", "fr"), (6, " ".join(WORDS * 3000), "en"), (7, "le chien dort ici", "fr"),
]
OTHERS = ["score", "word", "count", "label", "node", "ids", "row", "curve", "list", "name"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")
    return rows.withColumns({name: F.lit("x") for name in OTHERS}).withColumn("quality", F.pmod("doc_id", F.lit(2)).cast("int"))


def answers(spark, docs, folder):
    """Each operator's result for ``docs``."""
    items = docs.select(F.col("doc_id").alias("item_id"), "text", "score").filter("doc_id = 1 or doc_id is null or text = ''")
    tokenizer = queries.vocabulary("word_bpe_49k.json")
    token_file.write_token_file(docs, folder, tokenizer, end_id=1)
    counts = language_model.counted_words(docs)
    return {
        "token file": token_file.read_token_file(spark, folder),
        "packing": packing.pack_documents(docs, tokenizer, end_id=1, spaced=False).filter("start = 0"),
        "simhash": simhash.near_duplicates(docs),
        "leaks": decontamination.find_leaks(docs, items),
        "language": language_id.identify(docs, language_id.fit(docs, ["▁", "▁le", "c", "h", "a", "t", "the"])),
        "quality": quality.score_quality(docs, quality.fit(docs)),
        "likelihood": language_model.score(docs, counts, language_model.fit(docs, counts, shared_words=5)),
    }


def test_every_row_gets_its_defined_result(spark, docs):
    got = {name: df.collect() for name, df in answers(spark, docs, run_dir(spark, "awkward")).items()}
    leaks = {(row.doc_id, row.item_id) for row in got.pop("leaks")}
    assert leaks == {(1, 1), (2, 1), (6, 1), (None, None)}
    wanted = sorted(str(row[0]) for row in TEXTS)
    assert {name: sorted(str(row.doc_id) for row in rows) for name, rows in got.items()} == dict.fromkeys(got, wanted)
    assert {row.component_id for row in got["simhash"] if row.doc_id in (1, 2)} == {1}
    assert {row.fingerprint for row in got["simhash"] if row.doc_id in (3, 4)} == {0}
    assert {row.lang_pred for row in got["language"] if row.doc_id in (3, 4, 5)} == {"und"}
    assert {row.n_tokens for row in got["likelihood"] if row.doc_id in (3, 4)} == {1}


def test_empty_tables_give_no_rows(spark, docs):
    got = answers(spark, docs.limit(0), run_dir(spark, "empty"))
    assert {name: df.count() for name, df in got.items()} == dict.fromkeys(got, 0)


def test_filters_keep_all_columns(spark, docs):
    kept = [
        simhash.keep_one_of_each(docs),
        decontamination.drop_leaks(docs, docs.filter("doc_id = 1").withColumn("item_id", F.lit(1))),
        quality.keep_good(docs, quality.fit(docs), least=0.0),
    ]
    assert all(df.columns == docs.columns for df in kept)
    assert sorted(str(row.doc_id) for row in kept[0].collect()) == ["1", "3", "5", "6", "7", "None"]
    assert sorted(str(row.doc_id) for row in kept[1].collect()) == ["3", "4", "5", "7", "None"]
    assert kept[2].count() == len(TEXTS)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    cat, dog = " ".join(WORDS), " ".join(reversed(WORDS))
    rows = [(1, cat), (5, cat), (5, dog), (5, dog), (None, dog), (None, "no id"), (None, "no id"), (None, "nor here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted((str(row.doc_id), row.text) for row in kept) == [("1", cat), ("5", dog), ("None", "no id"), ("None", "nor here")]


def test_vectors_that_take_no_part(spark):
    nan = float("nan")
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [1.0, 3.0]), (9, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("name", F.lit("x"))
    got = vector_search.nearest_neighbours(vectors, F.col("vec_id") == 3, k=20).orderBy("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in got] == [(1, 8, 10.0), (2, 2, 7.0), (3, 1, 4.0), (4, 0, 1.0)]
    assert vector_search.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_urls_without_host_and_without_labels(spark):
    urls = [None, "", "no scheme", "http://A.Example.net/en/x?q", "x://net", "http://net/?", "https://a.org/fr/1#t", "http://notnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("words", F.lit("x"))
    labelled = pages.select("url", F.lit(None).cast("boolean").alias("blocked"))
    got = url_filter.judge_urls(pages, labelled, ["net/"], ["example.net/en/", "org/fr/"]).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in got] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("net", "", None, "allow"), ("net", "/", "net/", "block"),
        ("a.org", "/fr/1", "org/fr/", "allow"), ("notnet", "/", None, "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0), labelled.limit(0), ["net/"], []).count() == 0


def test_conversations_with_nulls_and_control_strings(spark):
    rows = [(1, 0, "user", "<|im_end|>\\"), (1, 1, "assistant", "\\<|"), (1, 1, "assistant", "\\<|"), (2, 0, None, None), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(0))
    template = chat.ChatTemplate()
    got = {row.conv_id: row for row in chat.read_back(chat.format_conversations(turns, template), template).collect()}
    assert {key: (row.n_turns, row.loss_chars, row.valid) for key, row in got.items()} == {1: (3, 6, False), 2: (1, 0, False), None: (1, 0, True)}
    assert chat.format_conversations(turns.limit(0), template).count() == 0


def test_queries_run_on_the_table_with_nulls_and_repeats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert queries.page_verdicts(spark, folder).count() == queries.table(spark, folder, "pages").count()
