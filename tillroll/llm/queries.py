"""Runnable queries: each reads its tables from a folder and returns one DataFrame.

``folder`` holds documents, labels, pages, benchmark and embeddings as Parquet.
Vocabulary files come from the folder in ``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    chat, decontamination, exact_search, language_id, language_model, lexical_search, packing, quality, simhash, structure_repair, token_file,
    url_filter, vector_search,
)
from tillroll.session import run_dir
from tillroll.sources.parquet import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a token file, read it back: place, size and checksum of each document."""
    path = run_dir(spark, "token-file")
    token_file.write_token_file(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_file.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into 1,024-token sequences: one row per piece, with its ids' checksum."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item, the similarity and the place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def not_in_fold(folds: int, fold: int) -> Column:
    """Documents that may be learnt from: the remainder of their id's checksum is another than ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds != fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.filter(not_in_fold(3, 1)), word_pieces())
    found = language_id.identify(docs, model)
    return found.select("doc_id", (~not_in_fold(3, 1)).alias("held_out"), "lang_pred", "score")


def word_pieces(folder: str | None = None) -> list[str]:
    """The text pieces of the public 32,000-piece vocabulary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model", folder))
    plain = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [model.id_to_piece(i) for i in plain]


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a quality label; one that is labelled both ways counts as bad."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    labelled = labelled_documents(docs.filter(not_in_fold(5, 0)), table(spark, folder, "labels"))
    found = quality.score_quality(docs, quality.fit(labelled))
    return found.select(
        "doc_id", (~not_in_fold(5, 0)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by host rules, else by word combinations of pages with bad documents.

    A page's path names the document it shows, and so the label of its URL.
    """
    pages = table(spark, folder, "pages")
    shown = F.try_to_number(F.regexp_extract(url_filter.url_path(F.col("url")), r"/(\d{1,18})", 1), F.lit("9" * 18))
    known = table(spark, folder, "labels").filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = pages.select("url", shown.cast("long").alias("doc_id")).join(known, "doc_id")
    return url_filter.judge_urls(
        pages,
        labelled.select("url", (F.col("quality") == 0).alias("blocked")),
        block=["net/", "example.com/de/"],
        allow=["example.net/en/", "org/fr/"],
    )


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Format all conversations, store the segments, and sum up what reads back from them."""
    spark, template = conversations.sparkSession, chat.ChatTemplate()
    path = run_dir(spark, "chat")
    chat.format_conversations(conversations, template).write.parquet(path)
    return chat.read_back(spark.read.parquet(path), template)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learnt from six sevenths of them."""
    docs = table(spark, folder, "documents")
    training = docs.filter(not_in_fold(7, 2))
    counts = language_model.counted_words(training)
    model = language_model.fit(training, counts)
    return language_model.score(docs, counts, model).select(
        "doc_id", (~not_in_fold(7, 2)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, in whole numbers."""
    return exact_search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def conversation_repairs(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What it takes to repair each conversation in ``ids``, with a checksum of the repaired turns.

    Conversations without rows have nothing to repair.
    """
    turns, reports = structure_repair.repair(conversations)
    known = ids.select(F.col("conv_id").cast("long")).distinct()
    for found in (reports, structure_repair.checksums(turns)):
        known = known.join(found, known["conv_id"].eqNullSafe(found["conv_id"]), "left").drop(found["conv_id"])
    return known.fillna(0).fillna("", ["audit"]).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
