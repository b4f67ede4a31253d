"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept and the folder with the
other tables. All but the last return documents with their columns unchanged;
the last returns the pieces of the packed sequences. Every stage's result is
stored before the next one reads it, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, language_id, packing, quality, queries, simhash
from tillroll.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that compress like good examples, learnt from the labelled ones."""
    labelled = queries.labelled_documents(docs, queries.table(spark, folder, "labels"))
    return quality.keep_good(docs, quality.fit(labelled))


def identified_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in one of the corpus's languages."""
    return language_id.keep_identified(docs, language_id.fit(docs, queries.word_pieces()))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.drop_leaks(docs, queries.table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of 1,024-token training sequences, with their ids."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    stored = run_dir(spark, "corpus-pipeline")
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
