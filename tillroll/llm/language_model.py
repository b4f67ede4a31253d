"""Log-likelihood of whole documents under a recurrent and a unigram language model.

Words are counted over all training documents. The most frequent words are
symbols of a small gated recurrent network; every other word belongs to one of a
few ending classes, which the network predicts, and has its counted share within
that class. So the network stays small, while its vocabulary is the corpus's.

Counts of the most frequent words (a fixed number) go to every task. Only the
rare words left over are joined with their counts, which keeps that join small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import recurrent
from tillroll.llm.words import ascii_words, text_groups
from tillroll.session import run_dir

# Word classes of the network with their size, ending classes, and its state's size.
CLASSES, MEMBERS, ENDINGS, HIDDEN = 32, 32, 32, 32
# Words whose counts every task holds, at most.
SHARED_WORDS = 1_000_000
# Times that the tasks' networks are averaged in training, and the first round's rate.
ROUNDS = 4
RATE = 0.02
# Words for each training task, at least; with fewer a network hardly moves in a round.
TASK_WORDS = 1_000_000
# No text holds this as a word, since words have no blanks.
END = "end of text"


@dataclass
class LanguageModel:
    """The network, the counts of frequent words (most frequent first) and the totals."""

    words: pa.Array
    counts: np.ndarray
    least_count: int
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    network: recurrent.RecurrentModel | None

    def symbols(self, words: pa.Array, known: np.ndarray) -> np.ndarray:
        """Network symbols of distinct words, given their places among the known ones (-1: elsewhere)."""
        frequent = CLASSES * MEMBERS
        return np.where((known >= 0) & (known < frequent), known, frequent + ending_class(words))


def ending_class(words: pa.Array) -> np.ndarray:
    """The class of a word's last two characters."""
    endings = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    # A sum of code points, so that every worker and run agrees.
    by_ending = [sum(ord(c) * 31**i for i, c in enumerate(e)) % ENDINGS for e in endings.dictionary.to_pylist()]
    return np.array(by_ending, np.int64)[endings.indices.to_numpy()] if len(words) else np.empty(0, np.int64)


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, count) over all whole texts, with one ``END`` for each row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                numbers, words, _ = ascii_words(group)
                counts = np.bincount(numbers, minlength=len(words))
                words = pa.concat_arrays([words, pa.array([END], words.type)])
                counts = pa.array(np.append(counts, len(group)))
                used = pc.greater(counts, 0)
                yield pa.RecordBatch.from_arrays(
                    [words.filter(used).cast(pa.string()), counts.filter(used)], names=["word", "count"]
                )

    return (
        docs.select(text_column).mapInArrow(partial, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
    )


def fit(
    docs: DataFrame,
    counts: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_words: int = SHARED_WORDS,
) -> LanguageModel:
    """Learn from all rows of ``docs``, whose word counts ``counts`` holds.

    The network is trained on every word of every document. Without rows every
    word is unseen and the network knows nothing.
    """
    # How many words have each count, in steps of an eighth of a power of two.
    step = F.floor(F.log2("count") * 8)
    steps = counts.groupBy(step.alias("step")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens"), F.min("count").alias("least")
    )
    tokens = distinct = held = 0
    least_count = None
    for row in sorted(steps.collect(), key=lambda row: -row.step):
        tokens, distinct = tokens + row.tokens, distinct + row.words
        held += row.words
        if held <= shared_words:
            least_count = row.least
    if not distinct:
        untrained = recurrent.new_model(np.zeros(CLASSES * MEMBERS + ENDINGS), CLASSES, MEMBERS, HIDDEN)
        none = np.zeros(ENDINGS)
        return LanguageModel(pa.array([], pa.string()), np.empty(0, np.int64), 1, 0, 0, none, none, untrained)
    least_count = least_count or tokens + 1
    found = counts.filter(F.col("count") >= least_count).toArrow()
    found = found.sort_by([("count", "descending"), ("word", "ascending")]).combine_chunks()
    words, known = found["word"].combine_chunks(), found["count"].to_numpy()
    model = LanguageModel(words, known, least_count, tokens, distinct, np.zeros(ENDINGS), np.zeros(ENDINGS), None)

    # Totals of the words that the network doesn't name, by ending.
    frequent = CLASSES * MEMBERS
    named = F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in words[:frequent].to_pylist()], "word string"))

    def by_ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, ENDINGS), np.int64)
        for batch in batches:
            if len(batch):
                kind = ending_class(batch.column(0))
                totals[0] += np.bincount(kind, batch.column(1).to_numpy(), ENDINGS).astype(np.int64)
                totals[1] += np.bincount(kind, minlength=ENDINGS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(ENDINGS)), pa.array(totals[0]), pa.array(totals[1])], names=["kind", "tokens", "words"]
        )

    rest = counts.join(named, "word", "left_anti").mapInArrow(by_ending, "kind long, tokens long, words long")
    for row in rest.groupBy("kind").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        model.ending_tokens[row.kind], model.ending_words[row.kind] = row.tokens, row.words

    by_symbol = np.zeros(frequent + ENDINGS)
    by_symbol[: min(frequent, len(known))] = known[:frequent]
    by_symbol[frequent:] = model.ending_tokens
    model.network = recurrent.new_model(by_symbol, CLASSES, MEMBERS, HIDDEN)
    _train(model, docs, id_column, text_column)
    return model


def _train(model: LanguageModel, docs: DataFrame, id_column: str, text_column: str) -> None:
    """Train the network where the documents are, on all of them.

    In each round every task goes on from the shared weights with its own
    documents, and the tasks' weights are averaged by the words they read. Each
    document is read in one of the rounds, whatever the size of the corpus.
    """
    # Tasks need the words that are symbols, not all counts.
    frequent = CLASSES * MEMBERS
    named = replace(model, words=model.words[:frequent], counts=model.counts[:frequent])
    draw = F.xxhash64(id_column, text_column)
    for number in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(named)
        rate = RATE * (1 - number / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Another task of the same worker may begin from the shared weights too.
            start = shared.value
            trainer = recurrent.Trainer(recurrent.RecurrentModel(*(w.copy() for w in start.network.weights)), rate)
            n = 0
            for batch in batches:
                for group in text_groups(batch.column(0)):
                    symbols, offsets = document_symbols(start, group)[:2]
                    trainer.read(symbols, offsets)
                    n += len(symbols)
            weights = np.concatenate([w.ravel() for w in trainer.model.weights])
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.tobytes()])], names=["n", "weights"])

        # Small partitions are read one after the other by one task.
        now = docs.filter(F.pmod(draw, F.lit(ROUNDS)) == number).select(text_column)
        now = now.coalesce(max(1, model.tokens // TASK_WORDS))
        # Merged in a tree, so that the driver gets few of them however many tasks there are.
        n, total = now.mapInArrow(learn, "n long, weights binary").rdd.treeAggregate(
            (0, 0.0),
            lambda sums, row: (sums[0] + row.n, sums[1] + row.n * np.frombuffer(row.weights, np.float32).astype(np.float64)),
            lambda a, b: (a[0] + b[0], a[1] + b[1]),
            depth=3,
        )
        shared.unpersist()
        if n:
            ends = np.cumsum([w.size for w in named.network.weights])[:-1]
            for w, mean in zip(named.network.weights, np.split(total / n, ends)):
                w[...] = mean.reshape(w.shape)


def document_symbols(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Symbols of whole texts with their ends, where each text starts, word numbers, known places, distinct words.

    The last distinct word is ``END``.
    """
    numbers, words, offsets = ascii_words(texts)
    words = pa.concat_arrays([words.cast(pa.string()), pa.array([END])])
    numbers = np.insert(numbers, offsets[1:], len(words) - 1)
    offsets = offsets + np.arange(len(offsets))
    known = pc.fill_null(pc.index_in(words, model.words), -1).to_numpy()
    return model.symbols(words, known)[numbers], offsets, numbers, known, words


def score(docs: DataFrame, counts: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: doc_id, n_tokens, n_known, base_score, score.

    Tokens are the words of the text, lower-cased in A-Z and split at ASCII white
    space, and one end; null texts are empty. ``n_known`` of them occur in
    training. Both scores are log10 probabilities of the whole text: the base
    score with each token's share of the training tokens, one added to every
    count and one unseen word allowed for, the other with the network. Other
    columns are not read; rows that repeat are scored each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        frequent = CLASSES * MEMBERS
        for batch in batches:
            at = 0
            for group in text_groups(batch.column(2)):
                symbols, offsets, numbers, known, words = document_symbols(m, group)
                n = len(group)
                doc = np.repeat(np.arange(n), np.diff(offsets))
                count = np.append(m.counts, 0)[known]
                kind = m.symbols(words, known) - frequent
                base = np.log10(count + 1) - np.log10(m.tokens + m.distinct + 1)
                room = m.ending_tokens + m.ending_words + 1
                own = np.where(kind >= 0, np.log10(count + 1) - np.log10(room[np.maximum(kind, 0)]), 0)
                sums = [np.bincount(doc, values[numbers], n) for values in (known >= 0, base, own)]
                total = recurrent.score_documents(m.network, symbols, offsets) + sums[2]
                # Words whose counts lie elsewhere, once per document.
                rare = np.nonzero(known[numbers] < 0)[0]
                pairs, times = np.unique(doc[rare] * len(words) + numbers[rare], return_counts=True)
                of, word = pairs // len(words), pairs % len(words)
                row, ids = batch.column(0).slice(at, n), batch.column(1).slice(at, n)
                # A document's own row can't meet a word: it names itself with a blank.
                own_key = pc.binary_join_element_wise(row.cast(pa.string()), "row", " ")
                yield _rows(row, ids, own_key, np.zeros(n, np.int64), np.diff(offsets), sums[0], sums[1], total)
                yield _rows(row.take(pa.array(of)), ids.take(pa.array(of)), words.take(pa.array(word)), times, *[np.zeros(len(of))] * 4)
                at += n

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    parts = rows.mapInArrow(
        local, "row long, doc_id long, word string, times long, n_tokens double, n_known double, base_score double, score double"
    )
    rare = counts.filter(F.col("count") < model.least_count)
    more = F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)
    return (
        parts.join(rare, "word", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").cast("long").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).cast("long").alias("n_known"),
            F.sum(F.col("base_score") + more).alias("base_score"),
            F.sum(F.col("score") + more).alias("score"),
        )
        .drop("row")
    )


def _rows(row: pa.Array, ids: pa.Array, words: pa.Array, times: np.ndarray, *numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [row, ids, words, pa.array(times, pa.int64())] + [pa.array(x.astype(np.float64)) for x in numbers],
        names=["row", "doc_id", "word", "times", "n_tokens", "n_known", "base_score", "score"],
    )


def counted_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """:func:`count_words`, stored in the shared folder for its several readers."""
    path = run_dir(docs.sparkSession, "word-counts")
    count_words(docs, text_column).write.parquet(path)
    return docs.sparkSession.read.parquet(path)
