"""Language identification by unigrams over word pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary.
A text's likelihood in a language sums over all ways to cut it into pieces, which
a forward pass over its characters computes exactly; no cut is preferred. Words
are scored once per batch, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import keep_rows, numbered_words, text_groups

# Documents per language that piece probabilities are fitted on, about.
SAMPLE_DOCS = 400
FIT_ROUNDS = 4
UNKNOWN = "und"
# Places in words whose sums are held at a time, about, and how often sums are brought back to the size of 1.
PLACES = 1_000_000
RESCALED = 32
# Word scores that one Python worker remembers; it starts afresh when full.
REMEMBERED_SCORES = 2_000_000
# Marks around words say nothing about the language.
MARKS = ".,;:!?#$%&*|()[]\"'"
# Keeps products of piece probabilities within the range of a double.
_SCALE = 30.0
# The probability of a character outside the vocabulary, the same in every language.
_OTHER = 1e-6
_START = "▁"


class PieceLattice:
    """Finds all pieces of a vocabulary at all places of many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        keys: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            node = 0
            for char in piece:
                node = keys.setdefault((node, ord(char)), len(keys) + 1)
            ends[node] = number
        packed = np.array([node << 21 | char for node, char in keys], np.int64)
        order = np.argsort(packed)
        self._keys, self._next = packed[order], np.array(list(keys.values()))[order]
        self._piece = np.full(len(keys) + 1, -1)
        self._piece[list(ends)] = list(ends.values())
        self.size = len(pieces)

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in all words: word, start and end in it, piece; then the words' lengths.

        Every single character is an edge too; one outside the vocabulary has piece ``size``.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        last = np.cumsum(lengths)[word]
        start = at = np.arange(len(chars))
        offset = start - (last - lengths[word])
        node = np.zeros(len(chars), np.int64)
        found = []
        while len(at):
            key = node << 21 | chars[at]
            place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            hit = self._keys[place] == key
            node = np.where(hit, self._next[place], 0)
            piece = np.where(hit, self._piece[node], -1)
            if at is start:
                piece = np.where(piece < 0, self.size, piece)
            ends = piece >= 0
            found.append(np.stack([start[ends], at[ends] + 1, piece[ends]]))
            go = hit & (at + 1 < last[start])
            start, at, node = start[go], at[go] + 1, node[go]
        first, end, piece = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
        begin = first - offset[first] if len(first) else first
        return word[first], first - begin, end - begin, piece, lengths


def forward(edges: tuple, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over segmentations of each word up to each place: [word, place, language].

    ``weights`` has a row of scaled probabilities for each edge. The second table
    holds logarithms by [word, place], as long words would leave the range of a
    double: a sum is its entry times the exponential of its logarithm.
    """
    word, start, end, _, lengths = edges
    width = lengths.max(initial=0) + 1
    sums, logs = np.zeros((len(lengths) * width, weights.shape[1])), np.zeros((len(lengths), width))
    sums[::width] = 1
    target = end * len(lengths) + word
    order = np.argsort(target, kind="stable")
    target, source, weights = target[order], (word * width + start)[order], weights[order]
    # Every place of every word ends a piece, so equal targets form one run each.
    runs = np.nonzero(np.diff(target, prepend=-1))[0]
    reached = word[order][runs] * width + end[order][runs]
    bounds = np.searchsorted(target, np.arange(width + 1) * len(lengths))
    runs_at = np.searchsorted(runs, bounds)
    table, longest = sums.reshape(len(lengths), width, -1), (end - start).max(initial=0)
    for place in range(1, width):
        low, high = bounds[place], bounds[place + 1]
        some = slice(runs_at[place], runs_at[place + 1])
        sums[reached[some]] = np.add.reduceat(sums[source[low:high]] * weights[low:high], runs[some] - low, axis=0)
        if place % RESCALED == 0:
            # No later piece begins before these places.
            going, last = np.nonzero(lengths > place)[0], slice(max(0, place + 1 - longest), place + 1)
            size = table[going, last].max(axis=(1, 2))
            table[going, last] /= size[:, None, None]
            logs[going, last.start :] += np.log(size)[:, None]
    return table, logs


def alike(lengths: np.ndarray, places: int = PLACES) -> Iterator[np.ndarray]:
    """Numbers of words in groups of like length, so that a group times its longest word has about ``places``."""
    order = np.argsort(lengths, kind="stable")
    while len(order):
        taken = max(1, int(np.searchsorted(lengths[order] * np.arange(1, len(order) + 1), places, side="right")))
        yield order[:taken]
        order = order[taken:]


def fit_pieces(lattice: PieceLattice, words: list[str], counts: list[int], rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    groups = []
    for group in alike(np.array([len(word) + 1 for word in words], np.int64)):
        edges = word, start, end, piece, lengths = lattice.edges([_START + words[i] if words[i] else "" for i in group])
        # The backward pass is a forward pass over the same pieces seen from the end.
        mirrored = word, lengths[word] - end, lengths[word] - start, piece, lengths
        groups.append((edges, mirrored, np.array([counts[i] for i in group], np.float64)))
    probabilities = np.full(lattice.size + 1, 1.0 / lattice.size)
    for _ in range(rounds):
        probabilities[-1] = _OTHER
        expected = np.full(lattice.size + 1, 0.01)
        for edges, mirrored, times in groups:
            word, start, end, piece, lengths = edges
            weights = (probabilities[piece] * _SCALE ** (end - start))[:, None]
            (ahead, ahead_logs), (behind, behind_logs) = forward(edges, weights), forward(mirrored, weights)
            whole, rest = (np.arange(len(lengths)), lengths), (word, lengths[word] - end)
            share = ahead[word, start, 0] * weights[:, 0] * behind[*rest, 0] / ahead[*whole, 0][word]
            share *= np.exp(ahead_logs[word, start] + behind_logs[rest] - ahead_logs[whole][word])
            expected += np.bincount(piece, share * times[word], lattice.size + 1)
        probabilities = np.append(expected[:-1] / expected[:-1].sum(), _OTHER)
    return probabilities


@dataclass
class LanguageModel:
    """Piece probabilities of each language: ``probabilities[piece, language]``."""

    pieces: list[str]
    languages: list[str]
    probabilities: np.ndarray

    @cached_property
    def scorer(self) -> TextScorer:
        """Made where it is first used, so each Python worker keeps one between its tasks."""
        return TextScorer(self)

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the likelihood."""
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logs = self.scorer.score(texts)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[best] if known else UNKNOWN for best, known in zip(logs.argmax(axis=1), lettered)]
        return names, np.where(lettered, share, 0.0)


def fit(
    docs: DataFrame,
    pieces: list[str],
    sample_docs: int = SAMPLE_DOCS,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Learn from rows with a text and a language; others are left out.

    About ``sample_docs`` documents of each language are drawn by a hash of
    their id and text, and used whole. Every language is fitted in a task of its own.
    """
    labelled = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).filter("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(pieces, [], np.empty((len(pieces) + 1, 0)))
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang]))]), F.col("lang")
    )
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    words = (
        labelled.filter(draw < share)
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .select("lang", F.btrim("word", F.lit(MARKS)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    def fit_one(rows: pd.DataFrame) -> pd.DataFrame:
        found = fit_pieces(PieceLattice(pieces), rows["word"].tolist(), rows["count"].tolist())
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "probabilities": [found]})

    fitted = words.groupBy("lang").applyInPandas(fit_one, "lang string, probabilities array<double>").collect()
    by_lang = {row.lang: row.probabilities for row in fitted}
    languages = sorted(by_lang)
    return LanguageModel(pieces, languages, np.array([by_lang[lang] for lang in languages]).T)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row; other columns are not read.

    The score is the language's share of the likelihood of the whole text, all
    languages being equally likely beforehand; ties go to the first by name. A
    text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(group) for group in text_groups(batch.column(1))]
            names = [name for some, _ in found for name in some]
            scores = [some for _, some in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.empty(0)]))],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows whose text has a language with a score of at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, text_column, lambda texts: shared.value.identify(texts)[1] >= least)


class TextScorer:
    """Log-likelihoods of whole texts, remembering the words it has scored."""

    def __init__(self, model: LanguageModel) -> None:
        self._lattice = PieceLattice(model.pieces)
        self._probabilities = model.probabilities
        self._known = pa.array([], pa.large_string())
        self._scores = np.empty((0, len(model.languages)))
        self._remember = REMEMBERED_SCORES // max(1, len(model.languages))

    def score(self, texts: pa.Array) -> np.ndarray:
        """A row for each text, a column for each language."""
        numbers, words, offsets = numbered_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
        cores = pc.utf8_trim(words, characters=MARKS).dictionary_encode()
        by_core = self._lookup(cores.dictionary)
        by_word = by_core[cores.indices.to_numpy()]
        # Word by word for each text in turn; the sums of a text never see another's.
        sums = np.zeros((len(texts), by_word.shape[1]))
        filled = np.nonzero(np.diff(offsets))[0]
        if len(filled):
            sums[filled] = np.add.reduceat(by_word[numbers], offsets[filled], axis=0)
        return sums

    def _lookup(self, words: pa.Array) -> np.ndarray:
        at = pc.index_in(words, self._known)
        if at.null_count:
            new = words.filter(pc.is_null(at))
            if len(self._known) + len(new) > self._remember:
                self._known, self._scores, new = self._known[:0], self._scores[:0], words
            plain = new.to_pylist()
            found = [self._word_scores(plain[i : i + 20_000]) for i in range(0, len(plain), 20_000)]
            self._scores = np.concatenate([self._scores, *found])
            self._known = pa.concat_arrays([self._known, new])
            at = pc.index_in(words, self._known)
        return self._scores[at.to_numpy()]

    def _word_scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self._probabilities.shape[1]))
        for group in alike(np.array([len(word) + 1 for word in words], np.int64)):
            edges = self._lattice.edges([_START + words[i] if words[i] else "" for i in group])
            _, start, end, piece, lengths = edges
            sums, logs = forward(edges, self._probabilities[piece] * (_SCALE ** (end - start))[:, None])
            whole = np.arange(len(lengths)), lengths
            out[group] = np.log(sums[whole]) + (logs[whole] - lengths * np.log(_SCALE))[:, None]
        return out
