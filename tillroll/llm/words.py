"""Words of whole text columns as numbers, and token ids looked up word by word.

Corpora repeat their words. Arrow splits a batch of texts and numbers its
distinct words in compiled code, so Python only ever handles each distinct
word of a batch once, however often it occurs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Words whose ids one Python worker remembers; it starts afresh when full.
REMEMBERED_WORDS = 1_500_000
# Characters of text that are split at a time.
GROUP_BYTES = 8_000_000
# White space other than single blanks and line breaks, or a null character.
UNUSUAL_SPACE = (
    r"[ \n][ \n]|^[ \n]|[ \n]$|[\x00\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Letters, then one stop or comma. The one letter that lower-cases to a letter and a mark stays out.
LETTERS_AND_STOP = r"^[ \n]?[^\PL\x{130}]+[.,]$"


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """The texts in order, nulls as empty, in slices of about ``limit`` bytes (a text is never cut)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def keep_rows(docs: DataFrame, text_column: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``wanted`` marks as true, with all their columns, whatever those are called.

    Rows are filtered where they are read: nothing is joined or shuffled.
    """
    at = docs.columns.index(text_column)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [wanted(group) for group in text_groups(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([np.empty(0, bool), *marks])))

    return docs.mapInArrow(filtered, docs.schema)


def numbered_words(lists: pa.LargeListArray | pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word numbers of all texts in a row, the distinct words, and where each text starts (plus the end)."""
    offsets = lists.offsets.to_numpy()
    words = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, offsets - offsets[0]


def ascii_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """:func:`numbered_words` of texts lower-cased in A-Z and split at ASCII white space."""
    numbers, words, offsets = numbered_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    if (empty := pc.index(words, pa.scalar("", words.type)).as_py()) >= 0:
        kept = numbers != empty
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        numbers = numbers[kept]
    return numbers, words, offsets


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per slice of ``values`` between neighbouring ``offsets``."""
    bounds = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(values.tobytes())]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


class TextEncoder:
    """Encodes texts into token ids, exactly as the tokenizers library does.

    Both kinds of vocabulary split a text at white space before they merge
    anything, so a word's ids never depend on its neighbours. ``spaced`` says
    that ids cover the white space before a word (byte-level vocabularies);
    otherwise white space has no ids. Strings of special tokens inside a text
    are ordinary text.
    """

    def __init__(self, path: str, spaced: bool, remember: int = REMEMBERED_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._spaced = spaced
        self._remember = remember
        self._known = pa.array([], pa.large_string())
        self._ids = _lists([])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of the texts in order: all their ids in a row, and where each text starts (plus the end)."""
        for group in text_groups(texts):
            numbers, words, offsets = numbered_words(self._split(group))
            table = self._encode_words(words).take(pa.array(numbers))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(table).to_numpy(), dtype=np.int64)])
            yield table.flatten().to_numpy(), ends[offsets]

    def _split(self, texts: pa.Array) -> pa.Array:
        """Words with what precedes them.

        With spaced ids a word starts with its line break, with a null
        character at the start of a text, or else follows one blank. A text
        with other white space stays in one piece, as runs of it merge.
        """
        if not self._spaced:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        whole = pc.match_substring_regex(texts, UNUSUAL_SPACE)
        begun = pc.binary_join_element_wise(pa.scalar("\0", texts.type), texts, pa.scalar("", texts.type))
        split = pc.split_pattern(pc.replace_substring(begun, "\n", " \n"), " ")
        if not pc.any(whole).as_py():
            return split
        alone = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), begun)
        return pc.if_else(whole, alone, split)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words; a closing comma or stop is always apart from the letters before it."""
        if self._spaced:
            first = pc.utf8_slice_codeunits(words, 0, 1)
            follows = pc.invert(pc.is_in(first, pa.array(["\0", "\n"], first.type)))
            blank, none = pa.scalar(" ", words.type), pa.scalar("", words.type)
            words = pc.if_else(
                follows,
                pc.binary_join_element_wise(blank, words, none),
                pc.replace_substring(words, "\0", "", max_replacements=1),
            )
        else:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        closed = pc.match_substring_regex(words, LETTERS_AND_STOP)
        stems = pc.if_else(closed, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        stem_ids = self._lookup(stems.dictionary).take(stems.indices)
        ends = pc.if_else(closed, pc.utf8_slice_codeunits(words, -1), "")
        end_ids = self._plain(["", ".", ","]).take(pc.index_in(ends, pa.array(["", ".", ","], ends.type)))
        return _joined(stem_ids, end_ids)

    def _lookup(self, words: pa.Array) -> pa.ListArray:
        at = pc.index_in(words, self._known)
        if at.null_count:
            new = words.filter(pc.is_null(at))
            if len(self._known) + len(new) > self._remember:
                self._known, self._ids, new = self._known[:0], self._ids[:0], words
            self._ids = pa.concat_arrays([self._ids, self._plain(new.to_pylist())])
            self._known = pa.concat_arrays([self._known, new])
            at = pc.index_in(words, self._known)
        return self._ids.take(at)

    def _plain(self, texts: list[str]) -> pa.ListArray:
        return _lists([e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def _lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.uint32()))


def _joined(first: pa.ListArray, second: pa.ListArray) -> pa.ListArray:
    """Element-wise concatenation of two lists of ids."""
    a, b = (pc.list_value_length(x).to_numpy().astype(np.int64) for x in (first, second))
    ends = np.cumsum(a + b)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
    late = np.zeros(len(out), bool)
    late[np.repeat(ends - b, b) + _ramp(b)] = True
    out[late], out[~late] = second.flatten().to_numpy(), first.flatten().to_numpy()
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(out))


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@lru_cache(maxsize=2)
def text_encoder(path: str, spaced: bool) -> TextEncoder:
    """One encoder per vocabulary and Python worker, kept between tasks."""
    return TextEncoder(path, spaced)
