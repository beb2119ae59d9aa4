"""Per-text counts used by the quality rules, vectorized over batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from covercount.llm.arrays import (
    flatten_bytes,
    filter_list_items,
    list_offsets,
    dictionary_encode,
    offsets_to_row_indices,
    row_sums,
    split_words,
)
from covercount.llm.columns import WORD_PATTERN

SYMBOLS = "#*$%&|<>"


class Texts:
    """A batch of texts that is lazily split into words, with the result cached."""

    def __init__(self, text: pa.Array, words: pa.Array | None = None) -> None:
        self.text, self._words = text, words

    @property
    def words(self) -> pa.Array:
        """The words of each text."""
        if self._words is None:
            self._words = split_words(self.text)
        return self._words

    def filter(self, mask: np.ndarray) -> Texts:
        """Return a batch of the texts where ``mask`` is true."""
        words = None if self._words is None else self._words.filter(mask)
        return Texts(self.text.filter(mask), words)


def n_words(texts: Texts) -> np.ndarray:
    """Count words delimited by ASCII whitespace."""
    return np.diff(list_offsets(texts.words))


def word_chars(texts: Texts) -> np.ndarray:
    """Count the code points in each text's words."""
    return _sum_items(texts.words, pc.utf8_length)


def n_letter_words(texts: Texts) -> np.ndarray:
    """Count words that contain at least one letter."""
    return _sum_items(
        texts.words, lambda words: pc.match_substring_regex(words, r"\pL")
    )


def n_upper_words(texts: Texts) -> np.ndarray:
    """Count words with at least one uppercase letter and no lowercase letters."""
    return _sum_items(texts.words, pc.utf8_is_upper)


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count words covered by trigrams that repeat within a text, including the first occurrence."""
    offsets = list_offsets(texts.words)
    row_indices = offsets_to_row_indices(offsets)
    word_ids, vocabulary = dictionary_encode(texts.words.flatten())
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = row_indices[starts]
    # An n-gram can repeat only if its prefix does, so prune the candidates after each word.
    for shift in range(3):
        ngram_ids, _ = dictionary_encode(
            ngram_ids * len(vocabulary) + word_ids[starts + shift]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return row_sums(is_covered, offsets)


def text_chars(texts: Texts) -> np.ndarray:
    """Count the code points in each text."""
    return pc.utf8_length(texts.text).to_numpy().astype(np.int64)


def n_symbols(texts: Texts) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    data, offsets = flatten_bytes(texts.text)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    return np.diff(list_offsets(_find_duplicate_lines(texts)))


def dup_line_chars(texts: Texts) -> np.ndarray:
    """Count the code points in duplicate lines, as defined by ``n_dup_lines``."""
    return _sum_items(_find_duplicate_lines(texts), pc.utf8_length)


def _find_duplicate_lines(texts: Texts) -> pa.Array:
    lines = pc.split_pattern(texts.text, "\n")
    line_ids, distinct_lines = dictionary_encode(lines.flatten())
    keys = offsets_to_row_indices(list_offsets(lines)) * len(distinct_lines) + line_ids
    is_duplicate = np.asarray(pc.match_substring_regex(distinct_lines, WORD_PATTERN))[
        line_ids
    ]
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return filter_list_items(lines, is_duplicate)


def _sum_items(lists: pa.Array, value_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    return row_sums(value_fn(lists.flatten()), list_offsets(lists))
