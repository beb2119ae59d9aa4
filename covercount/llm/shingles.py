"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from covercount.llm.arrays import list_offsets, dictionary_encode, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct hashes of each text's ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_ids, vocabulary = dictionary_encode(words.flatten().cast(pa.binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, np.asarray(vocabulary)), np.uint64)[
        word_ids
    ]
    window_hashes = _hash_windows(hashes, width)
    return [
        (
            _sorted_distinct(window_hashes[start : end - width + 1])
            if end - start >= width
            else _hash_windows(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(list_offsets(words).tolist())
    ]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined += hashes[shift : shift + len(combined)]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined.view(np.int64)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
