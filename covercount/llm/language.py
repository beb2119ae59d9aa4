"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. An n-gram is encoded by *binding* its letters:
each vector is rotated by its distance from the end, and the results are multiplied elementwise.
A text is encoded by *bundling* (summing) its n-gram vectors, and a language prototype by bundling
its texts. Texts are classified by the prototype with the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct

from covercount.llm.arrays import (
    dictionary_encode,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from covercount.llm.tasks import (
    with_arrow_columns,
    configure_text_processing,
    iter_slices,
    sanitize_text,
)

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
# Keep slices small enough that texts bundled together share most of their distinct n-grams.
_SLICE_BYTES = 256 << 10
# Batch sizes. Common n-gram vectors are multiplied as float32; rare ones stay int8 (4x smaller).
_COMMON_AT_ONCE, _RARE_AT_ONCE = 512, 1024
# Maximum number of +1/-1 vectors that can be summed without overflowing int8.
_VECTORS_PER_SUM = np.iinfo(np.int8).max


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors. Letter vectors are derived from the seed rather than stored."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, group_count: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of the texts in each group.

        Common n-grams use a dense matrix of counts per group. Most n-grams are rare and would fill
        that matrix with zeros, so their vectors are added directly.
        """
        ngram_counts = _count_ngrams(texts, group_ids, group_count, self.ngram)
        # Break-even point: one n-gram in the matrix costs about this many vector additions.
        is_common = (
            row_sums(ngram_counts.counts, ngram_counts.offsets) > 8 + group_count // 4
        )
        bundles = np.zeros((group_count, self.dimensions))
        for batch in ngram_counts.where(is_common).blocks(_COMMON_AT_ONCE):
            self._add_common(bundles, batch)
        for batch in ngram_counts.where(~is_common).blocks(_RARE_AT_ONCE):
            self._add_rare(bundles, batch)
        return bundles

    def _add_common(self, bundles: np.ndarray, batch: _NgramCounts) -> None:
        """Add the product of the count matrix and the n-gram vectors to ``bundles``."""
        count_matrix = np.zeros((len(bundles), len(batch.ngrams)), np.float32)
        count_matrix[batch.owners, offsets_to_row_indices(batch.offsets)] = batch.counts
        bundles += count_matrix @ self._bind(batch.ngrams).astype(np.float32)

    def _add_rare(self, bundles: np.ndarray, batch: _NgramCounts) -> None:
        """Add one vector per n-gram occurrence to its group's bundle."""
        vectors = self._bind(batch.ngrams)
        group_order = np.argsort(batch.owners)
        occurrences = np.repeat(group_order, batch.counts[group_order])
        ngram_ids = offsets_to_row_indices(batch.offsets)[occurrences]
        group_ids = batch.owners[occurrences]
        is_chunk_start = np.diff(group_ids, prepend=-1) != 0
        is_chunk_start[::_VECTORS_PER_SUM] = True
        for start, end in pairwise(
            [*np.flatnonzero(is_chunk_start).tolist(), len(group_ids)]
        ):
            bundles[group_ids[start]] += vectors[ngram_ids[start:end]].sum(
                axis=0, dtype=np.int8
            )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as an n-gram vector."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_vectors = np.stack(
            [_letter_vector(self, letter) for letter in alphabet.tolist()]
        )
        last_ids, *preceding_ids = letter_ids.reshape(ngrams.shape).T[::-1]
        ngram_vectors = letter_vectors[last_ids]
        for rotation, ids in enumerate(preceding_ids, 1):
            ngram_vectors *= np.roll(letter_vectors, rotation, axis=1)[ids]
        return ngram_vectors


@dataclass(frozen=True, eq=False)
class _NgramCounts:
    """Sparse n-gram counts per group, in compressed sparse row (CSR) layout.

    ``ngrams`` has one row of code points per n-gram. ``offsets`` delimits each n-gram's entries in
    the flat ``owners`` (group ids) and ``counts`` arrays.
    """

    ngrams: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> _NgramCounts:
        """Filter the n-grams with a boolean mask."""
        lengths = np.diff(self.offsets)
        entries = np.repeat(mask, lengths)
        offsets = lengths_to_offsets(lengths[mask])
        return _NgramCounts(
            self.ngrams[mask], offsets, self.owners[entries], self.counts[entries]
        )

    def blocks(self, batch_size: int) -> Iterator[_NgramCounts]:
        """Yield batches of at most ``batch_size`` n-grams."""
        for start in range(0, len(self.ngrams), batch_size):
            ngrams = self.ngrams[start:][:batch_size]
            offsets = self.offsets[start:][: batch_size + 1]
            entries = slice(offsets[0], offsets[-1])
            yield _NgramCounts(
                ngrams, offsets - offsets[0], self.owners[entries], self.counts[entries]
            )


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """One unit-length prototype vector for each of the sorted ``languages``."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> dict:
        """Return the predicted language and its cosine similarity for each text."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        bundles = self.encoder.bundle(texts, np.arange(len(texts)), len(texts))
        similarities = _normalize_rows(bundles) @ self.prototypes.T
        predicted_ids = np.where(
            bundles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            "score": similarities.max(axis=1).clip(0, 1).round(9),
        }


def fit_profiles(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 1000
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by bundling its ``text`` values.

    Rows with a null language or no letters are ignored; duplicate rows count each time. Tasks
    pre-aggregate to one vector per language, so a dominant language does not cause skew. Raises
    ``ValueError`` if there are more than ``max_languages`` languages, which bounds the data
    collected to the driver and sent back to the executors.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} values")
    languages = sorted(row.lang for row in language_rows)

    def bundle_languages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), encoder.dimensions), np.int64)
        for batch in batches:
            language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for rows in iter_slices(batch["text"], _SLICE_BYTES * 4):
                present_ids, group_ids = np.unique(
                    language_ids[rows], return_inverse=True
                )
                bundles = encoder.bundle(
                    batch["text"][rows], group_ids, len(present_ids)
                )
                sums[present_ids] += bundles.astype(np.int64)
        present_ids = np.flatnonzero(sums.any(axis=1))
        if len(present_ids):
            yield pa.record_batch(
                {"language": present_ids, "bundle": list(sums[present_ids])}
            )

    configure_text_processing(docs.sparkSession)
    totals = (
        labelled.mapInArrow(bundle_languages, "language long, bundle array<long>")
        .select("language", posexplode("bundle").alias("dimension", "value"))
        .groupBy("language", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    language, dimension, value = (column.to_numpy() for column in totals.columns)
    sums = np.zeros((len(languages), encoder.dimensions))
    sums[language, dimension] = value
    fitted_ids = np.unique(language)
    fitted_languages = tuple(languages[language_id] for language_id in fitted_ids)
    return LanguageProfiles(
        encoder, fitted_languages, _normalize_rows(sums[fitted_ids])
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

    Only ``text`` is read, without truncation, so ids may be null or duplicated. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    Ties go to the first language in code point order. Empty input gives empty output.
    """
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, profiles.classify, schema, sanitize_text(), slice_bytes=_SLICE_BYTES
    )


def filter_recognised_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.15
) -> DataFrame:
    """Keep rows whose text has letters and scores at least ``min_score`` for a fitted language.

    Rows are returned unchanged. Unrelated vectors have a cosine similarity of around
    ``dimensions ** -0.5``, so the default is about seven times the chance level. If ``profiles``
    has no languages, any text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), profiles
    )
    is_recognised = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.where(is_recognised).select("row.*")


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, group_count: int, ngram_size: int
) -> _NgramCounts:
    """Count n-grams per group of texts, excluding n-grams that contain only spaces."""
    alphabet, letters, lengths = _encode_letters(texts, margin=ngram_size - 1)
    window_count = max(len(letters) - ngram_size + 1, 0)
    base = len(alphabet)
    # Pack each occurrence's (n-gram, group) into one integer key. Narrow dtypes sort faster.
    keys = np.zeros(
        window_count,
        np.result_type(np.uint32, np.min_scalar_type(base**ngram_size * group_count)),
    )
    for offset in range(ngram_size):
        keys *= base
        keys += letters[offset : offset + window_count]
    keys *= group_count
    keys += np.repeat(group_ids.astype(keys.dtype), lengths)[:window_count]
    keys, counts = np.unique(keys, return_counts=True)

    ngram_keys, groups_per_ngram = np.unique(keys // group_count, return_counts=True)
    letter_ids = [
        ngram_keys // base**power % base for power in reversed(range(ngram_size))
    ]
    ngrams = alphabet[np.stack(letter_ids, axis=1).astype(np.int32)]
    ngram_counts = _NgramCounts(
        ngrams,
        lengths_to_offsets(groups_per_ngram),
        (keys % group_count).astype(np.int32),
        counts,
    )
    return ngram_counts.where((ngrams != _SPACE_CODE_POINT).any(axis=1))


def _encode_letters(
    texts: pa.Array, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts, returning the alphabet, the indices into it and the text lengths.

    The alphabet contains lowercase letters and marks. Each run of other characters collapses to one
    space (index 0), and each text is padded with ``margin`` spaces on both sides. A text with no
    letters is encoded as spaces only.
    """
    padded = [f"{' ' * margin}{text}{' ' * margin}" for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_counts = np.bincount(code_points)
    categories = {
        cp: unicodedata.category(chr(cp))[0]
        for cp in np.flatnonzero(char_counts).tolist()
    }
    lowercase = {
        cp: ord(chr(cp).lower()[0])
        for cp, category in categories.items()
        if category in "LM"
    }
    letter_ids, alphabet = dictionary_encode(
        np.array([_SPACE_CODE_POINT, *lowercase.values()], np.uint32)
    )
    id_lookup = np.zeros(len(char_counts), np.min_scalar_type(len(alphabet)))
    id_lookup[list(lowercase)] = letter_ids[1:]

    letters = id_lookup.take(code_points)
    if "M" in categories.values():
        is_letter = np.zeros(len(char_counts), bool)
        is_letter[[cp for cp, category in categories.items() if category == "L"]] = True
        letters[
            np.repeat(row_sums(is_letter[code_points], offsets) == 0, np.diff(offsets))
        ] = 0
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    for i in range(margin):
        keep[offsets[:-1] + i] = keep[offsets[1:] - 1 - i] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep), offsets)
    return alphabet.to_numpy(), letters[keep], np.diff(offsets - dropped_before)


@lru_cache(maxsize=1 << 14)
def _letter_vector(encoder: Encoder, letter: int) -> np.ndarray:
    bits = np.random.default_rng([encoder.seed, letter]).integers(
        0, 2, encoder.dimensions, np.int8
    )
    return 2 * bits - 1


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize integer-valued row vectors, leaving zero vectors unchanged."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
