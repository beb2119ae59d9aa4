"""Byte-level BPE by backtracking over longest matches (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's concatenated text yields the same two tokens. The encoder takes the longest
token at each position, tries shorter ones if it is incompatible with the previous token, and
backtracks if none is compatible. Dead ends are never revisited, so runtime is linear in the text
length.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from itertools import chain, islice, pairwise
from string import ascii_letters

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from covercount.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    dictionary_encode,
    offsets_to_row_indices,
)

_CACHED_CHUNKS = 1 << 19
_PAIR_CACHE_SIZE = 1 << 18
_MAX_CACHED_CHUNK_LENGTH = 32
_MATCHES_AT_ONCE = 1 << 16
# A Latin-script word or a number, which the pre-tokenizer would not split.
_SIMPLE_CHUNK_PATTERN = "^ ?([A-Za-zÀ-ÖØ-öø-ſ]+|[0-9]+)$"


class Codec:
    """Encoder and decoder built from the JSON definition of a byte-level BPE tokenizer."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        _validate_tokenizer_spec(spec)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._is_boundary = _build_boundary_table(longest_first)

        # Offset table: the bytes of all tokens in one buffer, with each token's start offset.
        vocab_size = max([*vocab.values(), *self._special.values()]) + 1
        token_bytes = [b""] * vocab_size
        byte_decoder = {
            ord(symbol): byte for byte, symbol in enumerate(_bytes_to_unicode())
        }
        for token, token_id in vocab.items():
            if token not in self._special:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        for token, token_id in self._special.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.token_lengths = np.diff(flatten_bytes(self._spellings)[1])

        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_at = [-1] * vocab_size
        self._halves: list[tuple[int, int] | None] = [None] * vocab_size
        reachable = self._learn_merges(vocab, spec["model"]["merges"])
        self._matcher = ahocorasick.Automaton()
        self._shorter = [-1] * vocab_size
        self._index_tokens(
            {token_bytes[token].decode("latin-1"): token for token in reachable}
        )
        self._start_caches()

    def fresh(self) -> Codec:
        """Return a copy that shares the lookup tables but has its own empty caches."""
        codec = copy(self)
        codec._start_caches()
        return codec

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offset of each text.

        Texts are split into chunks at boundaries that no token can span. Each distinct chunk is
        encoded once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_boundary.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices, chunks = dictionary_encode(to_binary_array(data, boundaries))
        packed, starts = flatten_bytes(self._encode_cached(chunks).take(chunk_indices))
        return packed.view(np.int32), starts[np.searchsorted(boundaries, offsets)] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id lists to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        data, starts = flatten_bytes(
            self._spellings.take(pa.array(ids, mask=is_unknown))
        )
        texts = to_binary_array(data, starts[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _start_caches(self) -> None:
        """Create empty caches. Compatibility is computed lazily, as few possible pairs occur."""
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._are_compatible)
        empty = pa.array([], pa.large_binary())
        self._recent = pa.table({"chunk": empty, "ids": empty})

    def _learn_merges(self, ids: dict[str, int], merges: list) -> list[int]:
        """Populate the merge tables and return the ids of all tokens reachable by merging."""
        reachable = {symbol: ids[symbol] for symbol in _bytes_to_unicode()}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (ids[left], ids[right])
            token_id = ids[left + right]
            if left in reachable and right in reachable and self._are_compatible(*pair):
                self._made_at[token_id], self._halves[token_id] = rank, pair
                self._merge_rank[pair] = rank
                reachable[left + right] = token_id
        return list(reachable.values())

    def _index_tokens(self, vocab: dict[str, int]) -> None:
        """Build the Aho-Corasick automaton and map each token to its longest prefix token."""
        for token, token_id in vocab.items():
            self._matcher.add_word(token, token_id)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (vocab[p] for p in prefixes if p in vocab), -1
            )
        self._matcher.make_automaton()

    def _are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across two adjacent tokens takes priority over their own merges.

        The tokens' merges are undone in reverse rank order.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                # When ranks tie, the leftmost merge is applied first.
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _encode_cached(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks, using an LRU cache to avoid re-encoding."""
        indices = pc.index_in(self._recent["chunk"], chunks).fill_null(-1).to_numpy()
        hits = indices[indices >= 0]
        misses = np.delete(np.arange(len(chunks)), hits)
        parts = [
            *self._recent["ids"].filter(indices >= 0).chunks,
            self._encode(chunks.take(misses)),
        ]
        ids = pa.concat_arrays(parts).take(np.concatenate([hits, misses]).argsort())

        is_cacheable = pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_CHUNK_LENGTH)
        cache_entries = pa.table({"chunk": chunks, "ids": ids}).filter(is_cacheable)
        latest_first = pa.concat_tables(
            [cache_entries, self._recent.filter(indices < 0)]
        )
        self._recent = latest_first[:_CACHED_CHUNKS].combine_chunks()
        return ids

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk to token ids, packed as four bytes per id."""
        data, offsets = flatten_bytes(chunks)
        is_boundary = np.zeros(len(data) + 1, bool)
        special_by_offset = {}
        is_boundary[offsets] = True
        texts = chunks.cast(pa.large_string())
        is_mixed = ~np.asarray(pc.match_substring_regex(texts, _SIMPLE_CHUNK_PATTERN))
        for offset, text in zip(
            offsets[:-1][is_mixed].tolist(), np.asarray(texts.filter(is_mixed))
        ):
            for length, special_id in self._pieces(text):
                is_boundary[offset] = True
                if special_id is not None:
                    special_by_offset[offset] = special_id
                offset += length

        boundaries = np.flatnonzero(is_boundary)
        longest = self._longest_matches(data, boundaries)
        longest[list(special_by_offset)] = list(special_by_offset.values())
        ids, starts = self._backtrack(longest, boundaries)
        return to_binary_array(
            ids.view(np.uint8), 4 * starts[np.searchsorted(boundaries, offsets)]
        )

    def _pieces(self, chunk: str) -> Iterator[tuple[int, int | None]]:
        """Pre-tokenize a chunk, yielding each piece's byte length and special token id, if any."""
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                yield len(part.encode()), self._special[part]
            else:
                for piece, _ in self._pre_tokenizer.pre_tokenize_str(part):
                    yield len(piece), None

    def _longest_matches(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a boundary."""
        longest = np.empty(len(data), np.int32)
        piece_indices = offsets_to_row_indices(boundaries)
        matches = chain.from_iterable(
            self._matcher.iter(data.tobytes().decode("latin-1"))
        )
        while len(
            batch := np.fromiter(islice(matches, 2 * _MATCHES_AT_ONCE), np.int64)
        ):
            ends, token_ids = batch.reshape(-1, 2).T
            starts = ends + 1 - self.token_lengths[token_ids]
            in_same_piece = piece_indices[starts] == piece_indices[ends]
            # Matches are ordered by end position, so the longest is written last.
            longest[starts[in_same_piece]] = token_ids[in_same_piece]
        return longest

    def _backtrack(
        self, longest: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each piece's offset. Modifies ``longest`` in place."""
        candidates = memoryview(longest)
        lengths = self.token_lengths.tolist()
        longest_prefix = self._shorter
        are_compatible = self._compatible
        tokens, offsets = [], [0]
        for start, end in pairwise(boundaries.tolist()):
            position = start
            while position < end:
                if (token := candidates[position]) < 0:
                    position -= lengths[tokens.pop()]
                    continue
                candidates[position] = longest_prefix[token]
                if position == start or are_compatible(tokens[-1], token):
                    tokens.append(token)
                    position += lengths[token]
            offsets.append(len(tokens))
        return np.array(tokens, np.int32), np.array(offsets)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _build_boundary_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the pre-tokenizer splits in any context.

    It always splits before a space that follows non-whitespace, and between an ASCII letter and a
    following ASCII non-letter.
    """
    letters = list(ascii_letters.encode())
    whitespace_last_bytes = [
        c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()
    ]
    table = np.zeros((256, 256), bool)
    table[:, ord(" ")] = True
    table[whitespace_last_bytes, ord(" ")] = False
    table[letters, :128] = True
    table[np.ix_(letters, letters)] = False
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            table[pair] = False
    return table.ravel()
