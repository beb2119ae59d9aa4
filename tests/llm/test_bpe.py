"""Test the backtracking encoder against the ``tokenizers`` library and a naive BPE reference."""

import hashlib
import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covercount.llm import backtracking, bpe, queries
from covercount.llm.backtracking import Codec
from covercount.llm.corpus import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    library_tokenizer,
    table,
    tokenizer_file,
    with_colliding_columns,
)
from tests.support import get_final_plan, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t 　\x85\x1c'aAsé1²-.예🎂՘à",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "  ",
]


@cache
def codec():
    return Codec(tokenizer_file().read_text(encoding="utf-8"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_library_and_round_trips(texts):
    ids, offsets = codec().encode(pa.array(texts))
    expected = library_tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == [
        e.ids for e in expected
    ]
    assert codec().decode(ids, offsets).to_pylist() == texts


def test_encode_matches_library_for_latin_code_points():
    texts = [
        f" a{chr(code_point)}{suffix}"
        for code_point in range(0x250)
        for suffix in ("", "b", "1", "\n")
    ]
    ids, offsets = codec().encode(pa.array(texts))
    expected = library_tokenizer().encode_batch(texts, add_special_tokens=False)
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == [
        e.ids for e in expected
    ]


def test_encode_matches_library_with_full_cache_and_small_match_batches(monkeypatch):
    monkeypatch.setattr(backtracking, "_CACHED_CHUNKS", 7)
    monkeypatch.setattr(backtracking, "_MATCHES_AT_ONCE", 3)
    rng = random.Random(1)
    small_cache_codec = codec().fresh()
    for _ in range(200):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
        ids, _ = small_cache_codec.encode(pa.array([text]))
        assert (
            list(ids) == library_tokenizer().encode(text, add_special_tokens=False).ids
        )
        assert len(small_cache_codec._recent) <= 7


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe(seed):
    # Synthetic merges over two letters overlap far more than real ones and force backtracking.
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if (
            len(token := "".join(pair := rng.choices(tokens, k=2))) < 9
            and token not in tokens
        ):
            tokens.append(token)
            merges.append(pair)
    spec = json.loads(tokenizer_file().read_text(encoding="utf-8"))
    vocabulary = [
        *(token for token in spec["model"]["vocab"] if len(token) == 1),
        *tokens[2:],
    ]
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(vocabulary)},
        "merges": merges,
    }
    synthetic_codec = Codec(json.dumps(spec | {"added_tokens": []}))
    for _ in range(100):
        parts = rng.choices("ab", k=rng.randrange(40))
        ids, _ = synthetic_codec.encode(pa.array(["".join(parts)]))
        while candidates := [
            (merges.index(p), i) for i in range(40) if (p := parts[i : i + 2]) in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = ["".join(parts[pos : pos + 2])]
        assert [vocabulary[token_id] for token_id in ids] == parts


def test_round_trips_edge_case_texts_and_long_words(spark):
    long_word = "".join(random.Random(1).choices("abcde", k=200_000))
    texts = [*EDGE_CASE_TEXTS, long_word, "-" * 100_000, " " * 50_000, "one"]
    docs_df = with_colliding_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "decoded"
    )
    round_trip_df = bpe.decode(bpe.encode(docs_df))
    rows = round_trip_df.collect()
    expected = [library_tokenizer().encode(text or "").ids for text in texts]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert preserves_colliding_columns(rows) and "Exchange" not in get_final_plan(
        round_trip_df.select("decoded")
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_decode_matches_library_for_malformed_input(spark):
    id_lists = [[127], [64, 8582, 65], [10**6, 64], [50256], []]
    tokens_df = table(
        spark,
        "token_ids array<long>",
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]],
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.decoded for row in bpe.decode(tokens_df).collect()] == [
        *expected,
        "",
        "a",
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        bpe.encode(invalid_utf8_df, decode_again=True).select("decoded").first()[0]
        == "a�"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []), str(tokenizer_file().with_name("word_bpe_49k.json"))
        )


def test_token_round_trip_query_matches_library_digests(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus(spark, sample_dir), "doc_id", "text"
    ):
        ids = library_tokenizer().encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert (
        collect_sorted_tuples(queries.token_round_trip(spark, sample_dir)) == expected
    )
