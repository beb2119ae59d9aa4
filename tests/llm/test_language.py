"""Test language identification against a reference encoder and on held-out documents."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from covercount.llm import language, queries
from covercount.llm.corpus import read_corpus
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    generate_random_text,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "bb": "klmnoé", "ko": "예약시간손님"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_random_text(rng, 300, alphabet))
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [(None, "xyz xyz"), ("digits", "123"), ("aa", None)]
    return language.fit_profiles(table(spark, "lang string, text string", rows))


def reference_bundle(encoder, words):
    """Compute the bundled hypervector for lowercase words, one n-gram at a time."""
    padding = " " * (encoder.ngram - 1)
    padded_text = padding + " ".join(words) + padding
    bundle = np.zeros(encoder.dimensions)
    for start in range(len(padded_text) - encoder.ngram + 1):
        if (window := padded_text[start : start + encoder.ngram]).strip():
            vectors = [
                language._letter_vector(encoder, ord(c)) for c in reversed(window)
            ]
            bundle += np.prod([np.roll(v, shift) for shift, v in enumerate(vectors)], 0)
    return bundle


@pytest.mark.parametrize("ngram", [1, 3, 4, 8, 16])
def test_bundles_match_sum_of_ngram_vectors(ngram):
    encoder = language.Encoder(dimensions=64, ngram=ngram)
    texts = [
        "The cat, the CAT!",
        "",
        "7",
        "é",
        generate_random_text(random.Random(1), 400),
        "예약 -- ok",
    ]
    expected = [
        reference_bundle(encoder, re.findall(r"[^\W\d]+", text.lower()))
        for text in texts
    ]
    actual = encoder.bundle(pa.array(texts), np.arange(len(texts)), len(texts))
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("owner_count", [3, 1000])
def test_bundles_aggregate_repeats_combining_marks_and_blank_texts_by_group(
    owner_count,
):
    encoder = language.Encoder(dimensions=64)
    texts = ["a" * 200, "e\u0301", "", "\u0301 1", "b" * 900, "e\u0301"]
    expected = np.zeros((owner_count, 64))
    expected[0] = 2 * reference_bundle(encoder, ["e\u0301"])
    expected[2] = reference_bundle(encoder, ["a" * 200]) + reference_bundle(
        encoder, ["b" * 900]
    )
    actual = encoder.bundle(pa.array(texts), np.array([2, 0, 1, 1, 2, 0]), owner_count)
    np.testing.assert_array_equal(actual, expected)


def test_rare_ngrams_are_excluded_from_count_table(monkeypatch):
    common_ngrams = []
    monkeypatch.setattr(
        language.Encoder,
        "_add_common",
        lambda _, bundles, counts: common_ngrams.extend(counts.ngrams),
    )
    texts = ["a"] * 99 + [
        generate_random_text(random.Random(4), 20, "klmnopqrstuvwxyz")
    ]
    language.Encoder(dimensions=64).bundle(pa.array(texts), np.arange(100), 100)
    assert sorted("".join(map(chr, ngram)) for ngram in common_ngrams) == [
        "  a",
        " a ",
        "a  ",
    ]


def test_encoding_long_text_has_bounded_peak_memory():
    texts = pa.array(["table for two " * 100_000])
    tracemalloc.start()
    try:
        language.Encoder().bundle(texts, np.arange(1), 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * texts.nbytes


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir)
    held_out = predictions.join(read_corpus(spark, sample_dir), "doc_id").where(
        "held_out"
    )
    accuracy, count = held_out.agg(
        expr("avg(int(lang = lang_pred))"), F.count("*")
    ).first()
    assert accuracy > 0.97 and 200 < count < 300
    assert predictions.where("NOT score BETWEEN 0 AND 1").count() == 0


def test_handles_edge_case_rows_and_scores_full_text(spark, profiles):
    rng = random.Random(2)
    mixed_language_text = f"{generate_random_text(rng, 50_000, 'abcde')} {generate_random_text(rng, 150_000, 'klmnoé')}"
    texts = [
        None,
        "",
        "12 !? ́",
        "ABBA CEDE",
        "예약 손님",
        mixed_language_text,
        "ABBA CEDE",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [0, 1, 2, 3, None, 5, 3]), "score", "lang_pred"
    )
    predictions = language.identify_language(docs, profiles).drop("text").collect()
    assert profiles.languages == ("aa", "bb", "ko")
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "ko",
        "bb",
        "aa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        3
    ] == predictions[6]
    assert preserves_colliding_columns(predictions)


def test_filters_out_unknown_languages(spark, profiles):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, 80, "abcde"),
        generate_random_text(rng, 80, "wxyz"),
        "1",
    ]
    docs = with_colliding_columns(documents(spark, texts))
    assert (
        language.filter_recognised_languages(docs, profiles).collect()
        == docs.collect()[:1]
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    labelled = table(spark, "lang string, text string", [("y", "same"), ("x", "same")])
    predictions = language.identify_language(labelled, language.fit_profiles(labelled))
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("x", 1.0)] * 2
    with pytest.raises(ValueError, match="more than 1"):
        language.fit_profiles(labelled, max_languages=1)


def test_handles_empty_training_set(spark):
    empty_profiles = language.fit_profiles(table(spark, "lang string, text string", []))
    docs = documents(spark, ["words", "1"])
    predictions = language.identify_language(docs, empty_profiles)
    assert collect_sorted_tuples(predictions, "lang_pred", "score") == [("und", 0)] * 2
    assert collect_sorted_tuples(
        language.filter_recognised_languages(docs, empty_profiles)
    ) == [(0, "words")]
    assert (
        language.identify_language(documents(spark, []), empty_profiles).collect() == []
    )
