"""Test text measures against a Python reference, and the rule cascade's ordering and short-circuiting."""

import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from covercount.llm import quality, queries
from covercount.llm import text_measures as measures
from covercount.llm.corpus import read_corpus
from covercount.llm.quality import DEFAULT_RULES, Estimates, Rule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    preserves_colliding_columns,
    generate_random_text,
    with_colliding_columns,
    words,
)
from tests.support import collect_sorted_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def failing_texts_by_rule():
    """Map each rule name to a synthetic text that fails only that rule."""
    rng = random.Random(1)
    line = generate_random_text(rng, 2)
    return {
        "too_short": generate_random_text(rng, 49),
        "repeated_phrases": f"{generate_random_text(rng, 30)} " * 3,
        "odd_word_length": " ".join(word * 4 for word in words(rng, 60)),
        "many_symbols": " #".join(words(rng, 60)),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "shouting": generate_random_text(rng, 60).upper(),
        "repeated_lines": "".join(
            f"{line}\n{generate_random_text(rng, 2)}\n" for _ in range(20)
        ),
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab é#\n\r   ", max_size=60), min_size=1))
def test_reported_measures_match_python_reference(texts):
    expected = []
    for text in texts:
        tokens = WORD_PATTERN.findall(text)
        lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        basic_counts = len(tokens), len("".join(tokens)), text.count("#")
        expected.append(
            (*basic_counts, len(lines) - len(set(lines)), len(repeated_positions))
        )
    batch = measures.Texts(pa.array(texts))
    assert (
        list(zip(*(measure(batch) for measure in queries.REPORTED_MEASURES)))
        == expected
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    cheap_measure = measures.n_words
    expensive_measure = measures.n_repeat_words
    symbol_measure = measures.n_symbols
    measure_by_rule = {
        "dear": expensive_measure,
        "twin": symbol_measure,
        "cheap": cheap_measure,
        "rider": cheap_measure,
    }
    rules = [Rule(name, (measure,), bool) for name, measure in measure_by_rule.items()]
    failures = {
        frozenset({"cheap", "twin"}): 30,
        frozenset({"dear"}): 50,
        frozenset(): 900,
    }
    profile = Estimates(
        {cheap_measure: 1, symbol_measure: 2, expensive_measure: 10}, failures
    )
    assert [rule.name for rule in profile.best_order(rules)] == [
        "cheap",
        "rider",
        "dear",
        "twin",
    ]
    assert profile.best_order(rules, free=[expensive_measure])[0].name == "dear"


def test_cascade_skips_rows_rejected_by_earlier_rules():
    evaluated_texts = []

    def measure_spy(batch):
        evaluated_texts.extend(batch.text.to_pylist())
        return measures.text_chars(batch)

    rules = [
        Rule("one", (measures.n_words,), lambda count: count < 2),
        Rule("long", (measure_spy,), lambda length: length > 3),
    ]
    result = quality._cascade(rules, [], pa.array(["a", "b c", "", "d e f"]))
    assert evaluated_texts == ["b c", "d e f"] and list(result["rejected_by"]) == [
        "one",
        None,
        "one",
        "long",
    ]


def test_each_rule_rejects_its_failing_text_regardless_of_order(spark):
    failing_texts = failing_texts_by_rule()
    docs = documents(
        spark, [*failing_texts.values(), generate_random_text(random.Random(2), 50)]
    )
    reverse_order_result = quality.run_cascade(docs, DEFAULT_RULES[::-1])
    for result in (quality.apply_quality_rules(docs), reverse_order_result):
        assert [row.rejected_by for row in result.collect()] == [*failing_texts, None]
    profile = quality.profile_rules(docs, DEFAULT_RULES, sample_size=100)
    assert profile.failures == {
        frozenset(): 1,
        **{frozenset({name}): 1 for name in failing_texts},
    }


def test_handles_edge_case_rows_thresholds_and_spam_at_end_of_long_text(spark):
    rng = random.Random(3)
    long_text = generate_random_text(rng, 100_000)
    phrase = generate_random_text(rng, 25)
    at_threshold = f"{phrase} {generate_random_text(rng, 50)} {phrase}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " buy this now" * 40_000,
        at_threshold,
        at_threshold,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [None] * len(texts)), "kept", "n_words"
    )
    result = (
        quality.apply_quality_rules(docs, report=[measures.n_words])
        .drop("text")
        .collect()
    )
    assert [row.kept for row in result] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        False,
        True,
        True,
    ]
    assert [row.n_words for row in result] == [
        len(WORD_PATTERN.findall(text or "")) for text in texts
    ]
    assert preserves_colliding_columns(result)
    assert quality.apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    spark, sample_dir
):
    result = queries.document_quality(spark, sample_dir)
    assert_matches_corpus_sql(result.drop("kept"), "basic_text_counts", sample_dir)
    assert collect_sorted_tuples(result.where("base_failed AND kept")) == []
    high_quality_labels = read_corpus(spark, sample_dir, "labels").where("quality = 1")
    passed_base_checks = result.join(high_quality_labels, "doc_id").where(
        "NOT base_failed"
    )
    assert passed_base_checks.agg(avg(col("kept").cast("int"))).first()[0] > 0.95
