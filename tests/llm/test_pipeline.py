"""Test each pipeline stage on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from covercount.llm import __main__ as command_line
from covercount.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_colliding_columns,
    generate_random_text,
    table,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts):
    rows = [
        (n, text, "xx", f"s{n % 2}", len(text or "")) for n, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def test_each_stage_removes_only_targeted_content(spark):
    rng = random.Random(1)
    clean_texts = [generate_random_text(rng, 120, "abcdef") for _ in range(20)]
    unique_text = generate_random_text(rng, 60, "abcdef")
    foreign_text = generate_random_text(rng, 40, "яюэ")
    dirty_texts = [
        "123 456",
        foreign_text,
        clean_texts[0],
        f"{clean_texts[1]}\n{unique_text}",
        f"{clean_texts[2]} end",
    ]
    docs = corpus(spark, [*clean_texts, *dirty_texts])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1] if outputs else docs, "")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    id_counts = [Counter(row.doc_id for row in output.collect()) for output in outputs]
    assert [sorted(counts)[20:] for counts in id_counts[:3]] == [
        [22, 23, 24],
        [23, 24],
        [23],
    ]
    assert collect_sorted_tuples(outputs[2]) == [
        *collect_sorted_tuples(docs)[:20],
        (23, unique_text, "xx", "s1", len(unique_text)),
    ]
    assert id_counts[3] == id_counts[4] and set(id_counts[3].values()) == {1, 2}
    assert collect_sorted_tuples(outputs[4].where("NOT round_trips")) == []


def test_keeps_short_footer_only_in_first_document(spark):
    texts = [f"Own {n}\nAll rights reserved." for n in range(9)]
    result = corpus_pipeline.delete_repeated_lines(spark, corpus(spark, texts), "")
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        corpus(spark, [texts[0], *(f"Own {n}" for n in range(1, 9))])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, name, stage):
    long_text = generate_random_text(random.Random(1), 100_000)
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (50, long_text, "xx", "s", 7),
        (50, long_text, "xx", "s", 7),
        (None, long_text, None, None, None),
    ]
    docs = with_colliding_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "n_lines", "position", "decoded"
    )
    result = stage(spark, docs, "").drop("text", "token_ids").collect()
    counts = Counter(row.doc_id for row in result)
    expected = {
        "language_id": (0, 2, 1),
        "line_dedup": (1, 2, 1),
        "jaccard_dedup": (1, 1, 1),
        "source_mix": (0, 2, 1),
        "bpe_encoding": (1, 2, 1),
    }
    assert (counts[0], counts[50], counts[None]) == expected[name]
    assert name == "bpe_encoding" or preserves_colliding_columns(result)


def test_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_runs_end_to_end_on_sample(spark, sample_dir):
    result = collect_sorted_tuples(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "round_trips"
    )
    assert 700 < len(set(result)) < 1000 < len(result) and all(
        round_trips for _, round_trips in result
    )


def test_query_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    corpus(spark, ["two words"]).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        ["document_quality", "--source", str(tmp_path), "--save", f"{tmp_path}/out"]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "n_words", "kept"
    ) == [(2, False)]
