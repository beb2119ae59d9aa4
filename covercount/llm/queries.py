"""Queries that run each operator with its production settings on the tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2

from covercount.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language,
    line_dedup,
    quality,
    text_measures,
    token_counts,
    url_filter,
    warc,
)
from covercount.llm.corpus import read_corpus, build_training_mix
from covercount.llm.url_filter import ALLOW, BLOCK, Rule
from covercount.storage.scratch import materialize, new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
REPORTED_MEASURES = (
    text_measures.n_words,
    text_measures.word_chars,
    text_measures.n_symbols,
    text_measures.n_dup_lines,
    text_measures.n_repeat_words,
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_jaccard_components(
        read_corpus(spark, data_dir), threshold=0.8, width=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    profiles = language.fit_profiles(docs.where(~held_out))
    return language.identify_language(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines and boilerplate that already appear in an earlier document."""
    return line_dedup.dedup_lines(
        read_corpus(spark, data_dir), drop_boilerplate=True
    ).select("doc_id", "text", "n_lines", "n_lines_removed", "removed_blocks")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust score."""
    pages = read_corpus(spark, data_dir, "pages")
    links = url_filter.extract_hyperlinks(pages).union(
        url_filter.build_domain_links(pages)
    )
    return url_filter.filter_urls(pages, URL_RULES, links).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return bpe.encode(read_corpus(spark, data_dir), decode_again=True).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    records = materialize(
        warc.read_archives(spark, archive_dir).drop("payload", "declared_digest")
    )
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    result = embedding_dedup.find_near_duplicates(vectors, threshold=0.93)
    recall = lit(result.recall).cast("double").alias("audited_recall")
    return result.rows.select("vec_id", "n_links", "component_id", "kept", recall)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts, with flags for failing either base rule and passing all rules."""
    evaluated = quality.apply_quality_rules(
        read_corpus(spark, data_dir), report=REPORTED_MEASURES
    )
    too_short, repetitive = (
        rule.rejects(*(col(measure.__name__) for measure in rule.needs))
        for rule in (quality.TOO_SHORT, quality.REPEATED_PHRASES)
    )
    measure_cols = (measure.__name__ for measure in REPORTED_MEASURES)
    return evaluated.select(
        "doc_id", *measure_cols, (too_short | repetitive).alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the training mix, with its source's target."""
    return build_training_mix(read_corpus(spark, data_dir)).report()


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    docs = read_corpus(spark, data_dir)
    counts = token_counts.count_tokens_by_section(
        docs, token_counts.SENTENCE_END, rule="middle"
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")
