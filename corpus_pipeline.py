"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves its input columns, including any extra ones. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from covercount.llm import bpe, jaccard, language, line_dedup
from covercount.llm.columns import WORD_PATTERN
from covercount.llm.corpus import read_corpus, build_training_mix
from covercount.session import build_session
from covercount.storage.scratch import materialize, open_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including null texts and texts without letters.

    Language profiles are fitted on rows with a ``lang`` label, but the filter also applies to
    unlabelled rows.
    """
    return language.filter_recognised_languages(docs, language.fit_profiles(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks and boilerplate seen in earlier documents, and update ``n_chars``.

    Documents left without words are dropped. Rows with no lines removed pass through unchanged.
    """
    metadata = struct("*").withField("text", lit("")).alias("rest")
    deduped = line_dedup.dedup_lines(
        docs.select("doc_id", "text", metadata), drop_boilerplate=True
    )
    is_unchanged = col("n_lines_removed") == 0
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars)
    filtered = deduped.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster.

    Rows with no words or a null id are always retained.
    """
    return jaccard.drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training mix order, each sampled zero, one or two times.

    Texts without words are excluded, duplicate rows count once, and null is a separate source.
    """
    return build_training_mix(docs).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null is treated as empty."""
    round_trips = col("decoded") == coalesce("text", lit(""))
    return bpe.encode(docs, decode_again=True).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with open_workspace(spark) as workspace:
        previous_outputs = []
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the tokenized mix as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.save)


if __name__ == "__main__":
    main()
