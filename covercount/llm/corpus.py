"""Read corpus tables and build the training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covercount.llm.mixing import Mix, mix_sources, round_robin_weights
from covercount.sources.extract import Extract


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return Extract(spark, data_dir).read_as_stored(table)


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, with round-robin weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), budget_share=1.5, max_epochs=2
    )
