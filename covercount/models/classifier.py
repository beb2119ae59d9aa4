"""Logistic regression with support for high-cardinality ID features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    pmod,
    when,
    zip_with,
)

from covercount.functions.basics import constant_array, sum_or_zero
from covercount.operators.joins import skew_safe_join
from covercount.storage.scratch import materialize

NUM_FOLDS = 5

# Target encoding smoothing: the number of pseudo-observations at the base rate added to each key.
PRIOR_ROWS = 10


@dataclass(frozen=True)
class FeatureSpec:
    """Input features for a classifier.

    ``numbers`` are numeric features and must not be null. ``categories`` are (integer code,
    cardinality) pairs, one-hot encoded modulo the cardinality. Each entry in ``track_records``
    lists ID columns to target-encode with the positive rate of their training rows.
    """

    numbers: Sequence[Column]
    categories: Sequence[tuple[Column, int]]
    track_records: Sequence[Sequence[str]]


def fit_and_score(
    df: DataFrame,
    kept: Sequence[str],
    label: str,
    is_training: Column,
    features: FeatureSpec,
) -> DataFrame:
    """Fit on the training rows and predict the boolean ``label``'s ``probability`` for the rest.

    ``kept`` lists the passthrough columns returned with the label and probability, starting with
    the row ID. Scored rows do not affect the model. If the training set lacks either class, every
    prediction is the base rate.
    """
    fold = when(is_training, pmod(F.hash(kept[0]), lit(NUM_FOLDS))).otherwise(NUM_FOLDS)
    codes = (pmod(code, lit(size)) for code, size in features.categories)
    folds_df = materialize(
        df.select(
            *dict.fromkeys(chain(kept, [label], *features.track_records)),
            fold.alias("_fold"),
            array(*features.numbers).cast("array<double>").alias("_numbers"),
            array(*codes).alias("_codes"),
        )
    )
    train_df = folds_df.where(col("_fold") < NUM_FOLDS)
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    base_rate = (positive_count + 1) / (row_count + 2)
    if positive_count in (0, row_count):
        holdout_df = folds_df.where(col("_fold") == NUM_FOLDS)
        return holdout_df.select(*kept, label, lit(base_rate).alias("probability"))

    encoded_df = folds_df
    for keys in features.track_records:
        encodings = _compute_target_encodings(train_df, keys, label, base_rate)
        rate = coalesce(get("_rates", col("_fold")), lit(base_rate))
        numeric_features = array_append("_numbers", log(rate / (1 - rate)))
        encoded_df = (
            skew_safe_join(encoded_df, encodings, keys)
            .withColumn("_numbers", numeric_features)
            .drop("_rates")
        )
    projected_df = encoded_df.select(*kept, label, "_fold", "_numbers", "_codes")
    sizes = [size for _, size in features.categories]
    indicators = [
        _one_hot(get("_codes", index), size) for index, size in enumerate(sizes)
    ]
    features_df = materialize(projected_df).withColumn(
        "_values", concat("_numbers", *indicators)
    )

    model = _fit(features_df.where(col("_fold") < NUM_FOLDS), label)
    holdout_df = features_df.where(col("_fold") == NUM_FOLDS)
    return holdout_df.select(
        *kept, label, _predict_probability(model).alias("probability")
    )


def _one_hot(code: Column, size: int) -> Column:
    """One-hot encode ``code`` as an array of length ``size``. Null encodes as all zeros."""
    encoded = array_insert(array_repeat(lit(0.0), size - 1), code + 1, lit(1.0))
    return coalesce(encoded, array_repeat(lit(0.0), size))


def _compute_target_encodings(
    train_df: DataFrame, keys: Sequence[str], label: str, base_rate: float
) -> DataFrame:
    """Compute smoothed ``_rates`` per key: one out-of-fold rate per fold, then the all-folds rate.

    Training rows use the rate that excludes their own fold to prevent target leakage.
    """

    def out_of_fold_rate(fold: int) -> Column:
        outcome = when(col("_fold") != fold, col(label).cast("int"))
        return (sum_or_zero(outcome) + PRIOR_ROWS * base_rate) / (
            count(outcome) + PRIOR_ROWS
        )

    rates = array(*map(out_of_fold_rate, range(NUM_FOLDS + 1)))
    return train_df.groupBy(*keys).agg(rates.alias("_rates"))


def _fit(train_df: DataFrame, label: str) -> LogisticRegressionModel:
    labelled_df = train_df.select(
        array_to_vector(col("_values")).alias("features"),
        col(label).cast("double").alias("label"),
    )
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(labelled_df)


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Score with a column expression, as ``transform`` fails once a session has used ``observe``."""
    terms = zip_with(
        "_values", constant_array(model.coefficients.toArray()), lambda x, w: x * w
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-log_odds))
