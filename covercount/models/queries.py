"""Queries that train the models on the extract in ``data_dir``.

By default, the predictive models hold out the last weeks of the extract for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from covercount.models import (
    forecast,
    predictions,
    recommendations,
    segments,
    unconstrained,
)
from covercount.models.confidence import bootstrap_score_confidence
from covercount.models.occupancy_effects import fit_occupancy_effects
from covercount.sources.extract import EXTRACTED_ON, read_table, read_tables

TRAINING_CUTOFF = date(2025, 5, 1)
FORECAST_START = EXTRACTED_ON - timedelta(weeks=4)


def adjusted_occupancy_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy for each venue, weekday and time of day, controlling for the other two."""
    return fit_occupancy_effects(read_table(spark, data_dir, "reservation_slots"))


def preference_score_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's time-of-day scores with 95% intervals and the chance of ranking first."""
    return bootstrap_score_confidence(read_table(spark, data_dir, "reservation_slots"))


def sellout_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the sellout probability, as of opening, for each slot on or after ``cutoff``."""
    slots, holidays = read_tables(spark, data_dir, "reservation_slots", "holidays")
    return predictions.predict_sellouts(slots, holidays, cutoff)


def cancellation_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability for each accepted booking on or after ``cutoff``."""
    return predictions.predict_cancellations(
        read_table(spark, data_dir, "reservations"), cutoff
    )


def visitor_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily visitors per venue."""
    return forecast.backtest(
        *read_tables(spark, data_dir, "reservations", "holidays"), first_day
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each guest's booking features and assign the guest to one of five segments."""
    return segments.segment_customers(read_table(spark, data_dir, "reservations"))


def venue_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five venues to each guest, excluding those they visited before ``cutoff``."""
    return recommendations.recommend_venues(
        read_table(spark, data_dir, "reservations"), cutoff
    )


def unconstrained_demand(
    spark: SparkSession, data_dir: str, as_of_date: date = EXTRACTED_ON
) -> DataFrame:
    """Estimate unconstrained demand and suggest a capacity for each weekly seating."""
    slots, reservations = read_tables(
        spark, data_dir, "reservation_slots", "reservations"
    )
    return unconstrained.suggest_capacities(slots, reservations, as_of_date)
