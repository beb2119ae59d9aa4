"""Tests that evaluate the models on holdout data or against reference solutions."""

from datetime import date, timedelta
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from covercount.models import (
    forecast,
    occupancy_effects,
    predictions,
    queries,
    recommendations,
    segments,
)
from covercount.models.confidence import bootstrap_score_confidence
from covercount.models.queries import FORECAST_START, TRAINING_CUTOFF
from covercount.models.unconstrained import (
    aggregate_requested_seats,
    suggest_capacities,
)
from covercount.report import demand
from covercount.sources.extract import read_table, read_tables
from tests.support import make_dataframe, run_sql, collect_sorted_tuples

VISITS_SQL = """
    SELECT user_id, venue_id, reservation_date < '2025-05-01' AS is_training FROM reservations
    WHERE status = 'SUCCESS' AND user_id IS NOT NULL AND venue_id IS NOT NULL
        AND reservation_date IS NOT NULL
"""


def area_under_curve(scored_pdf: pd.DataFrame, label_col: str) -> float:
    completed_pdf = scored_pdf[scored_pdf.reservation_date < date(2025, 7, 1)]
    positive_ranks = completed_pdf.probability.rank()[completed_pdf[label_col]]
    num_positives = len(positive_ranks)
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(completed_pdf) - num_positives
    )


def collect_probabilities(scored_df):
    return dict(collect_sorted_tuples(scored_df, scored_df.columns[0], "probability"))


def perturb_from_date(df, start_date, **overrides):
    """Override the given columns in rows with a reservation date on or after ``start_date``."""
    should_override = col("reservation_date") >= start_date
    return df.withColumns(
        {
            name: when(should_override, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(
    ("extract", "least"), [("sample_dir", 0.62), ("large_dir", 0.68)]
)
def test_sellout_prediction_exceeds_min_holdout_auc(spark, request, extract, least):
    scored_pdf = queries.sellout_prediction(
        spark, request.getfixturevalue(extract)
    ).toPandas()
    assert area_under_curve(scored_pdf, "sold_out") > least


def test_cancellation_prediction_exceeds_min_holdout_auc(spark, sample_dir):
    scored_pdf = queries.cancellation_prediction(spark, sample_dir).toPandas()
    assert area_under_curve(scored_pdf, "cancelled") > 0.66


def test_sellout_prediction_scores_all_holdout_slots_without_label_leakage(
    spark, awkward_dir
):
    slots, holidays = read_tables(spark, awkward_dir, "reservation_slots", "holidays")
    perturbed_df = perturb_from_date(
        slots, TRAINING_CUTOFF, status="CLOSED", remaining_capacity=1, updated_at=None
    )
    baseline_probs, perturbed_probs = (
        collect_probabilities(
            predictions.predict_sellouts(df, holidays, TRAINING_CUTOFF)
        )
        for df in (slots, perturbed_df)
    )
    assert (
        len(baseline_probs)
        == slots.where(col("reservation_date") >= TRAINING_CUTOFF).count()
    )
    assert all(0 < probability < 1 for probability in baseline_probs.values())
    assert perturbed_probs == pytest.approx(baseline_probs, abs=1e-9)


def test_cancellation_prediction_is_independent_of_other_holdout_bookings(
    spark, awkward_dir
):
    reservations = read_table(spark, awkward_dir, "reservations")
    subset_df = reservations.where(
        "reservation_date < '2025-05-01' OR status = 'CANCELLED'"
    )
    baseline_probs, perturbed_probs = (
        collect_probabilities(predictions.predict_cancellations(df, TRAINING_CUTOFF))
        for df in (
            reservations,
            perturb_from_date(subset_df, TRAINING_CUTOFF, status="SUCCESS"),
        )
    )
    assert 0 < len(perturbed_probs) < len(baseline_probs)
    assert perturbed_probs == pytest.approx(
        {key: baseline_probs[key] for key in perturbed_probs}, abs=1e-9
    )


@pytest.mark.parametrize(("earlier", "expected"), [(0, 0.5), (3, 0.2)])
def test_prediction_falls_back_to_base_rate(spark, earlier, expected):
    days = [date(2025, 1, 1)] * earlier + [TRAINING_CUTOFF]
    rows = [{"reservation_date": day, "status": "SUCCESS"} for day in days]
    scored_df = predictions.predict_cancellations(
        make_dataframe(spark, "reservations", rows), TRAINING_CUTOFF
    )
    assert collect_sorted_tuples(scored_df, "cancelled", "probability") == [
        (False, expected)
    ]


@pytest.mark.parametrize("extract", ["sample_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    rows = queries.visitor_forecast(spark, data_dir).collect()
    daily_visitors_sql = """
        SELECT venue_id, reservation_date, sum(party_size)::BIGINT FROM reservations
        WHERE status = 'SUCCESS' AND party_size > 0 GROUP BY ALL
    """
    venues, days, totals = run_sql(daily_visitors_sql, data_dir).to_pydict().values()
    visitors = dict(zip(zip(venues, days), totals))
    error = naive_error = 0
    for venue_id, day, actual, predicted in rows:
        baseline_date = FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)
        assert actual == visitors.get((venue_id, day), 0)
        error += abs(predicted - actual)
        naive_error += abs(visitors.get((venue_id, baseline_date), 0) - actual)
    assert len(rows) == 28 * len({row.venue_id for row in rows}) >= 1000
    assert error < 0.8 * naive_error


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    reservations, holidays = read_tables(spark, awkward_dir, "reservations", "holidays")
    baseline_forecast, perturbed_forecast = (
        collect_sorted_tuples(forecast.forecast_visitors(df, holidays, FORECAST_START))
        for df in (
            reservations,
            perturb_from_date(reservations, FORECAST_START, party_size=50),
        )
    )
    assert baseline_forecast == perturbed_forecast
    assert all(0 <= predicted < np.inf for *_, predicted in baseline_forecast)


def test_forecast_handles_weekdays_holidays_and_new_venues(spark):
    mondays = [date(2025, 5, 5) + timedelta(weeks=week) for week in range(6)]
    visits = [
        {
            "venue_id": 1,
            "reservation_date": day,
            "party_size": size,
            "status": "SUCCESS",
        }
        for day, size in zip(mondays, (10, 10, 20, 10))
    ]
    holidays = make_dataframe(
        spark, "holidays", [{"holiday_date": mondays[week]} for week in (2, 5)]
    )
    reservations = make_dataframe(spark, "reservations", visits)
    forecast_df = forecast.forecast_visitors(reservations, holidays, mondays[4], 14)
    assert forecast_df.count() == 14
    assert collect_sorted_tuples(forecast_df.where("forecast > 0")) == [
        (1, mondays[4], 10.0),
        (1, mondays[5], 20.0),
    ]


@pytest.mark.parametrize(("oldest", "expected"), [(2, 2), (10, 10)])
def test_oldest_week_can_change_forecast(spark, oldest, expected):
    # Assign each of 20 weeks one of two party sizes so both sizes have nearly equal total weight.
    party_sizes, weight_diff = [], 0
    for weeks_ago in range(20):
        party_sizes.append(10 if weight_diff <= 0 else 2)
        weight_diff += 0.5 ** (weeks_ago / 8) * (1 if weight_diff <= 0 else -1)
    visits = [
        dict(
            venue_id=1,
            reservation_date=FORECAST_START - timedelta(weeks=weeks_ago),
            party_size=size,
        )
        for weeks_ago, size in enumerate([*party_sizes, oldest], 1)
    ]
    reservations = make_dataframe(
        spark, "reservations", [{**row, "status": "SUCCESS"} for row in visits]
    )
    forecast_df = forecast.forecast_visitors(
        reservations, make_dataframe(spark, "holidays"), FORECAST_START, 1
    )
    assert collect_sorted_tuples(forecast_df, "forecast") == [(expected,)]


def test_segments_are_compact_and_ordered_by_bookings(spark, sample_dir):
    segments_pdf = (
        queries.customer_segments(spark, sample_dir).toPandas().sort_values("user_id")
    )
    features_sql = """
        SELECT user_id, count(*), avg(party_size), avg(reservation_date - created_at::DATE),
            avg((isodow(reservation_date) > 5)::INTEGER)
        FROM reservations WHERE status = 'SUCCESS' AND party_size > 0 AND user_id IS NOT NULL
            AND reservation_date IS NOT NULL AND created_at IS NOT NULL
        GROUP BY user_id ORDER BY user_id
    """
    np.testing.assert_allclose(
        segments_pdf.iloc[:, :5], run_sql(features_sql, sample_dir).to_pandas()
    )

    features = (
        segments_pdf.assign(bookings=np.log(segments_pdf.bookings))
        .iloc[:, 1:5]
        .to_numpy()
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.stack(
        [features[segments_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() < 0.55 * (
        features**2
    ).sum()
    assert (squared_distances.argmin(1) == segments_pdf.segment).mean() > 0.95
    assert centroids[:, 0].argmax() == 4


def test_users_with_identical_features_share_a_segment(spark):
    booking = {
        "status": "SUCCESS",
        "party_size": 2,
        "reservation_date": date(2025, 1, 4),
        "created_at": pd.Timestamp("2025-01-01"),
    }
    bookings = [
        {**booking, "user_id": user_id} for user_id in range(7) for _ in range(3)
    ]
    segments_df = segments.segment_customers(
        make_dataframe(spark, "reservations", bookings)
    )
    assert collect_sorted_tuples(segments_df, "segment") == [(0,)] * 7
    segments_df = segments.segment_customers(
        make_dataframe(spark, "reservations", [*bookings, bookings[-1]])
    )
    assert collect_sorted_tuples(segments_df, "segment") == [(0,)] * 6 + [(1,)]


def test_recommends_up_to_five_unvisited_venues_per_user(spark, any_dir):
    recs_pdf = (
        queries.venue_recommendations(spark, any_dir).toPandas().sort_values("rank")
    )
    train_pdf = run_sql(VISITS_SQL, any_dir).to_pandas().query("is_training")
    venues = set(train_pdf.venue_id)
    visited = train_pdf.groupby("user_id").venue_id.agg(set)
    assert set(recs_pdf.user_id) == {
        user_id for user_id, user_venues in visited.items() if user_venues != venues
    }
    for user_id, user_recs in recs_pdf.groupby("user_id"):
        candidates = venues - visited[user_id]
        assert list(user_recs["rank"]) == list(range(1, min(5, len(candidates)) + 1))
        assert user_recs.venue_id.is_unique and set(user_recs.venue_id) <= candidates
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_least_visited_venue_contributes_recommendations(spark):
    visits_by_user = {1: [4, 1, 1, 2, 2, 3, 3], 2: [4, 9], 3: [8], 4: [8]}
    rows = [
        {
            "user_id": user_id,
            "venue_id": venue_id,
            "reservation_date": date(2025, 4, day),
        }
        for user_id, venue_ids in visits_by_user.items()
        for day, venue_id in enumerate(venue_ids, 1)
    ]
    reservations = make_dataframe(
        spark, "reservations", [{**row, "status": "SUCCESS"} for row in rows]
    )
    recs_df = recommendations.recommend_venues(reservations, TRAINING_CUTOFF).where(
        "user_id = 1"
    )
    assert collect_sorted_tuples(recs_df, "rank", "venue_id") == [(1, 9), (2, 8)]


def test_candidate_count_is_linear_when_user_visited_all_venues(spark):
    visit = {"user_id": 1, "reservation_date": date(2025, 4, 1), "status": "SUCCESS"}
    reservations = make_dataframe(
        spark, "reservations", [{**visit, "venue_id": v} for v in range(2000)]
    )
    interactions_df = recommendations._build_interactions(reservations, TRAINING_CUTOFF)
    candidates_df = recommendations._build_candidate_lists(interactions_df)
    assert (
        recommendations._select_candidate_positions(
            interactions_df, candidates_df, 5
        ).count()
        == 2 * 1999 + 2000
    )


def test_recommendations_match_brute_force_scoring(spark, sample_dir):
    reservations = read_table(spark, sample_dir, "reservations")
    interactions_df = recommendations._build_interactions(reservations, TRAINING_CUTOFF)
    candidates_df = recommendations._build_candidate_lists(interactions_df)
    scores = {(row.origin, row.venue_id): row.score for row in candidates_df.collect()}
    venues = {venue_id for _, venue_id in scores}

    expected = []
    for user_id, visited in (
        interactions_df.toPandas().groupby("user_id").venue_id.agg(list).items()
    ):
        top_candidates = sorted(
            (
                -max(scores.get((origin, venue_id), 0) for origin in [None, *visited]),
                venue_id,
            )
            for venue_id in venues.difference(visited)
        )[:5]
        expected += [
            (user_id, rank, venue_id, -score)
            for rank, (score, venue_id) in enumerate(top_candidates, 1)
        ]
    assert (
        collect_sorted_tuples(
            recommendations.recommend_venues(reservations, TRAINING_CUTOFF)
        )
        == expected
    )


@pytest.mark.parametrize("extract", ["sample_dir", "large_dir"])
def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    reservations = read_table(spark, data_dir, "reservations")
    masked_df = perturb_from_date(reservations, TRAINING_CUTOFF, venue_id=-1)
    recs_pdf = recommendations.recommend_venues(masked_df, TRAINING_CUTOFF).toPandas()
    visits_pdf = run_sql(VISITS_SQL, data_dir).to_pandas().drop_duplicates()
    train_pdf = visits_pdf[visits_pdf.is_training]
    holdout_pdf = visits_pdf[~visits_pdf.is_training]
    recommended_venues, train_venues, holdout_venues = (
        pdf.groupby("user_id").venue_id.agg(set)
        for pdf in (recs_pdf, train_pdf, holdout_pdf)
    )
    popular = train_pdf.venue_id.value_counts().index
    hits = baseline_hits = 0
    for user_id in holdout_venues.index.intersection(recommended_venues.index):
        hits += bool(holdout_venues[user_id] & recommended_venues[user_id])
        baseline_hits += bool(
            holdout_venues[user_id]
            & set(popular[~popular.isin(train_venues[user_id])][:5])
        )
    assert -1 not in set(recs_pdf.venue_id)
    assert hits > 3 * baseline_hits > 0


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_occupancy_effects_match_closed_form_ridge_solution(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    occupancy_sql = """
        SELECT venue_id AS venue, isodow(reservation_date) AS weekday, reservation_time AS time,
            100 * (max_capacity::BIGINT - remaining_capacity) / max_capacity AS occupancy
        FROM reservation_slots
        WHERE max_capacity > 0 AND venue + weekday + time + occupancy IS NOT NULL
    """
    slots_pdf = run_sql(occupancy_sql, data_dir).to_pandas()
    design_matrix = pd.get_dummies(
        slots_pdf[["venue", "weekday", "time"]].astype(str), dtype=float
    )
    mean = slots_pdf.occupancy.mean()
    normal_matrix = design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (slots_pdf.occupancy - mean)
    )

    actual_pdf = queries.adjusted_occupancy_effects(spark, data_dir).toPandas()
    actual_pdf.index = actual_pdf.factor + "_" + actual_pdf.level.astype(str)
    assert actual_pdf.slots.to_dict() == design_matrix.sum().to_dict()
    np.testing.assert_allclose(
        actual_pdf.adjusted_occupancy[design_matrix.columns], mean + effects, rtol=1e-5
    )


@pytest.mark.parametrize(
    ("limit", "message"), [("MAX_SEATINGS", "seatings"), ("MAX_STEPS", "converge")]
)
def test_occupancy_effects_raise_when_limit_is_exceeded(
    spark, awkward_dir, monkeypatch, limit, message
):
    monkeypatch.setattr(occupancy_effects, limit, 1)
    with pytest.raises((ValueError, RuntimeError), match=message):
        queries.adjusted_occupancy_effects(spark, awkward_dir)


@pytest.mark.parametrize("block_slots", [7, 2000])
def test_bootstrap_scores_follow_binomial_distribution(spark, block_slots):
    # A slot scores 5 if it is full and 0 if it is empty, so a resample's score is binomial.
    slot_counts = {
        (1, 10): (100, 60),
        (1, None): (100, 55),
        (None, 10): (1, 1),
        (None, 20): (3, 3),
    }
    rows = [
        dict(
            venue_id=venue_id,
            reservation_time=time,
            max_capacity=1,
            remaining_capacity=remaining,
        )
        for (venue_id, time), (num_slots, num_full) in slot_counts.items()
        for remaining in [0] * num_full + [1] * (num_slots - num_full)
    ]
    actual_df = bootstrap_score_confidence(
        make_dataframe(spark, "reservation_slots", rows), block_slots=block_slots
    )
    single_slot_row, tied_row, lower_row, higher_row = collect_sorted_tuples(actual_df)
    assert (single_slot_row, tied_row) == (
        (None, 10, 1, 5, 5, 5, 1),
        (None, 20, 3, 5, 5, 5, 1),
    )

    pmfs = [
        np.array([comb(100, k) * p**k * (1 - p) ** (100 - k) for k in range(101)])
        for p in (0.55, 0.6)
    ]
    for (*_, score, ci_low, ci_high, top_prob), pmf, other_pmf in zip(
        (lower_row, higher_row), pmfs, pmfs[::-1]
    ):
        quantiles = np.searchsorted(pmf.cumsum(), [0.01, 0.05, 0.95, 0.99])
        assert score == pytest.approx(pmf @ np.arange(101) / 20)
        assert quantiles[0] <= round(ci_low * 20) <= quantiles[1]
        assert quantiles[2] <= round(ci_high * 20) <= quantiles[3]
        assert top_prob == pytest.approx(pmf @ other_pmf.cumsum(), abs=0.05)


def test_unrounded_scores_match_published_scores_within_tolerance(spark, awkward_dir):
    group_cols = ["venue_id", "reservation_time"]
    published_df = demand.compute_demand(
        read_table(spark, awkward_dir, "reservation_slots"), *group_cols
    )
    expected = collect_sorted_tuples(
        published_df, *group_cols, "slots", "preference_score"
    )
    actual = collect_sorted_tuples(
        queries.preference_score_confidence(spark, awkward_dir)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=0.06
    )
    assert all(
        ci_low <= ci_high and 0 <= top_prob <= 1
        for *_, ci_low, ci_high, top_prob in actual
    )


def test_sold_out_slot_demand_is_at_least_capacity(spark):
    mondays = [date(2025, 3, 3) + timedelta(weeks=week) for week in range(5)]
    states = [
        *(("SOLD_OUT", remaining) for remaining in (0, -2, None)),
        ("AVAILABLE", 7),
        ("CLOSED", 0),
    ]
    base_slot = {"venue_id": 1, "reservation_time": 100, "max_capacity": 10}
    rows = [
        dict(
            base_slot, reservation_date=day, status=status, remaining_capacity=remaining
        )
        for day, (status, remaining) in zip(mondays, states)
    ]
    slots = make_dataframe(
        spark, "reservation_slots", [*rows, {**rows[3], "reservation_time": 200}]
    )
    attempts = [
        (2, "SUCCESS", 4),
        (2, "FAILED", 5),
        (3, "SUCCESS", 15),
        (4, "SUCCESS", 3),
    ]
    rows = [
        {"slot_id": slot_id, "status": status, "party_size": size}
        for slot_id, status, size in attempts
    ]
    actual_df = suggest_capacities(
        slots, make_dataframe(spark, "reservations", rows), date(2025, 7, 1)
    )
    # Demand for the four non-closed slots is 10, 12 + 5, 15 and 3 seats.
    assert collect_sorted_tuples(actual_df) == [
        (1, 1, 100, 4, 3, 10.0, 5.5, 11.25, 14.0, 17),
        (1, 1, 200, 1, 0, 10.0, 0.0, 0.0, None, 0),
    ]


def test_failed_attempts_are_deduplicated_and_excluded_if_user_booked(spark):
    attempts = [
        (1, "FAILED", 4),
        (1, "FAILED", 3),
        (2, "FAILED", 6),
        (2, "SUCCESS", 2),
        (None, "FAILED", 1),
        (None, "FAILED", 1),
        (3, "CANCELLED", 9),
        (4, "FAILED", -1),
    ]
    rows = [
        {"slot_id": 7, "user_id": user_id, "status": status, "party_size": size}
        for user_id, status, size in attempts
    ]
    assert collect_sorted_tuples(
        aggregate_requested_seats(make_dataframe(spark, "reservations", rows))
    ) == [(7, 2, 6)]


@pytest.mark.parametrize(
    "query",
    [
        queries.adjusted_occupancy_effects,
        queries.sellout_prediction,
        queries.cancellation_prediction,
        queries.visitor_forecast,
        queries.customer_segments,
        queries.preference_score_confidence,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
