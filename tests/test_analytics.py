"""Edge case tests for analytics and data quality checks, on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from covercount.analytics import cancellations, loyalty, seating, sellouts, venue_trends
from covercount.quality import bookings, feeds
from tests.support import make_dataframe, collect_sorted_tuples

DAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 1, 12)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def date_at_offset(days):
    return DAY + timedelta(days)


def reservations(spark, *rows):
    defaults = {
        "user_id": 1,
        "slot_id": 1,
        "venue_id": 1,
        "party_size": 2,
        "status": "SUCCESS",
    }
    date_defaults = {"reservation_date": DAY, "created_at": NOON}
    return make_dataframe(
        spark, "reservations", [{**defaults, **date_defaults, **row} for row in rows]
    )


def slots(spark, *rows):
    defaults = {
        "venue_id": 1,
        "reservation_time": 64800,
        "max_capacity": 4,
        "status": "SOLD_OUT",
    }
    date_defaults = {"reservation_date": DAY, "created_at": NOON}
    return make_dataframe(
        spark,
        "reservation_slots",
        [{**defaults, **date_defaults, **row} for row in rows],
    )


def test_double_submit_burst_can_exceed_gap_threshold(spark):
    reservations_df = reservations(
        spark, *({"created_at": at(s)} for s in (0, 60, 119.9, 180, 180))
    )
    assert collect_sorted_tuples(bookings.double_submits(reservations_df)) == [
        (2, 1, 2, 60),
        (3, 1, 2, 119),
        (5, 4, 2, 0),
    ]


def test_overbooking_check_orders_null_created_at_last(spark):
    reservations_df = reservations(
        spark, {"created_at": None}, {"party_size": 3}, {"created_at": at(1)}
    )
    overbooked_df = bookings.find_overbooked_reservations(
        reservations_df, slots(spark, {})
    )
    assert collect_sorted_tuples(overbooked_df) == [(1, 1, 7, 2), (3, 1, 5, 1)]


def test_adjustments_reconcile_published_and_corrected_totals(spark):
    reservations_df = reservations(
        spark, {}, {}, {"party_size": -1}, {"status": " succéss", "party_size": 5}
    )
    assert collect_sorted_tuples(
        bookings.compute_corrected_monthly_visitors(reservations_df)
    ) == [("2025-03", 3, -2, 1, 5, 7)]


def test_overlap_spans_midnight_and_excludes_adjacent_visits(spark):
    late_slots_df = slots(
        spark, *({"reservation_time": int(hour * 3600)} for hour in (22, 23.5, 24.5))
    )
    reservations_df = reservations(
        spark, *({"slot_id": slot, "party_size": slot} for slot in (1, 2, 3))
    )
    visits_df = seating.visits(
        reservations_df,
        late_slots_df,
        make_dataframe(spark, "venues", [{"dining_minutes": 0}]),
    )
    overlapping_df = seating.find_overlapping_visits(visits_df)
    assert collect_sorted_tuples(overlapping_df, "reservation_id", "overlap_count") == [
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_tuples(seating.peak_seats(visits_df)) == [
        (1, DAY, 2, 2, datetime(2025, 3, 3, 23, 30)),
        (1, date_at_offset(1), 1, 5, datetime(2025, 3, 4, 0, 30)),
    ]


def test_seat_resale_must_be_strictly_after_cancellation(spark):
    cancelled = [
        {"status": "CANCELLED", "updated_at": at(seconds)} for seconds in (0, 119)
    ]
    reservations_df = reservations(
        spark, *cancelled, {}, {"created_at": at(119)}, {"created_at": at(119)}
    )
    resales_df = cancellations.find_seat_resales(reservations_df).drop(
        "slot_id", "cancelled_at"
    )
    assert collect_sorted_tuples(resales_df) == [(1, 4, 1), (2, None, None)]


def test_rebooking_chains_handle_missing_parents_and_cycles(spark):
    parent_ids = [99, 1, 2, 4, 4, None]
    rows = [
        {"rebooked_from": parent_id, "reservation_date": date_at_offset(-n)}
        for n, parent_id in enumerate(parent_ids)
    ]
    assert collect_sorted_tuples(
        cancellations.resolve_rebooking_chains(reservations(spark, *rows))
    ) == [
        (1, 1, 0, 0, False),
        (2, 1, 1, -1, False),
        (3, 1, 2, -2, False),
        (4, None, None, None, True),
        (5, None, None, None, True),
    ]


def test_streak_ends_at_missing_week_or_slot_not_sold_out(spark):
    weekly_slots = [
        {"reservation_date": date_at_offset(7 * week)} for week in (0, 1, 2, 4, 5, 6, 7)
    ]
    slots_df = slots(
        spark, *weekly_slots, {"reservation_date": date_at_offset(42), "status": None}
    )
    assert collect_sorted_tuples(sellouts.find_sellout_streaks(slots_df)) == [
        (1, 64800, DAY, date_at_offset(14), 3)
    ]


def test_censored_slots_stay_at_risk_while_observed(spark):
    sold_out_slots = [{"updated_at": at(hours * 3600)} for hours in (1.5, 5, -1)]
    curve_df = sellouts.estimate_survival_curve(
        slots(spark, *sold_out_slots, {"status": None}, {"status": None}), at(3 * 3600)
    )
    assert collect_sorted_tuples(curve_df) == [(1, 1, 4, 1, 0.75), (1, 5, 1, 1, 0.0)]


def test_rolling_window_counts_guest_for_exactly_28_days(spark):
    reservations_df = reservations(
        spark, *({"reservation_date": date_at_offset(days)} for days in (0, 28, 57))
    )
    series = collect_sorted_tuples(
        venue_trends.rolling_visitors(reservations_df), "visit_date", "guests_28d"
    )
    assert series == [(date_at_offset(days), int(days != 56)) for days in range(58)]


def test_tied_guests_get_equal_loyalty_scores(spark):
    visits = [(1, 0), (2, 0), (3, 0), (3, 1), (3, 5), (3, 5), (3, 10)]
    reservations_df = reservations(
        spark,
        *({"user_id": u, "reservation_date": date_at_offset(d)} for u, d in visits)
    )
    assert collect_sorted_tuples(
        loyalty.compute_customer_loyalty(reservations_df, as_of=date_at_offset(10))
    ) == [
        (1, 10, 1, 2, None, 1, 1, 1),
        (2, 10, 1, 2, None, 1, 1, 1),
        (3, 5, 3, 8, 2.5, 4, 4, 4),
    ]


def test_feed_gaps_report_missing_change_type(spark):
    events = [
        ("I", 1, 0),
        ("I", 2, 0),
        ("D", 3, 0),
        ("I", 4, 0),
        ("D", 5, 0),
        ("D", 1, 60),
    ]
    changes = [
        {"op": op, "slot_id": slot, "changed_at": at(s)} for op, slot, s in events
    ]
    snapshot_df = make_dataframe(
        spark, "reservation_slots", [{}, {"status": "", "venue_id": 1}, {}]
    )
    feed_df = make_dataframe(spark, "slot_changes", changes)
    gaps_df = feeds.find_feed_gaps(
        snapshot_df, feed_df, "reservation_slots", at(0), extracted_at=at(60)
    )
    assert collect_sorted_tuples(gaps_df.drop("source_table")) == [
        (2, "lost_update", "venue_id, status"),
        (3, "lost_insert", None),
        (4, "lost_delete", None),
    ]


def test_feed_gaps_include_rows_absent_from_feed(spark):
    timestamp_offsets = [(0, 0), (-1, 5), (-1, -1), (None, None), (60, 60), (10, 20)]
    rows = [
        {
            "created_at": None if c is None else at(c),
            "updated_at": None if u is None else at(u),
        }
        for c, u in timestamp_offsets
    ]
    update = {"op": "U", "slot_id": 6, "created_at": at(10), "changed_at": at(20)}
    snapshot_df = make_dataframe(spark, "reservation_slots", rows)
    feed_df = make_dataframe(spark, "slot_changes", [update])
    gaps_df = feeds.find_feed_gaps(
        snapshot_df, feed_df, "reservation_slots", at(0), at(60)
    )
    assert collect_sorted_tuples(gaps_df.drop("source_table")) == [
        (1, "lost_insert", None),
        (2, "lost_update", None),
        (6, "lost_insert", None),
    ]


def test_deduplicates_double_submits_across_status_spellings(spark):
    for first_status, second_status in (
        ("SUCCESS", "success"),
        (" Success", "SUCCESS"),
    ):
        duplicate = {"party_size": 4, "status": second_status, "created_at": at(5)}
        reservations_df = reservations(
            spark, {"party_size": 4, "status": first_status}, duplicate
        )
        assert collect_sorted_tuples(
            bookings.compute_corrected_monthly_visitors(reservations_df)
        ) == [("2025-03", 4, -4, 0, 4, 4)]
