"""Test each query's edge cases on a few synthetic rows against hand-computed results."""

import math
from datetime import date

import pytest

from gatelag.queries import analysis, collection, dashboard, forecast, loading
from tests.support import at, make_document, make_response, values, write_dataset

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_SECOND = 1 / 60
TEN_AM = "2025-12-28 10:00"
SAMPLE_FLIGHT = {"flight_iata": "QZ1", "dep_time_utc": TEN_AM}
QUOTA_ERROR = {"code": "limit_exceeded"}

AIRPORTS = [(1, "AAA", None, "Alpha"), (2, "BBB", None, "Beta"), (3, "CCC", None, None)]
AIRLINES = [(1, "QZ", None, "Quartz"), (2, "RY", None, ""), (3, "UN", None, None)]
# (flight_id, flight_iata, airline_id, dep_airport_id, arr_airport_id)
FLIGHTS = [
    (1, "QZ1", 1, 1, 2),
    (2, "RY2", 2, 1, 2),
    (3, "QZ3", 1, 2, 1),
    (4, "UN4", 3, 1, None),
    (5, "QZ1", 1, 3, 2),
]


def day(offset: int) -> date:
    return at(offset * MINUTES_PER_DAY).date()


def warehouse(
    data_dir, facts: list[tuple[int, float, dict]], flights=FLIGHTS, **tables
) -> str:
    """Write a dataset from (flight ID, departure minute, column values) facts. Delay IDs start at 1."""
    return write_dataset(
        data_dir,
        **{"airports": AIRPORTS, "airlines": AIRLINES} | tables,
        flights=[
            (flight_id, code, None, None, *foreign_keys)
            for flight_id, code, *foreign_keys in flights
        ],
        flight_delays=[
            {"delay_id": n, "flight_id": flight_id, "dep_time_utc": at(minute)} | fields
            for n, (flight_id, minute, fields) in enumerate(facts, 1)
        ],
    )


def make_total_delay_rows(*facts: tuple[int, float, int | None]) -> list:
    return [
        (flight_id, minute, {"total_delay": delay})
        for flight_id, minute, delay in facts
    ]


def make_departure_delay_rows(*facts: tuple[int, float, int]) -> list:
    return [
        (flight_id, minute, {"dep_delay": delay, "duration": 60})
        for flight_id, minute, delay in facts
    ]


def test_outage_ends_on_empty_response_but_not_on_polling_gap(spark, tmp_path):
    responses = [
        make_response(1, "delays", "{bad"),
        make_response(1, "delays", QUOTA_ERROR, run_id=2, minute=9 * MINUTES_PER_DAY),
    ] * 2
    responses += [
        make_response(2, "delays", [], run_id=2, minute=9 * MINUTES_PER_DAY),
        make_response(1, "delays", None, run_id=3, minute=10 * MINUTES_PER_DAY),
    ]
    responses += [
        make_response(2, "delays", [SAMPLE_FLIGHT], key="BBB"),
        make_response(3, "flights", [SAMPLE_FLIGHT]),
    ]
    assert values(
        collection.feed_outages(spark, write_dataset(tmp_path, api_responses=responses))
    ) == [
        (
            1,
            1,
            "delays",
            "AAA",
            at(1),
            at(9 * MINUTES_PER_DAY),
            at(9 * MINUTES_PER_DAY),
            2,
            1,
        ),
        (
            3,
            1,
            "delays",
            "AAA",
            at(10 * MINUTES_PER_DAY),
            at(10 * MINUTES_PER_DAY),
            None,
            1,
            0,
        ),
    ]


def test_quota_usage_counts_avoidable_calls_within_24_hours_and_resets_monthly(
    spark, tmp_path
):
    bodies = {
        0: [{"name": "A"}],
        MINUTES_PER_DAY: QUOTA_ERROR,
        MINUTES_PER_DAY + MINUTES_PER_SECOND: [],
        4 * MINUTES_PER_DAY: [{"name": "A"}],
    }
    responses = [
        make_response(1, "airports", body, run_id=n, minute=minute)
        for n, (minute, body) in enumerate(bodies.items())
    ]
    responses += [
        make_response(2, "delays", [SAMPLE_FLIGHT]),
        make_response(3, "delays", [SAMPLE_FLIGHT]),
    ]
    assert values(
        collection.quota_usage(
            spark, write_dataset(tmp_path, api_responses=responses * 2)
        )
    ) == [
        ("airports", day(0), 1, 1, 0, None, 0),
        ("airports", day(1), 2, 3, 1, at(MINUTES_PER_DAY), 1),
        ("airports", date(2026, 1, 1), 1, 1, 0, None, 0),
        ("delays", day(0), 2, 2, 0, None, 0),
    ]


def test_collection_run_summary(spark, tmp_path):
    responses = [
        make_response(
            1,
            "flights",
            [{"airline_iata": " qz"}, {"airline_iata": "RY"}, {"airline_iata": "LONG"}],
        ),
        make_response(2, "delays", [{"airline_iata": "QZ"}]),
        make_response(3, "airlines", QUOTA_ERROR),
        make_response(4, "airlines", [{"name": "cut off"}], key="RY"),
    ]
    data_dir = write_dataset(
        tmp_path,
        api_responses=responses * 2,
        airlines_raw=[make_document(1, {"iata_code": "QZ"})],
    )
    assert values(collection.collection_run_summary(spark, data_dir)) == [
        (1, at(1), at(4), 4, 1, 1, 2, 3, 1, 2, 1)
    ]


def test_delayed_share_counts_distinct_departures(spark, tmp_path):
    flight_docs = [
        SAMPLE_FLIGHT,
        SAMPLE_FLIGHT,
        SAMPLE_FLIGHT | {"flight_iata": "QZ2"},
        SAMPLE_FLIGHT | {"flight_iata": ""},
        SAMPLE_FLIGHT | {"dep_time_utc": "junk"},
    ]
    flight_docs.append(SAMPLE_FLIGHT | {"dep_time_utc": "2025-12-29T00:30+01:00"})
    data_dir = write_dataset(
        tmp_path,
        flights_raw=[
            make_document(n, doc, airport="BBB" if n == 1 else "AAA")
            for n, doc in enumerate(flight_docs)
        ],
        delays_raw=[
            make_document(1, SAMPLE_FLIGHT),
            make_document(2, SAMPLE_FLIGHT),
            make_document(3, SAMPLE_FLIGHT | {"flight_iata": "QZ9"}),
        ],
    )
    assert values(collection.delayed_share_of_traffic(spark, data_dir)) == [
        ("AAA", day(0), 3, 1, 1 / 3)
    ]


def test_field_profile_distinguishes_missing_from_null_and_strings_from_numbers(
    spark, tmp_path
):
    documents = [
        make_document(1, {"a": 1, "A": {"b": 1}}, 5),
        make_document(2, {"a": 2.5}, 7),
        make_document(3, {"a": "1", "A": None}),
    ]
    data_dir = write_dataset(tmp_path, delays_raw=[*documents, make_document(4, "[1]")])
    assert [
        row[1:] for row in values(collection.raw_field_profile(spark, data_dir))
    ] == [
        ("A", "null", 1, 0.25, None, None),
        ("A", "object", 1, 0.25, at(5), at(5)),
        ("a", "number", 2, 0.5, at(5), at(7)),
        ("a", "string", 1, 0.25, None, None),
    ]


def test_stable_ids_distinguish_null_from_empty_and_depend_on_key_position(
    spark, tmp_path
):
    flights = [
        (1, None, 1, 1, None),
        (2, None, 2, 1, 99),
        (3, "", 1, 1, None),
        (4, None, 1, None, 1),
    ]
    flights.append((5, "AAA", 1, None, None))
    actual = values(
        loading.assign_stable_ids(spark, warehouse(tmp_path, [], flights)).filter(
            "table_name = 'flights'"
        )
    )
    assert [(row[1], *row[3:]) for row in actual] == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 1, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]
    assert actual[0][2] == actual[1][2] and len({row[2] for row in actual}) == 4


def test_only_facts_on_another_route_are_superseded(spark, tmp_path):
    observations = [(5, None), (1, at(1)), (5, at(2)), (1, at(2))]
    facts = [
        (flight_id, 0, {"total_delay": 10 * n, "collected_at": collected_at})
        for n, (flight_id, collected_at) in enumerate(observations, 1)
    ]
    assert values(
        loading.superseded_route_facts(spark, warehouse(tmp_path, [*facts, (5, 1, {})]))
    ) == [
        (1, "QZ1", at(0), 10, 4, 40),
        (3, "QZ1", at(0), 30, 4, 40),
    ]


def test_coverage_assigns_each_fact_to_first_matching_category(spark, tmp_path):
    facts = make_departure_delay_rows((1, 0, 5), (4, 0, 5)) + make_total_delay_rows(
        (2, 0, 1), (4, 1, 1), (5, 0, 1), (99, 0, 1)
    )
    assert values(loading.report_coverage(spark, warehouse(tmp_path, facts))) == [
        (None, 1, 0, 1, 0, 0, 0, 0),
        ("AAA", 4, 2, 0, 1, 0, 1, 1),
        ("CCC", 1, 0, 0, 0, 1, 0, 0),
    ]


def test_replay_loads_only_final_state_of_each_half_hour_window(spark, tmp_path):
    patches = {
        0: {"dep_iata": "", "arr_iata": "BRIEF", "total_delay": 1},
        30 - MINUTES_PER_SECOND: {"arr_iata": "BBB", "total_delay": 2},
        30: {"arr_iata": "CCC", "total_delay": 3},
        60: {"total_delay": 4, "arr_time_utc": "junk"},
    }
    responses = [
        make_response(n, "delays", [SAMPLE_FLIGHT | patch], minute=minute)
        for n, (minute, patch) in enumerate(patches.items())
    ]
    assert values(
        loading.replay_load_history(
            spark, write_dataset(tmp_path, api_responses=responses)
        )
    ) == [
        ("QZ1", None, "BBB", at(600), None, None, 2, at(30 - MINUTES_PER_SECOND)),
        ("QZ1", None, "CCC", at(600), None, None, 3, at(30)),
    ]


def test_airline_search_is_literal_and_case_insensitive(spark, tmp_path):
    searches = ["%", "_", "(r", "ÉCLAIR", "eclair", " 100", ".", None]
    data_dir = warehouse(
        tmp_path,
        make_total_delay_rows((1, 0, 1), (2, 0, 1), (4, 0, 1)),
        airlines=[(1, "QZ", None, "100% Éclair"), (2, "RY", None, "Fly_by"), (3, "UN")],
        dashboard_filters=[
            {"filter_id": n, "airline_search": text} for n, text in enumerate(searches)
        ],
    )
    qz_label = "100% Éclair (QZ)"
    ry_label = "Fly_by (RY)"
    expected = [
        (0, qz_label),
        (1, ry_label),
        (2, ry_label),
        (3, qz_label),
        (7, qz_label),
        (7, ry_label),
    ]
    assert values(dashboard.search_airlines(spark, data_dir)) == expected


def test_median_is_interpolated_for_even_counts(spark, tmp_path):
    rows = [
        ("cancelled", -5, None),
        ("Cancelled", 10, 4),
        (None, 15, 5),
        ("landed", 100, None),
        ("landed", None, 0),
    ]
    facts = [
        (1 + n % 2, n, dict(zip(("status", "dep_delay", "arr_delay"), row)))
        for n, row in enumerate(rows)
    ]
    assert values(
        analysis.route_delay_stats(
            spark, warehouse(tmp_path, [*facts, (3, 0, {}), (4, 0, {})])
        )
    ) == [
        ("AAA", "BBB", 5, 1, 30, 3, 12.5, 8),
        ("BBB", "AAA", 1, 0, None, None, None, None),
    ]


def test_daily_trend_is_flight_weighted_over_seven_calendar_days(spark, tmp_path):
    facts = make_total_delay_rows(
        (1, 0, 10),
        (2, MINUTES_PER_DAY - 1, 20),
        (1, 6 * MINUTES_PER_DAY, 60),
        (1, 7 * MINUTES_PER_DAY, 0),
        (1, 8 * MINUTES_PER_DAY, None),
    )
    assert values(analysis.daily_delay_trend(spark, warehouse(tmp_path, facts))) == [
        ("AAA", day(0), 2, 15, 2, 15, None),
        ("AAA", day(6), 1, 60, 3, 30, None),
        ("AAA", day(7), 1, 0, 2, 30, 15),
    ]


def test_monthly_totals_include_weighted_and_unweighted_means(spark, tmp_path):
    facts = make_total_delay_rows(
        (1, 0, 0), (1, 1, 20), (2, 0, 70), (3, 0, 10), (4, 0, 999)
    )
    actual = values(analysis.monthly_delay_totals(spark, warehouse(tmp_path, facts)))
    assert {row[0] for row in actual} == {date(2025, 12, 1)}
    assert [row[1:] for row in actual] == [
        ("airline", None, "QZ", 3, 20, 10, 10),
        ("airline", None, "RY", 1, 70, 70, 70),
        ("airport", "AAA", None, 3, 70, 30, 40),
        ("airport", "BBB", None, 1, 10, 10, 10),
        ("all", None, None, 4, 70, 25, 30),
        ("pair", "AAA", "QZ", 2, 20, 10, 10),
        ("pair", "AAA", "RY", 1, 70, 70, 70),
        ("pair", "BBB", "QZ", 1, 10, 10, 10),
    ]


def test_worst_flights_require_five_facts_and_break_ties_by_code(spark, tmp_path):
    delays_by_flight = {1: [10] * 5, 2: [0, 0, 0, 0, 50], 4: [99, 99, 99, 99, None]}
    facts = make_total_delay_rows(
        *(
            (flight_id, n, delay)
            for flight_id, delays in delays_by_flight.items()
            for n, delay in enumerate(delays)
        )
    )
    assert values(
        analysis.worst_flights_per_airport(spark, warehouse(tmp_path, facts))
    ) == [
        ("AAA", 1, "QZ1", 5, 10, 10),
        ("AAA", 2, "RY2", 5, 10, 50),
    ]


def test_inbound_window_covers_180_minutes_before_departure(spark, tmp_path):
    delay_by_arrival_minute = {
        -120 - MINUTES_PER_SECOND: 1000,
        -120: 10,
        60 - MINUTES_PER_SECOND: 20,
        60: 1000,
        0: None,
    }
    arrivals = [
        (3, -MINUTES_PER_DAY, {"arr_time_utc": at(minute), "arr_delay": delay})
        for minute, delay in delay_by_arrival_minute.items()
    ]
    actual = values(
        analysis.inbound_delay_context(
            spark, warehouse(tmp_path, [(1, 60, {"dep_delay": 7}), *arrivals])
        )
    )
    assert actual == [(1, 1, 7, 2, 15), *((n, 2, None, 0, None) for n in range(2, 7))]


def test_disruption_threshold_is_inclusive_at_150_percent_of_baseline(spark, tmp_path):
    delay_by_day = {0: 30, 1: 31, 3: 30, 4: 29, 5: 0, 6: 0}
    facts = make_departure_delay_rows(
        *(
            (1, offset * MINUTES_PER_DAY, delay)
            for offset, delay in delay_by_day.items()
        ),
        (3, 0, 0),
    )
    assert values(analysis.disruption_episodes(spark, warehouse(tmp_path, facts))) == [
        ("AAA", day(0), day(1), 2, 2, 30.5, 31, 20),
        ("AAA", day(3), day(3), 1, 1, 30, 30, 20),
    ]


def test_baselines_fall_back_to_the_overall_mean(spark, tmp_path):
    train_rows = [(1, 0, 10), (3, 0, 30), (2, 0, 50)]
    holdout_rows = [(1, 4 * MINUTES_PER_DAY, 10), (5, 4 * MINUTES_PER_DAY, 30)]
    assert values(
        forecast.baseline_metrics(
            spark,
            warehouse(tmp_path, make_departure_delay_rows(*train_rows, *holdout_rows)),
        )
    ) == [
        ("airline", 2, 10, 10, 0),
        ("overall", 2, 10, pytest.approx(math.sqrt(200)), -1),
        ("pair", 2, 0, 0, 1),
    ]


def test_drift_compares_cleaned_requests_with_the_training_rows(spark, tmp_path):
    requests = [
        (n, at(0), airline, "AAA", "BBB", 0, 0, 12)
        for n, airline in enumerate([" qz", "QZ", "QZ", "XX", ""])
    ]
    data_dir = warehouse(
        tmp_path,
        make_departure_delay_rows((1, 0, 1), (2, 0, 1)),
        prediction_requests=requests + requests[3:],
    )
    unchanged_features = (
        "day_of_week",
        "destination_airport",
        "month",
        "origin_airport",
        "scheduled_dep_hour",
    )
    expected = [
        ("airline", 2, 2, 0.25, 0.5),
        ("duration", 1, 1, 1, 1),
        *((name, 1, 1, 0, 0) for name in unchanged_features),
    ]
    assert values(forecast.feature_drift(spark, data_dir)) == sorted(expected)


def test_airline_code_variants_merge_into_canonical_record(spark, tmp_path):
    airlines = [
        (1, "qz", "QZA", ""),
        (2, "QZ", "QZB", None),
        (3, "\xa0un"),
        (4, "un ", None, "Union"),
    ]
    airlines += [(5, "abc"), (6, "ABC")]
    data_dir = warehouse(
        tmp_path,
        make_total_delay_rows((1, 0, 1), (3, 0, 1), (2, 0, 1), (4, 0, 1), (99, 0, 1)),
        airlines=airlines,
    )
    assert values(loading.merge_airline_spellings(spark, data_dir)) == [
        (2, "QZ", "QZB", "", 2, 3, 2),
        (3, "UN", None, "Union", 2, 1, 0),
        (5, "abc", None, None, 1, 0, 0),
        (6, "ABC", None, None, 1, 0, 0),
    ]
