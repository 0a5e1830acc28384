"""Tests for parsing API responses. All response bodies are synthetic."""

from datetime import timedelta

from gatelag.operators import discovery
from gatelag.operators import replies as R
from tests.support import at, make_document, make_response, table, values

QUOTA_ERROR_RESPONSE = {"error": {"code": "month_limit_exceeded"}}


def test_classify_responses_sets_outcome_quota_flag_and_message(spark):
    cases = [
        (200, [{"a": 1}], "ok", False, None),
        (200, {"response": {}}, "ok", False, None),
        (200, {"response": [1], "message": "Limit soon exceeded"}, "ok", True, None),
        (200, [], "empty", False, None),
        (200, {"response": None, "error": "gone"}, "empty", False, None),
        (200, {"error": {}, "code": 0.0, "message": ""}, "empty", False, None),
        (200, '[{"a":1}]', "empty", False, None),
        (200, QUOTA_ERROR_RESPONSE, "api_error", True, None),
        (200, {"code": "day_limit_exceeded"}, "api_error", True, None),
        (
            200,
            {"message": "EXCEEDED your Limit"},
            "api_error",
            True,
            "EXCEEDED your Limit",
        ),
        (
            200,
            {"error": {"message": "limit exceeded"}, "message": "b"},
            "api_error",
            False,
            "limit exceeded",
        ),
        (200, '{"code":"limit_exceeded","code":7}', "api_error", False, None),
        (200, "{bad", "transport_error", False, None),
        (429, QUOTA_ERROR_RESPONSE, "transport_error", False, None),
        (None, [{"a": 1}], "transport_error", False, None),
    ]
    responses = [
        make_response(request_no, "delays", body, status=status)
        for request_no, (status, body, *_) in enumerate(cases)
    ]
    classified_df = R.classify_responses(table(spark, "api_responses", responses))
    actual = values(classified_df, "request_no", "outcome", "is_quota", "message")
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_explode_records_handles_arrays_and_single_objects(spark):
    responses = [
        make_response(
            1, "flights", [{"a": 1}, None, '{"a":1}', [], {"a": 1, "b": None}]
        ),
        make_response(2, "delays", {"response": {"a": 1}}, key="BBB"),
        make_response(3, "delays", {"response": {}}),
        make_response(4, "delays", {"response": "none"}),
        make_response(5, "airports", [{"a": 1}]),
    ]
    records_df = R.explode_records(table(spark, "api_responses", responses))
    assert values(
        records_df.selectExpr(
            "request_no", "pos", "size(record)", "airport", "source", "collected_at"
        )
    ) == [
        (1, 0, 1, "AAA", "api_flights", at(1)),
        (1, 4, 2, "AAA", "api_flights", at(1)),
        (2, 0, 1, "BBB", "api_delays", at(2)),
        (3, 0, 0, "AAA", "api_delays", at(3)),
    ]


def test_quota_cutoff_applies_only_to_reference_feeds(spark):
    cases = [
        ("airports", []),
        ("airports", QUOTA_ERROR_RESPONSE),
        ("airports", []),
        ("airlines", []),
    ]
    cases += [("delays", QUOTA_ERROR_RESPONSE), ("delays", [])]
    responses = [
        *(make_response(request_no, *case) for request_no, case in enumerate(cases, 1)),
        make_response(3, "airports", [], run_id=2),
    ]
    responses_df = table(spark, "api_responses", responses)
    filtered_df = R.apply_quota_cutoff(
        responses_df, R.find_quota_cutoffs(R.classify_responses(responses_df))
    )
    assert values(filtered_df, "run_id", "request_no") == [
        (1, 1),
        (1, 4),
        (1, 5),
        (1, 6),
        (2, 3),
    ]


def test_first_reference_record_falls_back_to_the_requested_code(spark):
    responses = [
        make_response(1, "airports", [{"name": "x"}, {"name": "y"}], key="CDG"),
        make_response(2, "airports", [{"iata_code": " ory"}], key="CDG"),
        make_response(3, "airlines", {"response": {"iata_code": ""}}, key="AF"),
        make_response(4, "airlines", [None, {"name": "z"}], key="BA"),
    ]
    records_df = R.first_reference_records(
        R.reference_replies(table(spark, "api_responses", responses))
    )
    assert values(records_df, "request_no", "iata_code", "doc") == [
        (1, "CDG", '{"iata_code":"CDG","name":"x"}'),
        (2, " ory", '{"iata_code":" ory"}'),
        (3, "AF", '{"iata_code":"AF"}'),
    ]


def test_find_missing_airlines_does_not_normalize_stored_codes(spark):
    codes = [" af ", "AF", "u2", "QZ", "47", "AFR", "A-", "", 12, None]
    responses_df = table(
        spark,
        "api_responses",
        [make_response(1, "flights", [{"airline_iata": code} for code in codes])] * 2,
    )
    discovered_df = discovery.discover_airlines(responses_df)
    assert values(discovered_df, "iata_code", "n_flight_records") == [
        ("47", 1),
        ("AF", 2),
        ("QZ", 1),
        ("U2", 1),
    ]
    stored_df = table(
        spark,
        "airlines_raw",
        [
            make_document(n, {"iata_code": code})
            for n, code in enumerate(["AF", "qz", 47])
        ],
    )
    assert values(discovery.find_missing_airlines(discovered_df, stored_df)) == [
        ("47", 1),
        ("QZ", 2),
        ("U2", 3),
    ]


def test_document_at_exact_refresh_age_is_not_stale(spark):
    minute_offsets = {"A": -23 * 60, "B": -24 * 60, "C": -25 * 60, "D": None}
    stored_docs = [
        make_document(n, {"iata_code": code}, minute)
        for n, (code, minute) in enumerate(minute_offsets.items())
    ]
    watch_list_df = table(spark, "watch_list", [(code,) for code in "ABCDE"])
    stale_df = discovery.find_stale_references(
        watch_list_df,
        table(spark, "airports_raw", stored_docs),
        at(0),
        timedelta(hours=24),
    )
    assert values(stale_df, "iata_code", "reason") == [
        ("C", "old"),
        ("D", "undated"),
        ("E", "missing"),
    ]
