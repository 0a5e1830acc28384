"""Tests for the loader's validation and upsert rules, and the load job."""

import pytest

from gatelag.operators import conform, star
from gatelag.plans import load
from gatelag.sources.warehouse import read_warehouse_from_store
from tests.support import (
    assert_same_rows,
    at,
    collect_as_dicts,
    make_document,
    table,
    values,
    write_dataset,
)

DEPARTURE_TIME = "2025-12-28 10:00"
FLIGHT = {
    "flight_iata": "AF1",
    "airline_iata": "AF",
    "dep_iata": "CDG",
    "arr_iata": "JFK",
    "dep_time_utc": DEPARTURE_TIME,
}


def assert_same_tables(left_tables, right_tables):
    for left_df, right_df in zip(left_tables, right_tables):
        assert_same_rows(collect_as_dicts(left_df), collect_as_dicts(right_df))


def test_fallback_field_is_used_only_when_primary_is_missing_or_null(spark):
    docs = [
        {"dep_delayed": 7} | primary
        for primary in ({}, {"dep_delay": None}, {"dep_delay": 0}, {"dep_delay": "abc"})
    ]
    docs += [
        {"dep_delay": 10, "arr_delay": 5, "total_delay": 15},
        {"arr_delayed": "5", "delayed": 6.9},
    ]
    conformed_df = conform.conform_delay_fields(
        table(spark, "delays_raw", [make_document(*doc) for doc in enumerate(docs)])
    )
    assert [
        row[1:]
        for row in values(
            conformed_df, "doc_id", "dep_delay", "arr_delay", "total_delay"
        )
    ] == [
        *[(7, None, None), (7, None, None), (0, None, None), (None, None, None)],
        *[(10, 5, 15), (None, 5, 6)],
    ]


def test_validation_reports_first_matching_reason(spark):
    cases = [
        ({"dep_time_utc": "", "dep_iata": "x" * 9}, "skipped", "no_key"),
        ({"dep_time_utc": "junk", "dep_iata": "x" * 9}, "rejected", "too_long"),
        (
            {
                "dep_time_utc": DEPARTURE_TIME,
                "arr_time_utc": "",
                "duration": 3_000_000_000,
            },
            "rejected",
            "bad_time",
        ),
        ({"dep_time_utc": DEPARTURE_TIME, "duration": 2**31}, "rejected", "overflow"),
        (
            {
                "dep_time_utc": DEPARTURE_TIME,
                "duration": -(2**31),
                "delayed": 2**64,
                "dep_icao": "Ø" * 8,
            },
            "valid",
            None,
        ),
    ]
    validated_df = conform.validate_delays(
        table(
            spark,
            "delays_raw",
            [make_document(n, case[0]) for n, case in enumerate(cases)],
        )
    )
    assert [row[1:] for row in values(validated_df, "doc_id", "outcome", "reason")] == [
        case[1:] for case in cases
    ]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    new_flight = FLIGHT | {"flight_iata": "AF2", "arr_iata": ""}
    data_dir = write_dataset(
        base_dir / "data",
        airports=[(4, "CDG", "LFPG", "Paris"), (7, "JFK", "KJFK", "New York")],
        airlines=[(2, "AF", "AFR", None)],
        flights=[(9, "AF1", None, None, 2, 4, 7)],
        flight_delays=[
            (30, 9, "active", at(600), None, None, None, 1, 2, 15, 100, at(9000))
        ],
        airports_raw=[
            make_document(1, {"iata_code": "CDG", "name": "Roissy"}, 1),
            make_document(2, {"iata_code": "CDG"}, 2),
        ],
        airlines_raw=[
            make_document(1, {"iata_code": "AF", "name": "Alpha Air"}),
            make_document(2, {"name": "no key"}),
        ],
        delays_raw=[
            make_document(
                1,
                FLIGHT
                | {"status": "landed", "dep_icao": "XXXX", "flight_icao": "AFR1"},
                0,
            ),
            make_document(2, new_flight | {"total_delay": 20}, 5),
            make_document(
                3, new_flight | {"total_delay": 10, "flight_icao": "AFR2"}, 4
            ),
            make_document(4, FLIGHT | {"dep_iata": "BAD", "dep_time_utc": "junk"}),
            make_document(5, FLIGHT | {"dep_iata": "SKP", "dep_time_utc": None}),
        ],
    )
    return data_dir, load.run_load(
        spark, data_dir, base_dir / "warehouse", seed=data_dir
    )


def test_dimensions_keep_the_last_non_null_value(loaded):
    warehouse = read_warehouse_from_store(loaded[1])
    assert values(warehouse.airports) == [
        (4, "CDG", "XXXX", "Roissy"),
        (7, "JFK", "KJFK", "New York"),
    ]
    assert values(warehouse.airlines) == [(2, "AF", "AFR", "Alpha Air")]


def test_flights_are_inserted_from_first_document_and_never_updated(loaded):
    existing, inserted = values(read_warehouse_from_store(loaded[1]).flights)
    assert existing == (9, "AF1", None, None, 2, 4, 7)
    assert inserted[1:] == ("AF2", None, None, 2, 4, None)


def test_latest_document_overwrites_fact_even_with_nulls(loaded):
    updated, inserted = values(
        read_warehouse_from_store(loaded[1]).flight_delays,
        "delay_id",
        "status",
        "total_delay",
        "collected_at",
    )
    assert updated == (30, "landed", None, at(0))
    assert inserted[1:] == (None, 20, at(5))


def test_rejected_documents_are_quarantined_unchanged_and_counted(loaded):
    _, store = loaded
    rejected_doc = make_document(
        4, FLIGHT | {"dep_iata": "BAD", "dep_time_utc": "junk"}
    )["doc"]
    assert values(store.read(load.QUARANTINE), "collection", "doc", "reason") == [
        ("delays_raw", rejected_doc, "bad_time")
    ]
    assert store.notes["last_load"] == {
        "ok_airports": 2,
        "ok_airlines": 1,
        "ok_delays": 3,
        "errors": 1,
        "skipped": 2,
    }


def test_duplicate_dimension_codes_do_not_duplicate_facts(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        airports=[(1, "CDG"), (2, "CDG"), (3, "JFK")],
        airlines=[(1, "AF"), (2, "AF")],
        flights=[(9, "AF1", None, None, 2, 2, 3)],
        delays_raw=[
            make_document(1, FLIGHT),
            make_document(2, FLIGHT | {"flight_iata": "AF2"}),
        ],
    )
    warehouse = read_warehouse_from_store(
        load.run_load(spark, data_dir, tmp_path / "warehouse", seed=data_dir)
    )
    foreign_keys = values(
        star.denormalize_facts(warehouse), "flight_iata", "dep_airport_id", "airline_id"
    )
    assert foreign_keys == [("AF1", 2, 2), ("AF2", 1, 1)]
    assert values(warehouse.airports, "airport_id") == [(1,), (2,), (3,)]
