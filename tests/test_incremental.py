"""Tests for incremental loads: cost scales with batch size, and results match a single full load."""

import re

import pytest
from gatelag.plans.report import run_reports
from gatelag.sources.store import Store
from gatelag.sources.warehouse import FLIGHT_DELAYS, FLIGHTS
from tests.support import at, table, values

ROUTE = {
    "flight_iata": "QZ1",
    "airline_iata": "QZ",
    "dep_iata": "AAA",
    "arr_iata": "BBB",
}


def make_departure_record(day: int, **fields) -> dict:
    return ROUTE | {"dep_time_utc": f"2025-12-{day:02d} 10:00"} | fields


def test_lookup_pushes_down_range_predicate(spark, tmp_path):
    store = Store(spark, tmp_path, period="month")
    store.append(
        FLIGHT_DELAYS,
        table(spark, "flight_delays", [(n, 1, "old", at(n)) for n in range(5)]),
    )
    store.upsert(
        FLIGHT_DELAYS,
        table(spark, "flight_delays", [(n, 1, "new", at(n)) for n in (2, 4)]),
    )
    lookup_keys_df = table(
        spark, "flight_delays", [(None, 1, None, at(n)) for n in (1, 2)]
    )
    matched_df = store.matching(
        FLIGHT_DELAYS, lookup_keys_df, ["flight_id", "dep_time_utc"]
    )
    assert (
        "Or(IsNull(dep_time_utc),And(GreaterThanOrEqual("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(matched_df, "delay_id", "status") == [(1, "old"), (2, "new")]
