"""Tests for the dashboard reports, using a warehouse small enough to verify by hand."""

import pytest

from gatelag.operators.reports import DashboardFilter
from gatelag.plans.report import read_report, run_reports
from gatelag.queries import dashboard
from tests.support import assert_same_rows, at, collect_as_dicts, values, write_dataset

AIRPORTS = [
    (1, "CDG", None, "Paris"),
    (2, "JFK", None, "New York"),
    (3, "ORY", None, None),
]
AIRLINES = [
    (1, "AF", None, "Alpha Air"),
    (2, "BA", None, "Beta Air"),
    (3, "ZZ", None, None),
]

# (airport ID, airline ID, departure hour, total delay)
DELAYS = [
    (1, 1, 8, 10),
    (1, 1, 8, 20),
    (1, 1, 9, 30),
    (1, 2, 9, 100),
    (2, 2, 10, 40),
    (2, 2, 10, None),
    (3, 1, 11, 500),
    (1, 3, 12, 70),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        airports=AIRPORTS,
        airlines=AIRLINES,
        flights=[
            {"flight_id": n, "dep_airport_id": row[0], "airline_id": row[1]}
            for n, row in enumerate(DELAYS)
        ],
        flight_delays=[
            {
                "delay_id": n,
                "flight_id": n,
                "dep_time_utc": at(60 * hour),
                "total_delay": delay,
            }
            for n, (_, _, hour, delay) in enumerate(DELAYS)
        ],
    )


@pytest.fixture(scope="module")
def report(spark, data_dir, tmp_path_factory):
    report_dir = run_reports(spark, data_dir, tmp_path_factory.mktemp("reports")).folder
    return lambda name, *columns: values(
        read_report(spark, report_dir, name).drop("filter_id"), *columns
    )


def test_unnamed_airport_is_ranked_but_excluded_from_filtered_reports(report):
    assert report(
        "all_pairs", "place", "airport", "airline", "nb_vols", "avg_delay"
    ) == [
        (1, "ORY", "AF", 1, 500),
        (2, "CDG", "BA", 1, 100),
        (3, "JFK", "BA", 1, 40),
        (4, "CDG", "AF", 3, 20),
    ]
    assert report("delay_bounds") == [(20, 500, 4)]
    assert report("top_pairs", "place", "airport", "airline") == [
        (1, "CDG", "BA"),
        (2, "JFK", "BA"),
        (3, "CDG", "AF"),
    ]


def test_kpis_and_rollups_average_pairs_but_hourly_report_averages_flights(report):
    assert report("kpis") == [(2, 2, 5, 53.3)]
    assert report("by_airport") == [("CDG", 4, 60, 1), ("JFK", 1, 40, 2)]
    assert report("by_airline") == [("AF", 3, 20, 2), ("BA", 2, 70, 1)]
    assert report("by_hour") == [(8, 2, 15), (9, 2, 65), (10, 1, 40)]


def test_matrix_and_options(report):
    assert report("matrix", "airport", "AF", "BA") == [
        ("CDG", 20, 100),
        ("JFK", None, 40),
    ]
    assert report("filter_options", "kind", "place", "label") == [
        ("airline", 1, "Alpha Air (AF)"),
        ("airline", 2, "Beta Air (BA)"),
        ("airport", 1, "Paris (CDG)"),
        ("airport", 2, "New York (JFK)"),
    ]
    assert [
        code for kind, code, _ in report("prediction_options") if kind == "destination"
    ] == ["CDG", "JFK", "ORY"]


def test_each_refresh_overwrites_reports(spark, data_dir, empty_dir, tmp_path):
    range_filter = DashboardFilter(
        airport_labels=["Paris (CDG)", "New York (JFK)"], min_delay=20, max_delay=40
    )
    no_match_filter = DashboardFilter(1, airline_labels=[])
    run_reports(
        spark,
        data_dir,
        tmp_path,
        range_filter.as_table(spark).union(no_match_filter.as_table(spark)),
    )
    assert values(read_report(spark, tmp_path, "pairs"), "airport", "airline") == [
        ("CDG", "AF"),
        ("JFK", "BA"),
    ]
    assert values(read_report(spark, tmp_path, "kpis")) == [
        (0, 2, 2, 4, 30),
        (1, 0, 0, 0, 0),
    ]
    # The delay range excludes (CDG, BA), but both codes appear in other pairs, so its flight still counts in the hourly average.
    assert (9, 65) in values(
        read_report(spark, tmp_path, "by_hour"), "dep_hour", "delay"
    )

    run_reports(spark, empty_dir, tmp_path)
    assert values(read_report(spark, tmp_path, "kpis")) == [(0, 0, 0, 0, 0)]
    assert read_report(spark, tmp_path, "matrix").isEmpty()


def test_pivoted_matrix_matches_heatmap_cells(spark, odd_dir, tmp_path):
    matrix_rows = collect_as_dicts(dashboard.delay_matrix(spark, odd_dir))
    assert {"QZ", "qz~2"} <= matrix_rows[0].keys()
    cells = {
        (row["filter_id"], row["airport"], column.removesuffix("~2"), avg_delay)
        for row in matrix_rows
        for column, avg_delay in list(row.items())[2:]
        if avg_delay is not None
    }
    heatmap_df = dashboard.delay_heatmap(spark, odd_dir, tmp_path / "matrix").dropna()
    assert cells == set(
        values(heatmap_df, "filter_id", "airport", "airline", "avg_delay")
    )
    assert_same_rows(
        collect_as_dicts(spark.read.parquet(str(tmp_path / "matrix"))), matrix_rows
    )
