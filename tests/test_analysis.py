"""Test the iterative and approximate analyses against brute-force reference implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product
from statistics import fmean, pstdev

import numpy as np
import pytest

from gatelag.queries import analysis
from tests.support import (
    assert_same_rows,
    at,
    collect_as_dicts,
    run_sql,
    values,
    write_dataset,
)

FACTS_SQL = """
SELECT flight_id, flight_iata, dep.iata_code AS origin, arr.iata_code AS destination, line.iata_code AS airline,
    line.name AS airline_name, date_trunc('month', timezone('UTC', dep_time_utc))::DATE AS dep_month,
    dep_delay, arr_delay, total_delay, duration
FROM flight_delays LEFT JOIN flights USING (flight_id) LEFT JOIN airlines line USING (airline_id)
LEFT JOIN airports dep ON dep.airport_id = dep_airport_id LEFT JOIN airports arr ON arr.airport_id = arr_airport_id
"""

on_both_datasets = pytest.mark.parametrize("dataset", ["medium", "odd"])


def facts(data_dir: str, condition: str) -> list[dict]:
    return run_sql(
        f"SELECT * FROM ({FACTS_SQL}) WHERE {condition}", data_dir
    ).to_pylist()


@on_both_datasets
def test_connections_match_floyd_warshall(spark, datasets, dataset):
    data_dir = datasets[dataset]
    travel_times = defaultdict(list)
    for fact in facts(
        data_dir, "duration > 0 AND arr_delay IS NOT NULL AND origin <> destination"
    ):
        travel_times[fact["origin"], fact["destination"]].append(
            fact["duration"] + max(fact["arr_delay"], 0)
        )
    codes = sorted({code for route in travel_times for code in route})
    direct_minutes = np.array(
        [[fmean(travel_times.get((a, b), [math.inf])) for b in codes] for a in codes]
    )
    minutes, legs = direct_minutes, np.where(np.isinf(direct_minutes), math.inf, 1)
    for via in range(len(codes)):
        minutes, legs = (
            np.minimum(costs, costs[:, [via]] + costs[[via]])
            for costs in (minutes, legs)
        )
    watched_airports = run_sql("SELECT iata_code FROM watch_list", data_dir)[
        0
    ].to_pylist()
    expected = [
        {
            "origin": origin,
            "destination": destination,
            "min_legs": int(legs[i, j]),
            "min_minutes": minutes[i, j],
            "direct_minutes": (
                None if math.isinf(direct_minutes[i, j]) else direct_minutes[i, j]
            ),
        }
        for (i, origin), (j, destination) in product(enumerate(codes), repeat=2)
        if origin in watched_airports and i != j and math.isfinite(legs[i, j])
    ]
    assert_same_rows(
        collect_as_dicts(analysis.route_connections(spark, data_dir)), expected
    )


@on_both_datasets
def test_centrality_matches_pagerank(spark, datasets, dataset):
    data_dir = datasets[dataset]
    actual = sorted(
        collect_as_dicts(analysis.airport_delay_centrality(spark, data_dir)),
        key=lambda row: row["airport"],
    )
    airport_index = {row["airport"]: i for i, row in enumerate(actual)}
    weights = np.zeros((len(airport_index), len(airport_index)))
    for fact in facts(data_dir, "dep_delay > 0 AND origin <> destination"):
        weights[
            airport_index[fact["origin"]], airport_index[fact["destination"]]
        ] += fact["dep_delay"]
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / len(airport_index),
        1 / len(airport_index),
    )
    assert [row["score"] for row in actual] == pytest.approx(
        np.linalg.matrix_power(transitions, 1024)[0], rel=1e-9
    )
    assert [(row["minutes_out"], row["minutes_in"]) for row in actual] == list(
        zip(weights.sum(1), weights.sum(0))
    )
    assert (weights.sum(0) + weights.sum(1)).min() > 0


@on_both_datasets
def test_effects_match_ridge_regression_on_unaggregated_facts(spark, datasets, dataset):
    data_dir = datasets[dataset]
    rows = facts(
        data_dir,
        "total_delay IS NOT NULL AND origin IS NOT NULL AND airline_name IS NOT NULL",
    )
    terms = sorted(
        {("airport", row["origin"]) for row in rows}
        | {("airline", row["airline"]) for row in rows}
    )
    one_hot = np.array(
        [
            [
                term in (("airport", r["origin"]), ("airline", r["airline"]))
                for term in terms
            ]
            for r in rows
        ]
    )
    delays = np.array([row["total_delay"] for row in rows])
    design = one_hot.astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(terms)), design.T @ (delays - delays.mean())
    )
    expected = [
        {
            "kind": kind,
            "code": code,
            "n_flights": int(mask.sum()),
            "avg_delay": delays[mask].mean(),
            "adjusted_delay": delays.mean() + effect,
        }
        for (kind, code), mask, effect in zip(terms, one_hot.T, effects)
    ]
    assert_same_rows(
        collect_as_dicts(analysis.airport_airline_effects(spark, data_dir)), expected
    )


@on_both_datasets
def test_clusters_converge_to_kmeans_local_optimum(spark, datasets, dataset):
    data_dir = datasets[dataset]
    actual = collect_as_dicts(analysis.cluster_flight_profiles(spark, data_dir))
    samples_by_flight = defaultdict(list)
    for fact in facts(data_dir, "dep_delay IS NOT NULL AND duration IS NOT NULL"):
        samples_by_flight[fact["flight_id"]].append(
            (fact["dep_delay"], fact["duration"])
        )
    assert {row["flight_id"]: row["n_flights"] for row in actual} == {
        k: len(v) for k, v in samples_by_flight.items() if len(v) >= 5
    }
    columns = (zip(*samples_by_flight[row["flight_id"]]) for row in actual)
    profiles = np.array(
        [
            (fmean(delays), pstdev(delays), fmean(durations))
            for delays, durations in columns
        ]
    )
    assert np.allclose(
        [[row["avg_delay"], row["sd_delay"], row["avg_duration"]] for row in actual],
        profiles,
    )

    points = (profiles - profiles.mean(0)) / profiles.std(0)
    labels = np.array([row["cluster_no"] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == label].mean(0), axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.98
    assert np.allclose([row["distance"] for row in actual], distances.min(0), atol=0.01)


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    rows = [
        {
            "delay_id": 5 * flight_id + n,
            "flight_id": flight_id,
            "dep_time_utc": at(n),
            "dep_delay": delay,
            "duration": 60,
        }
        for flight_id, delay in enumerate([10, 10, 50])
        for n in range(5)
    ]
    clustered_df = analysis.cluster_flight_profiles(
        spark, write_dataset(tmp_path, flight_delays=rows)
    )
    assert values(clustered_df, "flight_id", "cluster_no", "distance") == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
    ]


@on_both_datasets
def test_approx_percentiles_are_within_rank_error_bound(spark, datasets, dataset):
    data_dir = datasets[dataset]
    delays_by_group = defaultdict(list)
    for fact in facts(
        data_dir, "total_delay IS NOT NULL AND origin IS NOT NULL ORDER BY total_delay"
    ):
        for group in (fact["origin"], None):
            delays_by_group[group].append(fact["total_delay"])
    actual = collect_as_dicts(analysis.approx_delay_percentiles(spark, data_dir))
    assert {row["airport"]: row["n_flights"] for row in actual} == {
        group: len(delays) for group, delays in delays_by_group.items()
    }
    for row, (name, q) in product(
        actual, {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ):
        delays = delays_by_group[row["airport"]]
        low_rank = bisect_left(delays, row[name])
        high_rank = bisect_right(delays, row[name])
        assert (
            low_rank < high_rank
            and low_rank <= (q + 0.001) * len(delays) + 1
            and high_rank >= (q - 0.001) * len(delays) - 1
        )


@on_both_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, datasets, dataset):
    data_dir = datasets[dataset]
    codes_by_group = defaultdict(list)
    for fact in facts(data_dir, "flight_iata <> '' AND origin IS NOT NULL"):
        for group in product((fact["origin"], None), (fact["dep_month"], None)):
            codes_by_group[group].append(fact["flight_iata"])
    actual = {
        row[:2]: row[2:]
        for row in values(analysis.approx_distinct_flights(spark, data_dir))
    }
    assert actual == {
        group: (len(codes), pytest.approx(len(set(codes)), rel=0.05, abs=2))
        for group, codes in codes_by_group.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        analysis.route_connections,
        analysis.airport_delay_centrality,
        analysis.airport_airline_effects,
        analysis.cluster_flight_profiles,
        analysis.approx_delay_percentiles,
        analysis.approx_distinct_flights,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
