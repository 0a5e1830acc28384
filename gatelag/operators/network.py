"""Build the weighted route graph and compute shortest paths through it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import union_all
from gatelag.operators import star
from gatelag.schemas import Warehouse
from gatelag.sources.scratch import Scratch

ROUTE_KEY = ["origin", "destination"]


def _route_totals(facts: DataFrame, warehouse: Warehouse, measure: str) -> DataFrame:
    flights = star.flights_with_dimensions(warehouse, "origin", arrival="destination")
    totals = star.join_flight_totals(
        facts, flights.filter(F.col("origin") != F.col("destination")), measure
    )
    return totals.groupBy(*ROUTE_KEY).agg(*star.rollup_aggregates())


def route_connections(
    warehouse: Warehouse, watch_list: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the minimum legs and minimum expected minutes from each watched airport to every reachable one.

    A leg costs its mean duration plus arrival delay. Runs Bellman-Ford from all origins at once: each iteration
    extends by one leg only the paths improved by the previous iteration, until convergence. Each iteration is
    checkpointed to `scratch`, which truncates the lineage and survives executor loss.
    """
    valid_facts = warehouse.flight_delays.filter(
        (F.col("duration") > 0) & F.col("arr_delay").isNotNull()
    )
    travel_times = valid_facts.withColumn(
        "taken", F.col("duration").cast("long") + F.greatest("arr_delay", F.lit(0))
    )
    legs = scratch.keep(
        _route_totals(travel_times, warehouse, "taken").select(
            *ROUTE_KEY, star.mean().alias("cost")
        )
    )
    next_legs = legs.toDF("destination", "next_stop", "cost")

    shortest_paths = legs.join(watch_list.toDF("origin"), "origin", "left_semi").select(
        *ROUTE_KEY,
        F.lit(1).alias("min_legs"),
        F.col("cost").alias("min_minutes"),
        F.col("cost").alias("direct_minutes"),
        F.lit(True).alias("improved"),
    )
    while not shortest_paths.filter("improved").isEmpty():
        extended_paths = (
            shortest_paths.filter("improved")
            .join(next_legs, "destination")
            .filter(F.col("next_stop") != F.col("origin"))
            .select(
                "origin",
                "next_stop",
                F.col("min_legs") + 1,
                F.col("min_minutes") + F.col("cost"),
            )
            .toDF(*ROUTE_KEY, "min_legs", "min_minutes")
        )
        shortest_paths = scratch.keep(
            union_all(
                [
                    shortest_paths.withColumn("before", F.col("min_minutes")),
                    extended_paths,
                ]
            )
            .groupBy(*ROUTE_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("min_legs", "min_minutes", "direct_minutes")
                ),
                (~F.min("min_minutes").eqNullSafe(F.min("before"))).alias("improved"),
            )
        )
    return shortest_paths.drop("improved")


def delay_flows(warehouse: Warehouse) -> DataFrame:
    """Return the total `minutes` of positive departure delay per directed route between different airports."""
    delayed = warehouse.flight_delays.filter(F.col("dep_delay") > 0)
    return _route_totals(delayed, warehouse, "dep_delay").select(*ROUTE_KEY, "minutes")
