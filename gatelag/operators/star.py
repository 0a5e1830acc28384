"""Joins over the warehouse's star schema.

`flights` grows with the data, so it is broadcast to the facts only if it passes a size check. Otherwise both sides
are shuffled, and adaptive query execution handles skewed flights. Reports aggregate facts by flight before joining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small
from gatelag.schemas import Warehouse


def join_dimensions(
    flights: DataFrame,
    warehouse: Warehouse,
    departure: str = "airport",
    *,
    arrival: str | None = None,
    airline: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join the requested dimensions to rows that have a flight's foreign keys.

    Each dimension adds its IATA code under the given alias, and its name as `<alias>_name`.
    An inner join drops rows with no match in one of the dimensions; a left join keeps them.
    """
    for role, dimension, foreign_key in (
        (departure, warehouse.airports, "dep_airport_id"),
        (arrival, warehouse.airports, "arr_airport_id"),
        (airline, warehouse.airlines, "airline_id"),
    ):
        if role:
            lookup = dimension.select(dimension.columns[0], "iata_code", "name")
            flights = flights.join(
                lookup.toDF(foreign_key, role, f"{role}_name"), foreign_key, how
            )
    return flights


def flights_with_dimensions(
    warehouse: Warehouse, departure: str = "airport", **join_options: str
) -> DataFrame:
    """Apply `join_dimensions` to the warehouse's flights, with a broadcast hint if the table is small."""
    return broadcast_if_small(
        join_dimensions(warehouse.flights, warehouse, departure, **join_options),
        warehouse.flights,
    )


def get_reportable_flights(warehouse: Warehouse) -> DataFrame:
    """Return the flights included in the dashboard: those with a departure `airport` and a named `airline`."""
    return flights_with_dimensions(warehouse, airline="airline").filter(
        F.col("airline_name").isNotNull()
    )


def denormalize_flights(warehouse: Warehouse) -> DataFrame:
    """Return every flight with its codes, under their source field names, and its departure airport and airline names."""
    flights = flights_with_dimensions(
        warehouse, "dep_iata", arrival="arr_iata", airline="airline_iata", how="left"
    )
    return flights.withColumnsRenamed(
        {"dep_iata_name": "airport_name", "airline_iata_name": "airline_name"}
    )


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Left join every fact to `denormalize_flights`, leaving nulls where a foreign key has no match."""
    return warehouse.flight_delays.join(
        denormalize_flights(warehouse), "flight_id", "left"
    )


def aggregate_by_flight(facts: DataFrame, measure: str, **by: Column) -> DataFrame:
    """Compute the count `n`, sum `minutes` and maximum `worst` of a measure's non-null values per `flight_id` and `by`."""
    return (
        facts.filter(F.col(measure).isNotNull())
        .groupBy("flight_id", *(value.alias(name) for name, value in by.items()))
        .agg(
            F.count("*").alias("n"),
            F.sum(measure).alias("minutes"),
            F.max(measure).alias("worst"),
        )
    )


def join_flight_totals(
    facts: DataFrame, flights: DataFrame, measure: str, **by: Column
) -> DataFrame:
    """Join `flights` to their totals from `aggregate_by_flight`."""
    return aggregate_by_flight(facts, measure, **by).join(flights, "flight_id")


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up `join_flight_totals` rows to a coarser grain."""
    return [
        F.sum("n").alias("n"),
        F.sum("minutes").alias("minutes"),
        F.max("worst").alias("worst"),
    ]


def mean() -> Column:
    """Compute the mean from a row of totals. The sums are integers, so equal means compare exactly equal."""
    return F.col("minutes") / F.col("n")
