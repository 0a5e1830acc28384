"""Queries that analyse warehouse delays by route, over time and across the route network."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.ml import centrality, effects, profiles
from gatelag.operators import network, reports, trends
from gatelag.sources.datasets import read_table
from gatelag.sources.scratch import Scratch, materialize
from gatelag.sources.warehouse import read_warehouse


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays, time recovered in flight and cancellations per route."""
    return trends.route_delay_stats(read_warehouse(spark, data_dir))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean delay per airport, with a trailing seven-day mean and the value one week earlier."""
    return trends.daily_delay_trend(read_warehouse(spark, data_dir))


def monthly_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly delay metrics per airport-airline pair, per airport, per airline and overall."""
    return trends.monthly_delay_totals(read_warehouse(spark, data_dir))


def worst_flights_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regular flights with the highest mean delay at each departure airport."""
    return trends.worst_flights_per_airport(read_warehouse(spark, data_dir))


def inbound_delay_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each departure with delay metrics for flights due at its airport in the preceding three hours."""
    return trends.inbound_delay_context(read_warehouse(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which an airport's departure delays were well above its baseline."""
    return trends.disruption_episodes(read_warehouse(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles per airport and overall."""
    return trends.approx_delay_percentiles(read_warehouse(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of delayed flight codes per airport and month, with totals."""
    return trends.approx_distinct_flights(read_warehouse(spark, data_dir))


def route_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum legs and minimum expected minutes from each watched airport to every reachable airport."""
    watch_list = read_table(spark, data_dir, "watch_list")
    return network.route_connections(
        read_warehouse(spark, data_dir), watch_list, Scratch(spark)
    )


def airport_delay_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their centrality in the route network, weighted by the departure delay of inbound routes."""
    return centrality.airport_delay_centrality(
        materialize(network.delay_flows(read_warehouse(spark, data_dir)))
    )


def airport_airline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose delay into departure airport effects and airline effects."""
    pairs = reports.pair_stats(reports.reported_totals(read_warehouse(spark, data_dir)))
    return effects.airport_airline_effects(materialize(pairs))


def cluster_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flights into four clusters by duration and delay behaviour."""
    facts = read_table(spark, data_dir, "flight_delays")
    return profiles.cluster_profiles(materialize(profiles.flight_profiles(facts)))
