"""Maintenance jobs outside the half-hourly runs: repairs, compaction, and mapping serial ids to stable ids."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.operators import quality
from gatelag.running import run_concurrently, only_run
from gatelag.sources.scratch import Scratch
from gatelag.sources.store import DEFAULT_PERIOD, Store, Table
from gatelag.sources.warehouse import AIRLINES, FLIGHT_DELAYS, FLIGHTS, read_warehouse

STABLE_IDS = Table("stable_ids")


def run_duplicate_repair(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    seed: str | None = None,
    period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Deduplicate flights and merge their facts in a single commit. Return the facts with `n_merged`."""
    with only_run(spark, warehouse_dir):
        store = Store(spark, warehouse_dir, seed, period)
        scratch = Scratch(spark)
        flights = store.read(FLIGHTS)
        duplicates = scratch.keep(quality.duplicate_flights(flights))
        facts = scratch.keep(quality.merge_facts(store.read(FLIGHT_DELAYS), duplicates))
        repaired = {
            FLIGHTS: flights.join(duplicates, "flight_id", "left_anti"),
            FLIGHT_DELAYS: facts,
        }
        run_concurrently(
            spark, [partial(store.replace, table, df) for table, df in repaired.items()]
        )
        store.commit()
        return facts


def run_airline_repair(
    spark: SparkSession, warehouse_dir: str, *, seed: str | None = None
) -> DataFrame:
    """Merge airlines whose codes differ only in case or padding, and reassign their flights, in a single commit.

    These duplicates usually have no name, which excludes their delays from the dashboard. Facts are not rewritten.
    Return the repaired airlines with `n_merged`, `n_facts`, and the number of facts gained (`n_facts_moved`).
    """
    with only_run(spark, warehouse_dir):
        store = Store(spark, warehouse_dir, seed)
        scratch = Scratch(spark)
        merged_airlines = scratch.keep(
            quality.merge_airline_spellings(store.read(AIRLINES))
        )
        flights = quality.move_flights(
            store.read(FLIGHTS), store.read(AIRLINES), merged_airlines
        )
        run_concurrently(
            spark,
            [
                partial(store.replace, AIRLINES, merged_airlines),
                partial(store.replace, FLIGHTS, flights),
            ],
        )
        store.commit()
    counts_by_flight = (
        store.read(FLIGHT_DELAYS)
        .groupBy("flight_id")
        .count()
        .join(flights, "flight_id")
    )
    counts_by_airline = counts_by_flight.groupBy("airline_id").agg(
        F.sum("count").alias("n_facts"),
        F.sum(F.when(F.col("moved"), F.col("count"))).alias("n_facts_moved"),
    )
    return merged_airlines.join(counts_by_airline, "airline_id", "left").fillna(
        {"n_facts": 0, "n_facts_moved": 0}
    )


def run_compaction(
    spark: SparkSession, store_dir: str, tables: Iterable[Table]
) -> dict[str, int]:
    """Compact the small directories left by batch writes and return the number of partitions rewritten per table."""
    with only_run(spark, store_dir):
        store = Store(spark, store_dir)
        rewritten_counts = {
            table.name: len(store.compact(table))
            for table in tables
            if store.has(table)
        }
        if any(rewritten_counts.values()):
            store.commit()
        return rewritten_counts


def run_id_mapping(spark: SparkSession, warehouse_dir: str, output_dir: str) -> Store:
    """Publish the mapping from warehouse ids to stable ids derived only from natural keys."""
    store = Store(spark, output_dir)
    store.replace(STABLE_IDS, quality.stable_ids(read_warehouse(spark, warehouse_dir)))
    return store.commit()
