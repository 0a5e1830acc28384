"""`Store` table definitions and I/O for the four warehouse tables."""

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag import schemas
from gatelag.running import run_concurrently
from gatelag.schemas import Warehouse
from gatelag.sources.store import DEFAULT_PERIOD, PERIOD_LENGTHS, Periods, Store, Table

AIRPORTS = Table("airports", schemas.AIRPORTS, ("airport_id",))
AIRLINES = Table("airlines", schemas.AIRLINES, ("airline_id",))
FLIGHTS = Table("flights", schemas.FLIGHTS, ("flight_id",))
FLIGHT_DELAYS = Table(
    "flight_delays", schemas.FLIGHT_DELAYS, ("delay_id",), dated_by="dep_time_utc"
)

# Matches the field order of `Warehouse`: each table follows the tables its foreign keys reference.
TABLES = (AIRPORTS, AIRLINES, FLIGHTS, FLIGHT_DELAYS)


def read_warehouse_from_store(store: Store, periods: Periods = None) -> Warehouse:
    """Read all four tables, pruning the fact table to `periods` (default: all partitions)."""
    return Warehouse(
        *(store.read(table, periods if table.dated_by else None) for table in TABLES)
    )


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Read the warehouse from loader output or a dataset. Missing tables are empty; a missing directory raises."""
    return read_warehouse_from_store(Store(spark, warehouse_dir, seed=warehouse_dir))


def read_facts_between(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Read facts with departures in the inclusive UTC date range, without listing other partitions."""
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    periods = {
        day.isoformat()[:length] for day in days for length in PERIOD_LENGTHS.values()
    }
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (start_date, end_date + timedelta(days=1))
    )
    departure_time = F.col("dep_time_utc")
    return store.read(FLIGHT_DELAYS, periods).filter(
        (departure_time >= start) & (departure_time < end)
    )


def write_warehouse(
    warehouse: Warehouse, warehouse_dir: str, period: str = DEFAULT_PERIOD
) -> Store:
    """Replace all four tables in `warehouse_dir` in one commit, e.g. with the result of `database.read_database`."""
    store = Store(warehouse.flights.sparkSession, warehouse_dir, period=period)
    run_concurrently(
        store.spark,
        [partial(store.replace, table, df) for table, df in zip(TABLES, warehouse)],
    )
    store.notes.clear()
    return store.commit()
