"""Queries for loading raw documents into the warehouse and for warehouse maintenance."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions.frames import union_all
from gatelag.functions.times import utc_date
from gatelag.operators import conform, quality, star, upserts
from gatelag.plans import load, maintenance
from gatelag.plans.backfill import REPLAYED_FACTS, run_replay
from gatelag.plans.cycle import LOAD_RETRIES, Site, run_collect_and_load
from gatelag.queries import BULK_PERIOD
from gatelag.sources.database import (
    Database,
    embedded_database,
    publish_to_database,
    read_database,
)
from gatelag.sources.datasets import read_table, table_path
from gatelag.sources.reporting import main_report, sync_database
from gatelag.sources.scratch import Scratch, materialize
from gatelag.sources.store import Store, Table
from gatelag.sources.warehouse import (
    FLIGHT_DELAYS,
    FLIGHTS,
    TABLES,
    read_warehouse,
    read_warehouse_from_store,
)


def _read_valid_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.select_loadable_delays(
        conform.validate_delays(read_table(spark, data_dir, "delays_raw"))
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> tuple[Store, Scratch]:
    """Create a temporary store seeded with the dataset's warehouse."""
    scratch = Scratch(spark)
    return Store(spark, scratch.path("warehouse"), data_dir, BULK_PERIOD), scratch


def _with_stored_id(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Add `stored_id`: the id of rows already in the dataset, or null for new rows, which always have higher ids."""
    row_id = F.col(table.id_column)
    return df.withColumn(
        "stored_id",
        F.when(row_id <= Store(df.sparkSession, data_dir).max_id(table), row_id),
    )


def _read_loaded_facts(store: Store, data_dir: str) -> DataFrame:
    facts = _with_stored_id(
        star.denormalize_facts(read_warehouse_from_store(store)),
        data_dir,
        FLIGHT_DELAYS,
    )
    dimension_columns = ("airline_iata", "airport_name", "airline_name")
    return facts.select(
        "stored_id",
        *upserts.FLIGHT_KEY,
        "dep_time_utc",
        *dimension_columns,
        *upserts.FACT_VALUE_COLUMNS
    )


def _upsert_dimension(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    store, _ = _create_working_copy(spark, data_dir)
    references = load.validate_collections(Store(spark, data_dir), feeds=[feed])
    load.load_dimensions(
        store,
        references,
        upserts.mentions(
            upserts.summarize_flights(_read_valid_delays(spark, data_dir))
        ),
    )
    _, table = load.DIMENSIONS[feed]
    dimension = _with_stored_id(store.commit().read(table), data_dir, table)
    first_row = F.min(F.struct("stored_id", "icao_code", "name")).alias("first")
    return dimension.groupBy("iata_code").agg(first_row).select("iata_code", "first.*")


def _validate_references(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load.validate_collections(
        Store(spark, data_dir), feeds=list(load.DIMENSIONS)
    )


def conform_delay_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each delay document's measures to whole minutes, regardless of source field name or JSON type."""
    conformed = conform.conform_delay_fields(read_table(spark, data_dir, "delays_raw"))
    return conformed.select("doc_id", *conform.MINUTE_FIELDS)


def project_delay_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delay document as a typed row with parsed UTC timestamps."""
    projected = conform.project_delay_fields(
        conform.read_delay_fields(read_table(spark, data_dir, "delays_raw"))
    )
    return projected.select(
        "doc_id", *conform.STRING_FIELDS, "bad_time", "collected_at"
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw document as valid, skipped or rejected, and quarantine the rejected ones."""
    store, scratch = _create_working_copy(spark, data_dir)
    validated = union_all(load.validate_collections(Store(spark, data_dir)).values())
    validation_results = load.keep_parsed(
        validated.select("collection", *load.QUARANTINED_COLUMNS, "outcome"), scratch
    )
    load.quarantine(store, validation_results)
    store.commit()
    return validation_results.select("collection", "doc_id", "outcome", "reason")


def quarantined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: each rejected document in full, with its lineage and rejection reason."""
    store, _ = _create_working_copy(spark, data_dir)
    load.quarantine(
        store, union_all(load.validate_collections(Store(spark, data_dir)).values())
    )
    return (
        store.commit()
        .read(load.QUARANTINE)
        .select("collection", *load.QUARANTINED_COLUMNS)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load's summary counts: documents loaded per collection, errors and skipped documents."""
    return conform.summarise_load(
        union_all(load.validate_collections(Store(spark, data_dir)).values())
    )


def infer_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports and airlines referenced by delay documents, with their ICAO codes and an `is_new` flag."""
    summaries = upserts.summarize_flights(_read_valid_delays(spark, data_dir))
    members = upserts.infer_dimension_members(upserts.mentions(summaries))
    stored_keys = union_all(
        read_table(spark, data_dir, table.name).select(
            F.lit(kind).alias("kind"), "iata_code"
        )
        for kind, table in load.DIMENSIONS.values()
    )
    existing_members = stored_keys.distinct().withColumn("is_new", F.lit(False))
    return members.join(existing_members, ["kind", "iata_code"], "left").fillna(
        {"is_new": True}
    )


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert airports from airport documents, then from delay documents, and return the dimension."""
    return _upsert_dimension(spark, data_dir, "airports")


def upsert_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert airlines from airline documents, then from delay documents, and return the dimension."""
    return _upsert_dimension(spark, data_dir, "airlines")


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing airport, airline and flight ids for every valid delay document."""
    warehouse = read_warehouse(spark, data_dir)
    resolved = upserts.resolve_flight_ids(
        upserts.resolve_links(_read_valid_delays(spark, data_dir), warehouse), warehouse
    )
    return resolved.select("doc_id", *upserts.FOREIGN_KEY_TO_CODE, "flight_id")


def get_or_create_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert flights referenced by delay documents but missing from the warehouse, and return all flights."""
    store, scratch = _create_working_copy(spark, data_dir)
    load.load_members_and_flights(
        store,
        _validate_references(spark, data_dir),
        _read_valid_delays(spark, data_dir),
        scratch,
    )
    flights = _with_stored_id(
        star.denormalize_flights(read_warehouse_from_store(store.commit())),
        data_dir,
        FLIGHTS,
    )
    return flights.select(
        "stored_id", *upserts.FLIGHT_KEY, "flight_icao", "flight_number", "airline_iata"
    )


def upsert_flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert facts from the delay documents and report whether each was inserted, updated or unchanged."""
    store, scratch = _create_working_copy(spark, data_dir)
    delays = load.keep_parsed(
        conform.validate_delays(read_table(spark, data_dir, "delays_raw")), scratch
    )
    load.load_members_and_flights(
        store,
        _validate_references(spark, data_dir),
        upserts.select_loadable_delays(delays),
        scratch,
    )
    changes = load.load_facts(store, upserts.select_loadable_delays(delays), scratch)
    denormalized = star.denormalize_facts(
        read_warehouse_from_store(store.commit())._replace(flight_delays=changes)
    )
    stored_id = F.col("delay_id").alias("stored_id")
    return denormalized.select(
        *upserts.FLIGHT_KEY,
        "dep_time_utc",
        stored_id,
        "change",
        *upserts.FACT_VALUE_COLUMNS
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse from the dataset twice, to exercise idempotency, and return statistics per table and day."""
    warehouse_dir = Scratch(spark).path("warehouse")
    load.create_warehouse(spark, warehouse_dir, seed=data_dir, period=BULK_PERIOD)
    store = load.create_warehouse(spark, warehouse_dir, seed=data_dir)
    row_stats = union_all(
        store.read(table).select(
            F.lit(table.name).alias("table_name"),
            (
                utc_date(table.instant())
                if table.dated_by
                else F.lit(None).cast("date")
            ).alias("dep_date"),
            sum(F.col(name).isNull().cast("int") for name in table.schema.names).alias(
                "nulls"
            ),
            F.col(table.id_column).alias("id"),
        )
        for table in TABLES
    )
    return row_stats.groupBy("table_name", "dep_date").agg(
        F.count("*").alias("n_rows"),
        F.sum("nulls").alias("n_nulls"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return every fact in the resulting warehouse with its dimension codes and names."""
    store = load.run_load(
        spark,
        data_dir,
        Scratch(spark).path("warehouse"),
        seed=data_dir,
        period=BULK_PERIOD,
    )
    return _read_loaded_facts(store, data_dir)


def collect_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly job and return every fact in the resulting warehouse with its dimension codes and names."""
    site = Site.under(
        Scratch(spark).path("site"),
        period=BULK_PERIOD,
        raw_seed=data_dir,
        warehouse_seed=data_dir,
    )
    run_collect_and_load(
        spark,
        table_path(data_dir, "api_responses"),
        site,
        retries=LOAD_RETRIES.at_once(),
    )
    return _read_loaded_facts(site.warehouse(spark), data_dir)


def replay_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that half-hourly loads of the response archive would produce, including superseded routes."""
    store = run_replay(
        read_table(spark, data_dir, "api_responses"), Scratch(spark).path("replayed")
    )
    value_columns = ("status", "dep_delay", "total_delay", "collected_at")
    return store.read(REPLAYED_FACTS).select(
        *upserts.FLIGHT_KEY, "dep_time_utc", *value_columns
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's key and referential constraints, which file storage does not enforce."""
    return quality.check_constraints(read_warehouse(spark, data_dir))


def assign_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping from each row's serial id to a stable id derived only from its natural key."""
    return maintenance.run_id_mapping(spark, data_dir, Scratch(spark).path("ids")).read(
        maintenance.STABLE_IDS
    )


def merge_duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate flights and facts created by reloads, and return the deduplicated facts."""
    warehouse_dir = Scratch(spark).path("warehouse")
    facts = maintenance.run_duplicate_repair(
        spark, warehouse_dir, seed=data_dir, period=BULK_PERIOD
    )
    return facts.select(
        "delay_id",
        *upserts.FACT_KEY,
        "status",
        "dep_delay",
        "total_delay",
        "collected_at",
        "n_merged"
    )


def merge_airline_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge airlines whose codes differ only in case or padding, and count the facts moved to each surviving row."""
    return maintenance.run_airline_repair(
        spark, Scratch(spark).path("warehouse"), seed=data_dir
    )


def superseded_route_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stale facts that remain after a departure's route was corrected."""
    return quality.superseded_route_facts(read_warehouse(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts per airport that the dashboard and the model can use, and the excluded facts by reason."""
    return quality.report_coverage(read_warehouse(spark, data_dir))


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the warehouse to a database, read it back and compare each column.

    In local mode, `database` defaults to an embedded, in-process database. It is required on a cluster.
    """
    warehouse = read_warehouse(spark, data_dir)
    with nullcontext(database) if database else embedded_database(spark) as target:
        publish_to_database(warehouse, target)
        return materialize(
            quality.compare_columns(read_database(spark, target), warehouse)
        )


def sync_reporting_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Query the main report from the database after the initial sync, and again after syncing a load's changes.

    In local mode, `database` defaults to an embedded, in-process database. It is required on a cluster.
    """
    scratch = Scratch(spark)
    warehouse_dir = scratch.path("warehouse")
    with nullcontext(database) if database else embedded_database(spark) as target:

        def sync_and_read_report(stage: str, warehouse: Store) -> DataFrame:
            sync_database(warehouse, target, scratch.path("publication"))
            return scratch.keep(
                main_report(spark, target).select(F.lit(stage).alias("stage"), "*")
            )

        report_before = sync_and_read_report(
            "before",
            load.create_warehouse(
                spark, warehouse_dir, seed=data_dir, period=BULK_PERIOD
            ),
        )
        return report_before.union(
            sync_and_read_report("after", load.run_load(spark, data_dir, warehouse_dir))
        )
