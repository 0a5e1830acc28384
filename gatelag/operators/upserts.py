"""Upsert and conflict resolution rules for the warehouse, applied to valid rows from `conform`.

Airports and airlines keep the last non-null value of each column, flights are insert-only and use their first
document, and facts are overwritten by their latest document. Conflicts are resolved with aggregates, so partial
aggregation reduces hot keys before the shuffle. New rows get ids greater than `id_offset`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions.frames import broadcast_if_small, join_null_safe, union_all
from gatelag.functions.text import empty_to_null
from gatelag.operators.conform import valid_rows
from gatelag.operators.sequences import assign_surrogate_keys
from gatelag.schemas import RECORD_ORDER, Warehouse

FLIGHT_KEY = ["flight_iata", "dep_iata", "arr_iata"]
FACT_KEY = ["flight_id", "dep_time_utc"]
FACT_VALUE_COLUMNS = [
    "status",
    "dep_estimated_utc",
    "arr_time_utc",
    "arr_estimated_utc",
    "dep_delay",
    "arr_delay",
    "total_delay",
    "duration",
    "collected_at",
]

# Maps each foreign key of a flight to the column that holds the referenced row's IATA code.
FOREIGN_KEY_TO_CODE = {
    "dep_airport_id": "dep_iata",
    "arr_airport_id": "arr_iata",
    "airline_id": "airline_iata",
}
AIRPORT_FOREIGN_KEYS = ["dep_airport_id", "arr_airport_id"]

# Maps field prefix to kind for the dimension members a delay document references, in the order they are applied.
DIMENSION_ROLES = {"dep": "airport", "arr": "airport", "airline": "airline"}
MEMBER_CODE_COLUMNS = [
    f"{role}_{system}" for role in DIMENSION_ROLES for system in ("iata", "icao")
]
MEMBER_KEY = ["kind", "iata_code"]


def _load_order() -> Column:
    return F.struct("collected_at", "first_record", "doc_id")


def select_loadable_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows, with sort keys for document insertion order (`inserted`) and load order (`applied`).

    Collected documents are ordered by their first record, after documents that were stored before any record.
    """
    if "first_record" not in validated.columns:
        validated = validated.withColumn("first_record", F.lit(None).cast(RECORD_ORDER))
    return valid_rows(validated).withColumns(
        {"inserted": F.struct("first_record", "doc_id"), "applied": _load_order()}
    )


def select_loadable_delays(validated: DataFrame) -> DataFrame:
    """Return the loadable delay rows. Empty airport and airline codes become null; empty flight codes are kept."""
    return select_loadable_rows(validated).withColumns(
        {name: empty_to_null(name) for name in FOREIGN_KEY_TO_CODE.values()}
    )


def last_non_null(name: str, order_by: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_by))).alias(name)


def summarize_flights(delays: DataFrame) -> DataFrame:
    """Aggregate delays to one row per combination of flight, airport and airline codes.

    The airport, airline and flight upserts need only this summary, so they share one aggregation.
    """
    first_values = F.min(F.struct("inserted", "flight_icao", "flight_number")).alias(
        "first"
    )
    return (
        delays.groupBy("flight_iata", *MEMBER_CODE_COLUMNS)
        .agg(
            first_values,
            F.max(_load_order()).alias("last"),
            F.count("*").alias("n_mentions"),
        )
        .select("flight_iata", *MEMBER_CODE_COLUMNS, "first.*", "last", "n_mentions")
    )


def document_codes(validated: DataFrame) -> DataFrame:
    """Extract each delay document's airport and airline codes for `mentions`. Invalid documents get null codes."""
    cleaned = validated.withColumns(
        {name: empty_to_null(name) for name in FOREIGN_KEY_TO_CODE.values()}
    )
    codes = (
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in MEMBER_CODE_COLUMNS
    )
    return cleaned.select(
        "doc_id",
        "dep_time_utc",
        *codes,
        _load_order().alias("last"),
        F.lit(1).alias("n_mentions"),
    )


def mentions(summaries: DataFrame) -> DataFrame:
    """Aggregate the airports and airlines in `summarize_flights` or `document_codes` by `kind`, IATA and ICAO code."""
    members = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{role}_iata").alias("iata_code"),
            F.col(f"{role}_icao").alias("icao_code"),
            F.struct("last", F.lit(position).alias("place")).alias("last_mention"),
        )
        for position, (role, kind) in enumerate(DIMENSION_ROLES.items())
    ]
    exploded = summaries.select("n_mentions", F.inline(F.array(*members)))
    return merge_mentions(exploded.filter(F.col("iata_code").isNotNull()))


def merge_mentions(*mention_dfs: DataFrame) -> DataFrame:
    """Union and re-aggregate outputs of `mentions`."""
    return (
        union_all(mention_dfs)
        .groupBy(*MEMBER_KEY, "icao_code")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            F.max("last_mention").alias("last_mention"),
        )
    )


def find_retracted_members(
    previous_mentions: DataFrame, new_mentions: DataFrame, reloaded: DataFrame
) -> DataFrame:
    """Find dimension members whose latest ICAO code would come from a previous version of a `reloaded` document."""
    icao_mentions = union_all(
        [previous_mentions, new_mentions.withColumn("is_fresh", F.lit(True))]
    ).filter(F.col("icao_code").isNotNull())
    latest = icao_mentions.groupBy(*MEMBER_KEY).agg(
        F.max(F.struct("last_mention", "is_fresh")).alias("deciding")
    )
    candidates = latest.filter(F.isnull("deciding.is_fresh")).select(
        *MEMBER_KEY, "deciding.last_mention.last.doc_id"
    )
    return candidates.join(reloaded.select("doc_id"), "doc_id", "left_semi").select(
        *MEMBER_KEY
    )


def infer_dimension_members(mentions_df: DataFrame) -> DataFrame:
    """Aggregate `mentions` to one row per `kind` and IATA code, with the last non-null ICAO code."""
    return mentions_df.groupBy("kind", "iata_code").agg(
        last_non_null("icao_code", "last_mention"),
        F.count_distinct("icao_code").alias("n_icao_codes"),
        F.sum("n_mentions").alias("n_mentions"),
    )


def upsert_dimension(
    existing: DataFrame, references: DataFrame, members: DataFrame, id_offset: int
) -> DataFrame:
    """Upsert airports or airlines, applying reference documents first and then the members inferred from delays."""
    latest_references = references.groupBy("iata_code").agg(
        last_non_null("icao_code", "applied"), last_non_null("name", "applied")
    )
    inferred = members.select("iata_code", F.col("icao_code").alias("inferred_icao"))
    updates = (
        union_all([latest_references, inferred])
        .groupBy("iata_code")
        .agg(
            F.coalesce(F.max("inferred_icao"), F.max("icao_code")).alias("new_icao"),
            F.max("name").alias("new_name"),
        )
    )
    merged = (
        existing.join(updates, "iata_code", "full")
        .withColumns(
            {
                "icao_code": F.coalesce("new_icao", "icao_code"),
                "name": F.coalesce("new_name", "name"),
            }
        )
        .select(*existing.columns)
    )
    return assign_surrogate_keys(merged, existing.columns[0], ["iata_code"], id_offset)


def resolve_links(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add airport and airline foreign keys by IATA code lookup, null for a missing or unknown code."""
    airport_ids = warehouse.airports.groupBy("iata_code").agg(F.min("airport_id"))
    airline_ids = warehouse.airlines.groupBy("iata_code").agg(F.min("airline_id"))
    for (foreign_key, code_col), lookup in zip(
        FOREIGN_KEY_TO_CODE.items(), (airport_ids, airport_ids, airline_ids)
    ):
        df = join_null_safe(
            df,
            lookup.toDF(code_col, foreign_key).filter(F.col(code_col).isNotNull()),
            [code_col],
            "left",
        )
    return df


def resolve_flight_ids(delays: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the lowest `flight_id` matching each row's flight code and route, or null if there is no match.

    The join is null-safe, so reloading a flight without a code or an airport does not create a duplicate.
    """
    flight_routes = _get_flights_with_routes(warehouse.flights, warehouse.airports)
    flight_ids = flight_routes.groupBy(*FLIGHT_KEY).agg(
        F.min("flight_id").alias("flight_id")
    )
    return join_null_safe(
        delays, broadcast_if_small(flight_ids, warehouse.flights), FLIGHT_KEY, "left"
    )


def with_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `dep_iata` and `arr_iata`, null where the foreign key has no match."""
    codes = airports.select("airport_id", "iata_code")
    for foreign_key in AIRPORT_FOREIGN_KEYS:
        flights = flights.join(
            codes.toDF(foreign_key, FOREIGN_KEY_TO_CODE[foreign_key]),
            foreign_key,
            "left",
        )
    return flights


def _get_flights_with_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add airport codes, dropping flights with a dangling airport foreign key as no document could match them."""
    has_valid_dep, has_valid_arr = (
        F.col(foreign_key).isNull()
        | F.col(FOREIGN_KEY_TO_CODE[foreign_key]).isNotNull()
        for foreign_key in AIRPORT_FOREIGN_KEYS
    )
    return with_airport_codes(flights, airports).filter(has_valid_dep & has_valid_arr)


def new_flights(
    summaries: DataFrame, warehouse: Warehouse, id_offset: int
) -> DataFrame:
    """Return the flights from `summarize_flights` that are not yet in the warehouse.

    Each takes its first document's values, including nulls. Their airports and airlines must already be loaded.
    """
    first_values = F.min_by(
        F.struct("flight_icao", "flight_number", "airline_iata"), "inserted"
    )
    incoming = (
        summaries.groupBy(*FLIGHT_KEY)
        .agg(first_values.alias("first"))
        .select(*FLIGHT_KEY, "first.*")
    )
    existing_keys = (
        _get_flights_with_routes(warehouse.flights, warehouse.airports)
        .select(*FLIGHT_KEY)
        .distinct()
    )
    resolved = resolve_links(
        join_null_safe(incoming, existing_keys, FLIGHT_KEY, "left_anti"), warehouse
    )
    return assign_surrogate_keys(resolved, "flight_id", FLIGHT_KEY, id_offset).select(
        *warehouse.flights.columns
    )


def get_latest_facts(resolved: DataFrame) -> DataFrame:
    """Deduplicate `resolve_flight_ids` output by fact key, keeping the latest row's values, including nulls."""
    latest_values = F.max_by(F.struct(*FACT_VALUE_COLUMNS), "applied").alias("last")
    return resolved.groupBy(*FACT_KEY).agg(latest_values).select(*FACT_KEY, "last.*")


def classify_fact_changes(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the existing `delay_id` and the `change` type ('insert', 'update' or 'same') to `get_latest_facts` rows."""
    values = F.struct(*FACT_VALUE_COLUMNS)
    existing = facts.groupBy(*FACT_KEY).agg(
        F.min("delay_id").alias("delay_id"),
        F.min_by(values, "delay_id").alias("stored"),
    )
    change_type = F.when(F.col("delay_id").isNull(), "insert").when(
        values == F.col("stored"), "same"
    )
    return (
        incoming.join(existing, FACT_KEY, "left")
        .withColumn("change", change_type.otherwise("update"))
        .drop("stored")
    )


def get_facts_to_upsert(changes: DataFrame, id_offset: int) -> DataFrame:
    """Return the new and changed facts. Inserts get new ids; updates keep their existing ones."""
    return assign_surrogate_keys(
        changes.filter(F.col("change") != "same"), "delay_id", FACT_KEY, id_offset
    )
