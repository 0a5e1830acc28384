"""Warehouse load job: validate raw documents and upsert them into the warehouse in a single commit.

The warehouse stores a high-water mark for the delays collection. Each load parses only the documents written
after it, plus those with the same flight and departure time, which may need to revert a fact. Airport and airline
codes from earlier documents are stored in `document_codes` and aggregated in `mentions`.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag import schemas
from gatelag.functions.frames import union_all
from gatelag.operators import conform, upserts
from gatelag.operators.replies import REFERENCE_FEEDS
from gatelag.running import run_concurrently, only_run
from gatelag.sources.raw import DEFAULT_COLLECTIONS, Collections
from gatelag.sources.scratch import Scratch
from gatelag.sources.store import DEFAULT_PERIOD, Store, Table
from gatelag.sources.warehouse import (
    AIRLINES,
    AIRPORTS,
    FLIGHT_DELAYS,
    FLIGHTS,
    TABLES,
    read_warehouse_from_store,
)

log = logging.getLogger(__name__)

DIMENSIONS = {"airports": ("airport", AIRPORTS), "airlines": ("airline", AIRLINES)}
LOADED_FEEDS = (*REFERENCE_FEEDS, "delays")
MENTIONS = Table("mentions")
DOCUMENT_CODES = Table("document_codes", key=("doc_id",), dated_by="dep_time_utc")
QUARANTINED_COLUMNS = (*schemas.DOCUMENTS.names, "reason")
QUARANTINE = Table(
    "quarantine",
    schemas.struct(
        *schemas.DOCUMENTS,
        collection=schemas.TEXT,
        reason=schemas.TEXT,
        fingerprint=schemas.TEXT,
    ),
    key=("fingerprint",),
    dated_by="collected_at",
)


def create_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    seed: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> Store:
    """Create any missing tables, populated from the `seed` dataset if given and empty otherwise."""
    store = Store(spark, warehouse_dir, seed, period)
    if all(map(store.has, TABLES)):
        return store
    run_concurrently(spark, [partial(store.create, table) for table in TABLES])
    return store.commit()


def run_load(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    *,
    seed: str | None = None,
    period: str = DEFAULT_PERIOD,
    collections: Collections = DEFAULT_COLLECTIONS,
) -> Store:
    """Load the collections in `raw_dir` into the warehouse, which is initialised from the `seed` dataset.

    Counts of loaded, rejected and skipped documents are logged and stored in `notes["last_load"]`.
    """
    with only_run(spark, warehouse_dir):
        store = Store(spark, warehouse_dir, seed, period)
        return load(Store(spark, raw_dir, seed=raw_dir), store, collections).commit()


def load(
    raw_store: Store, store: Store, collections: Collections = DEFAULT_COLLECTIONS
) -> Store:
    """Incrementally load `raw_store` into the warehouse and return the uncommitted warehouse `store`."""
    with Scratch(store.spark) as scratch:
        references = validate_collections(raw_store, collections, REFERENCE_FEEDS)
        pending = validate_feed(
            _claim_pending_delays(raw_store, store, collections.table("delays")),
            "delays",
            collections,
        )
        parse = partial(keep_parsed, pending, scratch)
        parsed, *_ = run_concurrently(
            store.spark, [parse, *(partial(store.create, table) for table in TABLES)]
        )
        validated = union_all([parsed, *references.values()])
        delays = upserts.select_loadable_delays(parsed)

        def load_tables() -> None:
            upsert_codes = partial(
                store.upsert, DOCUMENT_CODES, upserts.document_codes(parsed)
            )
            materialize_summaries = partial(
                scratch.keep, upserts.summarize_flights(delays)
            )
            summaries, _ = run_concurrently(
                store.spark, [materialize_summaries, upsert_codes]
            )
            load_dimensions(
                store,
                references,
                _update_mentions(store, upserts.mentions(summaries), parsed, scratch),
            )
            _load_flights(store, summaries)
            load_facts(store, delays, scratch)

        def count_outcomes() -> dict[str, int]:
            return conform.summarise_load(validated).first().asDict()

        *_, counts = run_concurrently(
            store.spark,
            [load_tables, partial(quarantine, store, validated), count_outcomes],
        )
    store.notes["last_load"] = counts
    log.info("loaded %s into %s: %s", raw_store.folder, store.folder, counts)
    return store


def validate_feed(
    documents: DataFrame, feed: str, collections: Collections = DEFAULT_COLLECTIONS
) -> DataFrame:
    """Parse and validate a feed's documents, adding `feed` and `collection` columns."""
    validate = (
        conform.validate_delays if feed == "delays" else conform.validate_references
    )
    return validate(documents).withColumns(
        {"feed": F.lit(feed), "collection": F.lit(collections.name(feed))}
    )


def validate_collections(
    raw_store: Store,
    collections: Collections = DEFAULT_COLLECTIONS,
    feeds: Sequence[str] = LOADED_FEEDS,
) -> dict[str, DataFrame]:
    return {
        feed: validate_feed(raw_store.read(collections.table(feed)), feed, collections)
        for feed in feeds
    }


def keep_parsed(judged: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize the documents so they are parsed only once. Only rejected rows retain their raw JSON."""
    rejected_json = F.when(F.col("outcome") == "rejected", F.col("doc"))
    return scratch.keep(
        judged.withColumn("doc", rejected_json).drop("field_orders", "last_record")
    )


def quarantine(store: Store, judged: DataFrame) -> None:
    """Quarantine each rejected document version once, with its full content and rejection reason."""
    rejected = conform.rejected_rows(judged).select("collection", *QUARANTINED_COLUMNS)
    fingerprint = F.sha2(
        F.to_json(
            F.struct("collection", "doc_id", F.unix_micros("collected_at"), "doc")
        ),
        256,
    )
    store.append(
        QUARANTINE,
        store.unseen(QUARANTINE, rejected.withColumn("fingerprint", fingerprint)),
    )


def _update_mentions(
    store: Store, incoming: DataFrame, reloaded: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge the `incoming` mentions from the `reloaded` documents into the stored mentions.

    A patched document usually supersedes its previous version. If it does not (the patch arrived late or removed the
    code) and that version was a dimension member's latest mention, the member is recomputed from `DOCUMENT_CODES`.
    """
    if not store.has(MENTIONS):
        return store.replace(MENTIONS, incoming)
    existing = store.read(MENTIONS).drop("n_mentions")
    retracted = scratch.keep(
        upserts.find_retracted_members(existing, incoming, reloaded)
    )
    # A previous version can have the same rank as the current one; break ties in favour of the current one.
    existing = existing.join(
        incoming, [*upserts.MEMBER_KEY, "last_mention"], "left_anti"
    )
    if not retracted.isEmpty():
        recomputed = upserts.mentions(store.read(DOCUMENT_CODES)).join(
            retracted, upserts.MEMBER_KEY, "left_semi"
        )
        existing = union_all(
            [
                existing.join(retracted, upserts.MEMBER_KEY, "left_anti"),
                recomputed.drop("n_mentions"),
            ]
        )
    return store.replace(MENTIONS, upserts.merge_mentions(incoming, existing))


def load_dimensions(
    store: Store, judged: dict[str, DataFrame], mentions: DataFrame
) -> None:
    """Upsert each reference feed in `judged` into its dimension, followed by the members inferred from `mentions`."""
    members = upserts.infer_dimension_members(mentions)

    def load_dimension(feed: str) -> None:
        kind, table = DIMENSIONS[feed]
        references = upserts.select_loadable_rows(judged[feed])
        inferred = members.filter(F.col("kind") == kind)
        store.replace(
            table,
            upserts.upsert_dimension(
                store.read(table), references, inferred, store.max_id(table)
            ),
        )

    run_concurrently(store.spark, [partial(load_dimension, feed) for feed in judged])


def load_members_and_flights(
    store: Store, judged: dict[str, DataFrame], delays: DataFrame, scratch: Scratch
) -> None:
    """Upsert airports and airlines, then insert any flights in `delays` that are missing from the warehouse."""
    summaries = scratch.keep(upserts.summarize_flights(delays))
    load_dimensions(store, judged, upserts.mentions(summaries))
    _load_flights(store, summaries)


def _load_flights(store: Store, summaries: DataFrame) -> None:
    store.append(
        FLIGHTS,
        upserts.new_flights(
            summaries,
            read_warehouse_from_store(store, periods=()),
            store.max_id(FLIGHTS),
        ),
    )


def load_facts(store: Store, delays: DataFrame, scratch: Scratch) -> DataFrame:
    """Upsert new or changed facts and return the full `classify_fact_changes` result. Flights must be loaded first."""
    latest_facts = scratch.keep(
        upserts.get_latest_facts(
            upserts.resolve_flight_ids(
                delays, read_warehouse_from_store(store, periods=())
            )
        )
    )
    changes = upserts.classify_fact_changes(
        latest_facts, store.matching(FLIGHT_DELAYS, latest_facts, upserts.FACT_KEY)
    )
    store.upsert(
        FLIGHT_DELAYS, upserts.get_facts_to_upsert(changes, store.max_id(FLIGHT_DELAYS))
    )
    return changes


def _claim_pending_delays(raw_store: Store, store: Store, table: Table) -> DataFrame:
    """Return the pending delay documents (all of them on the first run) and advance the high-water mark in `store`."""
    source_key = f"{raw_store.identity}/{table.name}"
    high_water_mark = store.notes.get("loaded", {}).get(source_key)
    store.notes["loaded"] = {source_key: raw_store.write_count(table)}
    if not high_water_mark:
        return raw_store.read(table)
    return raw_store.matching(
        table,
        raw_store.written_after(table, high_water_mark),
        ["flight_iata"],
        departs=table.instant(),
    )
