"""`Store` table definitions and readers for the four raw collections."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from gatelag import schemas
from gatelag.functions.frames import repartition_small_scan, union_all
from gatelag.functions.times import parse_instant
from gatelag.operators.documents import EVENT_KEY, REFERENCE_KEY, with_key
from gatelag.operators.replies import EVENT_FEEDS, REFERENCE_FEEDS
from gatelag.sources.store import Store, Table

FEEDS = (*EVENT_FEEDS, *REFERENCE_FEEDS)


def get_merge_key(feed: str) -> list[str]:
    return EVENT_KEY if feed in EVENT_FEEDS else REFERENCE_KEY


def scheduled_departure() -> Column:
    """Parse the merge key's departure time, so that all formats of a timestamp map to the same partition."""
    return parse_instant(F.col("dep_time_utc"))


def _with_event_key(documents: DataFrame) -> DataFrame:
    return with_key(repartition_small_scan(documents, "doc_id"), EVENT_KEY)


@dataclass(frozen=True)
class Collections:
    """The collection name for each feed."""

    flights: str = "flights_raw"
    delays: str = "delays_raw"
    airports: str = "airports_raw"
    airlines: str = "airlines_raw"

    def name(self, feed: str) -> str:
        return getattr(self, feed)

    def table(self, feed: str) -> Table:
        """Build a feed's table definition: the document schema plus merge key and record ordering columns."""
        merge_key = get_merge_key(feed)
        schema = schemas.struct(
            *schemas.DOCUMENTS,
            **dict.fromkeys(merge_key, schemas.TEXT),
            first_record=schemas.RECORD_ORDER,
            last_record=schemas.RECORD_ORDER,
            field_orders=MapType(schemas.TEXT, schemas.RECORD_ORDER),
        )
        if feed in EVENT_FEEDS:
            return Table(
                self.name(feed),
                schema,
                ("doc_id",),
                scheduled_departure,
                _with_event_key,
                "dep_time_utc",
            )
        return Table(
            self.name(feed),
            schema,
            ("doc_id",),
            from_seed=partial(with_key, key=merge_key),
        )


DEFAULT_COLLECTIONS = Collections()


def scan_raw_documents(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    collections: Collections = DEFAULT_COLLECTIONS,
) -> DataFrame:
    """Read a feed's full collection from the collector's output directory or from a dataset."""
    return Store(spark, input_dir, seed=input_dir).read(collections.table(feed))


def scan_collections(
    raw_store: Store, collections: Collections = DEFAULT_COLLECTIONS
) -> DataFrame:
    """Union all four collections, adding a `collection` column with each document's collection name."""
    tables = map(collections.table, FEEDS)
    return union_all(
        raw_store.read(table).withColumn("collection", F.lit(table.name))
        for table in tables
    )
