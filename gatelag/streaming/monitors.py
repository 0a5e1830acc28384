"""Streaming monitors for the feeds and facts. Each maintains its tables in a separate output directory.

Monitors that would double-count a duplicate reply track processed records in a narrow deduplication table. That
table is committed atomically with the result, which also makes micro-batch replays idempotent.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.frames import repartition_small_scan, union_all
from gatelag.operators import departures, discovery, monitoring, trends
from gatelag.operators import replies as R
from gatelag.running import run_concurrently
from gatelag.schemas import Warehouse
from gatelag.sources.raw import scheduled_departure
from gatelag.sources.scratch import Scratch
from gatelag.sources.store import Store, Table
from gatelag.streaming.batches import keep_current

_REPLY = tuple(R.REPLY_KEY)
_DEPARTURE = tuple(departures.DEPARTURE)

REPLY_OUTCOMES = Table("reply_outcomes", key=_REPLY, dated_by="collected_at")
FEED_HEALTH = Table(
    "feed_health", key=("feed", "window_start"), dated_by="window_start"
)

ALERT_STATES = Table("alert_states", key=_DEPARTURE, dated_by=scheduled_departure)
ALERTS = Table("alerts", key=_DEPARTURE, dated_by=scheduled_departure)

AIRPORT_WINDOWS = Table(
    "airport_windows", key=("airport", "window_start"), dated_by="window_start"
)

SEEN_POLLS = Table("seen_polls", key=_REPLY, dated_by="collected_at")
AIRLINE_REPLIES = Table("airline_replies", key=_REPLY, dated_by="collected_at")
AIRLINE_SIGHTINGS = Table("airline_sightings")
FETCH_QUEUE = Table("fetch_queue")

SIGHTINGS = Table("sightings", key=(*_REPLY, "pos"), dated_by="collected_at")
MATCHES = Table("matches", dated_by="collected_at")


def _merge_and_upsert(
    store: Store,
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge `df` with the stored rows that share its keys, then upsert and return the result."""
    if store.has(table):
        df = merge_fn(df.unionByName(store.matching(table, df, table.key)))
    return store.upsert(table, df)


def start_feed_health(
    replies: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    every: timedelta | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain `FEED_HEALTH`: reply, failure and quota error counts per feed and 30-minute window."""

    def process_batch(batch_df: DataFrame, store: Store, scratch: Scratch) -> None:
        outcomes_df = scratch.keep(
            monitoring.reply_outcomes(repartition_small_scan(batch_df, *_REPLY))
        )
        new_outcomes_df = store.append(
            REPLY_OUTCOMES, store.unseen(REPLY_OUTCOMES, outcomes_df)
        )
        _merge_and_upsert(
            store,
            FEED_HEALTH,
            monitoring.feed_health(new_outcomes_df),
            monitoring.add_health,
        )

    return keep_current(
        replies, process_batch, output_dir, checkpoint_dir, every, period
    )


def start_delay_alerts(
    replies: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    threshold: int = departures.ALERT_MINUTES,
    every: timedelta | None = None,
    period: str = "month",
) -> StreamingQuery:
    """Maintain `ALERTS`: one row per departure whose reported delay has reached the threshold."""

    def process_batch(batch_df: DataFrame, store: Store, scratch: Scratch) -> None:
        states_df = scratch.keep(
            departures.alert_states(
                departures.delay_reports(repartition_small_scan(batch_df, *_REPLY)),
                threshold,
            )
        )
        states_df = _merge_and_upsert(
            store, ALERT_STATES, states_df, departures.merge_alert_states
        )
        store.upsert(ALERTS, departures.delay_alerts(states_df, threshold))

    return keep_current(
        replies, process_batch, output_dir, checkpoint_dir, every, period
    )


def start_airport_windows(
    facts: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    checkpoint_dir: str,
    *,
    every: timedelta | None = None,
    period: str = "month",
) -> StreamingQuery:
    """Maintain `AIRPORT_WINDOWS`: delay aggregates per airport over a three-hour sliding window.

    Spark's state store holds the totals, one entry per airport and hour, and emits those updated by each micro-batch.
    """

    def process_batch(batch_df: DataFrame, store: Store, scratch: Scratch) -> None:
        store.upsert(AIRPORT_WINDOWS, batch_df)

    windows_df = trends.airport_delay_windows(facts, warehouse)
    return keep_current(
        windows_df, process_batch, output_dir, checkpoint_dir, every, period, "update"
    )


def start_fetch_queue(
    replies: DataFrame,
    airlines_raw: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    every: timedelta | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Maintain `FETCH_QUEUE`: airlines that appear in the feeds but have no reference document or reply."""

    def process_batch(batch_df: DataFrame, store: Store, scratch: Scratch) -> None:
        def update_airline_counts() -> None:
            polls_df = scratch.keep(
                discovery.extract_raw_airline_codes(
                    repartition_small_scan(batch_df, *_REPLY)
                )
            )
            counts_df = discovery.count_airlines(
                store.append(SEEN_POLLS, store.unseen(SEEN_POLLS, polls_df))
            )
            if store.has(AIRLINE_SIGHTINGS):
                counts_df = discovery.merge_airline_counts(
                    counts_df.unionByName(store.read(AIRLINE_SIGHTINGS))
                )
            store.replace(AIRLINE_SIGHTINGS, counts_df)

        def append_airline_replies() -> None:
            airline_replies_df = R.reference_replies(
                R.filter_by_feeds(batch_df, "airlines")
            ).drop("doc")
            store.append(
                AIRLINE_REPLIES, store.unseen(AIRLINE_REPLIES, airline_replies_df)
            )

        run_concurrently(store.spark, [update_airline_counts, append_airline_replies])
        queue_df = discovery.fetch_queue(
            store.read(AIRLINE_SIGHTINGS), store.read(AIRLINE_REPLIES), airlines_raw
        )
        store.replace(FETCH_QUEUE, queue_df)

    return keep_current(
        replies, process_batch, output_dir, checkpoint_dir, every, period
    )


def start_matching_feeds(
    replies: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    every: timedelta | None = None,
    period: str = "day",
) -> StreamingQuery:
    """Join delay reports to flight observations, appending each pair to `MATCHES` once, when both have arrived."""

    def process_batch(batch_df: DataFrame, store: Store, scratch: Scratch) -> None:
        incoming_df = scratch.keep(
            departures.sightings(repartition_small_scan(batch_df, *_REPLY))
        )
        existing_df = incoming_df.limit(0)
        if store.has(SIGHTINGS):
            collected_at = F.col("collected_at")
            tolerance = timedelta(seconds=departures.MATCH_SECONDS)
            bounds_df = incoming_df.select(
                F.explode(
                    F.array(collected_at - tolerance, collected_at + tolerance)
                ).alias("collected_at")
            )
            existing_df = store.read(SIGHTINGS, store.periods_of(SIGHTINGS, bounds_df))
        new_df = store.append(SIGHTINGS, store.unseen(SIGHTINGS, incoming_df))
        new_matches = [
            departures.match_feeds(new_df, existing_df.unionByName(new_df)),
            departures.match_feeds(existing_df, new_df),
        ]
        store.append(MATCHES, union_all(new_matches))

    return keep_current(
        replies, process_batch, output_dir, checkpoint_dir, every, period
    )
