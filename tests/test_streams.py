"""Tests that streaming output matches batch output despite late data, duplicates, restarts and micro-batch replays."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest

from gatelag import schemas
from gatelag.queries import streams_sql
from gatelag.sources.datasets import scan_stream, stream_table, read_table
from gatelag.sources.store import Store
from gatelag.sources.warehouse import read_warehouse
from gatelag.streaming import monitors
from tests.support import assert_matches_sql, at, write_landing_file, table, values


def stream_in_batches(
    spark,
    base_dir: Path,
    table_name: str,
    rows: list,
    start: Callable,
    n_batches: int = 3,
) -> None:
    """Split the rows across several landing files and restart the streaming query for each.

    To simulate a replay, the last file is processed twice: first with a copy of the checkpoint, then with the original.
    """
    batch_size = -(-len(rows) // n_batches)
    for i in range(n_batches):
        landing_dir = write_landing_file(
            base_dir / "landing",
            table_name,
            rows[i * batch_size : (i + 1) * batch_size],
        )
        checkpoints = [base_dir / "checkpoint"]
        if i == n_batches - 1:
            checkpoints.insert(
                0, shutil.copytree(base_dir / "checkpoint", base_dir / "forgotten")
            )
        for checkpoint in checkpoints:
            start(
                scan_stream(spark, landing_dir, schemas.BY_TABLE[table_name]),
                checkpoint,
            ).awaitTermination()


@pytest.mark.parametrize(
    ("start", "published", "sql"),
    [
        (
            monitors.start_feed_health,
            monitors.FEED_HEALTH,
            streams_sql.STREAM_FEED_HEALTH,
        ),
        (monitors.start_delay_alerts, monitors.ALERTS, streams_sql.STREAM_DELAY_ALERTS),
        (
            monitors.start_matching_feeds,
            monitors.MATCHES,
            streams_sql.STREAM_MATCH_FEEDS,
        ),
    ],
    ids=["health", "alerts", "matches"],
)
def test_feed_monitors_match_batch_sql(
    spark, tmp_path, odd_tables, odd_dir, start, published, sql
):
    def start_query(responses_df, checkpoint):
        return start(responses_df, tmp_path / "output", checkpoint)

    stream_in_batches(
        spark, tmp_path, "api_responses", odd_tables["api_responses"], start_query
    )
    assert_matches_sql(
        Store(spark, tmp_path / "output").read(published).drop("collected_at"),
        sql,
        odd_dir,
    )


def test_fetch_queue_matches_batch_sql(spark, tmp_path, odd_tables, odd_dir):
    def start_query(responses_df, checkpoint):
        airlines_df = read_table(spark, odd_dir, "airlines_raw")
        return monitors.start_fetch_queue(
            responses_df, airlines_df, tmp_path / "out", checkpoint
        )

    stream_in_batches(
        spark, tmp_path, "api_responses", odd_tables["api_responses"], start_query
    )
    queue_df = Store(spark, tmp_path / "out").read(monitors.FETCH_QUEUE)
    assert_matches_sql(queue_df, streams_sql.STREAM_AIRLINE_FETCH_QUEUE, odd_dir)


def test_airport_windows_match_batch_sql(spark, tmp_path, odd_tables, odd_dir):
    def start_query(facts_df, checkpoint):
        return monitors.start_airport_windows(
            facts_df, read_warehouse(spark, odd_dir), tmp_path / "out", checkpoint
        )

    stream_in_batches(
        spark, tmp_path, "flight_delays", odd_tables["flight_delays"], start_query
    )
    windows_df = Store(spark, tmp_path / "out").read(monitors.AIRPORT_WINDOWS)
    assert_matches_sql(windows_df, streams_sql.STREAM_AIRPORT_DELAY_WINDOWS, odd_dir)


def test_multi_file_table_streams_in_one_or_many_micro_batches(
    spark, tmp_path, odd_tables, odd_dir
):
    for part in range(3):
        landing_dir = write_landing_file(
            tmp_path / "flight_delays.parquet",
            "flight_delays",
            odd_tables["flight_delays"][part::3],
        )
    streams = {
        3: scan_stream(spark, landing_dir, schemas.FLIGHT_DELAYS, files_per_batch=1),
        1: stream_table(spark, tmp_path, "flight_delays"),
    }
    for n_batches, facts_df in streams.items():
        output_dir = tmp_path / f"output{n_batches}"
        checkpoint = tmp_path / f"checkpoint{n_batches}"
        monitors.start_airport_windows(
            facts_df, read_warehouse(spark, odd_dir), output_dir, checkpoint
        ).awaitTermination()
        store = Store(spark, output_dir)
        assert store.version == n_batches
        assert_matches_sql(
            store.read(monitors.AIRPORT_WINDOWS),
            streams_sql.STREAM_AIRPORT_DELAY_WINDOWS,
            odd_dir,
        )
