"""Tests for the table store, scratch storage, run locking and retries."""

import time
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from gatelag.functions import frames
from gatelag.plans.load import create_warehouse
from gatelag.running import Retries, RunInProgressError, only_run
from gatelag.sources.files import OwnedTempDir
from gatelag.sources.scratch import Scratch, get_checkpoint_dir
from gatelag.sources.store import Store
from gatelag.sources.warehouse import (
    AIRPORTS,
    FLIGHT_DELAYS,
    TABLES,
    read_facts_between,
    read_warehouse,
)
from tests.support import at, table, values, write_dataset

MINUTES_PER_DAY = 24 * 60


def facts(spark, *rows):
    """Build a flight_delays DataFrame from (ID, status, days since the base timestamp) tuples."""
    return table(
        spark,
        "flight_delays",
        [
            (row_id, 1, status, at(day * MINUTES_PER_DAY))
            for row_id, status, day in rows
        ],
    )


def get_statuses(df):
    return values(df, "delay_id", "status")


@pytest.mark.parametrize("words", [1, frames.SIEVE_WORDS])
def test_bloom_prefilter_has_no_false_negatives_regardless_of_size(
    spark, monkeypatch, words
):
    for name, value in {
        "SMALLEST_SIFTED_BYTES": 0,
        "SIFTED_PER_KEY_BYTE": 0,
        "SIEVE_WORDS": words,
    }.items():
        monkeypatch.setattr(frames, name, value)
    stored_df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = stored_df.filter("id % 250 = 0").selectExpr("int(key) AS key")
    candidate_ids = [
        row.id
        for row in frames.prefilter_by_keys(
            stored_df, keys_df.union(keys_df), ["key"]
        ).collect()
    ]
    assert set(range(0, 5000, 250)) <= set(candidate_ids) and len(candidate_ids) == len(
        set(candidate_ids)
    ) < (2500 if words == 1 else 25)


def test_multi_day_lookup_prefilters_rows_and_limits_range_comparisons(
    spark, tmp_path, monkeypatch
):
    for name in ("SMALLEST_SIFTED_BYTES", "SIFTED_PER_KEY_BYTE"):
        monkeypatch.setattr(frames, name, 0)
    store = Store(spark, tmp_path)
    store.append(FLIGHT_DELAYS, facts(spark, *((n, "old", n / 2) for n in range(60))))
    store.upsert(FLIGHT_DELAYS, facts(spark, (40, "new", 20)))
    matched_df = store.matching(
        FLIGHT_DELAYS,
        facts(spark, *((None, None, day) for day in range(30))),
        ["dep_time_utc"],
    )
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3 and "bit_or" in plan
    assert get_statuses(matched_df) == [
        (n, "new" if n == 40 else "old") for n in range(0, 60, 2)
    ]


@pytest.mark.parametrize("words", [1, frames.SIEVE_WORDS])
def test_rows_without_an_update_bypass_the_join(spark, tmp_path, monkeypatch, words):
    for name, value in {
        "SMALLEST_SIFTED_BYTES": 0,
        "SIFTED_PER_KEY_BYTE": 0,
        "SIEVE_WORDS": words,
    }.items():
        monkeypatch.setattr(frames, name, value)
    store = Store(spark, tmp_path)
    ids = [None, 1, *range(1, 300)]
    store.append(FLIGHT_DELAYS, facts(spark, *((n, "old", 0) for n in ids)))
    store.upsert(
        FLIGHT_DELAYS, facts(spark, *((n, "new", 0) for n in range(10, 300, 10)))
    )
    merged_df = store.read(FLIGHT_DELAYS)
    assert "bit_or" in merged_df._jdf.queryExecution().executedPlan().toString()
    assert all(path.endswith(".zstd.parquet") for path in merged_df.inputFiles())
    assert get_statuses(merged_df) == [
        (n, "new" if n in range(10, 300, 10) else "old") for n in ids
    ]


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.append(FLIGHT_DELAYS, facts(spark, (1, "a", 0)))
    store.append(AIRPORTS, table(spark, "airports", [(1, "AAA")]))
    assert all(df.isEmpty() for df in read_warehouse(spark, tmp_path))
    store.commit()
    assert [df.count() for df in read_warehouse(spark, tmp_path)] == [1, 0, 0, 1]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upserts_keep_latest_row_and_preserve_snapshot_isolation(spark, tmp_path):
    store = Store(spark, tmp_path, period="month")
    store.upsert(
        FLIGHT_DELAYS, facts(spark, (1, "old", 0), (2, "old", 0), (3, "old", -40))
    )
    snapshot_df = store.commit().read(FLIGHT_DELAYS)
    for step in range(4):
        store = Store(spark, tmp_path)
        store.compact(FLIGHT_DELAYS, most_folders=3)
        store.upsert(
            FLIGHT_DELAYS, facts(spark, (1, f"v{step}", 0), (10 + step, "new", 1))
        )
        inserted = [(10 + n, "new") for n in range(step + 1)]
        assert get_statuses(store.read(FLIGHT_DELAYS)) == [
            (1, f"v{step}"),
            (2, "old"),
            (3, "old"),
            *inserted,
        ]
        assert store.max_id(FLIGHT_DELAYS) == 10 + step
        store.commit()
    assert len(store.current_folders()) <= 3 + 1
    assert get_statuses(snapshot_df) == [(1, "old"), (2, "old"), (3, "old")]
    last_write_df = store.written_after(
        FLIGHT_DELAYS, store.write_count(FLIGHT_DELAYS) - 1
    )
    assert get_statuses(last_write_df) == [(1, "v3"), (13, "new")]


@pytest.mark.parametrize(("period", "n_files"), [("month", 1), ("day", 2)])
def test_reading_facts_by_departure_date_prunes_partitions(
    spark, tmp_path, period, n_files
):
    store = Store(spark, tmp_path, period=period)
    store.append(
        FLIGHT_DELAYS,
        facts(
            spark, (1, "", -40), (2, "", -0.001), (3, "", 0), (4, "", 1.999), (5, "", 2)
        ),
    )
    filtered_df = read_facts_between(store, date(2025, 12, 28), date(2025, 12, 29))
    assert values(filtered_df, "delay_id") == [(3,), (4,)]
    assert len(filtered_df.inputFiles()) == n_files


def test_create_warehouse_does_not_overwrite_existing_data(spark, tmp_path):
    create_warehouse(
        spark,
        tmp_path / "warehouse",
        seed=write_dataset(tmp_path / "first", airports=[(1, "AAA")]),
    )
    store = create_warehouse(
        spark,
        tmp_path / "warehouse",
        seed=write_dataset(tmp_path / "other", airports=[(2, "B")]),
    )
    assert store.version == 1
    assert values(store.read(AIRPORTS), "iata_code") == [("AAA",)]


def test_new_warehouse_has_empty_tables_with_expected_schemas(spark, tmp_path):
    store = create_warehouse(spark, tmp_path)
    assert [(store.read(t).schema, store.read(t).count()) for t in TABLES] == [
        (t.schema, 0) for t in TABLES
    ]


def test_read_warehouse_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warehouse(spark, tmp_path / "absent")


def test_scratch_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path("").startswith(get_checkpoint_dir(spark))
        scratch_dir = Path(scratch.path("").removeprefix("file:"))
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert scratch_dir.parent.exists()


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    staging_dir = OwnedTempDir(spark, tmp_path, "draft")
    target = staging_dir.parent() / "note.json"
    for name in ("first", "second"):
        (staging_dir / name).create_json({"name": name})
    staging_dir.move("first", target)
    with pytest.raises(FileExistsError):
        staging_dir.move("second", target)
    staging_dir.remove()
    assert target.read_json() == {"name": "first"}


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.alone
def test_run_lock_stays_exclusive_beyond_initial_lease(spark, tmp_path):
    lease = timedelta(seconds=2)
    with only_run(spark, tmp_path, lease):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), only_run(spark, tmp_path, lease):
            pass
    with only_run(spark, tmp_path, lease):
        pass


def test_expired_lock_marker_is_ignored_but_not_deleted(spark, tmp_path):
    marker = tmp_path / "_running" / "run-killed"
    marker.mkdir(parents=True)
    time.sleep(1.1)
    with only_run(spark, tmp_path, timedelta(seconds=1)):
        pass
    assert marker.exists()


def test_retries_are_limited():
    attempts = []

    def fail_twice():
        attempts.append(1)
        if len(attempts) <= 2:
            raise OSError("made-up failure")
        return "done"

    with pytest.raises(OSError):
        Retries(1).run(fail_twice)
    attempts.clear()
    assert Retries(2).run(fail_twice) == "done"
