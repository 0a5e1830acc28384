"""Parquet tables with atomic multi-table commits.

Parquet supports neither row updates nor atomic replacement of multiple directories. A job therefore writes new
and changed rows to new directories, then commits a small manifest listing every table's current directories.
Readers see all of a job's changes or none, a failed job needs no recovery, and nothing is overwritten or deleted.
"""

import copy
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gatelag.functions.frames import (
    join_null_safe,
    create_literal_df,
    prefilter_by_keys,
    union_all,
    anti_join,
)
from gatelag.functions.times import utc_date
from gatelag.session import configure
from gatelag.sources.datasets import table_path
from gatelag.sources.files import CommitLog, Location

UNDATED_PERIOD = "undated"
PERIOD_LENGTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}

DEFAULT_PERIOD = "day"

# `Store.compact` rewrites a partition into a single directory once it has this many.
MAX_FOLDERS_PER_PERIOD = 48

# Each row is checked against all of its scan's range predicates, so `Store.matching` caps the partitions per scan.
PERIODS_PER_SCAN = 12

Periods = Collection[str] | None


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    `key` is the primary key. `dated_by` is the partitioning timestamp, given as a column name or a function that
    builds the expression; it must never change for a key. `from_seed` adds columns missing from the seed dataset.
    Files are sorted by `sorted_by` (default: `dated_by`, if it is a column name) so lookups can skip row groups.
    If `schema` is omitted, the table uses the schema of the DataFrame written to it.
    """

    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    dated_by: str | Callable[[], Column] | None = None
    from_seed: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    @property
    def sort_column(self) -> str | None:
        return self.sorted_by or (
            self.dated_by if isinstance(self.dated_by, str) else None
        )

    @property
    def id_column(self) -> str:
        (col_name,) = self.key
        return col_name

    def instant(self) -> Column:
        return (
            F.col(self.dated_by) if isinstance(self.dated_by, str) else self.dated_by()
        )


def _is_null_or_in_ranges(
    col_name: str, data_type: DataType, ranges: Sequence[Row]
) -> Column:
    """Test whether a column is null or within any range. Uses a balanced OR tree to support many ranges."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return _is_null_or_in_ranges(
            col_name, data_type, ranges[:mid]
        ) | _is_null_or_in_ranges(col_name, data_type, ranges[mid:])
    lower, upper = (
        F.lit(ranges[0][bound] if ranges else None).cast(data_type)
        for bound in ("least", "greatest")
    )
    return F.isnull(col_name) | F.col(col_name).between(lower, upper)


class Store:
    """The latest committed snapshot of the tables in `base_dir`, plus changes made through this instance.

    A table that has never been written is read from the `seed` dataset (default: `base_dir`), or is empty if absent.
    `period` is the partition granularity, 'month' or 'day'. Both are fixed by the first commit. For methods that
    take `periods`, None selects all partitions. Different tables may be written from different threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        seed: str | None = None,
        period: str = DEFAULT_PERIOD,
    ):
        if period not in PERIOD_LENGTHS:
            raise ValueError(
                f"period must be one of {sorted(PERIOD_LENGTHS)}, not {period!r}"
            )
        self.spark = configure(spark)
        self.folder = str(base_dir)
        self._log = CommitLog(spark, self.folder)
        self._numbered: dict[str, Table] = {}
        self.version = self._log.latest_version()
        if self.version:
            self._state = self._log.read(self.version)
        elif seed and not Location(spark, seed).exists():
            raise FileNotFoundError(f"no dataset at {seed}")
        else:
            seed = seed and str(seed)
            self._state = {
                "identity": uuid.uuid4().hex,
                "period": period,
                "seed": seed,
                "tables": {},
                "notes": {},
            }

    @property
    def identity(self) -> str:
        """Unique store ID. It survives directory moves and differs for a new store at the same path."""
        return self._state["identity"]

    @property
    def period(self) -> str:
        return self._state["period"]

    @property
    def notes(self) -> dict:
        """JSON-serializable job metadata that is committed along with the tables."""
        return self._state["notes"]

    def as_of(self, version: int) -> "Store":
        """Return a snapshot at an earlier commit, for reading only. Version 0 is the seed."""
        snapshot = copy.copy(self)
        snapshot._state = (
            self._log.read(version) if version else self._state | {"tables": {}}
        )
        return snapshot

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def read(self, table: Table, periods: Periods = None) -> DataFrame:
        """Read the table, pruning to `periods` where possible. Only partitions with updates require a join."""
        if not self.has(table):
            return self._read_seed(table)
        parts = [
            part
            for part in self._parts(table)
            if periods is None or part["period"] in periods
        ]
        updated_periods = {part["period"] for part in parts if part["updates"]}
        append_only_df = self._scan(
            table, (part for part in parts if part["period"] not in updated_periods)
        )
        if not updated_periods:
            return append_only_df
        base_df = self._scan(
            table,
            (
                part
                for part in parts
                if part["period"] in updated_periods and not part["updates"]
            ),
        )
        updates_df = self._scan(table, (part for part in parts if part["updates"]))
        updates_df = updates_df.withColumn("_file", F.col("_metadata.file_path"))
        latest_files_df = updates_df.groupBy(*table.key).agg(
            F.max("_file").alias("_file")
        )
        latest_updates_df = updates_df.join(
            latest_files_df, [*table.key, "_file"], "left_semi"
        ).drop("_file")
        return union_all(
            [
                append_only_df,
                anti_join(base_df, updates_df, table.key),
                latest_updates_df,
            ]
        )

    def write_count(self, table: Table) -> int:
        return self._state["tables"][table.name]["writes"] if self.has(table) else 0

    def written_after(self, table: Table, write_count: int) -> DataFrame:
        """Return all rows changed since `write_count`. May also include superseded and unchanged rows."""
        return self._scan(
            table, (part for part in self._parts(table) if part["write"] > write_count)
        )

    def only_grew_after(self, table: Table, write_count: int) -> bool:
        """Check that the table reached `write_count` and was not replaced since, so `written_after` covers all changes."""
        return (
            0 < write_count <= self.write_count(table)
            and self._entry(table).get("replaced", 0) <= write_count
        )

    def periods_written_after(self, table: Table, write_count: int) -> set[str]:
        return {
            part["period"] for part in self._parts(table) if part["write"] > write_count
        }

    def max_id(self, table: Table) -> int:
        """Return the maximum ID so far, or 0. Only rows written since the last call are scanned.

        For time-partitioned tables, `commit` refreshes the value so the next run need not scan this run's partitions.
        """
        entry = self._entry(table)
        current_max, cached_write_count = entry.get("max_id", (0, 0))
        if not entry or self.periods_written_after(table, cached_write_count):
            df = (
                self.written_after(table, cached_write_count)
                if entry
                else self.read(table)
            )
            current_max = max(
                current_max, df.agg(F.max(table.id_column)).first()[0] or 0
            )
        entry["max_id"] = (current_max, self.write_count(table))
        if table.dated_by:
            self._numbered[table.name] = table
        return current_max

    def periods_of(self, table: Table, df: DataFrame) -> Periods:
        """Return the partitions `df` maps to, or None (all) without evaluating `df` if there are none to prune."""
        if not (self.has(table) and table.dated_by):
            return None
        return set(df.agg(F.collect_set(self.period_of(table))).first()[0])

    def matching(
        self,
        table: Table,
        lookup_df: DataFrame,
        key: Sequence[str],
        **derived_cols: Column,
    ) -> DataFrame:
        """Return the stored rows that match `lookup_df` on the `key` columns and `derived_cols`.

        The combined join key must determine the partition and never change for a row. Only the partitions of `lookup_df`
        are read, their sort column ranges are pushed down, and row versions are resolved among the matches only.
        """
        keys_df, key = lookup_df.withColumns(derived_cols).select(
            *key, *derived_cols
        ).distinct(), [*key, *derived_cols]
        if not self.has(table):
            return join_null_safe(
                self.read(table).withColumns(derived_cols), keys_df, key, "left_semi"
            ).drop(*derived_cols)
        range_col = F.col(table.sort_column) if table.sort_column in key else F.lit("")
        bounds = F.min(range_col).cast("string").alias("least"), F.max(range_col).cast(
            "string"
        ).alias("greatest")
        ranges = (
            lookup_df.groupBy(self.period_of(table).alias("period"))
            .agg(*bounds)
            .collect()
        )
        periods = {row.period for row in ranges}
        parts = [part for part in self._parts(table) if part["period"] in periods]
        has_updates = any(part["updates"] for part in parts)

        def scan_ranges(batch_ranges: Sequence[Row]) -> DataFrame:
            batch_periods = {row.period for row in batch_ranges}
            scanned_df = self._scan(
                table, (part for part in parts if part["period"] in batch_periods)
            )
            if has_updates:
                scanned_df = scanned_df.withColumn(
                    "_file", F.col("_metadata.file_path")
                )
            if table.sort_column in key:
                scanned_df = scanned_df.filter(
                    _is_null_or_in_ranges(
                        table.sort_column,
                        scanned_df.schema[table.sort_column].dataType,
                        batch_ranges,
                    )
                )
            return scanned_df

        use_range_filter = table.sort_column in key and ranges
        stored_df = union_all(
            map(
                scan_ranges,
                (
                    batched(sorted(ranges), PERIODS_PER_SCAN)
                    if use_range_filter
                    else [ranges]
                ),
            )
        )
        matched_df = join_null_safe(
            prefilter_by_keys(stored_df.withColumns(derived_cols), keys_df, key),
            keys_df,
            key,
            "left_semi",
        ).drop(*derived_cols)
        if not has_updates:
            return matched_df
        version_rank = F.row_number().over(
            Window.partitionBy(*table.key).orderBy(F.desc("_file"))
        )
        return (
            matched_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "_file")
        )

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Deduplicate `df` and drop keys already written to the table. Rows with the same key must be identical."""
        deduplicated_df = df.dropDuplicates(list(table.key))
        if not self.has(table):
            return deduplicated_df
        existing_keys_df = self.read(table, self.periods_of(table, df)).select(
            *table.key
        )
        return join_null_safe(deduplicated_df, existing_keys_df, table.key, "left_anti")

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, populating it from the seed when available."""
        if not self.has(table):
            self.replace(table, self.read(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`. Like the other write methods, return the written rows."""
        written_df = self._write(table, df, kept=[])
        self._entry(table)["replaced"] = self.write_count(table)
        return written_df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        self._take_over_seed(table)
        return self._write(table, df, self._parts(table))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert rows, replacing stored rows with the same key. Keys in `df` must be unique and non-null."""
        self._take_over_seed(table)
        return self._write(table, df, self._parts(table), updates=True)

    def compact(
        self, table: Table, most_folders: int = MAX_FOLDERS_PER_PERIOD
    ) -> set[str]:
        """Compact and return the partitions with at least `most_folders` directories. Rows are not marked as new."""
        dir_counts = Counter(part["period"] for part in self._parts(table))
        if periods_to_compact := {
            period for period, count in dir_counts.items() if count >= most_folders
        }:
            last_write_by_period = {
                part["period"]: part["write"] for part in self._parts(table)
            }
            retained_parts = [
                part
                for part in self._parts(table)
                if part["period"] not in periods_to_compact
            ]
            self._write(table, self.read(table, periods_to_compact), retained_parts)
            for part in self._parts(table)[len(retained_parts) :]:
                part["write"] = last_write_by_period[part["period"]]
        return periods_to_compact

    def commit(self) -> "Store":
        """Commit pending changes. Fails if another run has committed since this instance was created."""
        for table in self._numbered.values():
            self.max_id(table)
        self._log.write(self.version + 1, self._state)
        self.version += 1
        return self

    def current_folders(self) -> set[str]:
        """Return the active data directories. Others can be deleted once no reader needs an older commit."""
        return {
            part["path"]
            for entry in self._state["tables"].values()
            for part in entry["parts"]
        }

    def period_of(self, table: Table) -> Column:
        if not table.dated_by:
            return F.lit(UNDATED_PERIOD)
        day = utc_date(table.instant()).cast("string")
        return F.coalesce(
            F.substring(day, 1, PERIOD_LENGTHS[self.period]), F.lit(UNDATED_PERIOD)
        )

    def _entry(self, table: Table) -> dict:
        return self._state["tables"].get(table.name, {})

    def _parts(self, table: Table) -> list[dict]:
        return self._entry(table).get("parts", [])

    def _seed_of(self, table: Table) -> Location:
        return Location(
            self.spark, table_path(self._state["seed"] or self.folder, table.name)
        )

    def _read_seed(self, table: Table) -> DataFrame:
        if table.schema is None:
            raise FileNotFoundError(f"{self.folder} has no table {table.name}")
        seed = self._seed_of(table)
        if not seed.exists():
            return create_literal_df(self.spark, [], table.schema)
        df = self.spark.read.schema(table.schema).parquet(seed.uri)
        return table.from_seed(df) if table.from_seed else df

    def _scan(self, table: Table, parts: Iterable[dict]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table.name]["schema"])
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _take_over_seed(self, table: Table) -> None:
        if not self.has(table) and self._seed_of(table).exists():
            self.create(table)

    def _write(
        self, table: Table, df: DataFrame, kept: list[dict], updates: bool = False
    ) -> DataFrame:
        """Write `df` to a new directory, prefixed with the write number so that newer file paths sort last."""
        write_number = self.write_count(table) + 1
        df = df.select(*table.schema.names) if table.schema else df
        paths = self._write_periods(
            table, df, f"{table.name}/{write_number:010d}-{uuid.uuid4().hex[:12]}"
        )
        existing_periods = {part["period"] for part in kept}
        parts = [
            {
                "path": path,
                "period": period,
                "write": write_number,
                "updates": updates and period in existing_periods,
            }
            for period, path in sorted(paths.items())
        ]
        entry = {
            "schema": df.schema.jsonValue(),
            "writes": write_number,
            "parts": kept + parts,
        }
        self._state["tables"][table.name] = self._entry(table) | entry
        return self._scan(table, parts)

    def _write_periods(self, table: Table, df: DataFrame, path: str) -> dict[str, str]:
        """Write `df` partitioned by period and return each partition's path.

        Rebalancing spreads large partitions across tasks and avoids splitting small ones into many files.
        Empty partitions get no directory, so an empty write produces no paths.
        """
        target = Location(self.spark, f"{self.folder}/{path}")
        df = df.withColumn("period", self.period_of(table))
        df = df.hint("rebalance", "period") if table.dated_by else df.hint("rebalance")
        if table.sort_column:
            df = df.sortWithinPartitions("period", table.sort_column)
        df.write.partitionBy("period").parquet(target.uri, compression="zstd")
        partition_dirs = [
            name for name in target.modification_times() if name.startswith("period=")
        ]
        return {
            name.removeprefix("period="): f"{path}/{name}" for name in partition_dirs
        }
