"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gatelag import schemas

START_TIME = datetime(2025, 12, 28, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_response(
    request_no: int,
    feed: str,
    body,
    *,
    run_id=1,
    key="AAA",
    status=200,
    minute: float | None = None,
) -> dict:
    """Build an API response row. A list is wrapped in `response`, a dict is the whole body, and a string is used as is."""
    body = {"response": body} if isinstance(body, list) else body
    return {
        "run_id": run_id,
        "request_no": request_no,
        "feed": feed,
        "request_key": key,
        "http_status": status,
        "collected_at": at(request_no if minute is None else minute),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_document(
    doc_id: int, doc: dict | str, minute: float | None = None, **lineage
) -> dict:
    text = doc if isinstance(doc, str) else json.dumps(doc)
    return {
        "doc_id": doc_id,
        "doc": text,
        "collected_at": None if minute is None else at(minute),
        **lineage,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a dict or a short tuple are null."""
    schema = schemas.BY_TABLE[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.BY_TABLE[table_name]
    )


def write_dataset(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the given tables as Parquet, along with an empty table for every other known schema."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.BY_TABLE:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, table_name: str, rows: Iterable[dict | tuple]
) -> str:
    """Atomically add a file to a landing directory, so a running stream never reads a partial file."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), landing_dir / "_arriving")
    (landing_dir / "_arriving").rename(
        landing_dir / f"part-{len(list(landing_dir.iterdir())):04d}.parquet"
    )
    return str(landing_dir)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_as_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.BY_TABLE:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def _normalize_row(row: dict) -> dict:
    """Canonicalize the JSON in `doc` and convert timestamps to UTC. JSON floats stay distinct from integers."""
    if isinstance(row.get("doc"), str):
        row = row | {"doc": json.dumps(json.loads(row["doc"]), sort_keys=True)}
    return {
        name: value.astimezone(UTC) if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def _sort_key(row: dict) -> tuple:
    ordered_values = [row[name] for name in sorted(row)]
    non_float_values = [
        str(value) for value in ordered_values if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in ordered_values if isinstance(value, float)
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, as summation order can vary."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
