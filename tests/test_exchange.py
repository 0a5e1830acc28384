"""Tests for JSON Lines export and import. The malformed lines are synthetic test data."""

import json

import pytest

from gatelag.plans.exchange import DuplicateIdError, run_export, run_import
from gatelag.schemas import Warehouse
from gatelag.sources.json_lines import from_lines, to_lines
from gatelag.sources.raw import Collections, scan_raw_documents
from gatelag.sources.store import Store
from tests.support import at, make_document, table, values


def test_round_trip_preserves_document_text(spark):
    raw_json = '{"b":-65.00,"a":null,"c":{"é":[1e2,12345678901234567890123456789012345678901]},"d":"x\\ny"}'
    cases = {
        raw_json: raw_json,
        ' {\n"a":\t1}\r\n': '{ "a": 1}',
        '{"_id":"mine","a":{"_metadata":1}}': '{"a":{"_metadata":1}}',
        **dict.fromkeys(["{}", "{ }", "[1]", '{"a":', ""], "{}"),
    }
    documents = [
        make_document(2**62 + n, doc, 0.0000001 * n, airport='}"{', source=None)
        for n, doc in enumerate(cases)
    ]
    lines_df = to_lines(table(spark, "delays_raw", documents))
    assert [json.loads(line)["_id"] for (line,) in values(lines_df)] == [
        row["doc_id"] for row in documents
    ]
    assert values(
        from_lines(lines_df), "doc_id", "airport", "collected_at", "source", "doc"
    ) == [
        (row["doc_id"], row["airport"], row["collected_at"], None, cases[row["doc"]])
        for row in documents
    ]


def test_import_reads_external_lines_and_quarantines_malformed_ones(spark, tmp_path):
    collections = Collections(delays="late_flights")
    Store(spark, tmp_path / "raw").commit()
    run_export(spark, tmp_path / "raw", tmp_path / "export", collections)
    external_lines = [
        '{"a": 1, "_metadata": {"collected_at": "2025-12-28 01:00+01:00"}, "_id": 4}',
        '{"_id":{"$oid":"6950730011223344550000ff"},"_metadata":{"collected_at":{"$date":"2025-12-28T00:01:00Z"}}}',
    ]
    malformed_lines = ['{"_id":5,"a"', "[1]", '{"a":1}']
    (tmp_path / "export" / "late_flights" / "more.json").write_text(
        "\n".join(malformed_lines + external_lines)
    )
    run_import(spark, tmp_path / "export", tmp_path / "data", collections)
    imported_df = scan_raw_documents(spark, tmp_path / "data", "delays", collections)
    expected = [(4, at(0), '{"a":1}'), (0x6950730050000FF, at(1), "{}")]
    assert values(imported_df, "doc_id", "collected_at", "doc") == expected
    quarantined_df = spark.read.parquet(
        str(tmp_path / "data" / "late_flights_unreadable.parquet")
    )
    assert values(quarantined_df) == sorted((line,) for line in malformed_lines)


def test_import_rejects_colliding_object_ids(spark, tmp_path):
    Store(spark, tmp_path / "raw").commit()
    run_export(spark, tmp_path / "raw", tmp_path / "export")
    lines = [
        json.dumps({"_id": {"$oid": f"69507300{hex_digit * 9}50000ff"}})
        for hex_digit in "ab"
    ]
    (tmp_path / "export" / "delays_raw" / "more.json").write_text("\n".join(lines))
    with pytest.raises(DuplicateIdError, match="delays_raw"):
        run_import(spark, tmp_path / "export", tmp_path / "data")


def warehouse(spark, **tables) -> Warehouse:
    return Warehouse(
        *(table(spark, name, tables.get(name, [])) for name in Warehouse._fields)
    )
