"""Tests for WARC reading and writing. The archives in this module, including the corrupt ones, are synthetic."""

import gzip
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gatelag.llm import warc
from gatelag.sources.scratch import materialize
from tests.llm.support import PAGES, make_df, count_rows_by, with_conflicting_columns


def record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n {record_id}",
        *(f"WARC-Concurrent-To: {target_id}" for target_id in concurrent_ids),
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    nested_warc = record("response", "<inner>", block=b"WARC/1.").decode() * 3
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        nested_warc,
        "\0\r\n\r\n",
        "long " * 1_000_000,
    ]
    rows = [
        (n, f"http://a.example/{n}?q=é#top", markup) for n, markup in enumerate(htmls)
    ]
    rows += [(None, None, "é" * 50), (-9, "a b\r\nWARC-Type: evil", nested_warc)]
    warc.write_archives(
        with_conflicting_columns(make_df(spark, rows + rows[4:6], PAGES)),
        tmp_path / "out",
    )
    captures = materialize(
        warc.assemble_captures(materialize(warc.read_records(spark, tmp_path / "out")))
    )
    result = warc.with_originals(captures).select(
        warc.extract_page_id(F.col("metadata")).alias("page_id"),
        warc.extract_page_id(F.col("original.metadata")).alias("holder"),
        "original.response.payload",
        F.size("requests").alias("requests"),
        "response.error",
    )
    original_ids = {5: 4, None: 4, 6: -9}
    assert Counter(
        (*row[:2], bytes(row[2]), *row[3:]) for row in result.collect()
    ) == Counter(
        (page_id, original_ids.get(page_id, page_id), (markup or "").encode(), 1, None)
        for page_id, _, markup in rows
    )


def test_output_conforms_to_warc_format(spark, tmp_path):
    warc.write_archives(
        make_df(spark, [(n, "http://a.example/p?q", "é" * 60) for n in (1, 2)], PAGES),
        tmp_path / "out",
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part*")
    )
    records = {}
    while remaining:
        raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        length = int(headers["Content-Length"])
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])
        assert headers["WARC-Date"].endswith("Z")
        records[headers["WARC-Type"]], remaining = (
            headers,
            remaining[:length],
        ), remaining[length + 4 :]
    assert records["request"][1] == b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n\r\n"
    assert records["response"][1] == records["revisit"][1] + ("é" * 60).encode()
    assert (
        records["revisit"][0]["WARC-Refers-To"]
        == records["response"][0]["WARC-Record-ID"]
    )
    assert (
        records["revisit"][0]["WARC-Payload-Digest"]
        == f"sha256:{sha256(('é' * 60).encode()).hexdigest()}"
    )


@pytest.mark.parametrize("path_length", [1, 2**24])
def test_each_record_is_a_separate_gzip_member(spark, tmp_path, path_length):
    rows = [
        (n, "http://a.example/" + "p" * (path_length if n == 3 else 1), f"page {n}")
        for n in range(20)
    ]
    warc.write_archives(make_df(spark, rows, PAGES).coalesce(1), tmp_path / "out")
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    record_types = [
        re.findall(rb"WARC/1\.1\r\nWARC-Type: (\w+)", member)
        for member in members
        if member
    ]
    assert record_types == [[b"request"], [b"response"], [b"metadata"]] * len(rows)
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_write_rejects_existing_directory_and_cleans_up_on_failure(spark, tmp_path):
    pages = make_df(spark, [(1, "http://a.example/", "text")], PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, tmp_path)
    failing_pages = materialize(pages).withColumn(
        "page_id", F.when(F.col("page_id") > 0, F.raise_error(F.lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        warc.write_archives(
            failing_pages.withColumn("page_id", F.col("page_id").cast("long")),
            tmp_path / "out",
        )
    assert not any(tmp_path.iterdir())


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    gzip_records = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("response", "r2", block=b"\xff\xfe"),
    ]
    plain_records = [
        record("response", "r1", "q1"),
        record("metadata", "m1", "q1", "r1"),
        record("metadata", "m2", "r1"),
    ]
    plain_records += [
        record("request", "q2", "r2"),
        record("request", "q3", "lost"),
        record("resource", "r4"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(b"".join(plain_records))
    captures = warc.assemble_captures(materialize(warc.read_records(spark, tmp_path)))
    result = captures.select(
        "capture_id", "response.payload", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, result.collect())) == [
        ("lost", None, ["q3"], []),
        ("r1", b"", ["q1"], ["m1", "m2"]),
        ("r2", b"\xff\xfe", ["q2"], []),
        ("r4", b"", [], []),
    ]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = record("resource", "good", block=b"0123456789")
    corrupt_records = [
        b"junk",
        valid_record.replace(b"Content-Length", b"Size"),
        valid_record.replace(b"Length: 10", b"Length: 4"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*corrupt_records, valid_record, valid_record[:-9]])
    )
    errors = (
        "not a record",
        "no content length",
        "wrong content length",
        None,
        "cut short",
    )
    assert count_rows_by(warc.read_records(spark, tmp_path), "error") == Counter(
        (error,) for error in errors
    )


def test_empty_input(spark, tmp_path):
    warc.write_archives(make_df(spark, [], PAGES), tmp_path / "out")
    assert (
        warc.assemble_captures(
            materialize(warc.read_records(spark, tmp_path / "out"))
        ).collect()
        == []
    )
