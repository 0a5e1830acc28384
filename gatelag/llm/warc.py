"""Read and write web archives (WARC, ISO 28500) and assemble their records into captures.

A crawler stores one fetch as a request, a response or revisit, and metadata. These records reference each other via
`WARC-Concurrent-To` and may be in different files. `assemble_captures` joins them into one nested row. I/O uses
Spark's built-in data sources, so any file system works and a failed task leaves no partial archive.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gatelag.llm.corpus import materialize_lookup, col_or_empty
from gatelag.sources.files import Location, OwnedTempDir

MIN_REVISIT_PAYLOAD_BYTES = 100
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
CAPTURE_TYPES = ("response", "revisit", "resource")
BATCH_BYTES = 4 * 2**20

_RECORD_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Spark's text sink ends every row with a separator. NUL is also the last byte of any gzip member under 16 MB.
_ROW_END = b"\0"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "declared_digest": pa.string(),
        "fields": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _record_id(role: str, page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so IDs are stable across task retries and a revisit can derive its original's ID."""
    md5_hex = F.md5(
        F.concat_ws(
            " ", F.lit(role), F.col(page_id_col).cast("string"), url_col, "digest"
        )
    )
    return F.regexp_replace(
        md5_hex, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(headers: dict[str, Column | str], block: Column) -> Column:
    """Format a WARC record without its trailing blank line. Headers with null values are omitted."""
    headers = headers | {"Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in headers.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)


def _build_transaction_records(date: str) -> list[Column]:
    """Build a page's request record, its response or revisit record, and a metadata record with its ID."""
    capture_id = F.col("capture_id")
    original_id = F.col("original_id")
    is_revisit = original_id.isNotNull()

    def build_headers(
        record_type: Column | str, record_id: Column, content_type: str
    ) -> dict:
        required_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        return required_headers | {
            "WARC-Target-URI": F.col("url"),
            "Content-Type": content_type,
        }

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        headers = build_headers(
            record_type, _record_id(record_type, "page_id", "url"), content_type
        )
        return _format_record(headers | {"WARC-Concurrent-To": capture_id}, block)

    host, path = (
        F.regexp_extract("url", r"^[^/]*//([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    metadata = F.concat_ws(
        "", F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")
    )
    response = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    response_headers = {
        **build_headers(
            F.when(is_revisit, "revisit").otherwise("response"),
            capture_id,
            "application/http;msgtype=response",
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return [
        build_concurrent_record("request", "application/http;msgtype=request", request),
        _format_record(response_headers, response),
        build_concurrent_record("metadata", "application/warc-fields", metadata),
    ]


def _compress_records(records: Iterable[bytes]) -> bytes:
    """Compress each record as a gzip member and strip the final `_ROW_END`, which the sink adds back.

    An empty member is appended first if the compressed data does not end with that byte.
    """
    members = b"".join(
        zlib.compress(record + _BLANK_LINE, zlib.Z_BEST_SPEED, _GZIP_FORMAT)
        for record in records
    )
    if not members.endswith(_ROW_END):
        members += zlib.compress(b"", wbits=_GZIP_FORMAT)
    return members.removesuffix(_ROW_END)


def _write_records(df: DataFrame, records: list[Column], target: Location) -> None:
    """Write each row's `records` to a sibling staging directory, rename the part files, then move it to `target`."""

    @F.arrow_udf("binary")
    def compress_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(_compress_records, zip(*(column.to_pylist() for column in columns))),
            pa.binary(),
        )

    compressed_df = df.select(
        compress_udf(*(record.cast("binary") for record in records)).cast("string")
    )
    staging_dir = OwnedTempDir(df.sparkSession, target.parent().uri, "_draft")
    try:
        parts_dir = staging_dir / "parts"
        compressed_df.write.text(
            parts_dir.uri, compression="none", lineSep=_ROW_END.decode()
        )
        for name in parts_dir.modification_times():
            if name.endswith(".txt"):
                staging_dir.move(
                    f"parts/{name}", parts_dir / f"{name.removesuffix('.txt')}.warc.gz"
                )
        staging_dir.move("parts", target)
    finally:
        staging_dir.remove()


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Atomically write one transaction per page to `*.warc.gz` files in `output_dir`, which must not exist yet.

    Each record is a separate gzip member, as the standard recommends, so that it can be indexed by offset.

    Identical payloads of at least 100 bytes are deduplicated: the page with the smallest ID (nulls last, ties broken
    by URL) stores the payload and the others become revisit records. Null HTML is written as an empty payload, a
    null or empty URL as `about:blank`, and spaces and control characters in a URL as `%20`. Duplicate rows produce
    identical records, which `assemble_captures` merges into one capture. Pages are never truncated, extra columns
    are ignored, and empty input produces an archive with no records.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} already exists")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.regexp_replace(
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")),
        r"[\x00-\x20]",
        "%20",
    )
    pages = pages.select(
        "page_id", url.alias("url"), col_or_empty("html").alias("html")
    )
    pages = pages.withColumn("digest", F.sha2("html", 256))
    duplicate_digests = (
        pages.where(F.octet_length("html") >= MIN_REVISIT_PAYLOAD_BYTES)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .select(
            "digest",
            F.col("first.page_id").alias("first_id"),
            F.col("first.url").alias("first_url"),
        )
    )
    is_first = F.col("first_id").eqNullSafe(F.col("page_id")) & (
        F.col("first_url") == F.col("url")
    )
    is_duplicate = F.col("first_url").isNotNull() & ~is_first
    pages_with_ids = pages.join(
        materialize_lookup(duplicate_digests), "digest", "left"
    ).withColumns(
        {
            "capture_id": _record_id("capture", "page_id", "url"),
            "original_id": F.when(
                is_duplicate, _record_id("capture", "first_id", "first_url")
            ),
        }
    )
    _write_records(pages_with_ids, _build_transaction_records(date), target)


def _parse_headers(raw_headers: bytes) -> dict[str, list[str]]:
    headers = {}
    for line in _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip(" \t"))
    return headers


def _build_record_row(
    file: str, headers: dict[str, list[str]], block: bytes, error: str | None = None
) -> tuple:
    def get_header(name: str) -> str | None:
        return headers[name][0] if name in headers else None

    content_type = (get_header("content-type") or "").lower()
    fields = None
    payload = block
    if content_type.startswith("application/http"):
        fields, _, payload = block.partition(_BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = block.rstrip(b"\r\n"), b""
    return (
        file,
        get_header("warc-type"),
        get_header("warc-record-id"),
        headers.get("warc-concurrent-to", []),
        *map(
            get_header,
            ("warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest"),
        ),
        None if fields is None else fields.decode(errors="replace"),
        payload,
        error,
    )


def parse_records(file: str, chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Parse records from a file split on `WARC/1.`, using Content-Length to rejoin chunks of the same record."""
    chunks = iter(chunks)
    if (preamble := next(chunks, b"")).strip():
        yield _build_record_row(file, {}, preamble, "not a record")
    for chunk in chunks:
        while (
            _BLANK_LINE not in chunk and (next_chunk := next(chunks, None)) is not None
        ):
            chunk += _RECORD_PREFIX + next_chunk
        raw_headers, _, block = chunk.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal():
            yield _build_record_row(file, headers, block, "no content length")
            continue
        parts = [block]
        remaining_bytes = int(length) - len(block)
        while remaining_bytes > 0 and (next_chunk := next(chunks, None)) is not None:
            parts.append(next_chunk)
            remaining_bytes -= len(_RECORD_PREFIX) + len(next_chunk)
        block = _RECORD_PREFIX.join(parts)
        error = (
            "cut short"
            if remaining_bytes > 0
            else "wrong content length" if block[int(length) :].strip() else None
        )
        yield _build_record_row(file, headers, block[: int(length)], error)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["file"].to_pylist(), batch["bytes"].to_pylist())
    )
    rows, size = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for row in parse_records(
            file,
            (
                chunk
                for _, content in file_chunks
                for chunk in content.split(_RECORD_PREFIX)
            ),
        ):
            rows.append(row)
            size += len(row[-2]) + 512
            if size >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), _RECORD_SCHEMA)
                rows, size = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), _RECORD_SCHEMA)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `*.gz` and `*.warc` files in `input_dir` as one row per record.

    In addition to the main WARC headers, `fields` holds the HTTP header section or the lines of a metadata record,
    and `payload` holds the body as transferred. Malformed records are reported in `error`, and parsing resumes at
    the next record. Gzipped files of any size are streamed. An uncompressed file must fit in a task's memory.
    """
    gzipped_df = spark.read.text(
        str(input_dir), lineSep=_RECORD_PREFIX.decode(), pathGlobFilter="*.gz"
    )
    uncompressed_df = spark.read.format("binaryFile").load(
        str(input_dir), pathGlobFilter="*.warc"
    )
    chunks = gzipped_df.select(
        "_metadata.file_path", F.col("value").cast("binary")
    ).union(uncompressed_df.select("path", "content"))
    return chunks.toDF("file", "bytes").mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with `capture_id`, a `response` struct, and `requests` and `metadata` arrays.

    `records` is scanned several times, so materialize it first. It must have `record_type`, `record_id` and
    `concurrent_to`. All other columns are nested in the output, so drop unneeded payloads to avoid shuffling them.

    Each response, revisit or resource record defines a capture. A request or metadata record is assigned to the
    capture that it references or that references it; if several match, the smallest ID is used. Unmatched records
    get a row with a null `response`, grouped by the missing capture they reference. Records are deduplicated, and
    those with a null ID or any other type are dropped.
    """
    records = records.where(F.col("record_id").isNotNull())
    record_struct = F.struct(
        *(f"`{name}`" for name in records.columns if name != "concurrent_to")
    )
    captures = records.where(F.col("record_type").isin(*CAPTURE_TYPES))
    concurrent_records = records.where(F.col("record_type").isin("request", "metadata"))

    capture_id = F.col("record_id").alias("capture_id")
    referenced_id = F.explode("concurrent_to")
    capture_links = captures.select(referenced_id.alias("record_id"), capture_id)
    candidate_links = concurrent_records.where(F.size("concurrent_to") > 1).select(
        "record_id", referenced_id.alias("capture_id")
    )
    links = capture_links.unionByName(
        candidate_links.join(captures.select(capture_id), "capture_id", "left_semi")
    )
    deduped_records = concurrent_records.groupBy("record_id").agg(
        F.min(record_struct).alias("record"),
        F.min(F.array_min("concurrent_to")).alias("named"),
    )
    linked_records = deduped_records.join(
        links.groupBy("record_id").agg(F.min("capture_id").alias("linked")),
        "record_id",
        "left",
    )

    def collect_by_type(record_type: str) -> Column:
        return F.sort_array(
            F.collect_set(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        )

    records_by_capture = linked_records.groupBy(
        F.coalesce("linked", "named", "record_id").alias("capture_id")
    ).agg(
        collect_by_type("request").alias("requests"),
        collect_by_type("metadata").alias("metadata"),
    )
    responses = captures.groupBy(capture_id).agg(F.min(record_struct).alias("response"))
    return responses.join(records_by_capture, "capture_id", "full").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add `original`, a struct with the `response` and `metadata` of the capture that holds the payload.

    A revisit resolves to the capture it references, or null if that is missing. Other captures resolve to themselves.
    """
    originals = captures.select(
        F.col("capture_id").alias("holder"),
        F.struct("response", "metadata").alias("original"),
    )
    referenced_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    keyed_captures = captures.withColumn(
        "holder", referenced_id.otherwise(F.col("capture_id"))
    )
    return keyed_captures.join(originals, "holder", "left").drop("holder")


def extract_page_id(metadata: Column) -> Column:
    """Extract the page ID that `write_archives` stored in a capture's `metadata`."""
    return F.regexp_extract(
        F.array_join(metadata["fields"], "\n"), r"(?m)^page-id: (-?\d+)", 1
    ).try_cast("long")
