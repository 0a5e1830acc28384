"""Read and write raw collections as JSON Lines, the import/export format of document databases.

Each line is one object: `_id`, the lineage in `_metadata`, and then the document's own fields. The reader also
supports MongoDB Extended JSON ObjectIds and dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import evaluate_once
from gatelag.functions.times import parse_instant
from gatelag.session import configure

RESERVED_FIELDS = ("_id", "_metadata")

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Matches the envelope prefix written by `to_lines`. The rest of the line is the stored document text.
_ENVELOPE_PATTERN = (
    r'\A\{"_id":-?\d+,"_metadata":\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\},?'
)


def _drop_reserved_fields(json_col: str) -> Column:
    return F.to_json(
        F.map_filter(
            J.parse_field_map(json_col), lambda name, _: ~name.isin(*RESERVED_FIELDS)
        )
    )


def _may_use_reserved_name(json_col: str) -> Column:
    return F.col(json_col).contains('"_id"') | F.col(json_col).contains('"_metadata"')


def _object_id_to_long(object_id: Column) -> Column:
    """Pack an ObjectId's timestamp (seconds) and its low 28 bits, which include the counter, into a long."""
    hex_digits = F.regexp_substr(
        F.try_variant_get(object_id, "$['$oid']", "string"),
        F.lit(r"\A\p{XDigit}{24}\z"),
    )
    return F.conv(
        F.concat(F.substring(hex_digits, 1, 8), F.substring(hex_digits, -7, 7)), 16, 10
    ).cast("long")


def to_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document to a `line`, preserving its text unless it is not an object or uses a reserved name."""
    is_object = J.parse_object_fields(
        "doc", J.build_partial_schema(RESERVED_FIELDS)
    ).isNotNull()
    single_line_doc = F.trim(F.regexp_replace("doc", r"[\r\n\t]", " "))
    lineage = F.struct("airport", "source", "collected_at")
    parts_df = documents.select(
        F.to_json(
            F.struct(F.col("doc_id").alias("_id"), lineage.alias("_metadata")),
            _LOSSLESS_JSON_OPTIONS,
        ).alias("head"),
        F.when(is_object & ~_may_use_reserved_name("doc"), single_line_doc)
        .otherwise(_drop_reserved_fields("doc"))
        .alias("body"),
    )
    merged_json = F.concat(
        F.left("head", F.length("head") - 1), F.lit(","), F.substr("body", F.lit(2))
    )
    return parts_df.select(
        F.when(F.col("body").contains('"'), merged_json)
        .otherwise(F.col("head"))
        .alias("line")
    )


def from_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into document columns. `doc_id` is null if the line is not an object with an `_id`."""
    envelope = J.parse_object_fields(
        "line", J.build_partial_schema(values=RESERVED_FIELDS)
    )
    parsed_df = lines_df.select(
        "line",
        evaluate_once(envelope).alias("head"),
        F.regexp_replace("line", _ENVELOPE_PATTERN, "{").alias("rest"),
    )

    def get_metadata_field(path: str) -> Column:
        return F.try_variant_get("head._metadata", f"$.{path}", "string")

    return parsed_df.select(
        "line",
        F.coalesce(
            J.as_long(F.col("head._id")), _object_id_to_long(F.col("head._id"))
        ).alias("doc_id"),
        get_metadata_field("airport").alias("airport"),
        parse_instant(
            F.coalesce(
                get_metadata_field("collected_at['$date']"),
                get_metadata_field("collected_at"),
            )
        ).alias("collected_at"),
        get_metadata_field("source").alias("source"),
        F.when(_may_use_reserved_name("rest"), _drop_reserved_fields("line"))
        .otherwise(F.col("rest"))
        .alias("doc"),
    )


def write_json_lines(documents: DataFrame, output_dir: str) -> None:
    """Export documents as JSON Lines. `output_dir` must not already exist."""
    to_lines(documents).write.text(str(output_dir))


def scan_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read an export as unparsed lines, to be passed to `from_lines`."""
    return configure(spark).read.text(str(input_dir)).toDF("line")
