"""Input file readers. A dataset is a directory with one `<table>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelag import schemas
from gatelag.functions.frames import repartition_small_scan
from gatelag.session import configure

# JSON-heavy tables and the repartition keys used to parallelize their parsing.
_JSON_TABLES = {
    "api_responses": ["run_id", "request_no"],
    "flights_raw": ["doc_id"],
    "delays_raw": ["doc_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def scan(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON-lines files with an explicit schema."""
    return configure(spark).read.schema(schema).format(file_format).load(str(path))


def scan_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files as they land in a directory, oldest first. Streaming equivalent of `scan`."""
    reader = configure(spark).readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(path))


def _assign_corrupt_record_keys(responses: DataFrame, file_format: str) -> DataFrame:
    """Assign a synthetic key to each JSON line that is not a valid response, so that each is reported as a failure.

    The synthetic `run_id` is a negative hash of the file path and the record, and `request_key` holds the file path.
    """
    if file_format != "json":
        return responses
    file_path = F.col("_metadata.file_path")
    synthetic_keys = {
        "run_id": F.xxhash64(file_path, *responses.columns).bitwiseOR(-(2**63)),
        "request_no": 0,
        "request_key": file_path,
    }
    is_missing_key = F.isnull("run_id") | F.isnull("request_no")
    key_columns = {
        name: F.when(is_missing_key, value).otherwise(F.col(name))
        for name, value in synthetic_keys.items()
    }
    return responses.withColumns(key_columns).select(*schemas.API_RESPONSES.names)


def _get_landing_schema(file_format: str) -> StructType:
    """Return the API response schema. For JSON, add `_corrupt_record`, where Spark stores malformed lines."""
    return (
        schemas.struct(*schemas.API_RESPONSES, _corrupt_record=schemas.TEXT)
        if file_format == "json"
        else schemas.API_RESPONSES
    )


def scan_responses(
    spark: SparkSession, landing_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read API responses from the landing directory, one row per response, leaving the body unparsed."""
    responses = scan(spark, landing_dir, _get_landing_schema(file_format), file_format)
    return repartition_small_scan(
        _assign_corrupt_record_keys(responses, file_format),
        *_JSON_TABLES["api_responses"],
    )


def stream_responses(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read API responses as they land. Streaming equivalent of `scan_responses`."""
    return _assign_corrupt_record_keys(
        scan_stream(
            spark,
            landing_dir,
            _get_landing_schema(file_format),
            file_format,
            files_per_batch,
        ),
        file_format,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = scan(spark, table_path(data_dir, name), schemas.BY_TABLE[name])
    return (
        repartition_small_scan(df, *_JSON_TABLES[name]) if name in _JSON_TABLES else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream. Braces turn the path into a glob, which can also match a single file."""
    return scan_stream(
        spark, table_path(data_dir, f"{{{name}}}"), schemas.BY_TABLE[name]
    )
