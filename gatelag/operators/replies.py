"""Parse landed API replies and extract their records.

A reply is keyed by (`run_id`, `request_no`) and can land more than once. These operators preserve duplicates:
where they would be double-counted, apply `deduplicate_replies` at the point where the rows are narrowest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import evaluate_once
from gatelag.functions.frames import join_null_safe
from gatelag.functions.text import empty_to_null

REPLY_KEY = ["run_id", "request_no"]
EVENT_FEEDS = ("flights", "delays")
REFERENCE_FEEDS = ("airports", "airlines")

# API error codes indicating that the request quota is exhausted.
QUOTA_CODES = ("month_limit_exceeded", "day_limit_exceeded", "limit_exceeded")


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    return replies.dropDuplicates(REPLY_KEY)


def filter_by_feeds(replies: DataFrame, *feeds: str) -> DataFrame:
    return replies.filter(F.col("feed").isin(*feeds))


def reply_order() -> Column:
    return F.struct("collected_at", *REPLY_KEY)


def record_order() -> Column:
    return F.struct("collected_at", *REPLY_KEY, "pos")


def parse_bodies(replies: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `payload`, which is null if the request failed or the body is invalid JSON."""
    if "payload" in replies.columns:
        return replies
    successful_body = F.when(F.col("http_status") < 400, F.col("body"))
    parsed = replies.withColumn("payload", J.parse(successful_body)).drop("body")
    return parsed.withColumn(
        "payload", evaluate_once(F.when(J.is_valid(F.col("payload")), F.col("payload")))
    )


def classify_responses(replies: DataFrame) -> DataFrame:
    """Add `outcome` (ok, empty, api_error or transport_error), `is_quota` and an API error's `message`.

    The API reports errors in the body, even with status 200, and a successful reply can include a quota warning.
    """
    payload = F.col("payload")
    code, error, message = (
        J.get_field(payload, name) for name in ("code", "error", "message")
    )
    has_error_fields = J.is_truthy(code) | J.is_truthy(message) | J.is_truthy(error)
    is_api_error = has_error_fields & J.get_field(payload, "response").isNull()
    is_object = J.get_field(
        payload, "response", J.build_partial_schema(["any"])
    ).isNotNull()
    outcome = (
        F.when(payload.isNull(), "transport_error")
        .when(is_api_error, "api_error")
        .when(is_object | J.get_field(payload, "response[0]").isNotNull(), "ok")
        .otherwise("empty")
    )
    message_lower = F.lower(J.string_or_null(message))
    is_quota = (
        J.get_field(payload, "error.code", "string").isin(*QUOTA_CODES)
        | J.as_text(code).isin(*QUOTA_CODES)
        | (message_lower.contains("limit") & message_lower.contains("exceed"))
    )
    message_candidates = (error, J.get_field(payload, "error.message"), message)
    error_message = F.coalesce(
        *(empty_to_null(J.string_or_null(value)) for value in message_candidates)
    )
    return parse_bodies(replies).withColumns(
        {
            "outcome": outcome,
            "is_quota": is_quota.eqNullSafe(True),
            "message": F.when(is_api_error, error_message),
        }
    )


def is_failure() -> Column:
    """Return whether a classified reply is a transport or API error. Empty replies are not failures."""
    return F.col("outcome").isin("transport_error", "api_error")


def find_quota_cutoffs(classified: DataFrame) -> DataFrame:
    """Return the `request_no` of the first quota error per run and reference feed, as `stopped_at`."""
    quota_errors = filter_by_feeds(classified, *REFERENCE_FEEDS).filter("is_quota")
    return quota_errors.groupBy("run_id", "feed").agg(
        F.min("request_no").alias("stopped_at")
    )


def flag_quota_cutoff(replies: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `is_cut`, true for replies at or after their run and feed's cutoff from `find_quota_cutoffs`."""
    joined = join_null_safe(replies, cutoffs, ["run_id", "feed"], "left")
    is_cut = (F.col("request_no") >= F.col("stopped_at")).eqNullSafe(True)
    return joined.withColumn("is_cut", is_cut).drop("stopped_at")


def apply_quota_cutoff(replies: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop replies at or after the quota cutoff. The flights and delays feeds are never cut off."""
    return flag_quota_cutoff(replies, cutoffs).filter(~F.col("is_cut")).drop("is_cut")


def response_items(schema: str) -> Column:
    """Return the `payload`'s response as an array of objects read with `schema`. Non-object elements become null."""
    payload = F.col("payload")
    items = J.get_field(payload, "response", f"array<{schema}>")
    return F.coalesce(items, F.array(J.get_field(payload, "response", schema)))


def add_lineage(records: DataFrame) -> DataFrame:
    """Add `source` and, for flights and delays, the polled `airport`. Records keep the reply's `collected_at`."""
    airport = F.when(F.col("feed").isin(*EVENT_FEEDS), F.col("request_key"))
    return records.withColumns(
        {"airport": airport, "source": F.concat(F.lit("api_"), "feed")}
    )


def explode_records(replies: DataFrame, schema: str = J.ALL_FIELDS_SCHEMA) -> DataFrame:
    """Explode replies into one row per flight or delay `record`, with its position `pos` and lineage.

    `record` is a map of all fields by default, or a cheaper struct of a subset (`json_values.build_partial_schema`).
    """
    parsed = parse_bodies(filter_by_feeds(replies, *EVENT_FEEDS))
    records = parsed.select(
        "*", F.posexplode(response_items(schema)).alias("pos", "record")
    )
    return add_lineage(records.drop("payload").filter(F.col("record").isNotNull()))


def reference_replies(replies: DataFrame) -> DataFrame:
    """Return each airport or airline reply, with `is_quota` and its first record as `iata_code` and `doc`.

    Both are null if the reply has no record. A record without a code falls back to the `request_key`.
    """
    classified = classify_responses(filter_by_feeds(replies, *REFERENCE_FEEDS))
    record = F.col("record")
    record_code = empty_to_null(J.as_text(record["iata_code"]))
    code = F.when(record.isNotNull(), F.coalesce(record_code, "request_key"))
    other_fields = F.map_filter(record, lambda name, _: name != "iata_code")
    doc = F.to_json(
        F.map_concat(
            F.create_map(F.lit("iata_code"), code.cast("variant")), other_fields
        )
    )
    return classified.withColumn(
        "record", F.get(response_items(J.ALL_FIELDS_SCHEMA), 0)
    ).select(
        *REPLY_KEY,
        "feed",
        "request_key",
        "collected_at",
        "is_quota",
        code.alias("iata_code"),
        doc.alias("doc"),
    )


def first_reference_records(
    references: DataFrame, cutoffs: DataFrame | None = None
) -> DataFrame:
    """Return pre-cutoff `reference_replies` records with lineage. `cutoffs` defaults to those found in `references`."""
    cutoffs = find_quota_cutoffs(references) if cutoffs is None else cutoffs
    records = apply_quota_cutoff(
        references.filter(F.col("iata_code").isNotNull()), cutoffs
    )
    return add_lineage(records.withColumn("pos", F.lit(0)))
