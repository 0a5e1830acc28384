"""Conform schemaless documents to typed rows and classify each as valid, skipped or rejected."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions.columns import first_failure_reason, evaluate_once
from gatelag.functions.text import is_non_empty
from gatelag.functions.times import parse_instant

# Maximum length, in characters, of each warehouse text column.
DELAY_TEXT_LIMITS = {
    "flight_iata": 32,
    "flight_icao": 32,
    "flight_number": 32,
    "airline_iata": 8,
    "airline_icao": 8,
    "dep_iata": 8,
    "dep_icao": 8,
    "arr_iata": 8,
    "arr_icao": 8,
    "status": 32,
}
REFERENCE_TEXT_LIMITS = {"iata_code": 8, "icao_code": 8}

TIME_FIELDS = ("dep_time_utc", "dep_estimated_utc", "arr_time_utc", "arr_estimated_utc")
MINUTE_FIELDS = ("dep_delay", "arr_delay", "total_delay", "duration")

# Alternative API field name for each delay.
FALLBACK_FIELDS = {
    "dep_delay": "dep_delayed",
    "arr_delay": "arr_delayed",
    "total_delay": "delayed",
}

STRING_FIELDS = (*DELAY_TEXT_LIMITS, *TIME_FIELDS)
VARIANT_FIELDS = (*MINUTE_FIELDS, *FALLBACK_FIELDS.values())


def minutes(fields: Column, name: str) -> Column:
    """Return a delay or duration in whole minutes. Fallback precedes the cast, so "abc" does not trigger it."""
    return J.as_long(_field_with_fallback(fields, name))


def read_delay_fields(documents: DataFrame) -> DataFrame:
    """Add a `fields` struct with every field that the load reads from a delay document."""
    fields = J.parse_object_fields(
        "doc", J.build_partial_schema(STRING_FIELDS, VARIANT_FIELDS)
    )
    return documents.withColumn("fields", evaluate_once(fields))


def conform_delay_fields(documents: DataFrame) -> DataFrame:
    """Add the three delays and the duration as 64-bit whole minutes, or null if unparseable."""
    fields = J.parse_object_fields("doc", J.build_partial_schema(values=VARIANT_FIELDS))
    return _cast_minute_fields(
        documents.withColumn("fields", evaluate_once(fields))
    ).drop("fields")


def project_delay_fields(parsed: DataFrame) -> DataFrame:
    """Add the text and UTC time columns from `read_delay_fields`, flagging unparseable times in `bad_time`."""
    fields = F.col("fields")
    typed = parsed.withColumns(
        {name: fields[name] for name in DELAY_TEXT_LIMITS}
        | {name: parse_instant(fields[name]) for name in TIME_FIELDS}
    )
    parse_failures = (
        fields[name].isNotNull() & F.col(name).isNull() for name in TIME_FIELDS
    )
    return typed.withColumn("bad_time", _any(parse_failures))


def validate_delay_fields(parsed: DataFrame) -> DataFrame:
    """Validate the output of `read_delay_fields`, adding all typed columns, `outcome` and `reason`."""
    typed = _cast_minute_fields(project_delay_fields(parsed))
    validated = _apply_checks(
        typed,
        no_key=~is_non_empty("fields.dep_time_utc"),
        too_long=_exceeds_length_limits(DELAY_TEXT_LIMITS),
        bad_time=F.col("bad_time"),
        overflow=(F.least(*MINUTE_FIELDS) < -(2**31))
        | (F.greatest(*MINUTE_FIELDS) >= 2**31),
    )
    downcast = validated.withColumns(
        {name: F.col(name).try_cast("int") for name in MINUTE_FIELDS}
    )
    return downcast.drop("fields", "bad_time")


def validate_delays(documents: DataFrame) -> DataFrame:
    """Parse and validate delay documents, adding their typed columns, `outcome` and `reason`."""
    return validate_delay_fields(read_delay_fields(documents))


def validate_references(documents: DataFrame) -> DataFrame:
    """Validate airport or airline documents, adding `iata_code`, `icao_code`, `name`, `outcome` and `reason`."""
    names = (*REFERENCE_TEXT_LIMITS, "name")
    parsed = documents.withColumn(
        "fields",
        evaluate_once(J.parse_object_fields("doc", J.build_partial_schema(names))),
    )
    typed = parsed.withColumns({name: F.col("fields")[name] for name in names}).drop(
        "fields"
    )
    return _apply_checks(
        typed,
        no_key=~is_non_empty("iata_code"),
        too_long=_exceeds_length_limits(REFERENCE_TEXT_LIMITS),
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the documents that violate a column type. Documents without a key are skipped, not rejected."""
    return validated.filter(F.col("outcome") == "rejected")


def summarise_load(validated: DataFrame) -> DataFrame:
    """Aggregate validated documents into one row of counts. `feed` identifies each one's source collection."""
    outcome = F.col("outcome")
    valid_counts = [
        F.count_if((outcome == "valid") & (F.col("feed") == feed)).alias(f"ok_{feed}")
        for feed in ("airports", "airlines", "delays")
    ]
    return validated.agg(
        *valid_counts,
        F.count_if(outcome == "rejected").alias("errors"),
        F.count_if(outcome == "skipped").alias("skipped"),
    )


def _field_with_fallback(fields: Column, name: str) -> Column:
    return (
        J.coalesce_variant(fields[name], fields[FALLBACK_FIELDS[name]])
        if name in FALLBACK_FIELDS
        else fields[name]
    )


def _cast_minute_fields(parsed: DataFrame) -> DataFrame:
    resolved = parsed.withColumns(
        {name: _field_with_fallback(F.col("fields"), name) for name in MINUTE_FIELDS}
    )
    return resolved.withColumns(
        {name: J.as_long(F.col(name)) for name in MINUTE_FIELDS}
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _exceeds_length_limits(limits: dict[str, int]) -> Column:
    return _any(F.length(name) > limit for name, limit in limits.items())


def _apply_checks(typed: DataFrame, **checks: Column) -> DataFrame:
    reason = F.col("reason")
    outcome = (
        F.when(reason.isNull(), "valid")
        .when(reason == "no_key", "skipped")
        .otherwise("rejected")
    )
    return typed.withColumn(
        "reason", evaluate_once(first_failure_reason(checks))
    ).withColumn("outcome", outcome)
