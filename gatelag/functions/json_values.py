"""Helpers for parsing schemaless JSON.

Values are variants because the rules depend on distinctions that a typed struct loses: a missing field is SQL
null, an explicit JSON null is a variant null, and the number 12 differs from the string "12".
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_FIELDS_SCHEMA = "map<string,variant>"

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is parsed
# as the first element of an array followed by a sentinel, which fails if anything comes between the two.
_END_SENTINEL = "end of text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches up to and including the next all-zero fractional part outside a string literal.
_UP_TO_ZERO_FRACTION = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^".]++|\.(?!0++[\s,}\]]))*+\.0++'


def _preserve_floats(text: Column | str) -> Column:
    """Rewrite 65.0 as 65.0e0. A variant would otherwise store it as a decimal and serialize it as the integer 65."""
    text = F.col(text) if isinstance(text, str) else text
    may_have_zero_fraction = text.contains(".0") & text.rlike(r"\.0++[\s,}\]]")
    return F.when(
        may_have_zero_fraction, F.regexp_replace(text, _UP_TO_ZERO_FRACTION, "$0e0")
    ).otherwise(text)


def parse(text: Column | str) -> Column:
    """Parse JSON text for use with `is_valid` and `get_field`. Store the result in a separate column."""
    return F.try_parse_json(
        F.concat(F.lit("["), _preserve_floats(text), F.lit(f',"{_END_SENTINEL}"]'))
    )


def is_valid(parsed: Column) -> Column:
    """Return whether the text was exactly one JSON value. Never null."""
    has_sentinel = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)
    return has_sentinel & F.try_variant_get(parsed, "$[2]", "variant").isNull()


def get_field(parsed: Column, path: str, data_type: str = "variant") -> Column:
    """Return the field at a path such as `error.code`, or null if it is missing or cannot be cast to `data_type`."""
    return F.try_variant_get(parsed, f"$[0].{path}", data_type)


def build_partial_schema(
    string_fields: Iterable[str] = (), values: Iterable[str] = ()
) -> str:
    """Build a schema that reads only the given fields: `string_fields` as strings and `values` as variants."""
    return (
        "struct<"
        + ",".join(
            [*(f"{n}:string" for n in string_fields), *(f"{n}:variant" for n in values)]
        )
        + ">"
    )


def parse_object_fields(
    doc: Column | str, data_type: str = ALL_FIELDS_SCHEMA
) -> Column:
    """Parse the fields of a JSON object in a single pass. Return null if the text is not an object."""
    items = F.from_json(
        F.concat(F.lit("["), _preserve_floats(doc), F.lit(",{}]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(items), lambda parsed: F.when(F.size(parsed) == 2, parsed[0])
    )[0]


def parse_field_map(doc: Column | str) -> Column:
    """Parse all top-level fields into a map with unique keys. Return an empty map if the text is not an object."""
    fields = F.try_variant_get(
        parse_object_fields(doc, "variant"), "$", ALL_FIELDS_SCHEMA
    )
    return F.coalesce(fields, F.create_map().cast(ALL_FIELDS_SCHEMA))


def count_null_fields(fields: Column) -> Column:
    return F.size(F.filter(F.map_values(fields), F.is_variant_null))


def as_text(value: Column) -> Column:
    """Return strings unquoted, other values as JSON text, and null for missing or null values."""
    return F.try_variant_get(value, "$", "string")


def string_or_null(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def is_truthy(value: Column) -> Column:
    """Return false for missing, null, false, zero and empty values, and true otherwise."""
    is_falsy = F.to_json(value).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )
    return value.isNotNull() & ~is_falsy


def coalesce_variant(value: Column, default: Column) -> Column:
    """Return `value`, or `default` if it is missing or a JSON null."""
    return F.when(value.isNull() | F.is_variant_null(value), default).otherwise(value)


def as_long(value: Column) -> Column:
    """Cast a number (truncated), boolean (1 or 0) or integer string to long. Null otherwise or on overflow."""
    convertible = (F.schema_of_variant(value) != "STRING") | as_text(value).rlike(
        r"\A\s*[+-]?\d+\s*\z"
    )
    return F.when(convertible, F.try_variant_get(value, "$", "bigint"))


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name. The prefix is enough to identify the type."""
    type_names = {"S": "string", "V": "null", "A": "list", "O": "object"}
    prefix_cases = [
        F.when(variant_schema.startswith(prefix), name)
        for prefix, name in type_names.items()
    ]
    return F.coalesce(
        *prefix_cases,
        F.when(variant_schema.startswith("BO"), "boolean"),
        F.lit("number"),
    )
