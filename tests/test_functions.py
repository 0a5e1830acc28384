"""Column expressions, value by value. The malformed texts are made up for the tests."""

from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from gatelag.functions import json_values as J
from gatelag.functions import text, times
from gatelag.functions.columns import to_one_decimal
from tests.support import collect_as_dicts


def assert_expression_results(spark, expression, cases: dict) -> None:
    rows = spark.createDataFrame(pa.table({"given": list(cases)})).withColumn(
        "found", expression(F.col("given"))
    )
    assert {row["given"]: row["found"] for row in collect_as_dicts(rows)} == cases


def test_whole_numbers(spark):
    cases = {
        **{"5": 5, "12.7": 12, "-12.7": -12, "1e2": 100, "true": 1, "false": 0},
        **{
            '"12"': 12,
            '" 12 "': 12,
            '"+012"': 12,
            '"\\t-3\\n"': -3,
            "9223372036854775807": 2**63 - 1,
        },
        **dict.fromkeys(
            [
                "null",
                '"abc"',
                '"12.7"',
                '""',
                '"true"',
                '"1 2"',
                '"\\u000112"',
                '"١٢"',
                "[1]",
                "{}",
            ]
        ),
        **dict.fromkeys(["9223372036854775808", '"9223372036854775808"', "1e30"]),
    }
    assert_expression_results(
        spark, lambda given: J.as_long(F.parse_json(given)), cases
    )


def test_values_as_text(spark):
    cases = {
        '" a "': " a ",
        '""': "",
        "47": "47",
        "true": "true",
        '{"a": [1, "x"]}': '{"a":[1,"x"]}',
        "null": None,
    }
    assert_expression_results(
        spark, lambda given: J.as_text(F.parse_json(given)), cases
    )


def test_only_one_strict_json_value_is_valid(spark):
    valid = ['{"a":1}', ' {\n"a": 1}\n', "null", "[]", '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        "{bad",
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1}]',
        "1,2",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    assert_expression_results(
        spark,
        lambda given: J.is_valid(J.parse(given)),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_fields_of_a_document(spark):
    no_object = [
        "[1]",
        '[{"a":1}]',
        "null",
        "7",
        "",
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1,"b":',
        "{'a':1}",
    ]
    whole = {
        '{"b":null,"a":1,"a":2}': '{"a":2,"b":null}',
        **dict.fromkeys(no_object, "{}"),
    }
    assert_expression_results(
        spark, lambda given: F.to_json(J.parse_field_map(given)), whole
    )
    named = {
        '{"a":1,"a":2}': "2",
        '{"a":1,"a":null}': None,
        '{"A":1}': None,
        **dict.fromkeys(no_object),
    }
    assert_expression_results(
        spark,
        lambda given: J.parse_object_fields(given, J.build_partial_schema(["a"]))["a"],
        named,
    )


def test_a_float_stays_a_float(spark):
    long_text = '"' + '\\"1.0,' * 50_000 + '"'
    cases = {
        '{"a":-65.00,"b":[1.0 ,2.50,3],"c":1.0e1}': '{"a":-65.0,"b":[1.0,2.5,3],"c":10.0}',
        f'{{"a":{long_text},"b":0.0}}': f'{{"a":{long_text},"b":0.0}}',
    }
    assert_expression_results(
        spark, lambda given: F.to_json(J.parse_field_map(given)), cases
    )
    assert_expression_results(
        spark,
        lambda given: J.get_field(J.parse(given), "a", "string"),
        {'{"a":12.0}': "12.0", '{"a":12.01}': "12.01"},
    )


def test_instants(spark):
    ten = datetime(2025, 3, 4, 10, tzinfo=UTC)
    same = [
        "2025-03-04 10:00",
        "2025-03-04T10:00Z",
        "2025-03-04 12:00+02:00",
        "2025-03-04T05:00:00.0-05:00",
    ]
    unreadable = [
        "",
        "2025",
        "14:30",
        "2025-3-4",
        " 2025-03-04",
        "2025-03-04 10:00\n",
        "2025-03-04 10:00 UTC",
    ]
    impossible = [
        "2025-02-29",
        "2025-13-01",
        "2025-03-04 24:00",
        "2025-03-04 10:00:60",
        "0000-01-01",
    ]
    cases = {
        **dict.fromkeys(same, ten),
        "2025-03-04": ten.replace(hour=0),
        "2025-03-04 10:00:01.2345678": ten.replace(second=1, microsecond=234567),
        **dict.fromkeys([*unreadable, *impossible, "2025-03-04Z", None]),
    }
    assert_expression_results(spark, times.parse_instant, cases)


def test_calendar_parts_ignore_the_session_time_zone(spark):
    elsewhere = spark.newSession()
    elsewhere.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")

    def parts(instant):
        functions = (times.utc_date, times.utc_month, times.utc_hour, times.utc_weekday)
        return F.struct(
            *(function(instant).alias(function.__name__) for function in functions)
        )

    def expected(day: date, hour: int, weekday: int) -> dict:
        return {
            "utc_date": day,
            "utc_month": day.replace(day=1),
            "utc_hour": hour,
            "utc_weekday": weekday,
        }

    cases = {
        datetime(2025, 1, 5, 14, 30, tzinfo=UTC): expected(date(2025, 1, 5), 14, 0),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): expected(
            date(1969, 12, 31), 23, 3
        ),
    }
    assert_expression_results(elsewhere, parts, cases)


def test_airline_designators(spark):
    cases = {
        " af ": "AF",
        "u2": "U2",
        "\tø7\xa0\n": "Ø7",
        **dict.fromkeys(["AFR", "A-", "A F", "", "A", None]),
    }
    assert_expression_results(spark, text.airline_designator, cases)


def test_one_decimal_ties_go_to_even(spark):
    assert_expression_results(
        spark,
        to_one_decimal,
        {0.25: 0.2, 0.35: 0.4, 0.1 + 0.15: 0.2, 0.25000000000000006: 0.2, 53.333: 53.3},
    )
