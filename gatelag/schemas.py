"""Schemas for the input and warehouse tables. Delays and durations are in minutes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def struct(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from `base_fields` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


API_RESPONSES = struct(
    run_id=LONG,
    request_no=INT,
    feed=TEXT,
    request_key=TEXT,
    http_status=INT,
    collected_at=TIMESTAMP,
    body=TEXT,
)
WATCH_LIST = struct(iata_code=TEXT)

# `airport`, `collected_at` and `source` are lineage columns. `airport` is null for airport and airline documents.
DOCUMENTS = struct(
    doc_id=LONG, airport=TEXT, collected_at=TIMESTAMP, source=TEXT, doc=TEXT
)

# Global sort key for collected records. Structs compare field by field.
RECORD_ORDER = struct(collected_at=TIMESTAMP, run_id=LONG, request_no=INT, pos=INT)

AIRPORTS = struct(airport_id=LONG, iata_code=TEXT, icao_code=TEXT, name=TEXT)
AIRLINES = struct(airline_id=LONG, iata_code=TEXT, icao_code=TEXT, name=TEXT)
FLIGHTS = struct(
    flight_id=LONG,
    flight_iata=TEXT,
    flight_icao=TEXT,
    flight_number=TEXT,
    airline_id=LONG,
    dep_airport_id=LONG,
    arr_airport_id=LONG,
)
FLIGHT_DELAYS = struct(
    delay_id=LONG,
    flight_id=LONG,
    status=TEXT,
    dep_time_utc=TIMESTAMP,
    dep_estimated_utc=TIMESTAMP,
    arr_time_utc=TIMESTAMP,
    arr_estimated_utc=TIMESTAMP,
    dep_delay=INT,
    arr_delay=INT,
    total_delay=INT,
    duration=INT,
    collected_at=TIMESTAMP,
)

DASHBOARD_FILTERS = struct(
    filter_id=LONG,
    airport_labels=ArrayType(TEXT),
    airline_labels=ArrayType(TEXT),
    airline_search=TEXT,
    min_delay=DOUBLE,
    max_delay=DOUBLE,
)
PREDICTION_REQUESTS = struct(
    request_id=LONG,
    requested_at=TIMESTAMP,
    airline=TEXT,
    origin_airport=TEXT,
    destination_airport=TEXT,
    scheduled_dep_hour=INT,
    day_of_week=INT,
    month=INT,
    duration=INT,
)

BY_TABLE = {
    "api_responses": API_RESPONSES,
    "watch_list": WATCH_LIST,
    "flights_raw": DOCUMENTS,
    "delays_raw": DOCUMENTS,
    "airports_raw": DOCUMENTS,
    "airlines_raw": DOCUMENTS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "flights": FLIGHTS,
    "flight_delays": FLIGHT_DELAYS,
    "dashboard_filters": DASHBOARD_FILTERS,
    "prediction_requests": PREDICTION_REQUESTS,
}


class Warehouse(NamedTuple):
    """The star schema: each fact references a flight, and each flight references one airline and two airports."""

    airports: DataFrame
    airlines: DataFrame
    flights: DataFrame
    flight_delays: DataFrame
