"""DuckDB SQL equivalents of the `loading` queries, written for readability rather than performance."""

from gatelag import schemas
from gatelag.queries.collection_sql import (
    RESPONSE_CTES,
    STORED_DOCUMENT_CTES,
    instant,
    build_merge_ctes,
    whole_minutes_sql,
)

FACT_VALUE_COLUMNS = """status, dep_estimated_utc, arr_time_utc, arr_estimated_utc, dep_delay, arr_delay, total_delay,
    duration, collected_at"""


def _flight_join_condition(left: str, right: str) -> str:
    join_keys = ("flight_iata", "dep_iata", "arr_iata")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in join_keys
    )


# These CTEs read from `documents`, where `doc_id` reflects the original insertion order.
VALIDATION_CTES = f"""
delay_texts AS (
    SELECT *, doc ->> 'flight_iata' AS flight_iata, doc ->> 'flight_icao' AS flight_icao,
        doc ->> 'flight_number' AS flight_number, doc ->> 'airline_iata' AS airline_iata,
        doc ->> 'airline_icao' AS airline_icao, doc ->> 'dep_iata' AS dep_iata, doc ->> 'dep_icao' AS dep_icao,
        doc ->> 'arr_iata' AS arr_iata, doc ->> 'arr_icao' AS arr_icao, doc ->> 'status' AS status,
        doc ->> 'dep_time_utc' AS dep_text, doc ->> 'dep_estimated_utc' AS dep_estimated_text,
        doc ->> 'arr_time_utc' AS arr_text, doc ->> 'arr_estimated_utc' AS arr_estimated_text
    FROM documents WHERE collection = 'delays_raw'
),
typed_delays AS (
    SELECT *,
        {instant("dep_text")} AS dep_time_utc, {instant("dep_estimated_text")} AS dep_estimated_utc,
        {instant("arr_text")} AS arr_time_utc, {instant("arr_estimated_text")} AS arr_estimated_utc,
        {whole_minutes_sql("dep_delay", "dep_delayed")} AS dep_delay,
        {whole_minutes_sql("arr_delay", "arr_delayed")} AS arr_delay,
        {whole_minutes_sql("total_delay", "delayed")} AS total_delay,
        {whole_minutes_sql("duration")} AS duration
    FROM delay_texts
),
judged_delays AS (
    SELECT *,
        list_count([dep_text, dep_estimated_text, arr_text, arr_estimated_text])
            > list_count([dep_time_utc, dep_estimated_utc, arr_time_utc, arr_estimated_utc]) AS bad_time,
        CASE
            WHEN coalesce(dep_text, '') = '' THEN 'no_key'
            WHEN greatest(
                length(dep_iata), length(dep_icao), length(arr_iata), length(arr_icao),
                length(airline_iata), length(airline_icao)
            ) > 8 THEN 'too_long'
            WHEN greatest(length(flight_iata), length(flight_icao), length(flight_number), length(status)) > 32
                THEN 'too_long'
            WHEN bad_time THEN 'bad_time'
            WHEN greatest(dep_delay, arr_delay, total_delay, duration) > 2147483647
                OR least(dep_delay, arr_delay, total_delay, duration) < -2147483648 THEN 'overflow'
        END AS reason
    FROM typed_delays
),
judged_references AS (
    SELECT *, doc ->> 'iata_code' AS iata_code, doc ->> 'icao_code' AS icao_code, doc ->> 'name' AS name,
        CASE
            WHEN coalesce(iata_code, '') = '' THEN 'no_key'
            WHEN greatest(length(iata_code), length(icao_code)) > 8 THEN 'too_long'
        END AS reason
    FROM documents WHERE collection IN ('airports_raw', 'airlines_raw')
),
verdicts AS (
    SELECT collection, doc_id,
        CASE WHEN reason IS NULL THEN 'valid' WHEN reason = 'no_key' THEN 'skipped' ELSE 'rejected' END AS outcome,
        reason
    FROM (
        SELECT collection, doc_id, reason FROM judged_delays
        UNION ALL SELECT collection, doc_id, reason FROM judged_references
    )
),
valid AS (
    SELECT * REPLACE (
        nullif(dep_iata, '') AS dep_iata, nullif(arr_iata, '') AS arr_iata,
        nullif(airline_iata, '') AS airline_iata, try_cast(dep_delay AS INT) AS dep_delay,
        try_cast(arr_delay AS INT) AS arr_delay, try_cast(total_delay AS INT) AS total_delay,
        try_cast(duration AS INT) AS duration
    ), row_number() OVER (ORDER BY collected_at NULLS FIRST, doc_id) AS load_no
    FROM judged_delays WHERE reason IS NULL
),
last_words AS (
    SELECT * FROM valid
    QUALIFY load_no = max(load_no) OVER (PARTITION BY flight_iata, dep_iata, arr_iata, dep_time_utc)
)"""

LOADING_CTES = f"""{VALIDATION_CTES},
mentions AS (
    SELECT * FROM (
        SELECT 'airport' AS kind, dep_iata AS iata_code, dep_icao AS icao_code, 2 * load_no AS turn FROM valid
        UNION ALL SELECT 'airport', arr_iata, arr_icao, 2 * load_no + 1 FROM valid
        UNION ALL SELECT 'airline', airline_iata, airline_icao, load_no FROM valid
    ) WHERE iata_code IS NOT NULL
),
stored_members AS (
    SELECT 'airport' AS kind, airport_id AS stored_id, iata_code, icao_code, name FROM airports
    UNION ALL SELECT 'airline', airline_id, iata_code, icao_code, name FROM airlines
),
members AS (
    SELECT kind, iata_code, min(stored_id) AS stored_id, arg_max(icao_code, (phase, turn)) AS icao_code,
        arg_max(name, (phase, turn)) AS name
    FROM (
        SELECT *, 0 AS phase, 0 AS turn FROM stored_members
        UNION ALL BY NAME
        SELECT left(collection, 7) AS kind, iata_code, icao_code, name, 1 AS phase,
            row_number() OVER (ORDER BY collected_at NULLS FIRST, doc_id) AS turn
        FROM judged_references WHERE reason IS NULL
        UNION ALL BY NAME SELECT *, 2 AS phase FROM mentions
    )
    GROUP BY ALL
),
stored_flights AS (
    SELECT flight_id, flight_iata, dep.iata_code AS dep_iata, arr.iata_code AS arr_iata, flight_icao, flight_number,
        line.iata_code AS airline_iata,
        dep.airport_id IS DISTINCT FROM dep_airport_id OR arr.airport_id IS DISTINCT FROM arr_airport_id AS dangles
    FROM flights
    LEFT JOIN airports dep ON dep.airport_id = dep_airport_id
    LEFT JOIN airports arr ON arr.airport_id = arr_airport_id
    LEFT JOIN airlines line USING (airline_id)
),
known_flights AS (
    SELECT flight_iata, dep_iata, arr_iata, min(flight_id) AS flight_id,
        arg_min_null(airline_iata, flight_id) AS airline_iata
    FROM stored_flights WHERE NOT dangles GROUP BY ALL
),
new_flights AS (
    SELECT flight_iata, dep_iata, arr_iata, flight_icao, flight_number, airline_iata
    FROM valid v ANTI JOIN known_flights k ON {_flight_join_condition("v", "k")}
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY flight_iata, dep_iata, arr_iata)
),
written_facts AS (
    SELECT w.* REPLACE (f.airline_iata AS airline_iata), old.stored_id
    FROM last_words w
    JOIN (SELECT * FROM known_flights UNION ALL BY NAME SELECT * FROM new_flights) f ON {_flight_join_condition("w", "f")}
    LEFT JOIN (SELECT flight_id, dep_time_utc, min(delay_id) AS stored_id FROM flight_delays GROUP BY ALL) old
        ON old.flight_id = f.flight_id AND old.dep_time_utc = w.dep_time_utc
),
loaded_facts AS (
    SELECT fact.stored_id, flight_iata, dep_iata, arr_iata, dep_time_utc, airline_iata, port.name AS airport_name,
        line.name AS airline_name, {FACT_VALUE_COLUMNS}
    FROM (
        SELECT * FROM written_facts
        UNION ALL BY NAME
        SELECT *, delay_id AS stored_id FROM flight_delays LEFT JOIN stored_flights USING (flight_id)
        WHERE NOT EXISTS (SELECT 1 FROM written_facts w WHERE w.stored_id = delay_id)
    ) fact
    LEFT JOIN members port ON port.kind = 'airport' AND port.iata_code = dep_iata
    LEFT JOIN members line ON line.kind = 'airline' AND line.iata_code = airline_iata
)"""

MERGED_DOCUMENTS_CTE = """
documents AS (
    SELECT collection, row_number() OVER (ORDER BY stored_id NULLS LAST, first_layer) AS doc_id, collected_at, doc
    FROM merged
)"""

_WITH_STORED_DOCUMENTS = (
    f"WITH {STORED_DOCUMENT_CTES}, documents AS (SELECT * FROM stored), {LOADING_CTES}"
)
WITH_MERGED_DOCUMENTS = (
    f"WITH {build_merge_ctes()}, {MERGED_DOCUMENTS_CTE}, {LOADING_CTES}"
)

CONFORM_DELAY_FIELDS = f"{_WITH_STORED_DOCUMENTS} SELECT doc_id, dep_delay, arr_delay, total_delay, duration FROM typed_delays"

PROJECT_DELAY_DOCUMENTS = f"""{_WITH_STORED_DOCUMENTS}
SELECT doc_id, flight_iata, flight_icao, flight_number, airline_iata, airline_icao, dep_iata, dep_icao, arr_iata,
    arr_icao, status, dep_time_utc, dep_estimated_utc, arr_time_utc, arr_estimated_utc, bad_time, collected_at
FROM judged_delays
"""

VALIDATE_DOCUMENTS = f"{_WITH_STORED_DOCUMENTS} SELECT * FROM verdicts"

QUARANTINED_DOCUMENTS = f"""{_WITH_STORED_DOCUMENTS}
SELECT collection, doc_id, airport, collected_at, source, doc::VARCHAR AS doc, reason
FROM verdicts JOIN stored USING (collection, doc_id) WHERE outcome = 'rejected'
"""

LOAD_SUMMARY = f"""{_WITH_STORED_DOCUMENTS}
SELECT count(*) FILTER (outcome = 'valid' AND collection = 'airports_raw') AS ok_airports,
    count(*) FILTER (outcome = 'valid' AND collection = 'airlines_raw') AS ok_airlines,
    count(*) FILTER (outcome = 'valid' AND collection = 'delays_raw') AS ok_delays,
    count(*) FILTER (outcome = 'rejected') AS errors, count(*) FILTER (outcome = 'skipped') AS skipped
FROM verdicts
"""

INFER_DIMENSION_MEMBERS = f"""{_WITH_STORED_DOCUMENTS}
SELECT kind, iata_code, arg_max(icao_code, turn) AS icao_code, count(DISTINCT icao_code) AS n_icao_codes,
    count(*) AS n_mentions,
    NOT EXISTS (SELECT 1 FROM stored_members s WHERE s.kind = m.kind AND s.iata_code = m.iata_code) AS is_new
FROM mentions m GROUP BY kind, iata_code
"""

UPSERT_AIRPORTS = f"{_WITH_STORED_DOCUMENTS} SELECT iata_code, stored_id, icao_code, name FROM members WHERE kind = 'airport'"

UPSERT_AIRLINES = f"{_WITH_STORED_DOCUMENTS} SELECT iata_code, stored_id, icao_code, name FROM members WHERE kind = 'airline'"

RESOLVE_FOREIGN_KEYS = f"""{_WITH_STORED_DOCUMENTS}
SELECT doc_id,
    (SELECT min(airport_id) FROM airports WHERE iata_code = v.dep_iata) AS dep_airport_id,
    (SELECT min(airport_id) FROM airports WHERE iata_code = v.arr_iata) AS arr_airport_id,
    (SELECT min(airline_id) FROM airlines WHERE iata_code = v.airline_iata) AS airline_id,
    k.flight_id
FROM valid v LEFT JOIN known_flights k ON {_flight_join_condition("v", "k")}
"""

GET_OR_CREATE_FLIGHTS = f"""{_WITH_STORED_DOCUMENTS}
SELECT flight_id AS stored_id, flight_iata, dep_iata, arr_iata, flight_icao, flight_number, airline_iata
FROM (SELECT * FROM stored_flights UNION ALL BY NAME SELECT * FROM new_flights)
"""

UPSERT_FLIGHT_DELAYS = f"""{_WITH_STORED_DOCUMENTS}
SELECT flight_iata, dep_iata, arr_iata, dep_time_utc, stored_id,
    CASE
        WHEN stored_id IS NULL THEN 'insert'
        WHEN old_values IS NOT DISTINCT FROM ({FACT_VALUE_COLUMNS}) THEN 'same'
        ELSE 'update'
    END AS change,
    {FACT_VALUE_COLUMNS}
FROM written_facts
LEFT JOIN (SELECT delay_id, ({FACT_VALUE_COLUMNS}) AS old_values FROM flight_delays) ON delay_id = stored_id
"""

LOAD_WAREHOUSE = f"{_WITH_STORED_DOCUMENTS} SELECT * FROM loaded_facts"

COLLECT_AND_LOAD = f"{WITH_MERGED_DOCUMENTS} SELECT * FROM loaded_facts"

# Simulate every half-hourly load by rebuilding each document as of the end of each interval that has a record.
REPLAY_LOAD_HISTORY = f"""
WITH {RESPONSE_CTES},
ticked AS (
    SELECT *, floor(epoch(collected_at) / 1800) AS tick, row_number() OVER (ORDER BY turn) AS record_no
    FROM records WHERE feed = 'delays'
),
patches AS (SELECT *, min(record_no) OVER (PARTITION BY flight_iata, dep_time_utc) AS doc_id FROM ticked),
states AS (SELECT doc_id, tick, max(collected_at) AS collected_at FROM patches GROUP BY ALL),
documents AS (
    SELECT 'delays_raw' AS collection, doc_id, tick, collected_at, json_group_object(name, value) AS doc
    FROM (
        SELECT s.doc_id, s.tick, s.collected_at, field.key AS name, arg_max(field.value, record_no) AS value
        FROM states s JOIN patches p ON p.doc_id = s.doc_id AND p.tick <= s.tick, json_each(p.doc) AS field
        GROUP BY ALL
    )
    GROUP BY doc_id, tick, collected_at
),
{VALIDATION_CTES},
loads AS (
    SELECT load_tick, doc_id, max(tick) AS tick
    FROM (SELECT DISTINCT tick AS load_tick FROM states) JOIN states ON tick <= load_tick GROUP BY ALL
)
SELECT flight_iata, dep_iata, arr_iata, dep_time_utc, status, dep_delay, total_delay, collected_at
FROM loads JOIN valid USING (doc_id, tick)
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, dep_iata, arr_iata, dep_time_utc ORDER BY load_tick DESC, load_no DESC
) = 1
"""

_COLUMNS_BY_TABLE = {
    name: schemas.BY_TABLE[name].names for name in schemas.Warehouse._fields
}

CREATE_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        {"timezone('UTC', dep_time_utc)" if table == "flight_delays" else "NULL"}::DATE AS dep_date,
        count(*) AS n_rows, {" + ".join(f"count(*) - count({column})" for column in columns)} AS n_nulls,
        min({columns[0]}) AS min_id, max({columns[0]}) AS max_id
    FROM {table} GROUP BY 1, 2
    """ for table, columns in _COLUMNS_BY_TABLE.items())

DATABASE_ROUND_TRIP = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct, 0::BIGINT AS n_changed
    FROM {table}
    """ for table, columns in _COLUMNS_BY_TABLE.items() for column in columns)

_CONSTRAINT_CHECKS = [
    *(
        (table, "primary", key, "count(*)", f"count(*) - count(DISTINCT {key})")
        for table, (key, *_) in _COLUMNS_BY_TABLE.items()
    ),
    *(
        (table, "not_null", column, "count(*)", f"count(*) - count({column})")
        for table, column in (
            ("airports", "iata_code"),
            ("airlines", "iata_code"),
            ("flight_delays", "flight_id"),
        )
    ),
    *(
        (
            table,
            "unique",
            columns,
            "count(*)",
            f"count(*) - count(DISTINCT row({columns}))",
        )
        for table, columns in (
            ("airports", "iata_code"),
            ("airlines", "iata_code"),
            ("flights", "flight_iata,dep_airport_id,arr_airport_id"),
            ("flight_delays", "flight_id,dep_time_utc"),
        )
    ),
    *(
        (
            table,
            "foreign",
            foreign_key,
            f"count({foreign_key})",
            f"count({foreign_key}) FILTER ({foreign_key} NOT IN (SELECT #1 FROM {parent_table}))",
        )
        for table, foreign_key, parent_table in (
            ("flights", "airline_id", "airlines"),
            ("flights", "dep_airport_id", "airports"),
            ("flights", "arr_airport_id", "airports"),
            ("flight_delays", "flight_id", "flights"),
        )
    ),
]

CHECK_CONSTRAINTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, '{columns}' AS column_names, {checked} AS n_checked,
        {violations} AS n_violations
    FROM {table}
    """ for table, rule, columns, checked, violations in _CONSTRAINT_CHECKS)

ASSIGN_STABLE_IDS = """
WITH routes AS (
    SELECT flight_id, flight_iata, dep.iata_code AS dep_iata, arr.iata_code AS arr_iata
    FROM flights
    LEFT JOIN airports dep ON dep.airport_id = dep_airport_id
    LEFT JOIN airports arr ON arr.airport_id = arr_airport_id
),
keys AS (
    SELECT 'airports' AS table_name, airport_id AS old_id, [iata_code] AS natural_key FROM airports
    UNION ALL SELECT 'airlines', airline_id, [iata_code] FROM airlines
    UNION ALL SELECT 'flights', flight_id, [flight_iata, dep_iata, arr_iata] FROM routes
    UNION ALL SELECT 'flight_delays', delay_id, [flight_iata, dep_iata, arr_iata, epoch_us(dep_time_utc)::VARCHAR]
    FROM flight_delays LEFT JOIN routes USING (flight_id)
)
SELECT table_name, old_id, md5(to_json(natural_key)) AS new_id, count(*) OVER alike AS n_sharing,
    min(old_id) OVER alike AS first_old_id
FROM keys WINDOW alike AS (PARTITION BY table_name, natural_key)
"""

MERGE_DUPLICATE_FLIGHTS = """
WITH survivors AS (
    SELECT flight_id, min(flight_id) OVER (PARTITION BY flight_iata, dep_airport_id, arr_airport_id) AS survivor
    FROM flights
),
moved AS (
    SELECT * REPLACE (coalesce(survivor, flight_id) AS flight_id)
    FROM flight_delays LEFT JOIN survivors USING (flight_id)
)
SELECT min(delay_id) OVER alike AS delay_id, flight_id, dep_time_utc, status, dep_delay, total_delay, collected_at,
    count(*) OVER alike AS n_merged
FROM moved WINDOW alike AS (PARTITION BY flight_id, dep_time_utc)
QUALIFY row_number() OVER (alike ORDER BY collected_at DESC NULLS LAST, moved.delay_id DESC) = 1
"""

SUPERSEDED_ROUTE_FACTS = """
SELECT delay_id, flight_iata, dep_time_utc, total_delay, first_value(delay_id) OVER newest AS current_delay_id,
    first_value(total_delay) OVER newest AS current_total_delay
FROM flight_delays JOIN flights USING (flight_id)
WHERE flight_iata <> ''
WINDOW newest AS (PARTITION BY flight_iata, dep_time_utc ORDER BY collected_at DESC NULLS LAST, delay_id DESC)
QUALIFY dep_airport_id IS DISTINCT FROM first_value(dep_airport_id) OVER newest
    OR arr_airport_id IS DISTINCT FROM first_value(arr_airport_id) OVER newest
"""

REPORT_COVERAGE = """
SELECT airport, count(*) AS n_facts, count(*) FILTER (fate = 1) AS n_no_delay,
    count(*) FILTER (fate = 2) AS n_unlinked, count(*) FILTER (fate = 3) AS n_unnamed_airline,
    count(*) FILTER (fate = 4) AS n_unnamed_airport, count(*) FILTER (fate = 5) AS n_shown,
    count(*) FILTER (is_trainable) AS n_trainable
FROM (
    SELECT dep.iata_code AS airport,
        CASE
            WHEN total_delay IS NULL THEN 1
            WHEN dep.iata_code IS NULL OR line.iata_code IS NULL THEN 2
            WHEN line.name IS NULL THEN 3
            WHEN dep.name IS NULL THEN 4
            ELSE 5
        END AS fate,
        dep_delay IS NOT NULL AND duration IS NOT NULL
            AND (dep.iata_code || arr.iata_code || line.iata_code) IS NOT NULL AS is_trainable
    FROM flight_delays
    LEFT JOIN flights USING (flight_id)
    LEFT JOIN airports dep ON dep.airport_id = dep_airport_id
    LEFT JOIN airports arr ON arr.airport_id = arr_airport_id
    LEFT JOIN airlines line USING (airline_id)
)
GROUP BY airport
"""

MERGE_AIRLINE_SPELLINGS = r"""
WITH stripped AS (
    SELECT *, upper(regexp_replace(iata_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS bare FROM airlines
), cleaned AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '[\pL\pN]{2}') THEN bare ELSE iata_code END AS code FROM stripped
), grouped AS (
    SELECT *, first_value(airline_id) OVER (PARTITION BY code ORDER BY iata_code <> code, airline_id) AS survivor,
        (SELECT count(*) FROM flight_delays JOIN flights f USING (flight_id) WHERE f.airline_id = c.airline_id) AS n
    FROM cleaned c
)
SELECT survivor AS airline_id, code AS iata_code,
    coalesce(max(g.icao_code) FILTER (g.airline_id = survivor), arg_min(g.icao_code, g.airline_id)) AS icao_code,
    coalesce(max(g.name) FILTER (g.airline_id = survivor), arg_min(g.name, g.airline_id)) AS name,
    count(*) AS n_merged, sum(n)::BIGINT AS n_facts,
    coalesce(sum(n) FILTER (g.airline_id <> survivor), 0)::BIGINT AS n_facts_moved
FROM grouped g GROUP BY survivor, code
"""
