"""DuckDB SQL equivalents of the `collection` queries, written for readability rather than performance."""

_QUOTA_CODES = "('month_limit_exceeded', 'day_limit_exceeded', 'limit_exceeded')"
_FALSY_JSON_VALUES = """('null', 'false', '0', '0.0', '""', '[]', '{}')"""
TRIM_WHITESPACE_PATTERN = r"'^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$'"


def json_string_sql(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {json_expr} ->> '$.{path}' END"


def whole_minutes_sql(field: str, fallback_field: str | None = None) -> str:
    """Return SQL that casts a field of `doc` to BIGINT, using `fallback_field` if it is null or missing."""
    value = f"(CASE WHEN (doc ->> '{field}') IS NULL THEN doc -> '{fallback_field or field}' ELSE doc -> '{field}' END)"
    return rf"""CASE
        WHEN json_type({value}) = 'BOOLEAN' THEN (({value} ->> '$') = 'true')::BIGINT
        WHEN json_type({value}) = 'DOUBLE' THEN try_cast(trunc({value}::DOUBLE) AS BIGINT)
        WHEN regexp_full_match({value} ->> '$', '\s*[+-]?\d+\s*') THEN try_cast({value} ->> '$' AS BIGINT)
    END"""


N_FIELDS = "len(json_keys(doc))::INT"
N_NULL_FIELDS = (
    "len(list_filter(json_type(doc, '$.*'), lambda kind: kind = 'NULL'))::INT"
)

RESPONSE_CTES = rf"""
replies AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body::JSON END AS payload
    FROM (SELECT DISTINCT * FROM api_responses)
),
classified AS (
    SELECT *,
        CASE
            WHEN payload IS NULL THEN 'transport_error'
            WHEN NOT json_exists(payload, '$.response') AND (
                (payload -> 'code')::VARCHAR NOT IN {_FALSY_JSON_VALUES}
                OR (payload -> 'message')::VARCHAR NOT IN {_FALSY_JSON_VALUES}
                OR (payload -> 'error')::VARCHAR NOT IN {_FALSY_JSON_VALUES}
            ) THEN 'api_error'
            WHEN json_type(payload, '$.response') = 'OBJECT' OR json_array_length(payload, '$.response') > 0
                THEN 'ok'
            ELSE 'empty'
        END AS outcome,
        outcome IN ('transport_error', 'api_error') AS failed,
        lower({json_string_sql("payload", "message")}) AS wording,
        coalesce(
            (payload ->> '$.error.code') IN {_QUOTA_CODES}
            OR (payload ->> '$.code') IN {_QUOTA_CODES}
            OR (contains(wording, 'limit') AND contains(wording, 'exceed')),
            false
        ) AS is_quota,
        CASE json_type(payload, '$.response')
            WHEN 'OBJECT' THEN [payload -> 'response']
            WHEN 'ARRAY' THEN json_extract(payload, '$.response[*]')
        END AS items
    FROM replies
),
marked AS (
    SELECT *,
        feed IN ('airports', 'airlines')
            AND bool_or(is_quota) OVER (PARTITION BY run_id, feed ORDER BY request_no) AS is_cut
    FROM classified
),
records AS (
    SELECT *, (collected_at, run_id, request_no, pos) AS turn,
        doc ->> 'flight_iata' AS flight_iata, doc ->> 'dep_time_utc' AS dep_time_utc, doc ->> 'status' AS status
    FROM (
        SELECT run_id, request_no, feed, request_key AS airport, collected_at,
            (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS doc
        FROM classified WHERE feed IN ('flights', 'delays')
    )
    WHERE json_type(doc) = 'OBJECT'
),
reference_records AS (
    SELECT run_id, request_no, feed, collected_at, items[1] AS doc,
        coalesce(nullif(items[1] ->> 'iata_code', ''), request_key) AS iata_code
    FROM marked WHERE feed IN ('airports', 'airlines') AND NOT is_cut AND json_type(items[1]) = 'OBJECT'
),
airline_sightings AS (
    SELECT * FROM (
        SELECT *,
            upper(regexp_replace({json_string_sql("doc", "airline_iata")}, {TRIM_WHITESPACE_PATTERN}, '', 'g')) AS iata_code
        FROM records
    )
    WHERE regexp_full_match(iata_code, '[\p{{L}}\p{{N}}]{{2}}')
),
delay_reports AS (
    SELECT * FROM (SELECT *, {whole_minutes_sql("total_delay", "delayed")} AS delay FROM records WHERE feed = 'delays')
    WHERE flight_iata <> '' AND dep_time_utc <> '' AND delay IS NOT NULL
)"""

STORED_DOCUMENT_CTES = f"""
stored AS (
    SELECT * REPLACE (
        CASE WHEN json_type(try_cast(doc AS JSON)) = 'OBJECT' THEN doc ELSE '{{}}' END::JSON AS doc
    )
    FROM (
        SELECT 'flights_raw' AS collection, * FROM flights_raw
        UNION ALL BY NAME SELECT 'delays_raw' AS collection, * FROM delays_raw
        UNION ALL BY NAME SELECT 'airports_raw' AS collection, * FROM airports_raw
        UNION ALL BY NAME SELECT 'airlines_raw' AS collection, * FROM airlines_raw
    )
),
stored_airlines AS (
    SELECT DISTINCT {json_string_sql("doc", "iata_code")} AS iata_code FROM stored WHERE collection = 'airlines_raw'
)"""


def build_merge_ctes(base_table: str = "stored") -> str:
    """Build the CTEs up to `merged`, which upserts all records into the documents of `base_table`."""
    return f"""{RESPONSE_CTES}, {STORED_DOCUMENT_CTES},
keyed AS (
    SELECT *, collection IN ('flights_raw', 'delays_raw') AS is_event,
        doc ->> if(is_event, 'flight_iata', 'iata_code') AS code,
        if(is_event, doc ->> 'dep_time_utc', NULL) AS dep_time_utc
    FROM {base_table}
),
patches AS (
    SELECT feed || '_raw' AS collection, flight_iata AS code, dep_time_utc, airport, collected_at, doc, turn
    FROM records
    UNION ALL
    SELECT feed || '_raw', iata_code, NULL, NULL, collected_at,
        json_merge_patch(doc, json_object('iata_code', iata_code)), (collected_at, run_id, request_no, 0)
    FROM reference_records
),
layers AS (
    SELECT collection, doc_id AS stored_id, code, dep_time_utc, airport, collected_at, doc, 0 AS layer FROM keyed
    UNION ALL
    SELECT p.collection, k.doc_id, p.code, p.dep_time_utc, airport, collected_at, doc,
        row_number() OVER (ORDER BY turn)
    FROM patches p
    LEFT JOIN (SELECT collection, code, dep_time_utc, min(doc_id) AS doc_id FROM keyed GROUP BY ALL) k
        ON k.collection = p.collection
        AND k.code IS NOT DISTINCT FROM p.code AND k.dep_time_utc IS NOT DISTINCT FROM p.dep_time_utc
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY collection, stored_id, code, dep_time_utc) AS doc_no FROM layers
),
top_fields AS (
    SELECT doc_no, field.key AS name, arg_max(field.value, layer) AS value
    FROM numbered, json_each(doc) AS field GROUP BY ALL
),
merged AS (
    SELECT * REPLACE (coalesce(doc, '{{}}') AS doc)
    FROM (
        SELECT doc_no, collection, stored_id, code, dep_time_utc, min(layer) AS first_layer,
            max(layer) > 0 AS has_records, arg_max_null(airport, layer) AS airport,
            arg_max_null(collected_at, layer) AS collected_at
        FROM numbered GROUP BY ALL
    )
    LEFT JOIN (SELECT doc_no, json_group_object(name, value) AS doc FROM top_fields GROUP BY doc_no) USING (doc_no)
)"""


CLASSIFY_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT run_id, request_no, feed, request_key, outcome, is_quota,
    CASE WHEN outcome = 'api_error' THEN coalesce(
        nullif({json_string_sql("payload", "error")}, ''),
        nullif({json_string_sql("payload", "error.message")}, ''),
        nullif({json_string_sql("payload", "message")}, '')
    ) END AS message
FROM classified
"""

CUT_AT_QUOTA = f"WITH {RESPONSE_CTES} SELECT run_id, request_no, feed, request_key FROM marked WHERE NOT is_cut"

EXPLODE_RECORDS = f"""
WITH {RESPONSE_CTES}
SELECT run_id, request_no, pos, airport, 'api_' || feed AS source, collected_at, flight_iata, dep_time_utc,
    status, {N_FIELDS} AS n_fields, doc::VARCHAR AS doc
FROM records
"""

FIRST_REFERENCE_RECORDS = f"""
WITH {RESPONSE_CTES}
SELECT run_id, request_no, feed, iata_code, doc ->> 'icao_code' AS icao_code, doc ->> 'name' AS name, collected_at
FROM reference_records
"""

MERGE_RAW_EVENTS = f"""
WITH {build_merge_ctes()}
SELECT collection, stored_id, code AS flight_iata, dep_time_utc, airport, collected_at, doc ->> 'status' AS status,
    {N_FIELDS} AS n_fields, {N_NULL_FIELDS} AS n_null_fields, doc::VARCHAR AS doc
FROM merged WHERE collection IN ('flights_raw', 'delays_raw')
"""

MERGE_RAW_REFERENCES = f"""
WITH {build_merge_ctes()}
SELECT collection, stored_id, code AS iata_code, doc ->> 'icao_code' AS icao_code, doc ->> 'name' AS name,
    {N_FIELDS} AS n_fields, collected_at, doc::VARCHAR AS doc
FROM merged WHERE collection IN ('airports_raw', 'airlines_raw')
"""

COLLECT_RAW_DOCUMENTS = f"""
WITH {build_merge_ctes()}
SELECT collection, airport, count(*) AS n_docs, count(*) FILTER (stored_id IS NULL) AS n_new,
    count(stored_id) FILTER (has_records) AS n_patched, sum({N_FIELDS})::BIGINT AS n_fields,
    max(collected_at) AS last_collected_at
FROM merged GROUP BY ALL
"""

CODES_TO_FETCH = f"""
WITH {build_merge_ctes()},
polls AS (SELECT request_key AS code, collected_at FROM replies WHERE feed IN ('flights', 'delays'))
SELECT 'airports' AS feed, code AS iata_code,
    CASE WHEN count(doc_no) = 0 THEN 'missing' WHEN count(collected_at) = 0 THEN 'undated' ELSE 'old' END AS reason
FROM (SELECT DISTINCT code FROM polls) LEFT JOIN (SELECT * FROM merged WHERE collection = 'airports_raw') USING (code)
GROUP BY code
HAVING coalesce(max(collected_at) < (SELECT max(collected_at) FROM polls) - INTERVAL 24 HOURS, true)
UNION ALL
SELECT 'airlines', iata_code, 'missing'
FROM (
    SELECT iata_code FROM airline_sightings
    EXCEPT SELECT {json_string_sql("doc", "iata_code")} FROM merged WHERE collection = 'airlines_raw'
)
"""

DISCOVER_AIRLINES = f"""
WITH {RESPONSE_CTES}
SELECT iata_code, count(*) FILTER (feed = 'flights') AS n_flight_records,
    count(*) FILTER (feed = 'delays') AS n_delay_records
FROM airline_sightings GROUP BY ALL
"""

MISSING_AIRLINES = f"""
WITH {RESPONSE_CTES}, {STORED_DOCUMENT_CTES}
SELECT iata_code, row_number() OVER (ORDER BY iata_code)::INT AS fetch_order
FROM (SELECT iata_code FROM airline_sightings EXCEPT SELECT iata_code FROM stored_airlines)
"""

STALE_REFERENCES = f"""
WITH {STORED_DOCUMENT_CTES},
wanted AS (SELECT 'airport' AS kind, iata_code FROM watch_list UNION SELECT 'airline', iata_code FROM airlines)
SELECT kind, iata_code,
    CASE WHEN count(doc_id) = 0 THEN 'missing' WHEN count(collected_at) = 0 THEN 'undated' ELSE 'old' END AS reason,
    max(collected_at) AS last_collected_at
FROM wanted LEFT JOIN stored ON collection = kind || 's_raw' AND (doc ->> 'iata_code') = iata_code
GROUP BY kind, iata_code
HAVING last_collected_at IS NULL OR last_collected_at < TIMESTAMPTZ '2025-12-27 00:00:00+00'
"""

COLLECTION_PROGRESS = f"""
WITH {RESPONSE_CTES}
SELECT run_id, request_no, feed, request_key,
    (SELECT count(*) FROM records r WHERE r.run_id = c.run_id AND r.request_no = c.request_no) AS n_records,
    (
        SELECT count(DISTINCT iata_code) FROM airline_sightings s
        WHERE s.run_id = c.run_id AND s.request_no <= c.request_no
    ) AS n_airlines_seen
FROM classified c WHERE feed IN ('flights', 'delays')
"""

COLLECTION_RUN_SUMMARY = f"""
WITH {RESPONSE_CTES}, {STORED_DOCUMENT_CTES}
SELECT run_id, min(collected_at) AS started_at, max(collected_at) AS ended_at, count(*) AS n_requests,
    count(*) FILTER (failed) AS n_failed, count(*) FILTER (is_quota) AS n_quota, count(*) FILTER (is_cut) AS n_cut,
    (SELECT count(*) FROM records r WHERE r.run_id = m.run_id AND r.feed = 'flights') AS n_flight_records,
    (SELECT count(*) FROM records r WHERE r.run_id = m.run_id AND r.feed = 'delays') AS n_delay_records,
    (SELECT count(DISTINCT iata_code) FROM airline_sightings s WHERE s.run_id = m.run_id) AS n_airlines,
    (
        SELECT count(DISTINCT iata_code) FROM airline_sightings s ANTI JOIN stored_airlines USING (iata_code)
        WHERE s.run_id = m.run_id
    ) AS n_to_fetch
FROM marked m GROUP BY run_id
"""

FEED_OUTAGES = f"""
WITH {RESPONSE_CTES},
polls AS (
    SELECT *, row_number() OVER polled AS poll_no, lead(collected_at) OVER polled AS next_at,
        count(*) FILTER (NOT failed) OVER polled AS n_good
    FROM classified WHERE feed IN ('flights', 'delays')
    WINDOW polled AS (PARTITION BY feed, request_key ORDER BY collected_at, run_id, request_no)
)
SELECT arg_min(run_id, poll_no) AS run_id, arg_min(request_no, poll_no) AS request_no, feed, request_key AS airport,
    min(collected_at) AS started_at, max(collected_at) AS last_failed_at,
    arg_max_null(next_at, poll_no) AS recovered_at, count(*) AS n_failed, count(*) FILTER (is_quota) AS n_quota
FROM polls WHERE failed GROUP BY feed, request_key, n_good
"""

QUOTA_USAGE = f"""
WITH {RESPONSE_CTES},
calls AS (
    SELECT *, timezone('UTC', collected_at)::DATE AS call_date,
        max(collected_at) FILTER (outcome = 'ok' AND feed IN ('airports', 'airlines')) OVER (
            PARTITION BY feed, request_key ORDER BY collected_at, run_id, request_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS answered_at
    FROM classified
)
SELECT feed, call_date, count(*) AS n_calls,
    sum(count(*)) OVER (PARTITION BY feed, date_trunc('month', call_date) ORDER BY call_date)::BIGINT
        AS month_to_date,
    count(*) FILTER (is_quota) AS n_quota, min(collected_at) FILTER (is_quota) AS first_quota_at,
    count(*) FILTER (answered_at >= collected_at - INTERVAL 24 HOURS) AS n_avoidable
FROM calls GROUP BY feed, call_date
"""

DELAY_REVISIONS = f"""
WITH {RESPONSE_CTES}
SELECT flight_iata, dep_time_utc, count(*) AS n_reports, arg_min(delay, turn) AS first_delay,
    arg_max(delay, turn) AS last_delay, max(delay) AS max_delay, count(*) FILTER (delay > previous) AS n_raised,
    count(*) FILTER (delay < previous) AS n_lowered, min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM (
    SELECT *, lag(delay) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY turn) AS previous FROM delay_reports
)
GROUP BY ALL
"""

STATUS_HISTORY = f"""
WITH {RESPONSE_CTES},
stated AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY turn) AS changes
    FROM records WHERE flight_iata <> '' AND dep_time_utc <> '' AND status <> ''
),
versioned AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY turn)::INT AS version_no
    FROM stated
)
SELECT flight_iata, dep_time_utc, version_no, status, count(*) AS n_records, min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY version_no) AS valid_to
FROM versioned GROUP BY flight_iata, dep_time_utc, version_no, status
"""


def instant(text: str) -> str:
    """Return SQL that parses an ISO-style string as TIMESTAMPTZ, yielding NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match(
        {text}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN try_cast(
        left({text} || ' 00:00', 16)
        || coalesce(nullif(regexp_extract(substr({text}, 17), '^:[\d.]+'), ''), ':00')
        || coalesce(nullif(regexp_extract(substr({text}, 17), '[+-].*'), ''), '+00:00')
        AS TIMESTAMPTZ
    ) END"""


DELAYED_SHARE_OF_TRAFFIC = f"""
WITH {STORED_DOCUMENT_CTES},
departures AS (
    SELECT doc ->> 'flight_iata' AS flight_iata, doc ->> 'dep_time_utc' AS dep_time,
        arg_min_null(airport, doc_id) FILTER (collection = 'flights_raw') AS airport,
        bool_or(collection = 'flights_raw') AS is_flown, bool_or(collection = 'delays_raw') AS is_delayed
    FROM stored GROUP BY ALL
)
SELECT airport, timezone('UTC', {instant("dep_time")})::DATE AS dep_date, count(*) AS n_departures,
    count(*) FILTER (is_delayed) AS n_delayed, n_delayed / n_departures AS delayed_share
FROM departures WHERE is_flown AND flight_iata <> '' AND dep_date IS NOT NULL GROUP BY airport, dep_date
"""

RAW_FIELD_PROFILE = f"""
WITH {STORED_DOCUMENT_CTES}
SELECT collection, member.key AS field,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS n_docs, count(*) / max(n_all) AS share, min(collected_at) AS first_seen,
    max(collected_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY collection) AS n_all FROM stored), json_each(doc) AS member
GROUP BY ALL
"""

RAW_EXPORT_ROUND_TRIP = f"""
WITH {STORED_DOCUMENT_CTES}
SELECT collection, doc_id, airport, source, collected_at, {N_FIELDS} AS n_fields,
    {N_NULL_FIELDS} AS n_null_fields, doc::VARCHAR AS doc
FROM stored
"""
