"""DuckDB SQL equivalents of the `streams` queries, computing their final results from the same input in one batch."""

from gatelag.queries.analysis_sql import DEPARTURES
from gatelag.queries.collection_sql import (
    N_FIELDS,
    RESPONSE_CTES,
    STORED_DOCUMENT_CTES,
    build_merge_ctes,
)
from gatelag.queries.dashboard_sql import LOADED_PAIRS
from gatelag.queries.loading_sql import (
    VALIDATION_CTES,
    LOADING_CTES,
    MERGED_DOCUMENTS_CTE,
)

_WITH_EMPTY_STORE = f"WITH {build_merge_ctes('(SELECT * FROM stored WHERE false)')}"

STREAM_COLLECT = f"""{_WITH_EMPTY_STORE}
SELECT collection, code, dep_time_utc, doc ->> 'status' AS status, doc ->> 'name' AS name, {N_FIELDS} AS n_fields,
    collected_at
FROM merged
"""

STREAM_COLLECT_AND_LOAD = f"""{_WITH_EMPTY_STORE}, {MERGED_DOCUMENTS_CTE}, {VALIDATION_CTES}
SELECT flight_iata, dep_iata, arr_iata, dep_time_utc, status, dep_delay, arr_delay, total_delay, duration,
    collected_at
FROM last_words
"""

STREAM_REFRESH_REPORTS = f"""
WITH {STORED_DOCUMENT_CTES}, documents AS (SELECT * FROM stored WHERE collection = 'delays_raw'), {LOADING_CTES}
{LOADED_PAIRS}
"""

STREAM_FEED_HEALTH = f"""
WITH {RESPONSE_CTES}
SELECT feed, to_timestamp(floor(epoch(collected_at) / 1800) * 1800) AS window_start, count(*) AS n_replies,
    count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome = 'api_error') AS n_api_errors,
    count(*) FILTER (outcome = 'transport_error') AS n_transport_errors, count(*) FILTER (is_quota) AS n_quota
FROM classified GROUP BY ALL
"""

STREAM_DELAY_ALERTS = f"""
WITH {RESPONSE_CTES}
SELECT flight_iata, dep_time_utc, arg_min(airport, turn) FILTER (delay >= 60) AS airport,
    min(collected_at) FILTER (delay >= 60) AS raised_at, arg_min(delay, turn) FILTER (delay >= 60) AS raised_delay,
    arg_max(delay, turn) AS latest_delay, latest_delay >= 60 AS is_open
FROM delay_reports GROUP BY flight_iata, dep_time_utc HAVING max(delay) >= 60
"""

STREAM_AIRPORT_DELAY_WINDOWS = f"""
WITH {DEPARTURES}
SELECT airport, to_timestamp((floor(epoch(dep_time_utc) / 3600) - hours_back) * 3600) AS window_start,
    count(*) AS n_flights, sum(total_delay) / count(*) AS avg_delay, max(total_delay) AS max_delay
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM departures WHERE total_delay IS NOT NULL)
GROUP BY ALL
"""

STREAM_AIRLINE_FETCH_QUEUE = f"""
WITH {RESPONSE_CTES}, {STORED_DOCUMENT_CTES}
SELECT iata_code, min(collected_at) AS first_seen, count(*) AS n_records,
    (SELECT count(*) FROM replies r WHERE r.feed = 'airlines' AND r.request_key = s.iata_code) AS n_attempts
FROM airline_sightings s
ANTI JOIN stored_airlines USING (iata_code)
ANTI JOIN (SELECT iata_code FROM reference_records WHERE feed = 'airlines') USING (iata_code)
GROUP BY iata_code
"""

STREAM_MATCH_FEEDS = f"""
WITH {RESPONSE_CTES}
SELECT report.run_id, report.request_no, report.pos, seen.run_id AS seen_run_id, seen.request_no AS seen_request_no,
    seen.pos AS seen_pos, flight_iata, dep_time_utc, report.status, seen.status AS seen_status,
    (epoch_us(report.collected_at) - epoch_us(seen.collected_at)) // 1000000 AS lag_seconds
FROM records report JOIN records seen USING (flight_iata, dep_time_utc)
WHERE report.feed = 'delays' AND seen.feed = 'flights' AND flight_iata <> '' AND dep_time_utc <> ''
    AND seen.collected_at BETWEEN report.collected_at - INTERVAL 30 MINUTES AND report.collected_at
"""
