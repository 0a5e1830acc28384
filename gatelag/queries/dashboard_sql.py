"""DuckDB SQL equivalents of the `dashboard` queries, written for readability rather than performance."""

from gatelag.queries.loading_sql import WITH_MERGED_DOCUMENTS

PAIR_CTES = """
detail AS (
    SELECT delay_id, port.iata_code AS airport, line.iata_code AS airline, port.name AS airport_name,
        line.name AS airline_name, timezone('UTC', dep_time_utc) AS departs, hour(departs)::INT AS dep_hour,
        total_delay AS delay
    FROM flight_delays
    JOIN flights USING (flight_id)
    JOIN airports port ON port.airport_id = dep_airport_id
    JOIN airlines line USING (airline_id)
    WHERE total_delay IS NOT NULL AND line.name IS NOT NULL
),
pairs AS (
    SELECT airport, airline, airport_name, airline_name,
        airport_name || ' (' || airport || ')' AS airport_label,
        airline_name || ' (' || airline || ')' AS airline_label,
        count(*) AS nb_vols, sum(delay) / count(*) AS avg_delay,
        row_number() OVER (ORDER BY sum(delay) / count(*) DESC, airport, airline)::INT AS place
    FROM detail GROUP BY airport, airline, airport_name, airline_name
)"""

_WITH_FILTERED_PAIRS = f"""
WITH {PAIR_CTES},
kept AS (
    SELECT filter_id, airport, airline, nb_vols, avg_delay
    FROM dashboard_filters JOIN pairs
        ON (airport_labels IS NULL OR list_contains(airport_labels, airport_label))
        AND (airline_labels IS NULL OR list_contains(airline_labels, airline_label))
        AND contains(lower(airline_label), lower(coalesce(airline_search, '')))
        AND (min_delay IS NULL OR avg_delay >= min_delay) AND (max_delay IS NULL OR avg_delay <= max_delay)
    WHERE airport_label IS NOT NULL
)"""

_KPI_MEAN_DELAY = "coalesce(round_even(round(avg(avg_delay) * 10, 8), 0) / 10, 0)"

PAIR_STATS = f"WITH {PAIR_CTES} SELECT * FROM pairs"

DELAY_DETAIL = (
    f"WITH {PAIR_CTES} SELECT delay_id, airport, airline, dep_hour, delay FROM detail"
)

FILTER_OPTIONS = f"""
WITH {PAIR_CTES}
SELECT kind, label, max(avg_delay) AS worst_delay,
    row_number() OVER (PARTITION BY kind ORDER BY min(place))::INT AS place
FROM (
    SELECT 'airport' AS kind, airport_label AS label, avg_delay, place FROM pairs
    UNION ALL SELECT 'airline', airline_label, avg_delay, place FROM pairs
)
WHERE label IS NOT NULL GROUP BY kind, label
"""

DELAY_BOUNDS = f"""
WITH {PAIR_CTES}
SELECT min(avg_delay) AS min_delay, max(avg_delay) AS max_delay, count(*) AS n_pairs FROM pairs
"""

SEARCH_AIRLINES = f"""
WITH {PAIR_CTES}
SELECT DISTINCT filter_id, airline_label AS label
FROM dashboard_filters JOIN pairs ON contains(lower(airline_label), lower(coalesce(airline_search, '')))
"""

FILTER_PAIRS = f"{_WITH_FILTERED_PAIRS} SELECT * FROM kept"

FILTER_DETAIL = f"""{_WITH_FILTERED_PAIRS}
SELECT filter_id, delay_id, airport, airline, dep_hour, delay
FROM detail JOIN (SELECT filter_id, list(airport) AS ports, list(airline) AS lines FROM kept GROUP BY filter_id)
    ON list_contains(ports, airport) AND list_contains(lines, airline)
"""

DELAY_BY_HOUR = f"""
SELECT filter_id, dep_hour, count(*) AS n_flights, sum(delay) / count(*) AS delay
FROM ({FILTER_DETAIL}) GROUP BY filter_id, dep_hour
"""

DELAY_KPIS = f"""{_WITH_FILTERED_PAIRS}
SELECT filter_id, count(DISTINCT airport) AS n_airports, count(DISTINCT airline) AS n_airlines,
    coalesce(sum(nb_vols), 0)::BIGINT AS nb_vols, {_KPI_MEAN_DELAY} AS avg_delay
FROM dashboard_filters LEFT JOIN kept USING (filter_id) GROUP BY filter_id
"""


def _build_delay_by_sql(group_col: str) -> str:
    return f"""{_WITH_FILTERED_PAIRS}
SELECT filter_id, {group_col}, sum(nb_vols)::BIGINT AS nb_vols, avg(avg_delay) AS avg_delay,
    row_number() OVER (PARTITION BY filter_id ORDER BY round(avg(avg_delay), 6) DESC, {group_col})::INT AS place
FROM kept GROUP BY filter_id, {group_col}
"""


DELAY_BY_AIRPORT = _build_delay_by_sql("airport")

DELAY_BY_AIRLINE = _build_delay_by_sql("airline")

DELAY_HEATMAP = f"""{_WITH_FILTERED_PAIRS}
SELECT filter_id, airport, airline, dense_rank() OVER (PARTITION BY filter_id ORDER BY airport)::INT AS row_no,
    dense_rank() OVER (PARTITION BY filter_id ORDER BY airline)::INT AS col_no, avg_delay
FROM (SELECT DISTINCT filter_id, airport FROM kept)
JOIN (SELECT DISTINCT filter_id, airline FROM kept) USING (filter_id)
LEFT JOIN kept USING (filter_id, airport, airline)
"""

TOP_PAIRS = f"""{_WITH_FILTERED_PAIRS}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY avg_delay DESC, airport, airline)::INT AS place,
    airport, airline, nb_vols, avg_delay
FROM kept QUALIFY place <= 10
"""

PREDICTION_OPTIONS = f"""
WITH {PAIR_CTES},
offered AS (
    SELECT airline, airport FROM pairs
    UNION ALL
    SELECT * FROM (VALUES ('AF', 'CDG'), ('BA', 'JFK'), ('LH', 'LHR')) WHERE NOT EXISTS (SELECT 1 FROM pairs)
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY code)::INT AS place
FROM (
    SELECT 'airline' AS kind, airline AS code FROM offered
    UNION SELECT 'origin', airport FROM offered
    UNION SELECT 'destination', airport FROM offered
)
"""

REFRESH_DASHBOARD = f"""
WITH {PAIR_CTES}, shown AS (SELECT * FROM pairs WHERE airport_name IS NOT NULL)
SELECT 'pair' AS report, airport, airline, NULL::INT AS dep_hour, nb_vols, avg_delay FROM shown
UNION ALL (SELECT 'top', airport, airline, NULL, nb_vols, avg_delay FROM shown ORDER BY place LIMIT 10)
UNION ALL SELECT 'airport', airport, NULL, NULL, sum(nb_vols)::BIGINT, avg(avg_delay) FROM shown GROUP BY airport
UNION ALL SELECT 'airline', NULL, airline, NULL, sum(nb_vols)::BIGINT, avg(avg_delay) FROM shown GROUP BY airline
UNION ALL SELECT 'kpi', NULL, NULL, NULL, coalesce(sum(nb_vols), 0)::BIGINT, {_KPI_MEAN_DELAY} FROM shown
UNION ALL
SELECT 'hour', NULL, NULL, dep_hour, count(*), sum(delay) / count(*)
FROM detail WHERE airport_name IS NOT NULL GROUP BY dep_hour
"""

LOADED_PAIRS = """
SELECT dep_iata AS airport, airline_iata AS airline, count(*) AS nb_vols, sum(total_delay) / count(*) AS avg_delay
FROM loaded_facts WHERE total_delay IS NOT NULL AND dep_iata IS NOT NULL AND airline_name IS NOT NULL GROUP BY ALL
"""

COLLECT_LOAD_AND_REPORT = f"""{WITH_MERGED_DOCUMENTS}, {PAIR_CTES}
SELECT airport, airline, coalesce(earlier.nb_vols, 0) AS nb_vols_before, coalesce(later.nb_vols, 0) AS nb_vols_after,
    earlier.avg_delay AS avg_delay_before, later.avg_delay AS avg_delay_after
FROM pairs earlier FULL JOIN ({LOADED_PAIRS}) later USING (airport, airline)
"""
