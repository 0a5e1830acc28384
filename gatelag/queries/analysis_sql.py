"""DuckDB reference SQL for the exact queries in `analysis`, written for readability rather than performance."""

from gatelag.queries.dashboard_sql import PAIR_CTES

DEPARTURES = """
departures AS (
    SELECT *, iata_code AS airport, timezone('UTC', dep_time_utc)::DATE AS dep_date
    FROM flight_delays JOIN flights USING (flight_id) JOIN airports ON airport_id = dep_airport_id
)"""

ROUTE_DELAY_STATS = f"""
WITH {DEPARTURES}
SELECT airport AS origin, arr.iata_code AS destination, count(*) AS n_flights,
    count(*) FILTER (status = 'cancelled') AS n_cancelled, avg(dep_delay) AS avg_dep_delay,
    avg(arr_delay) AS avg_arr_delay, median(dep_delay::DOUBLE) AS median_dep_delay,
    avg(dep_delay::BIGINT - arr_delay) AS avg_recovered
FROM departures JOIN airports arr ON arr.airport_id = arr_airport_id GROUP BY ALL
"""

DAILY_DELAY_TREND = f"""
WITH {DEPARTURES},
days AS (
    SELECT airport, dep_date, count(*) AS n, sum(total_delay) AS minutes
    FROM departures WHERE total_delay IS NOT NULL GROUP BY ALL
)
SELECT today.airport, today.dep_date, today.n AS n_flights, today.minutes / today.n AS avg_delay,
    sum(other.n) FILTER (today.dep_date - other.dep_date < 7)::BIGINT AS n_flights_7d,
    sum(other.minutes) FILTER (today.dep_date - other.dep_date < 7) / n_flights_7d AS avg_delay_7d,
    max(other.minutes / other.n) FILTER (today.dep_date - other.dep_date = 7) AS avg_delay_week_ago
FROM days today JOIN days other ON other.airport = today.airport AND today.dep_date - other.dep_date BETWEEN 0 AND 7
GROUP BY 1, 2, 3, 4
"""

MONTHLY_DELAY_TOTALS = f"""
WITH {PAIR_CTES},
months AS (
    SELECT date_trunc('month', departs)::DATE AS dep_month, airport, airline, count(*) AS n, sum(delay) AS minutes,
        max(delay) AS worst, unnest(['pair', 'airport', 'airline', 'all']) AS grain
    FROM detail GROUP BY 1, 2, 3
)
SELECT dep_month, grain, if(grain IN ('pair', 'airport'), airport, NULL) AS airport,
    if(grain IN ('pair', 'airline'), airline, NULL) AS airline, sum(n)::BIGINT AS n_flights, max(worst) AS max_delay,
    sum(minutes) / sum(n) AS avg_per_flight, avg(minutes / n) AS avg_of_pairs
FROM months GROUP BY 1, 2, 3, 4
"""

WORST_FLIGHTS_PER_AIRPORT = f"""
WITH {DEPARTURES}
SELECT airport, row_number() OVER (PARTITION BY airport ORDER BY avg_delay DESC, flight_iata)::INT AS place,
    flight_iata, n_flights, avg_delay, max_delay
FROM (
    SELECT airport, flight_iata, count(*) AS n_flights, sum(total_delay) / count(*) AS avg_delay,
        max(total_delay) AS max_delay
    FROM departures WHERE total_delay IS NOT NULL AND flight_iata <> '' GROUP BY ALL HAVING count(*) >= 5
)
QUALIFY place <= 10
"""

INBOUND_DELAY_CONTEXT = """
WITH facts AS (
    SELECT *, epoch_us(dep_time_utc) AS leaves, epoch_us(arr_time_utc) AS due
    FROM flight_delays JOIN flights USING (flight_id)
)
SELECT fact.delay_id, fact.dep_airport_id, fact.dep_delay, count(inbound.arr_delay) AS n_inbound,
    avg(inbound.arr_delay) AS avg_inbound_delay
FROM facts fact LEFT JOIN facts inbound
    ON inbound.arr_airport_id = fact.dep_airport_id
    AND inbound.due >= fact.leaves - 10800000000 AND inbound.due < fact.leaves
WHERE fact.dep_airport_id IS NOT NULL GROUP BY ALL
"""

DISRUPTION_EPISODES = f"""
WITH {DEPARTURES},
days AS (
    SELECT airport, dep_date, count(*) AS n, sum(dep_delay) AS minutes, max(dep_delay) AS worst,
        sum(count(*)) OVER (PARTITION BY airport) AS all_n,
        sum(sum(dep_delay)) OVER (PARTITION BY airport) AS all_minutes
    FROM departures WHERE dep_delay IS NOT NULL GROUP BY airport, dep_date
),
disrupted AS (
    SELECT *, dep_date - 1 IS DISTINCT FROM lag(dep_date) OVER (PARTITION BY airport ORDER BY dep_date) AS opens
    FROM days WHERE all_minutes > 0 AND 2 * minutes * all_n >= 3 * all_minutes * n
)
SELECT airport, first_day, max(dep_date) AS last_day, count(*)::INT AS n_days, sum(n)::BIGINT AS n_flights,
    sum(minutes) / sum(n) AS avg_delay, max(worst) AS max_delay, max(all_minutes / all_n) AS usual_delay
FROM (
    SELECT *, max(dep_date) FILTER (opens) OVER (PARTITION BY airport ORDER BY dep_date) AS first_day FROM disrupted
)
GROUP BY airport, first_day
"""
