"""DuckDB SQL equivalents of the `forecast` queries with exact results, written for readability rather than performance."""

from gatelag.queries.collection_sql import TRIM_WHITESPACE_PATTERN

_WITH_FORECAST_CTES = f"""
WITH training AS (
    SELECT delay_id, line.iata_code AS airline, dep.iata_code AS origin_airport,
        arr.iata_code AS destination_airport, timezone('UTC', dep_time_utc) AS departs,
        hour(departs)::INT AS scheduled_dep_hour, dayofweek(departs)::INT AS day_of_week,
        month(departs)::INT AS month, duration, dep_delay::DOUBLE AS dep_delay
    FROM flight_delays
    JOIN flights USING (flight_id)
    JOIN airlines line USING (airline_id)
    JOIN airports dep ON dep.airport_id = dep_airport_id
    JOIN airports arr ON arr.airport_id = arr_airport_id
    WHERE flight_delays.dep_delay IS NOT NULL AND duration IS NOT NULL
),
cleaned AS (
    SELECT DISTINCT request_id,
        upper(regexp_replace(airline, {TRIM_WHITESPACE_PATTERN}, '', 'g')) AS airline,
        upper(regexp_replace(origin_airport, {TRIM_WHITESPACE_PATTERN}, '', 'g')) AS origin_airport,
        upper(regexp_replace(destination_airport, {TRIM_WHITESPACE_PATTERN}, '', 'g')) AS destination_airport,
        coalesce(scheduled_dep_hour, 12) AS scheduled_dep_hour, coalesce(day_of_week, 1) AS day_of_week,
        coalesce(month, 1) AS month, coalesce(duration, 120) AS duration
    FROM prediction_requests
),
prepared AS (
    SELECT *,
        CASE
            WHEN coalesce(airline, '') = '' THEN 'airline'
            WHEN coalesce(origin_airport, '') = '' THEN 'origin_airport'
            WHEN coalesce(destination_airport, '') = '' THEN 'destination_airport'
            WHEN scheduled_dep_hour NOT BETWEEN 0 AND 23 THEN 'scheduled_dep_hour'
            WHEN day_of_week NOT BETWEEN 0 AND 6 THEN 'day_of_week'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'month'
            WHEN duration NOT BETWEEN 1 AND 2000 THEN 'duration'
        END AS reason
    FROM cleaned
),
accepted AS (SELECT * FROM prepared WHERE reason IS NULL)"""

TRAINING_SET = f"{_WITH_FORECAST_CTES} SELECT * EXCLUDE (departs) FROM training"

PREPARE_SCORING_ROWS = f"{_WITH_FORECAST_CTES} SELECT * FROM prepared"

ENCODE_FEATURES = f"""{_WITH_FORECAST_CTES},
slots AS (
    SELECT *, (row_number() OVER (ORDER BY block, code) - 1)::INT AS slot
    FROM (
        SELECT 1 AS block, airline AS code FROM training
        UNION SELECT 2, origin_airport FROM training
        UNION SELECT 3, destination_airport FROM training
    )
)
SELECT request_id, (SELECT count(*) + 4 FROM slots)::INT AS n_slots,
    (SELECT slot FROM slots WHERE block = 1 AND code = airline) AS airline_slot,
    (SELECT slot FROM slots WHERE block = 2 AND code = origin_airport) AS origin_slot,
    (SELECT slot FROM slots WHERE block = 3 AND code = destination_airport) AS destination_slot,
    scheduled_dep_hour::DOUBLE AS scheduled_dep_hour, day_of_week::DOUBLE AS day_of_week, month::DOUBLE AS month,
    duration::DOUBLE AS duration
FROM accepted
"""

BASELINE_METRICS = f"""{_WITH_FORECAST_CTES},
history AS (SELECT * FROM training WHERE departs < (SELECT date_trunc('month', max(departs)) FROM training)),
tested AS (
    SELECT dep_delay, (SELECT avg(dep_delay) FROM history) AS overall,
        (SELECT avg(h.dep_delay) FROM history h WHERE h.airline = t.airline) AS by_airline,
        (
            SELECT avg(h.dep_delay) FROM history h WHERE h.airline = t.airline AND h.origin_airport = t.origin_airport
        ) AS by_pair
    FROM training t ANTI JOIN history USING (delay_id)
),
errors AS (
    SELECT dep_delay, unnest(['overall', 'airline', 'pair']) AS baseline,
        unnest([overall, coalesce(by_airline, overall), coalesce(by_pair, overall)]) - dep_delay AS miss
    FROM tested WHERE overall IS NOT NULL
)
SELECT baseline, count(*) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN count(DISTINCT dep_delay) = 1 THEN (mae = 0)::DOUBLE ELSE 1 - avg(miss * miss) / var_pop(dep_delay) END
        AS r2
FROM errors GROUP BY baseline
"""

FEATURE_DRIFT = _WITH_FORECAST_CTES + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(trained) AS n_train_values, count(asked) AS n_request_values,
        CASE WHEN least(count(trained), count(asked)) > 0 THEN sum(if(trained IS NULL, asked, 0)) END AS unseen_share,
        CASE WHEN least(count(trained), count(asked)) > 0
            THEN sum(abs(coalesce(trained, 0) - coalesce(asked, 0))) / 2
        END AS distance
    FROM (SELECT {feature} AS value, count(*) / sum(count(*)) OVER () AS trained FROM training GROUP BY 1)
    FULL JOIN (SELECT {feature} AS value, count(*) / sum(count(*)) OVER () AS asked FROM accepted GROUP BY 1)
        USING (value)
    """
    for feature in (
        "airline",
        "origin_airport",
        "destination_airport",
        "scheduled_dep_hour",
        "day_of_week",
        "month",
        "duration",
    )
)
