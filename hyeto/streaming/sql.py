"""DuckDB reference queries for the expected final state of the streaming tables."""

from hyeto.operators.sql import (
    PLACE_WINDOW,
    IS_VALID_READING,
    DEDUPLICATED_RECORDS,
    VALID_RECORDS,
    from_epoch,
    with_labels,
    to_utc,
)

FINAL_LABELS = f"""
SELECT place_id, timestamp, rain_1h, rain_next_hour, rain_label FROM {with_labels(DEDUPLICATED_RECORDS)}"""

LATEST_RECORDS = f"""
SELECT place_id, timestamp, record_id, cloud_cover, temp, pressure, humidity, wind_speed, rain_1h
FROM {VALID_RECORDS}
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY timestamp DESC, record_id DESC) = 1"""

HOURLY_RAIN_COUNTS = f"""
WITH amounts AS (
    SELECT catalog_id, (id, dt) AS reading, date_trunc('hour', {from_epoch("dt")}) AS hour_start,
        coalesce(rain."1h", 0) AS amount
    FROM bronze_readings WHERE {IS_VALID_READING})
SELECT country, hour_start, count(DISTINCT reading) AS readings,
    count(DISTINCT reading) FILTER (amount > 0) AS wet_readings, max(amount) AS peak_rain
FROM amounts LEFT JOIN places ON id = catalog_id GROUP BY country, hour_start"""

HEAVY_RAIN_EPISODES = f"""
WITH steps AS (
    SELECT *, epoch(timestamp) - epoch(lag(timestamp) OVER {PLACE_WINDOW}) AS step
    FROM {VALID_RECORDS} WHERE rain_1h >= 4)
SELECT place_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(DISTINCT timestamp) AS readings, max(rain_1h) AS peak_rain
FROM (SELECT *, count(*) FILTER (step > 7200) OVER {PLACE_WINDOW} AS episode FROM steps)
GROUP BY place_id, episode"""

FAILURE_BURSTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, {to_utc("responded_at")}) - to_minutes(back) AS window_start,
    count(*) AS answers,
    count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status = 401) AS refused,
    count(*) FILTER (http_status IS NULL) AS no_connection
FROM (SELECT DISTINCT *, unnest([0, 5]) AS back FROM api_responses)
GROUP BY window_start HAVING answers >= 5 AND 2 * failed > answers"""

INACTIVITY_PERIODS = f"""
WITH signs AS (SELECT DISTINCT catalog_id, {to_utc("fetched_at")} AS silent_since FROM bronze_readings)
SELECT *, lead(silent_since) OVER (PARTITION BY catalog_id ORDER BY silent_since) AS resumed_at
FROM signs
QUALIFY coalesce(resumed_at, max(silent_since) OVER ()) > silent_since + INTERVAL 6 HOUR"""
