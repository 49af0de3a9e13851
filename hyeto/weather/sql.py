"""DuckDB reference queries for the weather reports, run against a data set's tables."""

from hyeto.operators.sql import (
    PLACE_WINDOW,
    HOURLY_READINGS,
    DEDUPLICATED_RECORDS,
    SILVER,
    with_labels,
)

_MEASURES = ("cloud_cover", "temp", "pressure", "humidity", "wind_speed", "rain_1h")

_LATEST_NON_NULL_MEASURES = ", ".join(
    f"arg_max({name}, timestamp) AS {name}" for name in _MEASURES
)

HOURLY_GRID = f"""
SELECT place_id, hour_mark, max(timestamp) AS source_timestamp, {_LATEST_NON_NULL_MEASURES}
FROM (
    SELECT *, date_trunc('hour', timestamp) + to_hours(later) AS hour_mark
    FROM {SILVER}, range(4) steps (later))
WHERE timestamp <= hour_mark AND timestamp > hour_mark - INTERVAL 3 HOUR
GROUP BY place_id, hour_mark"""


def _trailing_window(hours: int) -> str:
    return f"(PARTITION BY place_id ORDER BY hour_start RANGE INTERVAL {hours - 1} HOUR PRECEDING)"


ROLLING_RAIN_TOTALS = f"""
SELECT place_id, hour_start,
    sum(greatest(rain_1h, 0)) OVER {_trailing_window(3)} AS rain_3h,
    sum(greatest(rain_1h, 0)) OVER {_trailing_window(24)} AS rain_24h,
    sum(greatest(rain_1h, 0)) OVER {_trailing_window(72)} AS rain_72h,
    (count(*) OVER {_trailing_window(24)})::INTEGER AS hours_24h
FROM {HOURLY_READINGS}"""

RAIN_SPELLS = f"""
WITH steps AS (
    SELECT *,
        lag(rain_1h) OVER series > 0
            AND epoch(timestamp) - epoch(lag(timestamp) OVER series) <= 7200 AS continues,
        epoch(lead(timestamp) OVER series) - epoch(timestamp) AS next_step
    FROM {SILVER} WINDOW series AS {PLACE_WINDOW}),
wet AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER {PLACE_WINDOW} AS spell,
        CASE WHEN next_step IS NULL THEN 'end'
            WHEN next_step > 7200 THEN 'gap' ELSE 'dry' END AS why
    FROM steps WHERE rain_1h > 0)
SELECT place_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
    max(rain_1h) AS peak_rain, arg_max(why, timestamp) AS ended_by
FROM wet GROUP BY place_id, spell"""

TIME_BETWEEN_RAIN = f"""
WITH wet AS (SELECT * FROM {SILVER} WHERE rain_1h > 0)
SELECT own.place_id, own.timestamp,
    date_diff('second', earlier.timestamp, own.timestamp) AS seconds_since_rain,
    date_diff('second', own.timestamp, later.timestamp) AS seconds_to_rain,
    later.rain_1h AS next_rain
FROM {SILVER} own
ASOF LEFT JOIN wet earlier ON own.place_id = earlier.place_id AND own.timestamp > earlier.timestamp
ASOF LEFT JOIN wet later ON own.place_id = later.place_id AND own.timestamp < later.timestamp"""

PRESSURE_CHANGES = f"""
SELECT place_id, timestamp, pressure, last_value(timestamp) OVER base AS base_timestamp,
    pressure::BIGINT - last_value(pressure) OVER base AS pressure_change
FROM {SILVER} WHERE pressure IS NOT NULL
WINDOW base AS (
    PARTITION BY place_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL 4 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING)"""

LATEST_READINGS = f"""
WITH latest AS (
    SELECT * FROM {SILVER} QUALIFY timestamp = max(timestamp) OVER (PARTITION BY place_id))
SELECT coalesce(place_id, id) AS place_id, id IS NOT NULL AS in_catalog, name AS catalog_name,
    timestamp, {", ".join(_MEASURES)},
    date_diff('second', timestamp, max(timestamp) OVER ()) AS age_seconds
FROM latest FULL JOIN places ON id = place_id"""

DAILY_WEATHER = f"""
WITH readings AS (
    SELECT *, timestamp = max(timestamp) OVER (
        PARTITION BY place_id, date_trunc('hour', timestamp)) AS hourly
    FROM {DEDUPLICATED_RECORDS})
SELECT place_id, timestamp::DATE AS date, count(*) AS readings,
    (count(*) FILTER (hourly))::INTEGER AS hours,
    min(temp) AS min_temp, max(temp) AS max_temp, max(wind_speed) AS max_wind_speed,
    avg(temp) FILTER (hourly) AS mean_temp, avg(humidity) FILTER (hourly) AS mean_humidity,
    (count(*) FILTER (hourly AND rain_1h > 0))::INTEGER AS wet_hours,
    coalesce(sum(rain_1h) FILTER (hourly AND rain_1h > 0), 0) AS rain_total
FROM readings GROUP BY 1, 2"""

PEAK_RAIN_RANKING = f"""
SELECT country, date,
    (row_number() OVER (PARTITION BY country, date ORDER BY peak_rain DESC, place_id))::INTEGER
        AS rank,
    place_id, peak_rain, peak_at
FROM (
    SELECT country, timestamp::DATE AS date, place_id, max(rain_1h) AS peak_rain,
        first(timestamp ORDER BY rain_1h DESC, timestamp) AS peak_at
    FROM {SILVER} WHERE rain_1h > 0 GROUP BY 1, 2, 3)
QUALIFY rank <= 10"""

CATALOG_ROLLUP = f"""
SELECT CASE grouping(country, status, date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'status' WHEN 3 THEN 'country' ELSE 'total' END AS level,
    country, status, date, count(DISTINCT place_id) AS places, count(*) AS place_hours,
    avg((rain_1h > 0)::INTEGER) AS wet_share, avg(temp) AS mean_temp
FROM (
    SELECT places.country, status, timestamp::DATE AS date, place_id, rain_1h, temp
    FROM {HOURLY_READINGS} LEFT JOIN places ON id = place_id)
GROUP BY ROLLUP (country, status, date) HAVING count(*) > 0"""

RAIN_RATES = f"""
SELECT floor(humidity / 10)::BIGINT * 10 AS humidity_band,
    floor(cloud_cover / 25)::BIGINT * 25 AS cloud_band,
    floor(pressure / 10)::BIGINT * 10 AS pressure_band,
    rain_1h > 0 AS raining, count(*) AS examples,
    count(*) FILTER (rain_next_hour > 0) AS rain_examples, rain_examples / examples AS rain_rate
FROM {with_labels(SILVER)} WHERE rain_next_hour IS NOT NULL GROUP BY 1, 2, 3, 4"""

CORRELATIONS = f"""
WITH measured AS (
    FROM {with_labels(SILVER)}
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(_MEASURES)}, rain_next_hour))),
paired AS (
    SELECT a.country, a.measure AS first_measure, b.measure AS second_measure,
        a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM measured a JOIN measured b USING (place_id, timestamp) WHERE a.measure < b.measure)
SELECT country, first_measure, second_measure, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY 1, 2, 3"""

PERSISTENCE_SKILL = f"""
WITH hourly AS (SELECT place_id, hour_start, rain_1h > 0 AS wet FROM {HOURLY_READINGS}),
forecasts AS (SELECT *, unnest([1, 3, 6, 12, 24]) AS lead_hours FROM hourly)
SELECT made.hour_start::DATE AS date, lead_hours,
    count(*) FILTER (made.wet AND seen.wet) AS hits,
    count(*) FILTER (NOT made.wet AND seen.wet) AS misses,
    count(*) FILTER (made.wet AND NOT seen.wet) AS false_alarms,
    count(*) FILTER (NOT made.wet AND NOT seen.wet) AS correct_dry,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM forecasts made JOIN hourly seen
    ON seen.place_id = made.place_id AND seen.hour_start = made.hour_start + to_hours(lead_hours)
GROUP BY 1, 2"""
