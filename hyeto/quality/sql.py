"""DuckDB reference queries that reproduce the data quality checks on a dataset's tables."""

from hyeto.operators.sql import (
    PLACE_WINDOW,
    FETCHES,
    IS_VALID_READING,
    DEDUPLICATED_RECORDS,
    SILVER,
    SLUG,
    VALID_POSITION,
    VALID_RECORDS,
    distance_km,
    parse_files,
    to_utc,
)

_FETCH_DATE = f"{to_utc('fetched_at')}::DATE"

FAILURE_STREAKS = f"""
WITH results AS (
    SELECT catalog_id, started_at, success,
        row_number() OVER (PARTITION BY catalog_id ORDER BY started_at, run_id) AS position
    FROM (SELECT * FROM {FETCHES} QUALIFY bool_or(success) OVER (PARTITION BY run_id))),
streaks AS (
    SELECT *, position - coalesce(
        max(position) FILTER (success) OVER (PARTITION BY catalog_id ORDER BY position),
        0) AS streak
    FROM results)
SELECT catalog_id, count(*) FILTER (NOT success) AS failed_runs, max(streak) AS longest_streak,
    arg_max(streak, position) AS current_streak,
    max(started_at) FILTER (success) AS last_success_at
FROM streaks GROUP BY catalog_id HAVING failed_runs > 0"""

MISSING_FILES = f"""
SELECT ingest_date, ingest_hour, catalog_id, slug,
    CASE WHEN body IS NULL THEN 'absent' ELSE 'empty' END AS reason
FROM (
    SELECT hours.*, id AS catalog_id, {SLUG} AS slug
    FROM (SELECT DISTINCT ingest_date, ingest_hour FROM bronze_files) hours, places)
LEFT JOIN bronze_files USING (ingest_date, ingest_hour, slug)
WHERE body IS NULL OR body = ''"""

SHARED_SLUGS = f"""
SELECT id, name, {SLUG} AS slug, count(*) OVER (PARTITION BY slug) AS sharing_places
FROM places WHERE name IS NOT NULL QUALIFY sharing_places > 1"""

ID_MISMATCHES = f"""
WITH pairs AS (
    SELECT catalog_id, id AS place_id, count(DISTINCT record_id) AS records,
        {to_utc("min(fetched_at)")} AS first_fetched_at, {to_utc("max(fetched_at)")} AS last_fetched_at,
        arg_max_null(coord.lat, record_id) AS latitude,
        arg_max_null(coord.lon, record_id) AS longitude
    FROM bronze_readings WHERE id <> catalog_id GROUP BY catalog_id, id)
SELECT pairs.* EXCLUDE (latitude, longitude), place_id IN (SELECT id FROM places) AS in_catalog,
    CASE WHEN {VALID_POSITION} AND abs(lat) <= 90 AND abs(lon) <= 180
        THEN {distance_km("lat", "lon", "latitude", "longitude")} END AS distance_km
FROM pairs LEFT JOIN places ON places.id = catalog_id"""

IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT catalog_id AS a, id AS b FROM bronze_readings
    UNION SELECT id, catalog_id FROM bronze_readings),
reached (member_id, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT member_id, b FROM reached JOIN links ON a = other WHERE b IS NOT NULL)
SELECT member_id, min(other) AS group_id, count(*) AS group_size,
    count(*) FILTER (other IN (SELECT catalog_id FROM bronze_readings)) AS polled_members
FROM reached GROUP BY member_id"""

TYPED_FILES = f"SELECT * FROM {parse_files('bronze_files')}"

QUARANTINED_FILES = f"""
SELECT ingest_date, ingest_hour, slug,
    CASE WHEN body = '' THEN 'empty'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN NOT is_object THEN 'not_object'
        WHEN id IS NULL THEN 'no_id'
        WHEN dt IS NULL THEN 'no_dt'
        WHEN NOT ({IS_VALID_READING}) THEN 'dt_out_of_range' END AS reason,
    body
FROM {parse_files("bronze_files")} JOIN bronze_files USING (ingest_date, ingest_hour, slug)
WHERE reason IS NOT NULL"""

FIELD_CENSUS = """
WITH RECURSIVE fields (seen, slug, path, value) AS (
    SELECT ingest_date || ' ' || ingest_hour, slug, NULL::VARCHAR, body
    FROM bronze_files WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    UNION ALL
    SELECT seen, slug,
        CASE WHEN json_type(fields.value) = 'ARRAY' THEN fields.path || '[]'
            ELSE concat_ws('.', fields.path, member.key) END,
        coalesce(member.value::VARCHAR, 'null')
    FROM fields, json_each(fields.value) member
    WHERE json_type(fields.value) IN ('OBJECT', 'ARRAY'))
SELECT path,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(value)) END AS json_type,
    count(DISTINCT (seen, slug)) AS files, min(seen) AS first_seen, max(seen) AS last_seen
FROM fields WHERE path IS NOT NULL GROUP BY ALL"""

_CONFLICTING_MEASURES = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ("cloud_cover", "humidity", "pressure", "rain_1h", "temp", "wind_speed")
)

CONFLICTING_DUPLICATES = f"""
SELECT place_id, timestamp, count(DISTINCT record_id) AS records,
    count(DISTINCT (cloud_cover, humidity, pressure, rain_1h, temp, wind_speed)) AS versions,
    concat_ws(',', {_CONFLICTING_MEASURES}) AS differing,
    count(DISTINCT rain_1h > 0) = 2 AS changes_label
FROM {VALID_RECORDS} GROUP BY place_id, timestamp HAVING versions > 1"""

LAG_QUANTILES = f"""
WITH lags AS (
    SELECT DISTINCT record_id, {_FETCH_DATE} AS fetch_date, dt,
        floor(epoch(fetched_at))::BIGINT - dt AS lag
    FROM bronze_readings WHERE {IS_VALID_READING})
SELECT fetch_date, count(*) AS records, count(*) FILTER (lag < 0) AS ahead,
    count(*) FILTER (dt < epoch(fetch_date)) AS earlier_date,
    list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS median_lag,
    list_sort(list(lag))[(count(*) * 99 + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM lags GROUP BY fetch_date"""

_CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (class = '{name}') AS {name}"
    for name in ("repeated", "no_id", "bad_dt", "superseded", "in_silver", "to_load")
)

PAYLOAD_RECONCILIATION = f"""
WITH classes AS (
    SELECT {_FETCH_DATE} AS fetch_date,
        CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
            WHEN id IS NULL THEN 'no_id'
            WHEN dt IS NULL OR NOT ({IS_VALID_READING}) THEN 'bad_dt'
            WHEN record_id < max(record_id) OVER (PARTITION BY id, dt) THEN 'superseded'
            WHEN place_id IS NOT NULL THEN 'in_silver'
            ELSE 'to_load' END AS class
    FROM bronze_readings
    LEFT JOIN silver_readings ON place_id = id AND epoch_us(timestamp) // 1000000 = dt)
SELECT fetch_date, count(*) AS delivered, {_CLASS_COUNTS} FROM classes GROUP BY fetch_date"""


def _with_run_number(*columns: str) -> str:
    """Build a subquery numbering runs of equal ``columns`` values, skipping rows where any is null."""
    row_expr = f"({', '.join(columns)})"
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"""(
    SELECT *, count(*) FILTER (changed) OVER {PLACE_WINDOW} AS run
    FROM (
        SELECT *, {row_expr} IS DISTINCT FROM lag({row_expr}) OVER {PLACE_WINDOW} AS changed
        FROM {SILVER} WHERE {not_null_filter}))"""


ATTRIBUTE_VERSIONS = f"""
SELECT place_id, run::INTEGER AS version, place_name, country, latitude, longitude,
    min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY place_id ORDER BY run) AS valid_to,
    count(*) AS readings
FROM {_with_run_number("place_name", "country", "latitude", "longitude")}
GROUP BY place_id, run, place_name, country, latitude, longitude"""

STUCK_RUNS = f"""
SELECT place_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
    temp, pressure, humidity, wind_speed
FROM {_with_run_number("temp", "pressure", "humidity", "wind_speed")}
GROUP BY place_id, run, temp, pressure, humidity, wind_speed
HAVING readings >= 4 AND epoch(ended_at) - epoch(started_at) >= 10800"""

LABEL_GAPS = f"""
SELECT timestamp::DATE AS date,
    CASE WHEN gap IS NULL THEN 'none' WHEN gap < 2700 THEN 'short'
        WHEN gap > 4500 THEN 'long' ELSE 'hour' END AS gap_class,
    count(*) AS readings, count(*) FILTER (next_rain > 0) AS rain_labels,
    rain_labels / readings AS rain_share
FROM (
    SELECT timestamp, epoch(lead(timestamp) OVER {PLACE_WINDOW}) - epoch(timestamp) AS gap,
        lead(rain_1h) OVER {PLACE_WINDOW} AS next_rain
    FROM {SILVER})
GROUP BY 1, 2"""

RANGE_FAULTS = f"""
WITH limits (measure, low, high) AS (VALUES
    ('cloud_cover', 0, 100), ('temp', 180, 335), ('pressure', 870, 1085),
    ('humidity', 0, 100), ('wind_speed', 0, 115), ('rain_1h', 0, 300)),
measured AS (
    FROM {SILVER} UNPIVOT INCLUDE NULLS (
        value FOR measure IN (cloud_cover, temp, pressure, humidity, wind_speed, rain_1h)))
SELECT timestamp::DATE AS date, measure, count(*) AS readings,
    count(*) FILTER (value IS NULL) AS nulls, count(*) FILTER (value < low) AS too_low,
    count(*) FILTER (value > high) AS too_high, min(value) AS min_value, max(value) AS max_value
FROM measured JOIN limits USING (measure) GROUP BY 1, 2"""

SERIES_GAPS = f"""
WITH gaps AS (
    SELECT place_id, timestamp AS gap_start, lead(timestamp) OVER {PLACE_WINDOW} AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds,
        date_diff('hour', gap_start, gap_end) - 1 AS empty_hours
    FROM {SILVER} QUALIFY gap_seconds > 7200),
polled AS (
    SELECT date_trunc('hour', timestamp) AS hour FROM {SILVER} GROUP BY 1
    HAVING count(DISTINCT place_id) * 10 >= (SELECT count(DISTINCT place_id) FROM silver_readings))
SELECT *, empty_hours - (
    SELECT count(*) FROM polled WHERE hour > gap_start AND hour < date_trunc('hour', gap_end)
) AS outage_hours
FROM gaps"""

TEMPERATURE_OUTLIERS = f"""
WITH usual AS (
    SELECT place_id, timestamp, temp, median(temp) OVER alike AS usual_temp
    FROM {SILVER} WHERE temp IS NOT NULL
    WINDOW alike AS (PARTITION BY place_id, hour(timestamp)) QUALIFY count(*) OVER alike >= 10)
SELECT *, median(abs(temp - usual_temp)) OVER (PARTITION BY place_id, hour(timestamp)) AS spread,
    (temp - usual_temp) / greatest(spread, 1) AS score
FROM usual QUALIFY round(abs(score), 6) > 5"""

DOMINANT_PLACES = f"""
SELECT {_FETCH_DATE} AS fetch_date, id AS place_id,
    (sum(count(*)) OVER (PARTITION BY fetch_date))::BIGINT AS day_rows, count(*) AS estimated_rows
FROM bronze_readings WHERE id IS NOT NULL GROUP BY fetch_date, id
QUALIFY estimated_rows * 20 >= day_rows"""

_MEASURED_VALUES = """(
    UNPIVOT (
        SELECT country, timestamp::DATE AS date,
            COLUMNS('^(cloud_cover|temp|pressure|humidity|wind_speed|rain_1h)$')::DOUBLE
        FROM {readings})
    ON COLUMNS(* EXCLUDE (country, date)) INTO NAME measure VALUE value)"""

_NEW_READINGS = f"{DEDUPLICATED_RECORDS} ANTI JOIN {SILVER} USING (place_id, timestamp)"

DISTRIBUTION_DRIFT = f"""
WITH new AS {_MEASURED_VALUES.format(readings=_NEW_READINGS)},
history AS (
    SELECT country, measure, value, count(*) AS n
    FROM {_MEASURED_VALUES.format(readings=SILVER)} GROUP BY ALL),
together AS (
    SELECT country, date, measure, value, 1 AS is_new, 0 AS n FROM new
    UNION ALL
    SELECT d.country, date, d.measure, value, 0, n
    FROM (SELECT DISTINCT country, date, measure FROM new) d
    JOIN history h ON d.country IS NOT DISTINCT FROM h.country AND d.measure = h.measure),
shares AS (
    SELECT *, sum(is_new) OVER upto / sum(is_new) OVER day
        - sum(n) OVER upto / nullif(sum(n) OVER day, 0) AS gap
    FROM together
    WINDOW day AS (PARTITION BY country, date, measure), upto AS (day ORDER BY value))
SELECT country, date, measure, sum(is_new)::BIGINT AS new_values,
    sum(n)::BIGINT AS history_values, max(abs(gap)) AS drift
FROM shares GROUP BY ALL"""
