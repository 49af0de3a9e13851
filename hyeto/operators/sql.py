"""DuckDB SQL equivalents of the shared operators, used by the job packages' ``sql`` modules.

That SQL is the reference implementation of each query, written for clarity rather than scale. The
tests compare every query against it.
"""

IS_VALID_READING = "id IS NOT NULL AND dt BETWEEN 0 AND 253402300799"

SLUG = "lower(replace(name, ' ', '_'))"

VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

PLACE_WINDOW = "(PARTITION BY place_id ORDER BY timestamp)"

RAIN_LABEL = "CASE WHEN rain_next_hour > 0 THEN 'rain' ELSE 'no_rain' END"


def to_utc(timestamp: str) -> str:
    """Return SQL converting to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def from_epoch(seconds: str) -> str:
    valid_seconds = f"CASE WHEN {seconds} BETWEEN 0 AND 253402300799 THEN {seconds} END"
    return f"make_timestamp(({valid_seconds}) * 1000000)"


def sanitize_name(name: str) -> str:
    return rf"regexp_replace({name}, '[/\\:\x09-\x0d ]', '_', 'g')"


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    )))))"""


def json_integer(document: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{path}') AS {sql_type}) END"""


def json_double(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract_string({document}, '$.{path}') AS DOUBLE) END"""


def parse_files(files: str) -> str:
    """Return a subquery selecting the slot key and typed payload fields from ``files``."""
    rain = json_double("doc", 'rain."1h"')
    return f"""(
    SELECT ingest_date, ingest_hour, slug,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        {json_integer("doc", "id")} AS id,
        json_extract_string(doc, '$.name') AS name,
        {json_integer("doc", "dt")} AS dt,
        json_extract_string(doc, '$.sys.country') AS country,
        {json_double("doc", "coord.lat")} AS lat,
        {json_double("doc", "coord.lon")} AS lon,
        {json_double("doc", "main.temp")} AS temp,
        {json_integer("doc", "main.pressure", "INTEGER")} AS pressure,
        {json_integer("doc", "main.humidity", "INTEGER")} AS humidity,
        {json_double("doc", "wind.speed")} AS wind_speed,
        {json_integer("doc", "clouds.all", "INTEGER")} AS cloud_cover,
        {rain} AS rain_1h
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {files}))"""


def with_calendar(readings: str) -> str:
    return f"""(
    SELECT *, hour(timestamp)::INTEGER AS hour, timestamp::DATE AS date FROM {readings})"""


def with_labels(readings: str) -> str:
    """Return a subquery deriving gold rows from a relation with the twelve reading columns."""
    return f"""(
    SELECT * REPLACE ({sanitize_name("place_name")} AS place_name),
        hour(timestamp)::INTEGER AS hour,
        lead(rain_1h) OVER {PLACE_WINDOW} AS rain_next_hour,
        {RAIN_LABEL} AS rain_label,
        timestamp::DATE AS date
    FROM {readings})"""


SILVER = f"(SELECT * REPLACE ({to_utc('timestamp')} AS timestamp) FROM silver_readings)"

HOURLY_READINGS = f"""(
    SELECT *, date_trunc('hour', timestamp) AS hour_start FROM {SILVER}
    QUALIFY row_number() OVER (PARTITION BY place_id, hour_start ORDER BY timestamp DESC) = 1)"""

FLAT_RECORDS = f"""(
    SELECT id AS place_id, name AS place_name, r.sys.country AS country,
        r.coord.lat AS latitude, r.coord.lon AS longitude, {from_epoch("dt")} AS timestamp,
        r.clouds."all" AS cloud_cover, r.main.temp AS temp, r.main.pressure AS pressure,
        r.main.humidity AS humidity, r.wind.speed AS wind_speed,
        coalesce(r.rain."1h", 0) AS rain_1h, record_id
    FROM bronze_readings r)"""

VALID_RECORDS = f"""(
    SELECT * FROM {FLAT_RECORDS} WHERE place_id IS NOT NULL AND timestamp IS NOT NULL)"""

DEDUPLICATED_RECORDS = f"""(
    SELECT * EXCLUDE (record_id) REPLACE ({sanitize_name("place_name")} AS place_name)
    FROM {VALID_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY place_id, timestamp ORDER BY record_id DESC) = 1)"""

FETCHES = f"""(
    WITH answers AS (SELECT DISTINCT * FROM api_responses),
    accepted AS (
        SELECT * FROM answers WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 299
        QUALIFY row_number() OVER (PARTITION BY run_id, catalog_id ORDER BY attempt) = 1),
    requests AS (
        SELECT run_id, started_at, id AS catalog_id, {SLUG} AS slug FROM ingest_runs, places)
    SELECT run_id, {to_utc("started_at")} AS started_at, catalog_id, slug,
        coalesce(accepted.attempt, 5) AS attempts,
        coalesce(accepted.http_status, fifth.http_status) AS http_status,
        {to_utc("accepted.responded_at")} AS responded_at,
        regexp_replace(accepted.body, '[\\r\\n]\\s*', '', 'g') AS body,
        CASE WHEN json_valid(accepted.body) THEN 'ok'
            WHEN accepted.attempt IS NOT NULL THEN 'not_json'
            WHEN fifth.http_status IS NOT NULL THEN 'http_error'
            ELSE 'request_error' END AS outcome,
        outcome = 'ok' AND slug IS NOT NULL AS success
    FROM requests
    LEFT JOIN accepted USING (run_id, catalog_id)
    LEFT JOIN (SELECT * FROM answers WHERE attempt = 5) fifth USING (run_id, catalog_id))"""
