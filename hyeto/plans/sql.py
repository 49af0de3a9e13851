"""DuckDB reference queries that reproduce the layer jobs' output from a dataset's tables."""

from hyeto.operators.sql import (
    FETCHES,
    FLAT_RECORDS,
    IS_VALID_READING,
    DEDUPLICATED_RECORDS,
    RAIN_LABEL,
    SILVER,
    SLUG,
    VALID_RECORDS,
    from_epoch,
    json_double,
    json_integer,
    with_labels,
    parse_files,
    sanitize_name,
    to_utc,
    with_calendar,
)

_SLOT_KEY = "ingest_date, ingest_hour, slug"

_PARTITION_COLUMNS = """strftime(responded_at, '%Y-%m-%d') AS ingest_date,
    strftime(responded_at, '%H') AS ingest_hour"""

_LANDED = f"""(
    SELECT {_SLOT_KEY}, run_id, catalog_id, body, count(*) OVER (PARTITION BY {_SLOT_KEY}) AS writes
    FROM (SELECT *, {_PARTITION_COLUMNS} FROM {FETCHES} WHERE success)
    QUALIFY row_number() OVER (
        PARTITION BY {_SLOT_KEY} ORDER BY responded_at DESC, run_id DESC, catalog_id DESC) = 1)"""

_BRONZE_AFTER_RUNS = f"""(
    SELECT {_SLOT_KEY}, coalesce(new.body, old.body) AS body, coalesce(writes, 0) AS writes, run_id,
        CASE WHEN new.body IS NULL THEN 'kept' WHEN old.body IS NULL THEN 'added'
            ELSE 'replaced' END AS action
    FROM bronze_files old FULL JOIN {_LANDED} new USING ({_SLOT_KEY}))"""

_FILE_COLUMNS = f"""id AS place_id, name AS place_name, country, lat AS latitude,
    lon AS longitude, {from_epoch("dt")} AS timestamp, cloud_cover, temp, pressure, humidity,
    wind_speed, coalesce(rain_1h, 0) AS rain_1h"""


def _extract_readings(files: str) -> str:
    return f"""(
    SELECT * REPLACE ({sanitize_name("place_name")} AS place_name) FROM (
        SELECT {_FILE_COLUMNS} FROM {parse_files(files)} WHERE {IS_VALID_READING}
        QUALIFY row_number() OVER (
            PARTITION BY id, dt ORDER BY ingest_date DESC, ingest_hour DESC, slug DESC) = 1))"""


_MERGED_SILVER = f"""(
    SELECT * FROM {DEDUPLICATED_RECORDS}
    UNION ALL
    SELECT * FROM {SILVER} ANTI JOIN {DEDUPLICATED_RECORDS} USING (place_id, timestamp))"""

_CATALOG_ENTRIES = f"""(
    SELECT file_name, modified_at, position::INTEGER AS position,
        {json_integer("entry", "id")} AS id,
        json_extract_string(entry, '$.name') AS name,
        json_extract_string(entry, '$.country') AS country,
        {json_double("entry", "lat")} AS lat,
        {json_double("entry", "lon")} AS lon,
        json_extract_string(entry, '$.code') AS code,
        json_extract_string(entry, '$.status') AS status
    FROM (
        SELECT file_name, modified_at, unnest(entries) AS entry,
            generate_subscripts(entries, 1) - 1 AS position
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries
            FROM catalog_files)))"""

LATEST_CATALOG_ENTRIES = f"""
SELECT id, name, country, lat, lon, code, status FROM {_CATALOG_ENTRIES} WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC, file_name DESC, position DESC) = 1"""

CATALOG_ENTRIES = f"SELECT * EXCLUDE (modified_at) FROM {_CATALOG_ENTRIES}"

MERGED_CATALOG = f"""
WITH newest AS ({LATEST_CATALOG_ENTRIES}),
changed AS (
    SELECT * FROM newest EXCEPT SELECT id, name, country, lat, lon, code, status FROM places)
SELECT *, CASE WHEN id IN (SELECT id FROM places) THEN 'updated' ELSE 'added' END AS action
FROM changed
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM places ANTI JOIN changed USING (id)"""

PLACE_SLUGS = f"SELECT id, name, {SLUG} AS slug FROM places"

REQUEST_OUTCOMES = (
    f"SELECT run_id, catalog_id, attempts, http_status, outcome FROM {FETCHES}"
)

FETCHED_PAYLOADS = f"""
SELECT run_id, catalog_id, attempts, responded_at, body FROM {FETCHES} WHERE outcome = 'ok'"""

FAILED_FETCHES = f"""
SELECT run_id, catalog_id, slug, attempts, http_status,
    CASE WHEN outcome = 'ok' THEN 'no_name' ELSE outcome END AS reason
FROM {FETCHES} WHERE NOT success"""

RUN_SUMMARIES = f"""
SELECT run_id, {to_utc("runs.started_at")} AS started_at,
    count(*) FILTER (success) AS successful, count(catalog_id) AS total,
    coalesce(sum(f.attempts), 0)::BIGINT AS attempts,
    count(*) FILTER (success AND f.attempts > 1) AS recovered,
    successful / nullif(total, 0) AS success_ratio
FROM ingest_runs runs LEFT JOIN {FETCHES} f USING (run_id)
GROUP BY run_id, runs.started_at"""

RESPONSE_LINES = r"""
SELECT run_id, catalog_id, attempt,
    CASE WHEN json_valid(body) THEN regexp_replace(body, '[\r\n]\s*', '', 'g') END AS line
FROM api_responses"""

RESPONSE_PARTITIONS = f"""
SELECT *, {_PARTITION_COLUMNS} FROM (
    SELECT run_id, catalog_id, attempt, {to_utc("responded_at")} AS responded_at FROM api_responses)"""

LATEST_FETCH_PER_SLOT = f"SELECT {_SLOT_KEY}, run_id, catalog_id FROM {_LANDED}"

LANDED_BRONZE = f"SELECT {_SLOT_KEY}, run_id, catalog_id, body FROM {_LANDED}"

SLOTS_AFTER_RERUN = f"""
SELECT {_SLOT_KEY}, action, writes, run_id, {json_integer("doc", "dt")} AS dt
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {_BRONZE_AFTER_RUNS})"""

RAW_FILES = f"SELECT {_SLOT_KEY}, body FROM bronze_files"

BRONZE_MANIFEST = """
SELECT ingest_date, ingest_hour, count(*) AS source_files,
    count(*) FILTER (body = '') AS empty_files,
    sum(strlen(body))::BIGINT AS body_bytes, max(strlen(body)) AS largest_bytes
FROM bronze_files GROUP BY ALL"""

FLAT_FILES = f"SELECT {_FILE_COLUMNS}, {_SLOT_KEY} FROM {parse_files('bronze_files')}"

FLATTENED_RECORDS = f"SELECT * FROM {FLAT_RECORDS}"

COMPLETE_RECORDS = f"SELECT * FROM {VALID_RECORDS}"

RECORD_RAIN = """
SELECT record_id, rain."1h" AS reported_rain, coalesce(rain."1h", 0) AS rain_1h
FROM bronze_readings"""

RECORD_TIMES = (
    f"SELECT record_id, dt, {from_epoch('dt')} AS timestamp FROM bronze_readings"
)

RECORD_NAMES = f"SELECT record_id, name, {sanitize_name('name')} AS place_name FROM bronze_readings"

VALID_RECORD_KEYS = (
    f"SELECT record_id, id, dt FROM bronze_readings WHERE {IS_VALID_READING}"
)

DATED_SILVER = f"SELECT * FROM {with_calendar(SILVER)}"

READING_DATES = f"SELECT place_id, timestamp, date FROM {with_calendar(SILVER)}"

READING_HOURS = f"SELECT place_id, timestamp, hour FROM {with_calendar(SILVER)}"

SILVER_FROM_FILES = f"SELECT * FROM {with_calendar(_extract_readings('bronze_files'))}"

SILVER_FROM_RECORDS = f"SELECT * FROM {with_calendar(DEDUPLICATED_RECORDS)}"

SILVER_AFTER_MERGE = f"SELECT * FROM {with_calendar(_MERGED_SILVER)}"

NEXT_RAIN = (
    f"SELECT place_id, timestamp, rain_1h, rain_next_hour FROM {with_labels(SILVER)}"
)

RAIN_LABELS = (
    f"SELECT place_id, timestamp, rain_next_hour, rain_label FROM {with_labels(SILVER)}"
)

GOLD_FROM_SILVER = f"SELECT * FROM {with_labels(SILVER)}"

GOLD_FROM_RECORDS = f"SELECT * FROM {with_labels(DEDUPLICATED_RECORDS)}"

GOLD_AFTER_INGEST = (
    f"SELECT * FROM {with_labels(_extract_readings(_BRONZE_AFTER_RUNS))}"
)

PUBLISHED_LINES = f"""
SELECT ingest_date, ingest_hour, id, dt, body
FROM {parse_files("bronze_files")} JOIN bronze_files USING (ingest_date, ingest_hour, slug)
WHERE json_valid(body)"""

WIDENED_SILVER = f"""
WITH new AS {_extract_readings("bronze_files")},
merged AS (
    SELECT * FROM new UNION ALL SELECT * FROM {SILVER} ANTI JOIN new USING (place_id, timestamp)),
sources AS (
    SELECT id AS place_id, {from_epoch("dt")} AS timestamp,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM {parse_files("bronze_files")} JOIN bronze_files USING (ingest_date, ingest_hour, slug)
    QUALIFY row_number() OVER (
        PARTITION BY id, dt ORDER BY ingest_date DESC, ingest_hour DESC, slug DESC) = 1)
SELECT * EXCLUDE (doc), {json_integer("doc", "visibility", "INTEGER")} AS visibility,
    {json_integer("doc", "wind.deg", "INTEGER")} AS wind_deg,
    [gust FOR gust IN [{json_double("doc", "wind.gust")}] IF isfinite(gust)][1] AS wind_gust,
    CASE WHEN json_type(doc, '$.weather[0].main') = 'VARCHAR'
        THEN json_extract_string(doc, '$.weather[0].main') END AS weather_main
FROM {with_calendar("merged")} LEFT JOIN sources USING (place_id, timestamp)"""

STALE_DATES = f"""
WITH old AS {with_labels(SILVER)}, new AS {with_labels(_MERGED_SILVER)}
SELECT date, CASE WHEN gold_rows IS NULL THEN 'missing' ELSE 'different' END AS fault,
    silver_rows, coalesce(gold_rows, 0) AS gold_rows
FROM (SELECT date, count(*) AS silver_rows FROM new GROUP BY date)
LEFT JOIN (SELECT date, count(*) AS gold_rows FROM old GROUP BY date) USING (date)
WHERE date IN (SELECT date FROM (SELECT * FROM new EXCEPT SELECT * FROM old))"""

BACKFILLED_GOLD = f"{GOLD_FROM_SILVER} WHERE date BETWEEN '2025-09-22' AND '2025-09-28'"

GOLD_CHANGES = f"""
SELECT place_id, timestamp,
    CASE WHEN old.rain_label IS NULL THEN 'inserted' ELSE 'relabelled' END AS change,
    old.rain_next_hour AS old_rain_next_hour, new.rain_next_hour, new.rain_label
FROM {with_labels(_MERGED_SILVER)} new LEFT JOIN {with_labels(SILVER)} old USING (place_id, timestamp)
WHERE old.rain_label IS NULL OR old.rain_next_hour IS DISTINCT FROM new.rain_next_hour"""

LABELS_ONE_HOUR_AHEAD = f"""
SELECT own.place_id, own.timestamp, own.rain_1h, later.timestamp AS label_timestamp,
    later.rain_1h AS rain_next_hour, {RAIN_LABEL} AS rain_label
FROM {SILVER} own ASOF JOIN {SILVER} later
    ON own.place_id = later.place_id AND own.timestamp + INTERVAL 2700 SECOND <= later.timestamp
WHERE later.timestamp <= own.timestamp + INTERVAL 4500 SECOND"""
