"""Streaming alerts that are raised, extended, merged and retracted as rows arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from hyeto.functions.clock import HOUR, utc_date
from hyeto.operators.cleaning import (
    get_source_fields,
    extract_readings,
    with_calendar_columns,
)
from hyeto.operators.spans import is_within, merge_spans, build_spans
from hyeto.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    READING_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from hyeto.sources.service import is_http_success
from hyeto.sources.stored_table import StoredTable
from hyeto.streaming.recount import recompute_affected_hours
from hyeto.streaming.runner import run_foreach_batch, replay_as_stream
from hyeto.workspace import Workspace

HEAVY_RAIN_MM = 4.0
EPISODE_GAP = 2 * HOUR
MAX_SILENCE = 6 * HOUR
MIN_RESPONSES = 5

_HEAVY_READING_SCHEMA = struct(
    place_id=LONG, timestamp=TIMESTAMP, rain_1h=DOUBLE, date=DATE
)
_EPISODE_SCHEMA = struct(
    place_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    readings=LONG,
    peak_rain=DOUBLE,
    date=DATE,
)
_RESPONSE_SCHEMA = struct(run_id=LONG, catalog_id=LONG, attempt=INT, http_status=INT)
_BURST_SCHEMA = struct(
    window_start=TIMESTAMP,
    answers=LONG,
    failed=LONG,
    rate_limited=LONG,
    refused=LONG,
    no_connection=LONG,
    date=DATE,
)
_ACTIVITY_SCHEMA = struct(
    catalog_id=LONG,
    started_at=TIMESTAMP,
    silent_since=TIMESTAMP,
    resumed_at=TIMESTAMP,
    alert=STRING,
    date=DATE,
)


def episodes_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/alerts", _EPISODE_SCHEMA, ("place_id", "started_at")
    )


def update_heavy_rain_alerts(records: DataFrame, folder: str) -> None:
    """Maintain one alert per place and heavy rain episode; a late reading can merge two episodes.

    Only the episodes affected by the batch are recomputed, from a table of heavy rain readings.
    """
    spark = records.sparkSession
    seen_table = StoredTable(spark, f"{folder}/seen", _HEAVY_READING_SCHEMA, key=())
    alerts_table = episodes_table(spark, folder).recovered()
    heavy_readings = with_calendar_columns(
        extract_readings(records).where(col("rain_1h") >= HEAVY_RAIN_MM)
    )
    min_epoch_seconds = heavy_readings.agg(F.min(unix_seconds("timestamp"))).first()[0]
    if min_epoch_seconds is None:
        return
    seen_table.append(heavy_readings)

    # A literal cutoff allows predicate pushdown, so the scan can skip files of older episodes.
    cutoff = timestamp_seconds(lit(min_epoch_seconds - EPISODE_GAP))
    recent_alerts = alerts_table.read().where(col("ended_at") >= cutoff)
    with Workspace(spark, "batch") as workspace:
        affected_episodes = workspace.keep(
            _find_affected_episodes(heavy_readings, recent_alerts)
        )
        partitions = alerts_table.partitions_of(affected_episodes)
        join_keys = ["place_id", "date"]
        episode_start = col("first")
        episode_end = col("last")
        recomputed_alerts = (
            seen_table.read(partitions)
            .join(affected_episodes, join_keys)
            .where(col("timestamp").between(episode_start, episode_end))
            .groupBy(
                "place_id",
                episode_start.alias("started_at"),
                episode_end.alias("ended_at"),
            )
            .agg(
                count_distinct("timestamp").alias("readings"),
                F.max("rain_1h").alias("peak_rain"),
            )
            .withColumn("date", utc_date("started_at"))
        )
        existing_alerts = alerts_table.read(partitions)
        join_conditions = [
            existing_alerts[key] == affected_episodes[key] for key in join_keys
        ]
        join_conditions.append(col("started_at").between(episode_start, episode_end))
        unaffected_alerts = existing_alerts.join(
            affected_episodes, join_conditions, "left_anti"
        )
        alerts_table.replace(
            unaffected_alerts.unionByName(recomputed_alerts), partitions
        )


def _find_affected_episodes(heavy_readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return episodes (``first`` to ``last``) with new readings, one row per ``date`` spanned."""
    new_spans = build_spans(
        heavy_readings, "place_id", "timestamp", EPISODE_GAP
    ).withColumn("new", lit(True))
    spans = new_spans.unionByName(alerts, allowMissingColumns=True)
    epoch_days = sequence(
        *(unix_date(utc_date(bound)) for bound in ("started_at", "ended_at"))
    )
    return (
        merge_spans(spans, "place_id", EPISODE_GAP, bool_or("new").alias("new"))
        .where("new")
        .select("place_id", "started_at", "ended_at", explode(epoch_days))
        .toDF("place_id", "first", "last", "date")
        .withColumn("date", date_from_unix_date("date"))
    )


def bursts_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/alerts", _BURST_SCHEMA, ("window_start",))


def update_fetch_error_alerts(responses: DataFrame, folder: str) -> None:
    """Maintain an alert for each sliding window in which most API responses failed.

    Windows last ten minutes and slide by five. Late responses can also retract an alert. Response
    text is never stored, so URLs and API keys are not persisted.
    """
    spark = responses.sparkSession
    window = F.window("responded_at", "10 minutes", "5 minutes")
    windowed_responses = responses.select(
        *_RESPONSE_SCHEMA.names, window.start.alias("window_start")
    )
    recompute_affected_hours(
        windowed_responses,
        "window_start",
        f"{folder}/seen",
        bursts_table(spark, folder),
        _aggregate_failure_bursts,
    )


def _aggregate_failure_bursts(answers: DataFrame) -> DataFrame:
    status = col("http_status")
    return (
        answers.groupBy("date", "window_start")
        .agg(
            count("*").alias("answers"),
            count_if(~is_http_success()).alias("failed"),
            count_if(status == 429).alias("rate_limited"),
            count_if(status == 401).alias("refused"),
            count_if(status.isNull()).alias("no_connection"),
        )
        .where((col("answers") >= MIN_RESPONSES) & (2 * col("failed") > col("answers")))
    )


def activity_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table with one row per activity span of a place and the silence that follows it.

    ``alert`` is ``closed`` once the place has resumed, ``open`` while it is overdue, else null.
    Rows are partitioned by the date of ``resumed_at``, or by ``date.max`` while it is null.
    """
    return StoredTable(
        spark, f"{folder}/alerts", _ACTIVITY_SCHEMA, ("catalog_id", "silent_since")
    )


def update_silence_alerts(records: DataFrame, folder: str) -> None:
    """Open an alert when a polled place stops reporting, and close it when reporting resumes.

    A late row can split or retract an alert. Alerts closed before the batch's earliest row cannot
    change, and are neither read nor rewritten.
    """
    min_date = records.agg(utc_date(F.min("fetched_at"))).first()[0]
    if min_date is None:
        return
    table = activity_table(records.sparkSession, folder).recovered()
    partitions = [name for name in table.partitions() if name >= f"date={min_date}"]
    existing_spans = table.read(partitions).select(
        "catalog_id", "started_at", "silent_since"
    )
    spans = build_spans(records, "catalog_id", "fetched_at", MAX_SILENCE).union(
        existing_spans
    )

    latest_fetched_at = spans.agg(F.max("ended_at")).scalar()
    resumed_at = lead("started_at").over(
        Window.partitionBy("catalog_id").orderBy("started_at")
    )
    is_overdue = ~is_within("silent_since", latest_fetched_at, MAX_SILENCE)
    alert_status = when(col("resumed_at").isNotNull(), "closed").when(
        is_overdue, "open"
    )
    updated_spans = (
        merge_spans(spans, "catalog_id", MAX_SILENCE)
        .withColumnRenamed("ended_at", "silent_since")
        .withColumn("resumed_at", resumed_at)
        .withColumn("alert", alert_status)
        .withColumn("date", coalesce(utc_date("resumed_at"), lit(date.max)))
    )
    table.replace(updated_spans, partitions)


def silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and closed silence alerts; ``resumed_at`` is null for open alerts."""
    alerts = activity_table(spark, folder).read().where(col("alert").isNotNull())
    return alerts.select("catalog_id", "silent_since", "resumed_at")


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze records as a stream and return the heavy rain episodes."""
    workspace = Workspace(spark, "stream-heavy-rain")
    columns = get_source_fields(*READING_KEY, "rain_1h")
    records = replay_as_stream(spark, data_dir, "bronze_readings", workspace, columns)
    run_foreach_batch(
        records,
        partial(update_heavy_rain_alerts, folder=workspace.root),
        workspace.path("checkpoint"),
    )
    return episodes_table(spark, workspace.root).read().drop("date")


def stream_fetch_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay API responses as a stream and return failure bursts, such as rate limiting."""
    workspace = Workspace(spark, "stream-errors")
    responses = replay_as_stream(
        spark,
        data_dir,
        "api_responses",
        workspace,
        [*_RESPONSE_SCHEMA.names, "responded_at"],
    )
    run_foreach_batch(
        responses,
        partial(update_fetch_error_alerts, folder=workspace.root),
        workspace.path("checkpoint"),
    )
    return bursts_table(spark, workspace.root).read().drop("date")


def stream_silent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze records as a stream and return the silence alerts for polled places."""
    workspace = Workspace(spark, "stream-silence")
    records = replay_as_stream(
        spark, data_dir, "bronze_readings", workspace, ["catalog_id", "fetched_at"]
    )
    run_foreach_batch(
        records,
        partial(update_silence_alerts, folder=workspace.root),
        workspace.path("checkpoint"),
    )
    return silence_alerts(spark, workspace.root)
