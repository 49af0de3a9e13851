"""Transform the service's nested payloads into silver readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hyeto.functions.clock import from_epoch, is_valid_epoch, utc_date, utc_hour
from hyeto.functions.json_text import finite_or_null, parse_object
from hyeto.functions.measures import rain_or_zero
from hyeto.functions.names import sanitize
from hyeto.operators.dedup import deduplicate, deduplicate_clustered
from hyeto.schemas import (
    DOUBLE,
    PAYLOAD_SCHEMA,
    READING_SCHEMA,
    READING_KEY,
    SILVER_SCHEMA,
)

# Maps each reading column to its source field in the payload.
PAYLOAD_FIELDS = {
    "place_id": "id",
    "place_name": "name",
    "country": "sys.country",
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "timestamp": "dt",
    "cloud_cover": "clouds.all",
    "temp": "main.temp",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "rain_1h": "rain.1h",
}


def parse_payloads(files: DataFrame) -> DataFrame:
    """Parse each ``body`` into typed payload fields and add ``is_object``. No rows are dropped."""
    parsed = files.withColumn("payload", parse_object(col("body"), PAYLOAD_SCHEMA))
    is_object = col("payload").isNotNull().alias("is_object")
    return parsed.select(*files.columns, is_object, "payload.*")


def payload_field(column: str) -> Column:
    """Return the unconverted payload value for a reading column."""
    value = col(PAYLOAD_FIELDS[column])
    return finite_or_null(value) if READING_SCHEMA[column].dataType == DOUBLE else value


def get_source_fields(*columns: str) -> list[str]:
    """Return the top-level payload fields that the given reading columns are derived from."""
    return list(
        dict.fromkeys(PAYLOAD_FIELDS[name].partition(".")[0] for name in columns)
    )


def is_reading() -> Column:
    """Return whether a payload has a place ID and a valid timestamp."""
    return col("id").isNotNull() & col("dt").isNotNull() & is_valid_epoch(col("dt"))


def flatten(payloads: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Flatten each payload into the twelve reading columns, followed by the ``carry`` columns."""
    columns = {name: payload_field(name) for name in PAYLOAD_FIELDS}
    columns["timestamp"] = from_epoch(columns["timestamp"])
    columns["rain_1h"] = rain_or_zero(columns["rain_1h"])
    return payloads.select(
        *(value.alias(name) for name, value in columns.items()), *carry
    )


def extract_readings(payloads: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Filter payloads to valid readings and flatten them, without deduplicating."""
    return flatten(payloads.where(is_reading()), carry)


def with_calendar_columns(readings: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` and ``date`` of each reading."""
    return readings.withColumns(
        {"hour": utc_hour("timestamp"), "date": utc_date("timestamp")}
    )


def conform_readings(readings: DataFrame) -> DataFrame:
    """Prepare readings for storage: make ``place_name`` path-safe and add ``hour`` and ``date``."""
    return with_calendar_columns(readings).withColumn(
        "place_name", sanitize("place_name")
    )


def clean_payloads(
    payloads: DataFrame,
    precedence: Sequence[str] = (),
    carry: Sequence[str] = (),
    *,
    in_date_order: bool = False,
) -> DataFrame:
    """Build silver rows, keeping the whole row with the highest ``precedence`` per place and time.

    With ``in_date_order``, the output is sorted by date, place and time, which greatly reduces
    storage and later shuffle sizes. The payload keys are then scanned twice.
    """
    readings = extract_readings(payloads, [*precedence, *carry])
    value_cols = [name for name in READING_SCHEMA.names if name not in READING_KEY]
    order_cols = [*precedence, *value_cols, *carry]
    if in_date_order:
        dated = readings.withColumn("date", utc_date("timestamp"))
        deduplicated = deduplicate_clustered(dated, ["date"], READING_KEY, order_cols)
    else:
        deduplicated = deduplicate(readings, READING_KEY, order_cols)
    return conform_readings(deduplicated).select(*SILVER_SCHEMA.names, *carry)
