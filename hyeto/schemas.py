"""Schema definitions for the catalogue, the API payload and the bronze, silver and gold layers."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PLACE_SCHEMA = struct(
    id=LONG,
    name=STRING,
    country=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    code=STRING,
    status=STRING,
)

# The API response fields used downstream. Bronze keeps the remaining fields as raw text.
PAYLOAD_SCHEMA = struct(
    coord=struct(lon=DOUBLE, lat=DOUBLE),
    main=struct(temp=DOUBLE, pressure=INT, humidity=INT),
    wind=struct(speed=DOUBLE),
    clouds=struct(all=INT),
    rain=struct(**{"1h": DOUBLE}),
    dt=LONG,
    sys=struct(country=STRING),
    id=LONG,
    name=STRING,
)

MEASURES_SCHEMA = struct(
    cloud_cover=INT,
    temp=DOUBLE,
    pressure=INT,
    humidity=INT,
    wind_speed=DOUBLE,
    rain_1h=DOUBLE,
)
MEASURES = tuple(MEASURES_SCHEMA.names)

READING_SCHEMA = struct(
    struct(
        place_id=LONG,
        place_name=STRING,
        country=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        timestamp=TIMESTAMP,
    ),
    MEASURES_SCHEMA,
)
READING_KEY = ("place_id", "timestamp")

SILVER_SCHEMA = struct(READING_SCHEMA, hour=INT, date=DATE)
GOLD_SCHEMA = struct(
    READING_SCHEMA, hour=INT, rain_next_hour=DOUBLE, rain_label=STRING, date=DATE
)

BRONZE_FILE_SCHEMA = struct(
    ingest_date=STRING, ingest_hour=STRING, slug=STRING, body=STRING
)
INGEST_HOUR_KEY = ("ingest_date", "ingest_hour")
BRONZE_SLOT_KEY = (*INGEST_HOUR_KEY, "slug")
# Deduplication order: for each slot, the response that sorts highest by these columns is kept.
LINEAGE_COLUMNS = ("responded_micros", "run_id", "catalog_id")

BRONZE_READING_SCHEMA = struct(
    struct(record_id=LONG, catalog_id=LONG, fetched_at=TIMESTAMP), PAYLOAD_SCHEMA
)

CATALOG_FILE_SCHEMA = struct(file_name=STRING, modified_at=TIMESTAMP, body=STRING)

INGEST_RUN_SCHEMA = struct(run_id=LONG, started_at=TIMESTAMP, run_type=STRING)
REQUEST_KEY = ("run_id", "catalog_id")

API_RESPONSE_SCHEMA = struct(
    run_id=LONG,
    catalog_id=LONG,
    attempt=INT,
    responded_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    error_text=STRING,
    body=STRING,
)
