"""Bronze layer: raw API responses stored as JSON under ``date=YYYY-MM-DD/hour=HH``.

Bronze has one slot per hour and slug. Slots are stored in two formats, which can be mixed:

* packed: one JSON line containing the slot key, lineage and response body. The jobs write this
  format, because one file per place and hour does not scale.
* standalone: a file of raw payloads, such as a simple poller's ``<slug>.json`` or the output of
  another Spark job. The file name is the slug.

The format is detected from content alone: a packed line starts with the ``ingest_date`` field and
has all slot fields. Validation and cleaning always work line by line, as JSON readers do.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from hyeto.functions.json_text import with_optimizer_barrier
from hyeto.schemas import (
    BRONZE_FILE_SCHEMA,
    BRONZE_SLOT_KEY,
    LONG,
    LINEAGE_COLUMNS,
    STRING,
    struct,
)
from hyeto.sources.stored_table import StoredTable, require_published
from hyeto.sources.text_files import read_whole_files, with_file_metadata

# Larger standalone files are split into one slot per line to avoid oversized rows.
MAX_SLOT_BYTES = 1 << 20

_RECORD_SCHEMA = struct(BRONZE_FILE_SCHEMA, **dict.fromkeys(LINEAGE_COLUMNS, LONG))
_PACKED_LINE_PREFIX = '{"ingest_date":'
_BYTE_ORDER_MARK = "\ufeff"


class BronzeTable(StoredTable):
    """Bronze table with one row per slot. Rewriting an hour also packs its standalone files."""

    def _load(self, root: str, paths: list[str]) -> DataFrame:
        is_small_file = col("size") <= MAX_SLOT_BYTES
        depth = len(self.partition_by) if paths == [root] else 0
        small_df = read_whole_files(self.spark, paths, depth).where(is_small_file)
        large_df = with_file_metadata(
            self.spark.read.text(paths, recursiveFileLookup=True)
        ).where(~is_small_file)
        body = col("body")
        is_packed = _is_slot_record(_parse_packed_line(substring_index(body, "\n", 1)))
        slot_text = explode(when(is_packed, _split_lines(body)).otherwise(array(body)))
        return with_partition_columns(
            _parse_slots(small_df.withColumn("body", slot_text).union(large_df))
        )


def bronze_table(spark: SparkSession, folder: str) -> BronzeTable:
    schema = struct(_RECORD_SCHEMA, date=STRING, hour=STRING)
    return BronzeTable(spark, folder, schema, BRONZE_SLOT_KEY, ("date", "hour"), "json")


def with_partition_columns(slots_df: DataFrame) -> DataFrame:
    return slots_df.withColumns(
        {"date": col("ingest_date"), "hour": col("ingest_hour")}
    )


def restore_bronze(files_df: DataFrame, folder: str) -> None:
    """Restore a bronze folder from a table of bronze files, such as a compacted archive."""
    null_lineage = dict.fromkeys(LINEAGE_COLUMNS, lit(None).cast(LONG))
    bronze_table(files_df.sparkSession, folder).overwrite(
        with_partition_columns(files_df.withColumns(null_lineage))
    )


def explode_lines(slots_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per non-empty line. A body with none is left unchanged."""
    body = col("body")
    needs_split = (
        body.contains("\n") | body.contains("\r") | body.startswith(_BYTE_ORDER_MARK)
    )
    lines = when(needs_split & (size(_split_lines(body)) > 0), _split_lines(body))
    return slots_df.withColumn("body", explode(lines.otherwise(array(body))))


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the slot key and ``body`` of every line in a folder, in a single scan."""
    require_published(spark, folder)
    return _extract_payload_lines(spark.read.text(folder, recursiveFileLookup=True))


def read_bronze_stream(spark: SparkSession, folder: str, batch_bytes: int) -> DataFrame:
    """Stream bronze files as they arrive, with the same output as ``read_bronze``."""
    # Missing files are safe to ignore: they were compacted into a newer file that is read instead.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, ignoreMissingFiles=True
    )
    return _extract_payload_lines(reader.text(folder, recursiveFileLookup=True))


def _extract_payload_lines(text_df: DataFrame) -> DataFrame:
    return explode_lines(
        _parse_slots(with_file_metadata(text_df)).select(*BRONZE_FILE_SCHEMA.names)
    )


def _split_lines(text: Column) -> Column:
    return array_remove(split(text, rf"\A{_BYTE_ORDER_MARK}|[\r\n]"), "")


def _parse_packed_line(text: Column) -> Column:
    return when(text.startswith(_PACKED_LINE_PREFIX), from_json(text, _RECORD_SCHEMA))


def _is_slot_record(record: Column) -> Column:
    return record["slug"].isNotNull() & record["body"].isNotNull()


def _parse_slots(text_df: DataFrame) -> DataFrame:
    """Parse packed lines into slots. For any other text, derive the slot key from the file path."""
    path, packed = col("path"), col("packed")
    file_slug = regexp_replace(path, r"\A(?:.*/hour=[^/]*/|.*/)|\.json\z", "")
    line_slug = concat(file_slug, lit("#"), md5("body"))
    standalone = F.struct(
        regexp_extract(path, r".*/date=([^/]*)/", 1).alias("ingest_date"),
        regexp_extract(path, r".*/hour=([^/]*)/", 1).alias("ingest_hour"),
        when(col("size") <= MAX_SLOT_BYTES, file_slug)
        .otherwise(line_slug)
        .alias("slug"),
        "body",
        *(lit(None).cast(LONG).alias(column) for column in LINEAGE_COLUMNS),
    )
    parsed_df = text_df.withColumn(
        "packed", with_optimizer_barrier(_parse_packed_line(col("body")))
    )
    return parsed_df.select(
        inline(array(when(_is_slot_record(packed), packed).otherwise(standalone)))
    )
