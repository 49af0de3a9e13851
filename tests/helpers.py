"""Helpers for building small test inputs and comparing results against DuckDB."""

import math
import shutil
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from hyeto.schemas import BRONZE_READING_SCHEMA, READING_SCHEMA
from hyeto.sources.dataset import TABLE_SCHEMAS, table_path
from hyeto.sources.stored_table import StoredTable

# 2025-10-01 00:00:00 UTC
START_EPOCH_SECONDS = 1_759_276_800


def at(seconds):
    """Return the UTC datetime ``seconds`` after ``START_EPOCH_SECONDS``."""
    return datetime.fromtimestamp(START_EPOCH_SECONDS + seconds, UTC)


def frame(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_reading(place_id, seconds, rain=0.0, **columns):
    return {"place_id": place_id, "timestamp": at(seconds), "rain_1h": rain, **columns}


def create_readings_df(spark, rows):
    return frame(spark, READING_SCHEMA, rows)


def make_record(record_id, place_id, seconds, rain=None, **columns):
    return {
        "record_id": record_id,
        "catalog_id": place_id,
        "fetched_at": at(seconds),
        "id": place_id,
        "dt": START_EPOCH_SECONDS + seconds,
        "rain": None if rain is None else {"1h": rain},
        **columns,
    }


def records(spark, rows):
    return frame(spark, BRONZE_READING_SCHEMA, rows)


def write_table(folder, table, rows):
    data = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    pq.write_table(data, table_path(folder, table))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def with_row_counter(df, counter):
    """Wrap ``df`` so that each evaluation adds its row count to the ``counter`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return _sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(result, sql, data_dir):
    """Assert that the schema and rows match DuckDB's, in any row order and with 1e-9 tolerance."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _normalise_schema(actual) == _normalise_schema(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual, expected):
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def write_files(folder, contents):
    for name, content in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


@contextmanager
def stop_while_publishing():
    """Interrupt the next table update between deleting the old files and writing the new ones."""

    def fail_overwrite(table, df, clustered):
        for partition in table.partitions_of(df):
            shutil.rmtree(f"{table.path}/{partition}")
        raise InterruptedError

    with patch.object(
        StoredTable, "_overwrite_partitions", fail_overwrite
    ), pytest.raises(InterruptedError):
        yield


def list_partition_files(folder):
    """Return the data file names in each partition directory. A rewrite changes these names."""
    files_by_partition = {}
    for path in folder.rglob("*"):
        relative = path.relative_to(folder)
        if path.is_file() and not any(part[0] in "._" for part in relative.parts):
            files_by_partition.setdefault(str(relative.parent), set()).add(path.name)
    return files_by_partition


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalise_schema(table):
    def normalise_type(data_type):
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    return pa.schema(
        [(field.name, normalise_type(field.type)) for field in table.schema]
    )


def _sorted_rows(table):
    table = table.cast(_normalise_schema(table))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))
