"""Spark session setup and related utilities."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 6


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation.

    The optimizer can see all of its rows, and reading it requires no Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable,
    job_args: Iterable[tuple],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list:
    """Call ``job`` with each argument tuple in a thread pool, and return the results in order.

    Use this for independent Spark jobs that would each leave most of the cluster idle.
    """
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *args)
            for args in job_args
        ]
        return [future.result() for future in futures]
