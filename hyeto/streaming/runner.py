"""Helpers for running ``foreachBatch`` queries and replaying tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hyeto import folders
from hyeto.sources.dataset import TABLE_SCHEMAS, load
from hyeto.workspace import Workspace

# Soft size limit per micro-batch: files are read whole, and a batch always includes at least one.
BATCH_BYTES = 8 << 30

MIN_REPLAY_BATCHES = 3
_MIN_FILES_PER_REPLAY_BATCH = 4
_MAX_ROWS_PER_FILE = 5_000_000


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from ``checkpoint_dir``.

    By default, returns once all available data is processed. If ``trigger_interval`` is set, for
    example to ``"5 minutes"``, keeps polling for new data at that interval.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _batch_id: process_batch(batch)
    )
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    workspace: Workspace,
    columns: Sequence[str] = ("*",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a dataset or data lake table as a stream to backfill a job's state.

    The selected ``columns`` are rewritten into evenly sized files, regardless of the source file
    layout, and streamed in source order.
    """
    source_df = load(spark, data_dir, table_name).select(*columns)
    folder = workspace.path(table_name)
    target_file_count = MIN_REPLAY_BATCHES * _MIN_FILES_PER_REPLAY_BATCH
    rows_per_file = min(
        math.ceil(source_df.count() / target_file_count), _MAX_ROWS_PER_FILE
    )
    source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    folders.set_mtimes_in_name_order(spark, folder)
    return read_table_stream(
        spark, folder, table_name, replay_batch_bytes(spark, folder, batch_bytes)
    )


def replay_batch_bytes(
    spark: SparkSession, folder: str, max_bytes: int = BATCH_BYTES
) -> int:
    """Return a batch size up to ``max_bytes`` that splits even small inputs into several batches."""
    # Leave half a batch of headroom, since files rarely fill a batch exactly.
    return min(
        max_bytes, int(folders.size(spark, folder) / (MIN_REPLAY_BATCHES - 0.5)) + 1
    )
