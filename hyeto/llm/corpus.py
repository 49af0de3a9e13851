"""Text corpus tables, each stored as ``<table>.parquet`` in a dataset directory.

- ``documents``: doc_id, text, lang, source, n_chars
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hyeto.sources.dataset import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, using a CRC32 of doc_id for engine portability."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
