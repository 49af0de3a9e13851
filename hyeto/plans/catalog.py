"""Load catalogue files and merge them into the current catalogue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from hyeto.functions.json_text import is_array
from hyeto.operators.dedup import deduplicate
from hyeto.schemas import PLACE_SCHEMA
from hyeto.sources.catalog import catalog_table, parse_catalog
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

log = logging.getLogger(__name__)

_ENTRY_PRECEDENCE = ("modified_at", "file_name", "position")
_MAX_LOGGED_FILE_NAMES = 1000


def load_catalog(files: DataFrame) -> DataFrame:
    """Return the entries of all readable files, with ``file_name`` and ``position``.

    Unreadable files are skipped and logged by name up to a limit, followed by a total count if
    it is reached; ``merge_catalog`` lists them all. Raises ``ValueError`` if no file has a place.
    """
    unreadable = files.where(~is_array(col("body"))).select("file_name")
    file_names = unreadable.orderBy("file_name").take(_MAX_LOGGED_FILE_NAMES)
    for (file_name,) in file_names:
        log.warning("catalogue file %s is not a complete JSON array", file_name)
    if len(file_names) == _MAX_LOGGED_FILE_NAMES:
        log.warning("%d catalogue files are unreadable in all", unreadable.count())
    entries = parse_catalog(files).where(col("position").isNotNull())
    if entries.isEmpty():
        raise ValueError("no catalogue file holds a place")
    return entries.select("file_name", "position", *PLACE_SCHEMA.names)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the last entry of the newest file and dropping null ids."""
    precedence = [name for name in _ENTRY_PRECEDENCE if name in entries.columns]
    valid_entries = entries.where(col("id").isNotNull())
    return deduplicate(valid_entries, ["id"], precedence).select(*PLACE_SCHEMA.names)


def merge_catalog(
    files: DataFrame, catalog_dir: str, rejects_dir: str, workspace: Workspace
) -> DataFrame:
    """Upsert the files' entries into the stored catalogue, without deleting any places.

    Unreadable files and entries without an id are listed in ``rejects_dir``. Returns every place
    with its ``action`` (``added``, ``updated`` or ``unchanged``), materialized in ``workspace``.
    """
    catalog = catalog_table(files.sparkSession, catalog_dir).recovered()
    parsed = workspace.keep(parse_catalog(files))
    is_missing_id = col("position").isNotNull() & col("id").isNull()
    reason = when(~col("readable"), "unreadable_file").when(is_missing_id, "no_id")
    rejects = parsed.withColumn("reason", reason).where(col("reason").isNotNull())
    rejects.drop("readable").write.parquet(rejects_dir, mode="overwrite")

    fields = struct(*(name for name in PLACE_SCHEMA.names if name != "id"))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "added")
        .when(new.isNull() | new.eqNullSafe(old), "unchanged")
        .otherwise("updated")
    )
    merged = workspace.keep(
        catalog.read()
        .select("id", fields.alias("old"))
        .join(
            get_latest_entries(parsed).select("id", fields.alias("new")), "id", "full"
        )
        .select("id", coalesce(new, old).alias("place"), action.alias("action"))
        .select("id", "place.*", "action")
    )
    if not merged.where(col("action") != "unchanged").isEmpty():
        catalog.replace(merged)
    return merged


def load_place_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all entries from the dataset's catalogue files."""
    return load_catalog(load(spark, data_dir, "catalog_files"))


def merge_place_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dataset's catalogue files into a copy of its catalogue and return the result."""
    workspace = Workspace(spark, "catalog")
    catalog = catalog_table(spark, workspace.path("places"))
    catalog.overwrite(load(spark, data_dir, "places"))
    files = load(spark, data_dir, "catalog_files")
    return merge_catalog(files, catalog.path, workspace.path("rejects"), workspace)
