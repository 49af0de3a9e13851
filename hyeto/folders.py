"""Directory metadata operations for any Hadoop-compatible file system."""

import time
from collections.abc import Iterable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves identically on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def filter_existing(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the relative paths in ``names`` that exist under ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    return [name for name in names if fs.exists(hadoop_path.suffix(f"/{name}"))]


def list_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of the direct children of ``path``, or nothing if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times so a file stream reads the files in name order."""
    fs, hadoop_path = resolve_path(spark, folder)
    now_ms = time.time_ns() // 1_000_000
    for mtime_ms, name in enumerate(sorted(list_entries(spark, folder)), now_ms):
        fs.setTimes(hadoop_path.suffix(f"/{name}"), mtime_ms, -1)
