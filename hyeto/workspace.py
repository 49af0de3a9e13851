"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialised as Parquet rather than cached: this survives executor
loss, truncates the lineage of iterative jobs, and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hyeto import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, local sessions use a temporary directory and other sessions raise.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hyeto-"))
    return context.getCheckpointDir()


class Workspace:
    """A uniquely named temporary directory for intermediate results.

    As a context manager, it is deleted on exit. If lazy results still need to read from it,
    omit the ``with`` block and it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.root = (
            f"{get_shared_root(spark).rstrip('/')}/hyeto-{purpose}-{uuid.uuid4().hex}"
        )
        self._system, self._location = folders.resolve_path(spark, self.root)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise ``df`` with ``keep`` and return it with its row count."""
        materialised = self.keep(df)
        return materialised, materialised.count()
