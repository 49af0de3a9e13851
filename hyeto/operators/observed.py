"""Collect metrics while a DataFrame is written, avoiding a second scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, struct, when

from hyeto.session import create_local_dataframe


class DistinctValueObserver:
    """Collects the distinct values of ``columns``, optionally only from rows matching ``where``.

    The values are collected to the driver, so use low-cardinality columns such as dates.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], where: Column | None = None
    ):
        value = struct(*columns) if where is None else when(where, struct(*columns))
        self._schema = df.select(*columns).schema
        self._observation = Observation()
        self.rows = df.observe(self._observation, collect_set(value).alias("values"))

    def values(self) -> DataFrame:
        """Return the observed values, blocking until ``self.rows`` has been written."""
        records = (value.asDict() for value in self._observation.get["values"])
        return create_local_dataframe(self.rows.sparkSession, self._schema, records)
