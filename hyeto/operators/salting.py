"""Salted joins that spread hot keys across tasks.

Spark splits skewed joins by input size in bytes. When each row has hundreds of matches, a task is
overloaded well below that threshold, so these keys are split by row count instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hyeto.workspace import Workspace

SALT = "_salt"
_MIN_SALTS = 64


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_salt: int,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides. Joining on it and ``keys`` is equivalent to the unsalted join.

    Each key's ``left`` rows are hashed by ``salt_by`` into as many salts as needed, and its
    ``right`` rows are replicated for each salt. ``left`` is scanned twice.
    """
    required_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    hot_keys = workspace.keep(
        left.groupBy(*keys).agg(required_salts).where(col("_salts") > 1)
    )
    num_salts = coalesce("_salts", lit(1))
    salted = left.join(hot_keys, list(keys), "left").withColumn(
        SALT, pmod(F.hash(salt_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = right.join(hot_keys, list(keys), "left").withColumn(SALT, all_salts)
    return salted.drop("_salts"), replicated.drop("_salts")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per ``key``.

    Each key's rows are spread across all partitions by hashing ``salt_by``. Lookup rows are
    replicated only for the salts that their key uses. ``df`` is scanned twice.
    """
    num_salts = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALTS
    )
    salted = df.withColumn(SALT, pmod(xxhash64(salt_by), lit(num_salts)))
    replicated = salted.select(key, SALT).distinct().join(lookup, key)
    return salted.join(replicated, [key, SALT], how).drop(SALT)
