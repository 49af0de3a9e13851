"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hyeto.sources.dataset import table_path
from tests.helpers import assert_same_rows

SYLLABLES = {
    "north": "ka ki ku ta ti tu rak rik skal".split(),
    "south": "lo la le mo ma me ñe dó cia".split(),
    "east": "бо ва ди же зу ки ло мя ну".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count score shard node group rank host verdict class_id n_tokens row _salt".split()
)


def generate_text(seed, num_words, language="north"):
    rng = random.Random(seed)
    parts = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, parts))


def create_df(spark, rows, **column_types):
    """Create a DataFrame from tuples, adding columns that collide with internal column names."""
    columns = {
        name: pa.array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["x"] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns | columns)).coalesce(
        3
    )


def create_documents_df(spark, rows):
    return create_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def fetch_sql_rows(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(result, sql, data_dir):
    assert_same_rows(collect_sorted_rows(result), fetch_sql_rows(sql, data_dir))
