import pytest
from pyspark.sql.functions import col

from hyeto.plans.compaction import archive_table, compact
from hyeto.schemas import BRONZE_SLOT_KEY
from hyeto.sources.bronze import bronze_table
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable
from tests.helpers import list_partition_files, collect_sorted_rows, write_files

# Synthetic file contents: duplicate, empty, multi-line and truncated within a UTF-8 character.
BODIES = {
    "a": b"{}",
    "b": b"{}",
    "c": b"",
    "d": b'{\r\n"x": 1}\n',
    "é": b'{"name": "\xc3',
}


def test_compaction_preserves_bytes_and_is_idempotent(spark, tmp_path):
    archive = archive_table(spark, f"{tmp_path}/archive")
    for hour in ("07", "08", "07"):
        bronze_dir = tmp_path / f"bronze-{hour}"
        files = {f"{slug}.json": body for slug, body in BODIES.items()}
        write_files(bronze_dir / f"date=2025-10-01/hour={hour}", files)
        compact(bronze_table(spark, str(bronze_dir)).read(), archive.path)

    assert collect_sorted_rows(
        archive.read(), *BRONZE_SLOT_KEY, col("body").cast("binary")
    ) == [
        ("2025-10-01", hour, slug, body)
        for hour in ("07", "08")
        for slug, body in BODIES.items()
    ]
    assert [
        len(file_names)
        for file_names in list_partition_files(tmp_path / "archive").values()
    ] == [1]


def test_compaction_publishes_nothing_when_output_differs_from_source(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_writer = StoredTable._writer

    def create_lossy_writer(table, df, clustered):
        return original_writer(table, df.where(col("body") != ""), clustered)

    monkeypatch.setattr(StoredTable, "_writer", create_lossy_writer)
    with pytest.raises(RuntimeError, match="differ from their source"):
        compact(load(spark, odd_dir, "bronze_files"), str(tmp_path))
    assert archive_table(spark, str(tmp_path)).recovered().read().isEmpty()
