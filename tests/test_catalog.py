import json

import pytest

from hyeto.plans.catalog import load_catalog, merge_catalog
from hyeto.sources.catalog import catalog_table, read_catalog_files
from hyeto.sources.dataset import load
from tests.helpers import list_partition_files, collect_sorted_rows, write_files

ENTRIES = json.dumps(
    [{"name": "Ŵyn", "lat": 54, "id": 1}, {"id": "2", "lon": 1.5}], indent=4
)


def test_load_catalog_reads_valid_files_and_logs_unreadable_files(
    spark, tmp_path, caplog
):
    write_files(
        tmp_path, {"good.json": ENTRIES, "cut.json": ENTRIES[:-2], "empty.json": ""}
    )
    entries_df = load_catalog(read_catalog_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        entries_df, "file_name", "position", "id", "name", "lat", "lon"
    ) == [
        ("good.json", 0, 1, "Ŵyn", 54.0, None),
        ("good.json", 1, None, None, None, 1.5),
    ]
    assert "cut.json" in caplog.text and "empty.json" in caplog.text
    assert "good.json" not in caplog.text


def test_load_catalog_raises_when_no_places_are_found(spark, tmp_path):
    write_files(tmp_path, {"none.json": "[]", "cut.json": ENTRIES[:-2]})
    with pytest.raises(ValueError, match="no catalogue file"):
        load_catalog(read_catalog_files(spark, str(tmp_path)))


def test_merge_catalog_writes_places_and_rejects_idempotently(
    spark, odd_dir, tmp_path, work
):
    files_df = load(spark, odd_dir, "catalog_files")
    output_dirs = (f"{tmp_path}/places", f"{tmp_path}/rejects")
    first_merge_df = merge_catalog(files_df, *output_dirs, work)
    files_before = list_partition_files(tmp_path / "places")
    second_merge_df = merge_catalog(files_df, *output_dirs, work)

    stored_df = catalog_table(spark, output_dirs[0]).read()
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(first_merge_df.drop("action"))
        == collect_sorted_rows(second_merge_df.drop("action"))
    )
    assert set(collect_sorted_rows(second_merge_df, "action")) == {("unchanged",)}
    assert list_partition_files(tmp_path / "places") == files_before
    assert set(
        collect_sorted_rows(spark.read.parquet(output_dirs[1]), "file_name", "reason")
    ) == {
        ("b.json", "no_id"),
        *(
            (f"{name}.json", "unreadable_file")
            for name in ("cut", "empty", "object", "trailing")
        ),
    }
