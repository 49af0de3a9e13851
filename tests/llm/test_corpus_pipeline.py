import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hyeto.sources.dataset import table_path
from tests.llm.helpers import generate_text, create_df, collect_sorted_rows

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}
BENCHMARK_TEXT = generate_text(77, 25)
# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"

DOCUMENTS = [
    (1, generate_text(1, 200), "north", 0),
    (1, generate_text(1, 200), "north", 0),
    (2, generate_text(2, 15_000, "south"), "south", None),
    (3, f"{generate_text(3, 80)} {CARD_NUMBER}", None, 0),
    (10, None, "north", None),
    (11, "", None, 0),
    (12, generate_text(12, 50, "east"), None, 0),
    (20, generate_text(1, 205), "north", 0),
    (None, generate_text(21, 50), "north", 0),
    (30, f"{generate_text(30, 40)} {BENCHMARK_TEXT.upper()}", "north", 0),
]


def write_corpus(spark, folder, rows):
    pq.write_table(
        create_df(spark, rows, **COLUMN_TYPES).toArrow(),
        table_path(folder, "documents"),
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        table_path(folder, "benchmark"),
    )
    return str(folder)


def test_applies_each_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, DOCUMENTS)
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    placements = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    )

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in stages[:-1]
    ]
    schema = spark.read.parquet(table_path(data_dir, "documents")).schema
    assert all(docs.schema == schema for docs in stage_outputs)
    assert [
        [row[0] for row in collect_sorted_rows(docs)] for docs in stage_outputs
    ] == [
        [1, 1, 2, 3, 20, 30, None],
        [1, 2, 3, 30],
        [1, 2, 3],
        [1, 2, 3],
    ]
    first, _, redacted = collect_sorted_rows(stage_outputs[-1])
    assert (
        first[1] == DOCUMENTS[0][1]
        and CARD_NUMBER not in redacted[1]
        and redacted[3] == len(redacted[1])
    )
    assert {row[0] for row in placements} == {1, 2, 3}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
        )
        == []
    )
