import zlib

import pyarrow as pa
from pyspark.sql.functions import col

from hyeto.llm.language_id import (
    document_languages,
    filter_by_language_score,
    train_language_filters,
)
from tests.llm.helpers import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_table_rows,
    create_df,
    collect_sorted_rows,
)


def create_labelled_df(spark, rows):
    return create_df(spark, rows, lang=pa.string(), text=pa.string())


def transliterate(text, alphabet_id):
    """Map non-space characters to a Unicode range unique to ``alphabet_id``."""
    return "".join(
        char if char == " " else chr(0x4E00 + 128 * alphabet_id + ord(char))
        for char in text
    )


def predict_languages(spark, filters, texts):
    prediction = filters.identify(col("text")).alias("guess")
    df = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", prediction)
        .select("doc_id", "guess.*")
    )
    return [row[1:] for row in collect_sorted_rows(df)]


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_sorted_rows(document_languages(spark, sample_dir))
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 <= row[3] <= 1 for row in predictions
    )


def test_handles_edge_case_texts_and_ties(spark):
    training = [
        (lang, generate_text(n, 200, lang)) for lang in SYLLABLES for n in range(5)
    ]
    training += [("south", None), ("south", ""), training[5], (None, "qqq www " * 99)]
    filters = train_language_filters(create_labelled_df(spark, training))
    texts = [
        None,
        "",
        "12 34 ?!",
        "qqq www",
        generate_text(9, 30_000, "east").upper(),
        generate_text(9, 3),
    ]
    predictions = predict_languages(spark, filters, texts)
    assert predictions[:4] == [("und", 0.0)] * 3 + [("south", 0.0)]
    assert [(lang, score > 0.8) for lang, score in predictions[4:]] == [
        ("east", True),
        ("north", True),
    ]

    docs = create_documents_df(spark, [*enumerate(texts), (5, texts[5])])
    assert (
        collect_sorted_rows(filter_by_language_score(docs, filters))
        == collect_sorted_rows(docs)[4:]
    )
    assert predict_languages(spark, filters, []) == []


def test_scores_correct_for_false_positives_in_overloaded_filters(spark):
    training = [(f"l{n}", transliterate(generate_text(n, 300), n)) for n in range(10)]
    filters = train_language_filters(create_labelled_df(spark, training), slot_bits=10)
    assert filters.false_positive_rates.min() > 0.25
    *known, unknown = predict_languages(
        spark, filters, [transliterate(generate_text(50, 300), n) for n in range(11)]
    )
    assert [lang for lang, _ in known] == [f"l{n}" for n in range(10)] and unknown[
        1
    ] < 0.2


def test_language_is_undetermined_without_training_data(spark):
    assert predict_languages(
        spark, train_language_filters(create_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0)]
