"""Pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory, which also contains the benchmark. All stages except the last
return the ``documents`` schema. Each output is written to the shared checkpoint directory before
the next stage reads it, so losing an executor only reruns its active tasks. Every stage processes
full texts, passes other columns through unchanged, and returns empty output for empty input.

Set ``spark.hyeto.pseudonyms.secret``; otherwise anyone can reverse the pseudonymisation.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hyeto import folders
from hyeto.llm import decontamination, jaccard_join, language_id, packing, pseudonyms
from hyeto.llm.corpus import load
from hyeto.llm.scratch import ScratchSpace, materialise
from hyeto.llm.tokenizer import Tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match none.

    Null texts and texts with no letters are dropped. Rows are scored on text, regardless of label.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_filters(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Identical rows are kept once. Rows with a null doc_id are dropped, and documents with no words
    are not treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or edited. Null texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. Nulls are preserved."""
    pseudonymised_df = pseudonyms.pseudonymise(docs, pseudonyms.get_session_key(spark))
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a training sequence. An empty text still has its end token."""
    return packing.plan_packing(packing.count_tokens(docs, Tokenizer.from_file()))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan for the remaining documents.

    If ``folder`` is given, each stage is checkpointed there under its name, and an interrupted
    run resumes after the last completed stage.
    """
    folder = folder or ScratchSpace(spark, "corpus").root
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not folders.exists(spark, path):
            staging_path = f"{path}-draft-{uuid.uuid4().hex}"
            materialise(stage(spark, docs, sf_dir), staging_path)
            folders.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs
