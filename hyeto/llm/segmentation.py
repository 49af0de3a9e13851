"""Word segmentation for concatenated names such as ``bestonlinecasino``.

The lexicon can grow with the corpus. A join looks up the substrings of each name, and a Viterbi
pass over just those matches finds the most likely split under a unigram model.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    xxhash64,
)

from hyeto.llm.scratch import ScratchSpace

MAX_WORD_CHARS = 24


def extract_words(text: Column) -> Column:
    """Tokenise text into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def word_counts(texts: DataFrame) -> DataFrame:
    """Build a lexicon of each ``word`` and its ``count`` from the full ``text`` of every row."""
    words = texts.select(explode(extract_words(col("text"))).alias("word"))
    return words.groupBy("word").count()


def find_best_split(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the most likely segmentation, given word ``counts`` out of ``total_count`` tokens.

    Ties go to the longer last word. An out-of-vocabulary substring is ten times less likely with
    each letter, which lets it stay whole instead of being split into rare fragments.
    """
    log_total = math.log10(total_count + 10)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(max(0, end - MAX_WORD_CHARS), end):
            count = counts.get(name[start:end])
            log_count = math.log10(count) if count else start - end
            candidates.append((best[start][0] + log_total - log_count, start))
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(
    names: DataFrame, lexicon: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Split each distinct, non-empty ``name`` into ``words``.

    Counts are summed for words that appear more than once in the lexicon.
    """
    lexicon = scratch.keep(
        lexicon.where(col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    total_count = lexicon.agg(F.sum("count")).first()[0] or 0
    names = names.where(col("name") != "").select("name").distinct()
    names = names.withColumn("name_key", xxhash64("name"))
    substrings = (
        names.withColumn("start", explode(sequence(lit(1), length("name"))))
        .select(
            "name_key", substring("name", col("start"), MAX_WORD_CHARS).alias("rest")
        )
        .withColumn("length", explode(sequence(lit(1), length("rest"))))
        .select("name_key", left("rest", "length").alias("word"))
    )
    known_words = (
        scratch.lookup(substrings, lexicon, "word", "inner", spread="name_key")
        .groupBy("name_key")
        .agg(collect_set(struct("word", "count")).alias("known"))
    )

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, known_words: pa.Array) -> pa.Array:
        counts = (
            {entry["word"]: entry["count"] for entry in row.as_py() or ()}
            for row in known_words
        )
        words = [
            find_best_split(*pair, total_count)
            for pair in zip(names.to_pylist(), counts)
        ]
        return pa.array(words, pa.list_(pa.string()))

    names_with_counts = names.join(known_words, "name_key", "left")
    return names_with_counts.select(
        "name", segment_batch("name", "known").alias("words")
    )
