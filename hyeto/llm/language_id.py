"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions
and are stored transposed, with one bit per language in each slot, so a single lookup returns a
bitmask of all languages that contain an n-gram. The predicted language is the one that matches the
most n-grams in the text, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
    when,
)

from hyeto.llm.arrays import RaggedArray, iter_partial_counts
from hyeto.llm.corpus import in_fold, load
from hyeto.llm.scratch import ScratchSpace
from hyeto.llm.texts import normalise_texts, ngram_hashes, iter_text_slices

UNDETERMINED = "und"

# Each 64-bit key packs the language index in the low bits and an n-gram's two probes above it.
_LANGUAGE_BITS, _PROBE_BITS = 8, 28
_PROBE_SHIFTS = (_LANGUAGE_BITS, _LANGUAGE_BITS + _PROBE_BITS)
MAX_LANGUAGES = 1 << _LANGUAGE_BITS

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Language identification model with one Bloom filter per language.

    The filter for ``languages[l]`` is stored in bit ``l % 8`` of ``slots[l // 8]``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column) -> Column:
        """Predict the language of ``text`` as a struct of ``lang_pred`` and ``score``.

        The score is the fraction of the text's n-grams found in the predicted language. Returns
        ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
        Ties go to the language with more training documents. Texts are not truncated.
        """
        text = text.cast("string")
        predict_udf = arrow_udf(self._predict, "lang_pred string, score double")
        return predict_udf(when(text.rlike(r"\p{L}"), text))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.slots), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams in _iter_ngram_hashes(texts, self.orders):
            slot_mask = self.slots.shape[1] - 1
            first_probe, second_probe = (
                ngrams.values.view(np.int64) >> shift & slot_mask
                for shift in _PROBE_SHIFTS
            )
            bin_offsets = np.repeat(256 * np.arange(len(texts)), ngrams.lengths)
            for plane_idx, plane in enumerate(self.slots):
                masks = plane[first_probe] & plane[second_probe]
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
            ngram_counts += ngrams.lengths
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        excess_hit_rates = hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        return np.clip(excess_hit_rates / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def _predict(self, texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), len(self.languages))
        best_scores = np.zeros(len(texts))
        if self.languages:
            valid_rows = np.flatnonzero(texts.is_valid())
            valid_texts = texts.drop_null()
            for chunk in iter_text_slices(valid_texts):
                scores = self.shares(valid_texts[chunk])
                best_indices[valid_rows[chunk]], best_scores[valid_rows[chunk]] = (
                    scores.argmax(1),
                    scores.max(1),
                )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(best_scores)], ["lang_pred", "score"]
        )


def train_language_filters(
    docs_df: DataFrame,
    orders: Sequence[int] = (3, 5),
    slot_bits: int = 22,
    min_rate: float = 1e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Train the filters on the ``text`` of rows with a non-null ``lang``, ignoring other columns.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_rate``, which bounds the filter's fill ratio regardless of corpus size. The
    frequency must also be at least ``min_ratio`` times its maximum across languages, which excludes
    quoted foreign-language text. Rows are not deduplicated. The model uses ``2 ** slot_bits`` bytes
    per eight languages and supports up to 256 languages.
    """
    if not 6 <= slot_bits <= _PROBE_BITS:
        raise ValueError(f"slot_bits must be between 6 and {_PROBE_BITS}")
    labelled_df = docs_df.select(col("lang").cast("string"), col("text").cast("string"))
    labelled_df = labelled_df.where(col("lang").isNotNull())
    doc_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(row.lang for row in doc_counts_df.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    count_ngrams = partial(_count_ngrams, languages=languages, orders=orders)
    with ScratchSpace(docs_df.sparkSession, "languages") as scratch:
        ngram_counts_df = scratch.keep(
            labelled_df.mapInArrow(count_ngrams, "key long, n long")
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
            .withColumn("language", col("key").bitwiseAND(MAX_LANGUAGES - 1))
        )
        words = _build_bloom_filter_words(
            _select_distinctive_ngrams(ngram_counts_df, min_rate, min_ratio), slot_bits
        ).toArrow()

    filters = np.zeros((len(languages), 1 << (slot_bits - 6)), np.int64)
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    slots = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    for lang_idx, bits in enumerate(filters.view(np.uint8)):
        slots[lang_idx // 8] |= np.unpackbits(bits, bitorder="little") << (lang_idx % 8)
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / (
        1 << slot_bits
    )
    return LanguageFilters(
        languages, tuple(orders), slots, fill_ratios ** len(_PROBE_SHIFTS)
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` in a known language."""
    prediction = model.identify(col("text"))
    return docs_df.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    docs_df = load(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    prediction = train_language_filters(docs_df.where(~is_held_out)).identify(
        col("text")
    )
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def _iter_ngram_hashes(texts: pa.Array, orders: Sequence[int]) -> Iterator[RaggedArray]:
    normalised = normalise_texts(texts, "LM")
    return (ngram_hashes(normalised, order) for order in orders)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def iter_keys() -> Iterator[np.ndarray]:
        for batch in batches:
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.uint64)
            )
            for chunk in iter_text_slices(batch["text"]):
                for ngrams in _iter_ngram_hashes(batch["text"][chunk], orders):
                    probes = ngrams.values >> _LANGUAGE_BITS << _LANGUAGE_BITS
                    yield probes | np.repeat(lang_indices[chunk], ngrams.lengths)

    for keys, counts in iter_partial_counts(iter_keys()):
        yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def _select_distinctive_ngrams(
    ngram_counts_df: DataFrame, min_rate: float, min_ratio: float
) -> DataFrame:
    totals_df = ngram_counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    ngram_window = Window.partitionBy(shiftright("key", _LANGUAGE_BITS))
    return (
        ngram_counts_df.join(broadcast(totals_df), "language")
        .withColumn("rate", col("n") / col("total"))
        .where(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(ngram_window))
        .where(col("rate") >= min_ratio * col("highest"))
    )


def _build_bloom_filter_words(ngrams_df: DataFrame, slot_bits: int) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    probes = [
        shiftright("key", shift).bitwiseAND((1 << slot_bits) - 1)
        for shift in _PROBE_SHIFTS
    ]
    return (
        ngrams_df.select("language", explode(array(*probes)).alias("slot"))
        .groupBy("language", shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    )
