import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hyeto.llm.elias_fano import EliasFano, encode
from hyeto.llm.language_model import UNIGRAM_SCORES_SQL, LanguageModel, document_scores
from hyeto.llm.ngram_trie import PROBABILITIES, quantise
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_matches_sql,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**60), max_size=200)


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_returns_values_and_successors(values, probes):
    values, probes = np.array(sorted(values), np.int64), np.array(
        values + probes, np.int64
    )
    encoded = EliasFano(encode(values))
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        encoded.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 50_000))
    assert 64 * len(encode(values)) / len(values) < 12.1
    encoded = EliasFano(encode(values))
    sparse_indices = np.arange(0, len(values), 37)
    assert (encoded.at(sparse_indices) == values[sparse_indices]).all()
    assert (
        encoded.successor(1000 * sparse_indices)
        == np.searchsorted(values, 1000 * sparse_indices)
    ).all()


def test_quantisation_error_is_bounded():
    probs = np.logspace(-12, 0, 1000)
    assert np.abs(np.log10(PROBABILITIES[quantise(probs)] / probs)).max() < 0.06


def tokens_of(text):
    return ["begin", *(text or "").encode().lower().split(), "end"]


def brute_force_scores(training_texts, rows, order, discount):
    """Yield reference scores from the model formula, using the same quantisation as the trie."""
    counts = Counter(
        tuple(tokens[start : start + length])
        for tokens in map(tokens_of, training_texts)
        for length in range(1, order + 1)
        for start in range(len(tokens) - length + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != ("begin",)
    ]
    oov_prob = 1 / (sum(unigram_counts) + len(unigram_counts) + 1)

    def round_prob(prob):
        return PROBABILITIES[quantise(np.array(prob))] if prob > 0 else 0

    for doc_id, text in rows:
        tokens, score = tokens_of(text), 0.0
        for pos in range(1, len(tokens)):
            prob = round_prob(counts[(tokens[pos],)] * oov_prob) + oov_prob
            for context_len in range(1, min(order, pos + 1)):
                if total := counts[context := tuple(tokens[pos - context_len : pos])]:
                    discounted = round_prob(
                        (counts[(*context, tokens[pos])] - discount) / total
                    )
                    prob = (
                        discounted
                        + round_prob(discount * successor_counts[context] / total)
                        * prob
                    )
            score += math.log10(min(prob, 1))
        token_counts = [counts[(token,)] for token in tokens[1:]]
        base_score = sum(math.log10((count + 1) * oov_prob) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), base_score, score


@pytest.mark.parametrize("order", [3, 2])
def test_partitioned_model_scores_match_brute_force(spark, tmp_path, order):
    # One unigram and one bigram are so frequent that their contexts span several partitions.
    training_texts = [generate_text(n, 40).replace(" ", " of the ") for n in range(60)]
    training_texts += [
        None,
        "",
        " \t\n",
        "ÉTÉ Été été OF",
        generate_text(1, 4000),
        *["same text"] * 30,
    ]
    rows = [*enumerate(training_texts), (None, "of the"), (7, "of the")]
    rows += [
        (500 + n, generate_text(500 + n, 30).replace(" ", " of the ", 20))
        for n in range(30)
    ]
    model_dir = str(tmp_path / "a model")
    docs_df = create_documents_df(spark, rows)
    is_training = col("doc_id") < len(training_texts)
    model, scores_df = LanguageModel.train(
        docs_df, model_dir, is_training, order, 0.7, shard_bytes=4000
    )
    assert len({boundary[0] for boundary in model.fences}) < len(model.fences)
    expected = sort_rows(
        brute_force_scores([*training_texts, "of the"], rows, order, 0.7)
    )
    assert_same_rows(collect_sorted_rows(scores_df), expected)
    assert_same_rows(
        collect_sorted_rows(LanguageModel.load(spark, model_dir).score(docs_df)),
        expected,
    )


def test_empty_tables(spark, tmp_path):
    model, scores_df = LanguageModel.train(
        create_documents_df(spark, []), str(tmp_path / "model")
    )
    assert collect_sorted_rows(scores_df) == []
    assert collect_sorted_rows(
        model.score(create_documents_df(spark, [(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_sample_matches_sql_and_context_improves_held_out_score(spark, sample_dir):
    scores_df = document_scores(spark, sample_dir)
    assert_matches_sql(scores_df.drop("score"), UNIGRAM_SCORES_SQL, sample_dir)
    base_score, score = (
        scores_df.where("held_out").groupBy().sum("base_score", "score").first()
    )
    assert base_score < score < 0
