"""URL filter tests. All hosts and their labels are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import col, lit, when

from hyeto.llm.segmentation import find_best_split
from hyeto.llm.url_filter import (
    PAGE_RULES,
    RULED_PAGES_SQL,
    SEED_WORDS,
    classify_urls,
    page_verdicts,
    extract_url_words,
)
from tests.llm.helpers import fetch_sql_rows, create_df, collect_sorted_rows

BAD = "casino jackpot pills slots".split()
GOOD = "garden library museum science".split()
NEUTRAL_WORDS = "best online world my".split()

EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "https://example.org": ("example.org", "", None),
    "HTTP://É.Example.ORG/es/X?a=/b#c": ("É.example.org", "/es/X", "example.org/es/"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/"),
    "x://a.b.com/de/?next=http://c.org/": ("a.b.com", "/de/", "com/de/"),
    "https://a.com:80/de/": ("a.com:80", "/de/", None),
    "://" + "museum" * 2000 + ".com/fr/": ("museum" * 2000 + ".com", "/fr/", "com/fr/"),
}


def create_rules_df(spark, rows):
    return create_df(
        spark, rows, verdict=pa.string(), host=pa.string(), path=pa.string()
    )


def words_of(spark, urls, lexicon):
    pages_df = create_df(spark, urls, page_id=pa.int64(), url=pa.string())
    return extract_url_words(
        pages_df, create_df(spark, lexicon, word=pa.string(), count=pa.int64())
    )


def test_segmentation_prefers_most_likely_split_over_greedy_match():
    counts = {
        "the": 900,
        "them": 90,
        "theme": 9,
        "men": 80,
        "menu": 30,
        "u": 1,
        "nu": 1,
    }
    assert find_best_split("themenu", counts, 10_000) == ["the", "menu"]
    assert find_best_split("xqzwthe", counts, 10_000) == ["xqzw", "the"]


def test_rules_take_precedence_and_unseen_hosts_are_classified_by_words(
    spark, no_broadcasts
):
    rng = random.Random(0)
    host_words = [
        rng.sample(NEUTRAL_WORDS, 2) + [rng.choice([GOOD, BAD][n % 2])]
        for n in range(80)
    ]
    urls = [
        (n, f"http://{''.join(words)}{n}.net/home")
        for n, words in enumerate(host_words)
    ]
    urls += [*enumerate(EDGE_CASE_URLS, 100), (200, "http://casinoslots.org/"), urls[0]]
    lexicon = [(word, 1000) for word in BAD + GOOD + NEUTRAL_WORDS] + [
        (None, 1),
        ("my", None),
    ]
    url_words_df = words_of(spark, urls, lexicon)
    page_id = col("page_id")
    training_df = url_words_df.withColumn(
        "blocked", when(page_id < 40, page_id % 2 == 1)
    )
    rules_df = create_rules_df(
        spark, [*PAGE_RULES, ("allow", "com", "/de/"), ("block", None, "/")]
    )
    rows = collect_sorted_rows(classify_urls(url_words_df, training_df, rules_df))
    rows_by_id = {row[0]: row for row in rows}

    assert len(rows) == len(urls)
    for n, words in enumerate(host_words):
        assert (rows_by_id[n][4], rows_by_id[n][6]) == (
            ["allow", "block"][n % 2],
            [*words, "net"],
        )
    assert [rows_by_id[n][1:4] for n, _ in enumerate(EDGE_CASE_URLS, 100)] == list(
        EDGE_CASE_URLS.values()
    )
    assert (
        rows_by_id[107][4] == "block"
        and rows_by_id[200][4] == "allow"
        and rows_by_id[200][5] > 0.9
    )


def test_empty_tables(spark):
    url_words_df = words_of(spark, [(1, "http://somename.net/")], [])
    empty_df = words_of(spark, [], []).withColumn("blocked", lit(True))
    classified_df = classify_urls(url_words_df, empty_df, create_rules_df(spark, []))
    assert collect_sorted_rows(classified_df) == [
        (1, "somename.net", "/", None, "allow", 0.5, ["somename", "net"])
    ]
    assert (
        collect_sorted_rows(
            classify_urls(empty_df, empty_df, create_rules_df(spark, PAGE_RULES))
        )
        == []
    )


def test_sample_verdicts_follow_rules_and_block_seed_word_hosts(spark, sample_dir):
    actual = collect_sorted_rows(page_verdicts(spark, sample_dir))
    sql_rows = fetch_sql_rows(RULED_PAGES_SQL, sample_dir)
    assert [row[:4] for row in actual] == [row[:4] for row in sql_rows]
    for (_, host, _, _, verdict, *_), sql_row in zip(actual, sql_rows):
        has_seed_word = any(word in host for word in SEED_WORDS)
        assert verdict == (sql_row[4] or ("block" if has_seed_word else "allow"))
