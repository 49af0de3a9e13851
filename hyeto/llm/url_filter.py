"""Classify URLs with allow and block rules, falling back to a word-based classifier.

Host names are segmented into words (``hyeto.llm.segmentation``), and multinomial naive Bayes
scores the host and path words. The rules, lexicon and weights are all applied through joins, so
none has to fit on one machine, and each distinct host is processed once.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    length,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from hyeto.llm.corpus import load
from hyeto.llm.scratch import ScratchSpace, materialise_result
from hyeto.llm.segmentation import segment_names, word_counts, extract_words
from hyeto.session import create_local_dataframe

RULE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("verdict", "host", "path")]
)

PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Words that label a host as blocked. Weights for other words are learned from these labels.
SEED_WORDS = tuple(
    "ads adult bets betting casino escort malware phishing pills poker porn spam viagra".split()
)

RULED_PAGES_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES {", ".join(map(str, PAGE_RULES))}
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND path ^@ rule_path
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,8};"
)


def extract_url_words(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each row's page_id, ``host``, ``path``, ``host_words`` and ``path_words``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty, and have no words, if the url is null
    or has no ``://``. Duplicate rows and null ids are preserved, and other columns are ignored. If
    ``lexicon`` (word, count) is empty, names are left unsegmented.
    """
    host, path = (
        regexp_extract(col("url").cast("string"), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    with ScratchSpace(pages.sparkSession, "hosts") as scratch:
        urls = pages.select(
            "page_id",
            coalesce(host, lit("")).alias("host"),
            coalesce(path, lit("")).alias("path"),
        )
        exploded_names = posexplode(extract_words(col("host"))).alias("place", "name")
        names = scratch.keep(
            urls.select("host").distinct().select("host", exploded_names)
        )
        sorted_segments = sort_array(collect_list(struct("place", "words")))
        hosts = (
            scratch.lookup(
                names, segment_names(names, lexicon, scratch), "name", spread="host"
            )
            .groupBy("host")
            .agg(flatten(sorted_segments["words"]).alias("host_words"))
        )
        urls_with_words = scratch.lookup(urls, hosts, "host", spread="page_id").select(
            *urls.columns,
            coalesce("host_words", array()).alias("host_words"),
            extract_words(col("path")).alias("path_words"),
        )
        return materialise_result(urls_with_words, "url-words")


def classify_urls(
    urls: DataFrame, examples: DataFrame, rules: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Assign a ``rule``, ``verdict`` and ``block_probability`` to ``extract_url_words`` rows.

    A rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of
    the url's path. The longest rule takes precedence, with ties broken by longer host and then
    block over allow. Rules containing a null are ignored.

    If no rule matches, a url is blocked when its probability exceeds 0.5 under a model trained on
    ``examples``, which are ``extract_url_words`` rows with a boolean ``blocked`` label. Words not
    seen in training carry no weight, and with no examples every unmatched url is allowed.
    """
    with ScratchSpace(urls.sparkSession, "verdicts") as scratch:
        weights, prior = _fit_naive_bayes(examples, smoothing, scratch)
        address = struct("host", "path").alias("address")
        tokens = urls.dropDuplicates(["host", "path"]).select(address, _url_tokens())
        url_scores = (
            scratch.lookup(tokens, weights, "token", "inner", spread="address")
            .groupBy("address")
            .agg(F.sum("weight").alias("evidence"))
        )
        enriched = urls.select("page_id", "host", "path", "host_words", address)
        enriched = scratch.lookup(
            enriched, _rules_by_host(urls, rules, scratch), "host", spread="page_id"
        )
        enriched = scratch.lookup(enriched, url_scores, "address", spread="page_id")

        matching_rules = F.filter(
            "rules", lambda rule: col("path").startswith(rule["path"])
        )
        log_odds = coalesce("evidence", lit(0.0)) + prior
        prediction = when(log_odds > 0, "block").otherwise("allow")
        classified = enriched.withColumn("best", array_max(matching_rules)).select(
            "page_id",
            "host",
            "path",
            col("best.name").alias("rule"),
            coalesce("best.verdict", prediction).alias("verdict"),
            (1 / (1 + exp(-log_odds))).alias("block_probability"),
            "host_words",
        )
        return materialise_result(classified, "verdicts")


def build_page_lexicon(
    pages: DataFrame, seed_words: Sequence[str], seed_fraction: float = 1e-4
) -> DataFrame:
    """Count words in the visible text, adding each seed word at ``seed_fraction`` of the total."""
    visible_text = pages.select(
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    counts = materialise_result(word_counts(visible_text), "lexicon")
    seed_count = ceil((coalesce(F.sum("count"), lit(0)) + 1) * seed_fraction).alias(
        "count"
    )
    seed_word = explode(lit(list(seed_words)).cast("array<string>")).alias("word")
    return counts.unionByName(counts.agg(seed_count).select(seed_word, "count"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL, training on all pages with labels derived from the seed words."""
    pages = load(spark, data_dir, "pages")
    urls = extract_url_words(pages, build_page_lexicon(pages, SEED_WORDS))
    examples = urls.withColumn(
        "blocked", arrays_overlap("host_words", lit(list(SEED_WORDS)))
    )
    rules = create_local_dataframe(
        spark, RULE_SCHEMA, (dict(zip(RULE_SCHEMA.names, rule)) for rule in PAGE_RULES)
    )
    classified = classify_urls(urls, examples, rules)
    return classified.withColumn("host_words", array_join("host_words", " "))


def _url_tokens() -> Column:
    """Explode host and path words, prefixing path words with ``/`` to count them separately."""
    path_tokens = transform("path_words", lambda word: concat(lit("/"), word))
    return explode(concat("host_words", path_tokens)).alias("token")


def _fit_naive_bayes(
    examples: DataFrame, smoothing: float, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Return the ``weight`` each ``token`` adds to the log odds of blocking, and the prior."""
    blocked = col("blocked")
    class_counts = count_if(blocked).alias("bad"), count_if(~blocked).alias("good")
    tokens = examples.where(blocked.isNotNull()).select("blocked", _url_tokens())
    counts = scratch.keep(tokens.groupBy("token").agg(*class_counts))
    blocked_urls, allowed_urls = examples.agg(*class_counts).first()
    blocked_tokens, allowed_tokens = counts.agg(F.sum("bad"), F.sum("good")).first()

    def log_prob(column: str, total: int) -> Column:
        # Scale pseudo-counts by class size; otherwise rare words would favour the minority class.
        return log(col(column) / total + smoothing / (blocked_tokens + allowed_tokens))

    weight = (
        log_prob("bad", blocked_tokens) - log_prob("good", allowed_tokens)
        if blocked_tokens and allowed_tokens
        else lit(0.0)
    )
    prior = math.log((blocked_urls + smoothing) / (allowed_urls + smoothing))
    return counts.select("token", weight.alias("weight")), prior


def _rules_by_host(
    urls: DataFrame, rules: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Collect ``rules`` for each host and its parent domains, as structs sortable by precedence."""
    rule_name = concat("host", "path")
    rule_struct = struct(
        length(rule_name), length("host"), "verdict", "path", rule_name.alias("name")
    )
    rules_by_domain = (
        rules.dropna(subset=RULE_SCHEMA.names)
        .groupBy(col("host").alias("domain"))
        .agg(collect_set(rule_struct).alias("rules"))
    )
    domains = (
        urls.select("host")
        .distinct()
        .withColumn("labels", explode(sequence(lit(1), size(split("host", r"\.")))))
        .select("host", expr("substring_index(host, '.', -labels)").alias("domain"))
    )
    return (
        scratch.lookup(domains, rules_by_domain, "domain", "inner", spread="host")
        .groupBy("host")
        .agg(flatten(collect_list("rules")).alias("rules"))
    )
