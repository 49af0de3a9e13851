"""Format-preserving pseudonymisation of PII using only built-in SQL functions.

Each valid value is permuted, under a secret key, among the valid values of its format: card
numbers keep a correct check digit and dates remain valid. The mapping is one-to-one and consistent
across documents, and needs no lookup table or shuffle. See ``hyeto.llm.private_formats`` for the
supported formats.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hyeto.llm.corpus import load
from hyeto.llm.feistel import let, permute
from hyeto.llm.private_formats import PII_FORMATS, START_BOUNDARY, PiiFormat

SECRET_CONF_KEY = "spark.hyeto.pseudonyms.secret"
DRY_RUN_KEY = "a public key for dry runs, whose pseudonyms anyone can undo"

_PII_PATTERN = (
    START_BOUNDARY + "(?:" + "|".join(fmt.pattern for fmt in PII_FORMATS) + ")"
)
# Every format contains one of these characters, which are far cheaper to scan for.
_PREFILTER_PATTERN = "[0-9@]"


def get_session_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to the public dry-run key.

    Configure a secret key for any output that will be shared.
    """
    return spark.conf.get(SECRET_CONF_KEY, DRY_RUN_KEY)


def pseudonymise_text(text: Column, key: str, inverse: bool = False) -> Column:
    """Replace every valid PII value with a pseudonym, leaving the rest of the text unchanged.

    Null and empty text pass through. Invalid matches, such as sixteen digits with a wrong check
    digit or 30 February, are not replaced. Non-Latin letters in email addresses are preserved.

    With ``inverse``, the same key restores the original values. The exception is an unambiguously
    day-first date with slashes: its pseudonym may also parse as month-first, which takes precedence.
    Query plans expose a digest that serves as the key, so protect them like the key itself.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = text.cast("string")
    segments = zip_with(
        split(text, _PII_PATTERN),
        transform(
            _matches(text), lambda match: _make_pseudonym(match, key_digest, inverse)
        ),
        lambda prefix, pseudonym: concat_ws("", prefix, pseudonym),
    )
    return when(text.rlike(_PREFILTER_PATTERN), array_join(segments, "")).otherwise(
        text
    )


def count_pii_values(text: Column) -> Column:
    """Count the values that ``pseudonymise_text`` replaces. Null text counts as 0."""
    text = text.cast("string")
    valid_matches = F.filter(
        _matches(text), lambda match: _read_symbols(match).isNotNull()
    )
    return when(text.rlike(_PREFILTER_PATTERN), size(valid_matches)).otherwise(0)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the ``text`` column, preserving duplicate rows and all other columns."""
    return docs.withColumn("text", pseudonymise_text(col("text"), key))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of values replaced."""
    return load(spark, data_dir, "documents").select(
        "doc_id",
        pseudonymise_text(col("text"), get_session_key(spark)).alias("text"),
        count_pii_values(col("text")).alias("n_replaced"),
    )


def _matches(text: Column) -> Column:
    """Extract candidate PII values as structs of the matched ``text`` and its ``format`` index."""

    def tag_with_format(candidate: Column) -> Column:
        cases = [
            when(candidate.rlike(f"^{fmt.pattern}$"), i)
            for i, fmt in enumerate(PII_FORMATS)
        ]
        return struct(candidate.alias("text"), coalesce(*cases).alias("format"))

    return transform(regexp_extract_all(text, lit(_PII_PATTERN), 0), tag_with_format)


def _dispatch_by_format(
    match: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    cases = [
        when(match["format"] == i, build_expr(fmt)) for i, fmt in enumerate(PII_FORMATS)
    ]
    return coalesce(*cases)


def _read_symbols(match: Column) -> Column:
    return _dispatch_by_format(match, lambda fmt: fmt.read(match["text"]))


def _make_pseudonym(match: Column, key_digest: str, inverse: bool) -> Column:
    key = concat(lit(key_digest), _dispatch_by_format(match, lambda fmt: lit(fmt.kind)))

    def render(values: Column) -> Column:
        pseudonym = _dispatch_by_format(
            match, lambda fmt: fmt.write(match["text"], values)
        )
        return when(values.isNotNull(), pseudonym).otherwise(match["text"])

    return let(permute(_read_symbols(match), key, inverse), render)
