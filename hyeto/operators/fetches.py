"""Build requests from the catalogue and turn responses into successes, failures and run summaries.

A request covers one place in one run. A fetch is a request together with its outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    try_divide,
    unix_micros,
    when,
)

from hyeto.functions.clock import ingest_keys
from hyeto.functions.json_text import one_line
from hyeto.functions.names import slug
from hyeto.operators.schedule import bucketed_cross_join
from hyeto.schemas import BRONZE_SLOT_KEY, LINEAGE_COLUMNS
from hyeto.sources.service import (
    MAX_ATTEMPTS,
    RecordedService,
    Service,
    is_http_success,
)


def build_requests(places: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one request per run and place."""
    return bucketed_cross_join(
        _select_request_columns(places),
        "catalog_id",
        runs.select("run_id", "started_at"),
    )


def fetch_payloads(requests: DataFrame, service: Service) -> DataFrame:
    """Fetch each request, adding its ``outcome`` and, if that is ``ok``, a single-line ``body``.

    All other response text is discarded, since an error page can echo the request and its API key.
    """
    return _with_outcome(service.answer(requests))


def get_recorded_fetches(
    places: DataFrame, runs: DataFrame, service: RecordedService
) -> DataFrame:
    """Return the fetches whose final attempt was recorded, including all successful ones.

    The join starts from the responses, so unrecorded requests cost nothing.
    """
    responses = service.endings().join(_select_request_columns(places), "catalog_id")
    return _with_outcome(responses.join(runs.select("run_id", "started_at"), "run_id"))


def is_success() -> Column:
    """Return whether a fetch has the payload and place slug needed to write it to bronze."""
    return (col("outcome") == "ok") & col("slug").isNotNull()


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches, each with the bronze slot key for its response hour."""
    lineage = {"responded_micros": unix_micros("responded_at")}
    successful = fetches.where(is_success()).withColumns(
        ingest_keys("responded_at") | lineage
    )
    return successful.select(*BRONZE_SLOT_KEY, *LINEAGE_COLUMNS, "body")


def get_failed_fetches(fetches: DataFrame) -> DataFrame:
    """Return the failed fetches with a ``reason``: their outcome, or ``no_name``."""
    reason = when(col("outcome") == "ok", "no_name").otherwise(col("outcome"))
    return fetches.where(~is_success()).withColumn("reason", reason)


def summarise_runs(fetches: DataFrame, runs: DataFrame, places: DataFrame) -> DataFrame:
    """Count the successful places, total places and attempts for each run.

    A place missing from ``fetches`` counts as having failed all its attempts.
    """
    metrics = {
        "successful": count_if(is_success()),
        "total": count("*"),
        "attempts": F.sum("attempts"),
        "recovered": count_if(is_success() & (col("attempts") > 1)),
    }
    run_stats = fetches.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    total = greatest("total", places.agg(count("*")).scalar())
    attempts = col("attempts") + (total - col("total")) * MAX_ATTEMPTS
    return (
        runs.select("run_id", "started_at")
        .join(run_stats, "run_id", "left")
        .fillna(0, list(metrics))
        .withColumns({"total": total, "attempts": attempts})
        .withColumn("success_ratio", try_divide("successful", "total"))
    )


def _select_request_columns(places: DataFrame) -> DataFrame:
    return places.select(
        col("id").alias("catalog_id"), slug("name").alias("slug"), "lat", "lon"
    )


def _with_outcome(responses: DataFrame) -> DataFrame:
    outcome = (
        when(col("is_json"), "ok")
        .when(is_http_success(), "not_json")
        .when(col("http_status").isNotNull(), "http_error")
        .otherwise("request_error")
    )
    body = when(col("is_json"), one_line(col("body")))
    return responses.withColumns({"outcome": outcome, "body": body}).drop("is_json")
