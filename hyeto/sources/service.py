"""Weather service interface for the ingest job, and an implementation that replays responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from hyeto.functions.json_text import is_json
from hyeto.schemas import INT, REQUEST_KEY, STRING, TIMESTAMP, struct

MAX_ATTEMPTS = 5

# Outcome of a request: the attempt count, the last attempt's status (null if it got no response),
# and the timestamp and body of the 2xx response, if any.
RESPONSE_SCHEMA = struct(
    attempts=INT, http_status=INT, responded_at=TIMESTAMP, body=STRING
)


def is_http_success() -> Column:
    """Check whether ``http_status`` is 2xx; never null. Anything else is retried, including 4xx."""
    return coalesce(col("http_status").between(200, 299), lit(False))


class Service(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch a response for each row of ``run_id``, ``catalog_id``, ``lat`` and ``lon``.

        Adds the ``RESPONSE_SCHEMA`` columns and ``is_json``, which is true for a valid JSON body.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses from a table with one row per run, place and attempt.

    An attempt that is not in the table counts as a failed connection.
    """

    responses: DataFrame
    max_attempts: int = MAX_ATTEMPTS

    def answer(self, requests_df: DataFrame) -> DataFrame:
        joined_df = requests_df.join(self.endings(), list(REQUEST_KEY), "left")
        return joined_df.fillna({"attempts": self.max_attempts, "is_json": False})

    def endings(self) -> DataFrame:
        """Return the outcome, as in ``answer``, of each request whose final attempt is recorded."""
        attempt = col("attempt")
        is_final_attempt = attempt.between(1, self.max_attempts) & (
            is_http_success() | (attempt == self.max_attempts)
        )
        response_columns = {
            "attempts": attempt,
            "http_status": col("http_status"),
            "responded_at": when(is_http_success(), col("responded_at")),
            "body": when(is_http_success(), col("body")),
            # Validate before the shuffle, so that count-only jobs never shuffle response bodies.
            "is_json": is_http_success() & is_json(col("body")),
        }
        return (
            self.responses.where(is_final_attempt)
            .groupBy(*REQUEST_KEY)
            .agg(
                *(
                    min_by(value, attempt).alias(name)
                    for name, value in response_columns.items()
                )
            )
        )
