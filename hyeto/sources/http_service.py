"""The live weather service, polled over HTTP from the executors."""

import logging
import random
import time
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from requests import RequestException, Response, Session
from requests.adapters import BaseAdapter, HTTPAdapter

from hyeto.functions.json_text import is_json
from hyeto.schemas import REQUEST_KEY, struct
from hyeto.sources.service import RESPONSE_SCHEMA, MAX_ATTEMPTS


@dataclass(frozen=True)
class HttpService:
    """HTTP client that fetches the current weather for a latitude and longitude from ``url``.

    At most ``tasks * connections`` requests are in flight. Failed attempts are retried with
    exponential backoff and full jitter, starting at up to ``first_wait`` seconds, unless the status
    is in ``final_statuses``. Only the status of a failure is stored, because error messages include
    the URL, which contains the API key. ``transport`` creates the HTTP adapter for each task.
    """

    url: str
    api_key: str = field(repr=False)
    user_agent: str = "hyeto"
    connect_timeout: float = 10.0
    read_timeout: float = 20.0
    max_attempts: int = MAX_ATTEMPTS
    first_wait: float = 1.0
    final_statuses: Collection[int] = ()
    tasks: int | None = None
    connections: int = 4
    transport: Callable[[], BaseAdapter] = HTTPAdapter
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("the weather service needs an API key")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch responses. Every evaluation calls the API again, so materialize the result."""
        schema = struct(requests_df.schema, RESPONSE_SCHEMA)
        num_tasks = (
            self.tasks or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        poll = partial(self._poll, to_arrow_schema(schema))
        responses_df = requests_df.repartition(num_tasks, *REQUEST_KEY).mapInArrow(
            poll, schema
        )
        return responses_df.withColumn("is_json", is_json(responses_df["body"]))

    def connect(self) -> Session:
        # Below this level, the connection pool logs request URLs, which contain the API key.
        logging.getLogger("urllib3").setLevel(logging.ERROR)
        session = Session()
        session.headers["User-Agent"] = self.user_agent
        session.mount(self.url, self.transport())
        return session

    def ask(self, session: Session, request: dict) -> dict:
        """Send the request with retries and return it with its ``RESPONSE_SCHEMA`` fields added."""
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                self.sleep(random.uniform(0, self.first_wait * 2 ** (attempt - 2)))
            response = self._get(session, request["lat"], request["lon"])
            status = None if response is None else response.status_code
            result = {**request, "attempts": attempt, "http_status": status}
            if status in range(200, 300):
                body = response.content.decode("utf-8-sig", errors="replace")
                return {**result, "responded_at": datetime.now(UTC), "body": body}
            if status in self.final_statuses:
                break
        return result

    def _get(
        self, session: Session, lat: float | None, lon: float | None
    ) -> Response | None:
        try:
            return session.get(
                self.url,
                params={"lat": lat, "lon": lon, "appid": self.api_key},
                timeout=(self.connect_timeout, self.read_timeout),
                allow_redirects=False,
            )
        except RequestException:
            return None

    def _poll(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with self.connect() as session, ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                responses = pool.map(partial(self.ask, session), batch.to_pylist())
                yield pa.RecordBatch.from_pylist(list(responses), schema)
