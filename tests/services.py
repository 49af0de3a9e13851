"""Test doubles for the weather service."""

import io
import json
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark import cloudpickle
from requests import ConnectTimeout, Response
from requests.adapters import BaseAdapter

import tests
from hyeto.schemas import API_RESPONSE_SCHEMA
from hyeto.sources.http_service import HttpService
from hyeto.sources.service import RecordedService
from tests.helpers import START_EPOCH_SECONDS, at, frame

cloudpickle.register_pickle_by_value(tests)

# The URL, API key and all responses are synthetic test data.
URL = "https://weather.invalid/now"
API_KEY = "made-up-key"


def make_payload(place_id, seconds=0, **fields):
    payload = {"id": place_id, "dt": START_EPOCH_SECONDS + seconds, **fields}
    return json.dumps(payload, ensure_ascii=False, indent=1)


# Responses keyed by latitude, in attempt order. The last one repeats; None simulates a timeout.
SCRIPTED_RESPONSES = {
    1: [None, (503, ""), (200, make_payload(1))],
    2: [(401, f'{{"message": "{API_KEY} is not valid"}}')],
    3: [(200, f"<html>sign in to reach {URL}?appid={API_KEY}</html>")],
    4: [(200, make_payload(4))],
    5: [(302, ""), (200, make_payload(4))],
    6: [(200, make_payload(6, name="Ŵyn", extra=[1.0]))],
    7: [(200, make_payload(7))],
    8: [None],
}


class ScriptedTransport(BaseAdapter):
    def __init__(self, script):
        super().__init__()
        self.answers = {lat: list(responses) for lat, responses in script.items()}
        self.sent = []

    def send(self, request, **options):
        self.sent.append((request, options))
        responses = self.answers[
            float(dict(parse_qsl(urlsplit(request.url).query))["lat"])
        ]
        next_response = responses.pop(0) if len(responses) > 1 else responses[0]
        if next_response is None:
            raise ConnectTimeout(request.url)
        response = Response()
        response.status_code, response.raw = next_response[0], io.BytesIO(
            next_response[1].encode()
        )
        return response

    def close(self):
        pass


def make_scripted_service(script=SCRIPTED_RESPONSES):
    return HttpService(
        URL, API_KEY, first_wait=0, transport=partial(ScriptedTransport, script)
    )


def recorded(spark, *responses):
    """Build a service that replays each (run start, place ID, status, body) on the first attempt."""
    fields = ("run_id", "responded_at", "attempt", "catalog_id", "http_status", "body")
    rows = [
        dict(zip(fields, (START_EPOCH_SECONDS + start, at(start), 1, *rest)))
        for start, *rest in responses
    ]
    return RecordedService(frame(spark, API_RESPONSE_SCHEMA, rows))
