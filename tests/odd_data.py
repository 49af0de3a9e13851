"""Generators for small edge-case test data sets. All data, including the errors, is synthetic."""

import json
import random
from datetime import timedelta

from hyeto.functions.clock import DAY, HOUR, LAST_EPOCH_SECOND
from hyeto.sources.dataset import TABLE_SCHEMAS
from tests.helpers import START_EPOCH_SECONDS, at, write_table

# Covers name collisions, duplicate and invalid coordinates, a pole and both sides of the antimeridian.
PLACES = [
    (1, "Great Hub", "XA", 54.0, -1.0),
    (2, "great_hub", "XA", 54.0, -1.0),
    (3, "Øvre Éclos", "XA", 54.21, -1.03),
    (4, "ØVRE ÉCLOS", "xa", 54.43, -1.11),
    (5, "a/b\\c:d\te", None, 54.66, -1.07),
    (6, None, "XB", 54.91, -1.13),
    (7, "East Cape", "XB", -16.5, 179.95),
    (8, "West Cape", "XB", -16.52, -179.93),
    (9, "Mid Cape", "XB", -16.41, 180.0),
    (10, " Pole Camp", "XC", 90.0, 0.0),
    (11, "Near Pole", "XC", 89.9, 120.0),
    (12, "Nowhere", "XC", 540.0, 1.0),
    (13, "", "XC", None, 1.0),
    (14, "Hub Side", "XA", 54.07, -0.93),
    (-15, "Hub End", "XA", 53.94, -1.12),
    (2**62, "Far Id", "XA", 54.11, -1.19),
]

# Intervals between readings, at and adjacent to every threshold that the jobs use.
TIME_STEPS_SECONDS = [
    1,
    600,
    2699,
    2700,
    3600,
    3600,
    3600,
    3600,
    4500,
    4501,
    7200,
    7201,
    10800,
    14400,
    21600,
]
RAIN_VALUES = [0.0, 0.0, 0.0, -1.0, 0.1, 3.99, 4.0, 12.5, 655.35]

MALFORMED_BODIES = [
    "",
    " ",
    "null",
    '"busy"',
    "17",
    "{}",
    "<html>",
    '[{"id": 1, "dt": 5}]',
    '{"id": 1, "dt": 5',
    '{"id": 1, "dt": 6} and more',
    '{"id": 1, "dt": 7}{"id": 1, "dt": 8}',
    "{'id': 1, 'dt': 9}",
    '{"id": "1", "dt": 10}',
    '{"id": 1.0, "dt": 11}',
    '{"id": 9223372036854775808, "dt": 12}',
    '{"id": 1, "dt": null}',
    '{"id": 1, "dt": -1}',
    '{"id": 1, "dt": 253402300800}',
    '{"weather": [{"id": 1, "main": "x"}], "dt": 13}',
    '{"id": 1, "dt": 0, "main": 5, "rain": {"3h": 2}, "clouds": [1]}',
    '{"dt": 253402300799, "id": 1, "main": {"temp": "2", "pressure": 1.5, "humidity": 4294967296}}',
    '{"id": 2, "dt": 14, "name": "\\u00e9\\t\\"1\\": 2", "x": [[1, null], [], {"y": [true, "a"]}]}',
]


def write_empty_data_set(folder):
    for table in TABLE_SCHEMAS:
        write_table(folder, table, [])
    return str(folder)


def write_edge_case_data_set(folder, seed=7):
    rng = random.Random(seed)
    silver_rows = _generate_silver_rows(rng)
    runs = [
        {"run_id": run_id, "started_at": at(seconds)}
        for run_id, seconds in [
            (5, 0),
            (3, 0),
            (4, 3590),
            (9, 9000),
            (7, 20000),
            (8, DAY - 5),
        ]
    ]
    tables = {
        "places": [
            _make_place(*place, status=rng.choice(["city", "town", None]))
            for place in PLACES
        ],
        "catalog_files": _generate_catalog_files(),
        "ingest_runs": runs,
        "api_responses": _generate_responses(rng, runs),
        "bronze_files": _generate_bronze_files(rng),
        "bronze_readings": _records(rng, silver_rows),
        "silver_readings": silver_rows,
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, table, rows)
    return str(folder)


def write_spatially_skewed_data_set(folder, seed=11):
    """Write three hours of readings clustered in a city, at a single point and around a pole."""
    rng = random.Random(seed)
    positions = [(rng.gauss(54, 0.12), rng.gauss(-1, 0.2)) for _ in range(900)]
    positions += [(54.2, -0.7)] * 400
    positions += [(rng.uniform(-90, -89.6), rng.uniform(-180, 180)) for _ in range(30)]
    positions += [(rng.uniform(52, 56), rng.uniform(-4, 2)) for _ in range(300)]
    silver_rows = [
        {
            "place_id": place_id,
            "timestamp": at(hour * HOUR + rng.randrange(HOUR)),
            "latitude": lat,
            "longitude": lon,
            "temp": rng.choice([None, 9.5, *[round(rng.gauss(283, 4), 2)] * 18]),
            "rain_1h": (
                round(rng.expovariate(1), 2) if rng.random() < rain_prob else 0.0
            ),
        }
        for hour, rain_prob in enumerate([0.01, 0.8, 0.1])
        for place_id, (lat, lon) in enumerate(positions)
    ]
    query_points = rng.sample(positions, 60) + [
        (rng.uniform(-90, 90), 180.0 - 9 * n) for n in range(41)
    ]
    write_empty_data_set(folder)
    write_table(folder, "silver_readings", silver_rows)
    write_table(
        folder,
        "places",
        [_make_place(n, "P", "XA", *point) for n, point in enumerate(query_points)],
    )
    return str(folder)


def _make_place(place_id, name, country, lat, lon, status=None):
    fields = {"id": place_id, "name": name, "country": country, "lat": lat, "lon": lon}
    return {**fields, "code": "PPLA2", "status": status}


def _generate_timestamps(rng, start, end):
    while start < end:
        yield start
        start += 3 * DAY if rng.random() < 0.01 else rng.choice(TIME_STEPS_SECONDS)


def _generate_measures(rng):
    measures = {
        "cloud_cover": rng.choice([-1, 0, 24, 25, 100, 127]),
        "temp": 11.5 if rng.random() < 0.05 else round(rng.uniform(280, 284), 2),
        "pressure": rng.choice([0, 870, 1009, 1010, 1085, 2**31 - 1, -(2**31)]),
        "humidity": rng.choice([0, 59, 60, 100, 255]),
        "wind_speed": rng.choice([-1.0, 0.0, 3.5, 115.0]),
    }
    return {
        name: None if rng.random() < 0.08 else value for name, value in measures.items()
    }


def _generate_silver_rows(rng):
    rows = []
    reporting_places = [*PLACES[:-4], *PLACES[-3:], (99, "X", "XD", 54.1, -1)]
    for place_id, name, country, lat, lon in reporting_places:
        times = set(_generate_timestamps(rng, rng.choice([0, 0, 5 * HOUR]), 12 * DAY))
        if place_id == 1:
            times |= {rng.randrange(3 * DAY) for _ in range(900)} | set(
                range(DAY - 40, DAY + 40)
            )
        measures, rain = _generate_measures(rng), 0.0
        for seconds in sorted(times):
            if 5 * DAY < seconds < 5 * DAY + 9 * HOUR and place_id != 3:
                continue
            measures = measures if rng.random() < 0.5 else _generate_measures(rng)
            rain = rain if rng.random() < 0.6 else rng.choice(RAIN_VALUES)
            location = {
                "place_name": rng.choice([name] * 20 + [None, "Renamed"]),
                "country": country,
                "latitude": rng.choice([lat] * 30 + [None, 54.33]),
                "longitude": float(lon),
            }
            overrides = {"humidity": 50, "wind_speed": 0.1} if country == "XD" else {}
            key = {"place_id": place_id, "timestamp": at(seconds)}
            rows.append({**key, **location, **measures, **overrides, "rain_1h": rain})
    rows.append(
        {"place_id": 100, "timestamp": at(DAY), "country": "XE", "rain_1h": 1.0}
    )
    return rows


def _generate_payload(rng, place_id, dt):
    measures = _generate_measures(rng)
    payload = {
        "coord": {
            "lon": rng.choice([-1.0, 181.0]),
            "lat": rng.choice([54.0, 55.5, None]),
        },
        "main": {name: measures[name] for name in ("temp", "pressure", "humidity")},
        "wind": {"speed": measures["wind_speed"]},
        "clouds": {"all": measures["cloud_cover"]},
        "rain": {"1h": rng.choice([*RAIN_VALUES, None])},
        "sys": {"country": rng.choice(["XA", None])},
        "name": rng.choice(["A b", "c/d\\e:f", "g\x0bh i", "", None]),
    }
    sampled_fields = {
        name: value for name, value in payload.items() if rng.random() > 0.1
    }
    return {**sampled_fields, "id": place_id, "dt": dt}


def _records(rng, silver_rows):
    keys = [
        (place[0], s)
        for place in PLACES
        for s in _generate_timestamps(rng, 10 * DAY, 14 * DAY)
    ]
    keys += [(1, 11 * DAY + rng.randrange(-HOUR, HOUR)) for _ in range(300)]
    keys += [
        (r["place_id"], int(r["timestamp"].timestamp()) - START_EPOCH_SECONDS)
        for r in silver_rows[::40]
    ]
    keys += [
        (rng.choice([3, 7, 100, 101]), rng.randrange(-DAY, 9 * DAY)) for _ in range(15)
    ]
    keys += rng.sample(keys, 150)
    rows = []
    for record_id, (place_id, seconds) in enumerate(keys):
        edge_case_times = [
            None,
            -1,
            0,
            LAST_EPOCH_SECOND,
            (START_EPOCH_SECONDS + seconds) * 1000,
            2**63 - 1,
        ]
        dt = (
            rng.choice(edge_case_times)
            if rng.random() < 0.03
            else START_EPOCH_SECONDS + seconds
        )
        neighbour_id = {3: 4, 4: 5, 6: 5, 8: 200, 9: 200}.get(place_id, place_id)
        response_place_id = rng.choice([place_id] * 20 + [neighbour_id, None])
        delay = timedelta(seconds=rng.choice([0, 0, 0, 0, 0.25, -30, 2 * DAY]))
        request = {"record_id": record_id, "catalog_id": place_id}
        rows.append(
            {
                **request,
                "fetched_at": at(seconds) + delay,
                **_generate_payload(rng, response_place_id, dt),
            }
        )
    return rows + rng.sample(rows, 100) + [rows[5]] * 30


def _generate_responses(rng, runs):
    rows = []
    for run in [*runs, {"run_id": 1000, "started_at": at(0)}]:
        for place_id in [place[0] for place in PLACES] + [1000]:
            for attempt in range(7):
                if run["run_id"] == 7 or rng.random() < 0.15:
                    continue
                status = rng.choice(
                    [200, 204, 299, 199, 302, 401, 429, 503, None, None]
                )
                status = 401 if run["run_id"] == 9 else status
                payload = _generate_payload(
                    rng, place_id, START_EPOCH_SECONDS + rng.randrange(4) * HOUR
                )
                valid_body = json.dumps(
                    payload, indent=rng.choice([None, 2]), ensure_ascii=False
                )
                rows.append(
                    {
                        "run_id": run["run_id"],
                        "catalog_id": place_id,
                        "attempt": attempt,
                        "responded_at": run["started_at"]
                        + timedelta(seconds=4 * attempt),
                        "http_status": status,
                        "error_text": (
                            None if status else "no route to /now?appid=made-up-key"
                        ),
                        "body": rng.choice(
                            [valid_body] * 80 + MALFORMED_BODIES + [None]
                        ),
                    }
                )
    return rows + rng.sample(rows, 60)


def _generate_bronze_files(rng):
    slugs = sorted(
        {name.replace(" ", "_").lower() for _, name, *_ in PLACES if name is not None}
    )
    rows = []
    for hour in ("00", "01", "07", "23"):
        bodies = {f"stray_{i}": body for i, body in enumerate(MALFORMED_BODIES)}
        for i, slug in enumerate(rng.sample(slugs, 10)):
            payload = _generate_payload(
                rng, i % 4, START_EPOCH_SECONDS + rng.randrange(6) * HOUR
            )
            bodies[slug] = json.dumps(payload) if i else ""
        partition = {"ingest_date": "2025-10-01", "ingest_hour": hour}
        rows += [
            {**partition, "slug": slug, "body": body} for slug, body in bodies.items()
        ]
    return rows


def _generate_catalog_files():
    new_place = _make_place(50, "Ŵyn", "XA", 5, 6.5)
    edited_places = [
        _make_place(*PLACES[0], status="city"),
        _make_place(*PLACES[2]),
        new_place,
    ]
    malformed_entries = [
        {"id": 50, "name": "Later", "lat": "5", "extra": {"id": 1}},
        {"id": "51"},
        {"id": 52.0, "name": "No Id"},
        {},
        None,
        7,
        '{"id": 53}',
        [{"id": 54}],
    ]
    bodies = {
        "a.json": json.dumps(
            edited_places + [_make_place(*place) for place in PLACES[4:]], indent=4
        ),
        "b.json": json.dumps(malformed_entries, indent=2),
        "B.json": json.dumps([_make_place(50, "Earlier", "XA", 1.0, 2.0)] * 2),
        "cut.json": json.dumps(edited_places, indent=4)[:-20],
        "trailing.json": json.dumps(edited_places) + "]",
        "object.json": json.dumps(edited_places[0]),
        "none.json": "[\n]",
        "empty.json": "",
    }
    return [
        {"file_name": name, "modified_at": at(0), "body": bodies[name]}
        for name in bodies
    ]
