import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, struct, timestamp_seconds, unix_seconds

from hyeto.functions import clock, json_text, measures, names
from hyeto.schemas import PAYLOAD_SCHEMA


def evaluate(spark, column_fn, data_type, values):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    results = df.select("number", column_fn(col("value")).alias("result")).collect()
    return [row.result for row in sorted(results, key=lambda row: row.number)]


def test_sanitize_replaces_each_separator_with_underscore(spark):
    inputs = ["Â/B\\C:D  E-f", "a\tb\x0bc\r\n", "no\xa0break", "", None]
    expected = ["Â_B_C_D__E-f", "a_b_c__", "no\xa0break", "", None]
    assert evaluate(spark, names.sanitize, "string", inputs) == expected


def test_slug_only_lowercases_and_replaces_spaces(spark):
    inputs = ["Ford upon Wend", "Marsh-on-Sea", " ŴYN\tØ/", "ΟΔΟΣ İ"]
    assert evaluate(spark, names.slug, "string", inputs) == [
        "ford_upon_wend",
        "marsh-on-sea",
        "_ŵyn\tø/",
        "ΟΔΟΣ_İ".lower(),
    ]


def test_only_positive_amounts_are_labelled_rain(spark):
    def build_label(_):
        return measures.rain_label(measures.is_wet("value"))

    labels = evaluate(spark, build_label, "double", [0.0, -1.0, None, 0.01])
    assert labels == ["no_rain", "no_rain", "no_rain", "rain"]


def test_from_epoch_returns_null_for_out_of_range_values(spark):
    inputs = [
        0,
        clock.LAST_EPOCH_SECOND,
        -1,
        clock.LAST_EPOCH_SECOND + 1,
        2**63 - 1,
        None,
    ]
    seconds = evaluate(
        spark, lambda dt: unix_seconds(clock.from_epoch(dt)), "long", inputs
    )
    assert seconds == [0, clock.LAST_EPOCH_SECOND, None, None, None, None]


def test_utc_hour_distinguishes_repeated_dst_hour(spark):
    # Both are 02:30 in the session time zone, where daylight saving time ends that night.
    inputs = [1_743_868_800, 1_743_872_400]
    hours = evaluate(
        spark, lambda dt: clock.utc_hour(clock.from_epoch(dt)), "long", inputs
    )
    assert hours == [16, 17]


def test_dates_and_partition_keys_use_utc(spark):
    def build_keys(seconds):
        timestamp = timestamp_seconds(seconds)
        return struct(clock.utc_date(timestamp), *clock.ingest_keys(timestamp).values())

    assert evaluate(spark, build_keys, "long", [1_704_092_700, 1_704_153_599, -1]) == [
        (date(2024, 1, 1), "2024-01-01", "07"),
        (date(2024, 1, 1), "2024-01-01", "23"),
        (date(1969, 12, 31), "1969-12-31", "23"),
    ]


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False, None


@pytest.fixture(scope="module")
def damaged_texts():
    """Generate synthetic JSON payloads, most of them fuzzed with a few random edits."""
    rng = random.Random(1)
    seed_payloads = [
        '{"id": 12, "main": {"temp": -1.5e2, "pressure": 7}, "x": [1, {"id": "a\\"]"}], "dt": 3}',
        '{"name": "\\u00e9 1:", "rain": {"1h": 0}, "id": 5}',
        '[{"id": 1}, "two", 3.0, null, true]',
    ]
    fragments = [*"{}[],:\"'\\ \t\n0-.e", "null", "NaN", '"x"', "],[", '},{"id":9', ""]
    texts = []
    for _ in range(6000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randrange(3)):
            offset = rng.choice([rng.randrange(len(text) + 1), len(text)])
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 1, 1, 4, 99]) :]
            )
        texts.append(text)
    return texts


def test_is_json_matches_strict_parser(spark, damaged_texts):
    results = evaluate(spark, json_text.is_json, "string", [*damaged_texts, None])
    assert results == [strict_loads(text)[0] for text in damaged_texts] + [False]


def test_parse_object_requires_complete_object_and_nulls_only_mistyped_fields(
    spark, damaged_texts
):
    def get_if_type(value, *allowed_types):
        return value if type(value) in allowed_types else None

    parsed = evaluate(
        spark,
        lambda t: json_text.parse_object(t, PAYLOAD_SCHEMA),
        "string",
        damaged_texts,
    )
    for text, payload in zip(damaged_texts, parsed):
        document = get_if_type(strict_loads(text)[1], dict)
        assert (payload is None) == (document is None), text
        if document is not None:
            main = get_if_type(document.get("main"), dict) or {}
            assert payload.id == get_if_type(document.get("id"), int), text
            assert payload.dt == get_if_type(document.get("dt"), int), text
            assert (payload.main and payload.main.temp) == get_if_type(
                main.get("temp"), int, float
            ), text


def test_shape_and_one_line_preserve_json_structure(spark, damaged_texts):
    def mask_values(value):
        if isinstance(value, dict):
            return {key: mask_values(member) for key, member in value.items()}
        if isinstance(value, list):
            return [mask_values(element) for element in value]
        return {str: "", int: 0, float: 0}.get(type(value), value)

    valid_texts = [text for text in damaged_texts if strict_loads(text)[0]]
    valid_texts.append(
        json.dumps({"long": 'a"\\' * 50_000, "many": list(range(20_000))}, indent=1)
    )
    shapes = evaluate(spark, json_text.shape, "string", valid_texts)
    lines = evaluate(spark, json_text.one_line, "string", valid_texts)
    for text, shape, line in zip(valid_texts, shapes, lines):
        assert json.loads(shape) == mask_values(json.loads(text))
        assert json.loads(line) == json.loads(text) and "\n" not in line
