"""Tests for payload decoding against explicit cases and a pure Python reference decoder."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from dewline.operators.decode import decode, with_processing_time
from dewline.schemas import READING_FIELDS
from tests.awkward_data import EDGE_CASE_PAYLOADS
from tests.builders import at, payload, rows


def decoded(spark, payloads, **options):
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "position int, payload string"
    )
    result = rows(
        decode(messages_df, **options), "position", "is_object", *READING_FIELDS
    )
    return [row[1:] for row in result]


def decode_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(
            text or "", parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return (False, None, None, None, None)

    def parse_field(name, pattern, convert, is_valid=lambda value: True):
        value = fields.get(name)
        if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
            return None
        try:
            return convert(value) if is_valid(convert(value)) else None
        except ValueError:
            return None

    return (
        True,
        parse_field(
            "device_type_id", r"[ +\-\d]+", int, lambda value: -(2**63) <= value < 2**63
        ),
        parse_field(
            "event_time",
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}",
            datetime.fromisoformat,
        ),
        parse_field(
            "temperature", r"[ +\-.eE\d]+", float, lambda value: abs(value) < 1e12
        ),
        parse_field(
            "humidity", r"[ +\-.eE\d]+", float, lambda value: abs(value) < 1e12
        ),
    )


def test_fields_are_parsed_independently(spark):
    noon = at("12:00")
    cases = {
        payload(7, noon, -21.4, 48): (7, noon, -21.4, 48.0),
        payload(" -7 ", noon, "2.18e+01", " 45. "): (-7, noon, 21.8, 45.0),
        payload(2**63 - 1, noon, 1e12, "21,4"): (2**63 - 1, noon, None, None),
        payload(2**63, noon, "22.6 C", "1d"): (None, noon, None, None),
        payload(3.0, noon, True, "Infinity"): (None, noon, None, None),
        '{"event_time": "2025-02-30T00:00:00.000", "humidity": 1}': (
            None,
            None,
            None,
            1.0,
        ),
        '{"event_time": "2025-04-03T24:00:00.000", "Humidity": 1}': (
            None,
            None,
            None,
            None,
        ),
        '{"event_time": "2025-04-03T23:59:60.000", "a": {"humidity": 1}}': (
            None,
            None,
            None,
            None,
        ),
    }
    assert decoded(spark, cases) == [(True, *fields) for fields in cases.values()]


def test_decoding_corrupted_payloads_matches_python_reference(spark):
    # Fuzz the decoder by corrupting a few characters in each payload.
    rng = random.Random(5)
    seed_payloads = [
        payload(7, "12:34:56.789", -21.4, 48),
        payload(10, "2024-02-29 23:59:59.999", 0.5, 100.25).replace(" ", ""),
        payload("7", "00:00", "2.5e1", None),
        EDGE_CASE_PAYLOADS[-1],
    ]
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(20_000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted_char = rng.choice(["", *"0123456789", *" \n\"'\\{}[],:.-+eTé٣"])
            text = text[:position] + inserted_char + text[position + rng.randrange(2) :]
        payloads.append(text)
    for text, result in zip(payloads, decoded(spark, payloads), strict=True):
        assert result == decode_in_python(text), text


def test_strict_decoding_fails_only_on_invalid_field_values(spark):
    assert (
        len(decoded(spark, ["ping", "{}", payload(1, "12:00", None)], strict=True)) == 3
    )
    messages_df = spark.createDataFrame(
        [(payload(1, "12:00", "warm"),)], "payload string"
    )
    with pytest.raises(SparkRuntimeException, match="unfit temperature: warm"):
        decode(messages_df, strict=True).collect()


def test_processing_time_is_constant_across_rows(spark):
    assert (
        with_processing_time(spark.range(100)).select("proc_time").distinct().count()
        == 1
    )
