"""Tests that JSON parsing is as strict as Python's own parser. The malformed documents are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from biotarn.functions import json_text
from tests.support.odd_lake import INVALID_JSON_OBJECTS, EDGE_CASE_STRINGS


def _parse_json_object(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _generate_mutated_documents(count):
    """Yield JSON documents with up to one character deleted, inserted or replaced."""
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(
            ['{"a":"x","b":null}', ' {"b":[1,{"c":"}"}],"a":"\\u00e5"}\n', "{}"]
        )
        position = rng.randrange(len(text) + 1)
        yield text[:position] + rng.choice(["", *'{}[]",: 0x']) + text[
            position + rng.randrange(2) :
        ]


def test_parses_only_valid_json_objects(evaluate):
    texts = {*INVALID_JSON_OBJECTS, *_generate_mutated_documents(600)}
    is_object = {text: _parse_json_object(text) is not None for text in texts}
    assert evaluate(json_text.is_object, texts) == is_object
    assert (
        evaluate(lambda text: json_text.parse_map(text).isNotNull(), texts) == is_object
    )
    assert (
        evaluate(lambda text: json_text.parse_object(text).isNotNull(), texts)
        == is_object
    )
    expected_values = {
        text: (_parse_json_object(text) or {}).get("a") for text in texts
    }
    assert evaluate(lambda text: json_text.member(text, "a"), texts) == expected_values


def test_member_treats_dotted_keys_literally(evaluate):
    expected = {
        '{"PI.1":{"name":7}}': "7",
        '{"PI":{"1":{"name":"x"}}}': None,
        '{"PI.1":"text"}': None,
    }
    assert (
        evaluate(lambda text: json_text.member(text, "PI.1", "name"), expected)
        == expected
    )


def test_encoded_values_round_trip(evaluate):
    assert all(
        json.loads(text) == value
        for value, text in evaluate(json_text.encode_value, EDGE_CASE_STRINGS).items()
    )
    expected = {"+007": "7", "-00.50": "-0.50", "0": "0", "1" * 30: "1" * 30}
    assert evaluate(json_text.encode_number, expected) == expected


def test_encode_object_writes_literal_keys_and_explicit_nulls(evaluate):
    encoded = evaluate(
        lambda value: json_text.encode_object({"a.b": value, "c": F.lit(None)}), ["x"]
    )
    assert encoded == {"x": '{"a.b":"x","c":null}'}
