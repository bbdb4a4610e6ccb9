"""Test payload parsing and encoding against Python's json. Corrupt payloads are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, at, frame, collect_rows, make_messages_df, spot
from tickloom.functions import payloads
from tickloom.functions.encoding import (
    json_string,
    deduplicate_currencies,
    encode_snapshot_json,
)
from tickloom.operators.ticks import (
    parse_mixed_payloads,
    parse_json_lines,
    parse_text_lines,
)

pytestmark = pytest.mark.usefixtures("spark")


class JsonNumber(str):
    """A JSON number preserved as its original text."""


class JsonMembers(list):
    """A JSON object's (name, value) pairs, including duplicate keys."""


MALFORMED = object()

SEED_PAYLOADS = [
    '{"A": "1.5", "B": 2.50, "C": null, "A": -4.5e-7, "": true, "\\u00d0": ":1"}',
    '{"data":{"currency":"ORU","rates":{"A":"1","A":0.00001,"B":"{\\"x\\": 1}"}},"w":[{"id":1}]}',
    '{"data": {"base": "XVK", "currency": "ORU", "amount": 1e400}}',
    '{"data": {"base": 7, "rates": [1]}}',
    '{"data": "{\\"base\\": \\"X\\"}", "T": "true", "L": "[1]"}',
    '[{"A": "1"}, null]',
    '{"A": "1"}{"A": "2"}',
    "{'A': '1'}",
    '{"A": NaN}',
    '{"currency":"A","rate":"1","ts":"2024"}',
    '{"data": {"base": "A", "currency": "B", "amount": "1"}}',
    '{"currency":"A\\u0041","rate":"1\\n","note":{"by":"x"}}',
    ' { \n"A" : 1 } ',
    "{}",
    "null",
    '""',
    "12",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return the seed payloads, all their prefixes, and random single-character mutations."""
    rng = random.Random(1)
    corpus = {seed[:end] for seed in SEED_PAYLOADS for end in range(len(seed) + 1)}
    for seed in SEED_PAYLOADS * 3000:
        position = rng.randrange(len(seed))
        suffix = seed[position + rng.randrange(2) :]
        corpus.add(seed[:position] + rng.choice(["", *'{}[]",:\\ 0.e-x\t']) + suffix)
    return sorted(corpus)


def parse_strict_json(text: str) -> object:
    try:
        return json.loads(
            text,
            object_pairs_hook=JsonMembers,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return MALFORMED


def get_by_path(value: object, *path: str) -> object:
    for name in path:
        value = dict(value).get(name) if isinstance(value, JsonMembers) else None
    return value


def evaluate(texts: list[str], expression) -> list[tuple]:
    return collect_rows(
        frame(zip(texts), "text string").select("text", expression("text"))
    )


@pytest.mark.parametrize(
    ("parse", "path"),
    [(payloads.snapshot_members, ()), (payloads.envelope_members, ("data", "rates"))],
)
def test_members_match_strict_json_parser(texts, parse, path):
    for text, members in evaluate(texts, parse):
        expected = get_by_path(parse_strict_json(text), *path)
        if not isinstance(expected, JsonMembers):
            assert members is None, text
            continue
        assert [member["currency"] for member in members] == [
            name for name, _ in expected
        ], text
        for member, (_, value) in zip(members, expected):
            if isinstance(value, list):
                assert type(parse_strict_json(member["rate"])) is type(value), text
            else:
                assert member["rate"] == (
                    str(value).lower() if isinstance(value, bool) else value
                )


def test_snapshot_faults_follow_precedence_order(texts):
    for text, fault in evaluate(texts, payloads.snapshot_fault):
        value = parse_strict_json(text)
        if value is MALFORMED:
            assert fault == "malformed", text
        elif not isinstance(value, JsonMembers):
            assert fault == "not_object", text
        elif not value:
            assert fault == "empty_object", text
        else:
            is_nested = any(isinstance(rate, list) for _, rate in value)
            assert fault == ("nested" if is_nested else None), text


def test_payload_shape_is_inferred_from_json_types(texts):
    for text, shape in evaluate(texts, payloads.payload_shape):
        value = parse_strict_json(text)
        if isinstance(get_by_path(value, "data", "rates"), JsonMembers):
            assert shape == "envelope", text
        elif type(get_by_path(value, "data", "base")) is str:
            assert shape == "spot", text
        else:
            is_map = isinstance(value, JsonMembers) and not isinstance(
                get_by_path(value, "data"), JsonMembers
            )
            assert shape == ("map" if is_map else None), text


def test_listed_codes_require_string_or_numeric_rates(texts):
    for text, codes in evaluate(texts, payloads.listed_codes):
        value = parse_strict_json(text)
        is_object = isinstance(value, JsonMembers)
        expected = (
            [name for name, rate in value if isinstance(rate, str)]
            if is_object
            else None
        )
        assert codes == expected, text


def test_spot_amounts_preserve_original_text(texts):
    for text, quote in evaluate(texts, payloads.spot_fields):
        assert (quote or {}).get("amount") == get_by_path(
            parse_strict_json(text), "data", "amount"
        ), text


def test_tick_fields_require_well_formed_json_object(texts):
    for text, tick in evaluate(texts, payloads.tick_fields):
        assert (tick is not None) == isinstance(
            parse_strict_json(text), JsonMembers
        ), text
        assert (tick or {}).get("rate") == get_by_path(
            parse_strict_json(text), "rate"
        ), text


def test_invalid_utf8_is_malformed():
    messages_df = make_messages_df(
        (0, at(), b'{"A": "\xff"}'), (1, at(), None), (2, at(), '{"Ð": "1"}'.encode())
    )
    faults_df = messages_df.select(payloads.snapshot_fault("msg_value"))
    assert collect_rows(faults_df) == [("malformed",), ("null_payload",), (None,)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(), min_size=40))
def test_strings_are_encoded_as_ascii_json(generated):
    texts = [*generated, '"\\/\b\f\n\r\t\x00\x7f', "ÐRØM \U0001f4b0", "$1"]
    assert evaluate(texts, json_string) == [(text, json.dumps(text)) for text in texts]


def test_deduplicate_currencies_keeps_first_position_and_last_rate():
    texts = ['{"B":"1","A":null,"B":"3","C":2.10}', "{}", "oops"]
    encoded = evaluate(
        texts,
        lambda text: encode_snapshot_json(
            deduplicate_currencies(payloads.snapshot_members(text))
        ),
    )
    assert [message for _, message in encoded] == [
        '{"B": "3", "A": null, "C": "2.10"}',
        "{}",
        None,
    ]


def test_all_payload_shapes_are_parsed_into_ticks():
    messages_df = make_messages_df(
        (0, at(), {"A": "1", "data": 2}),
        (1, at(), {"data": {"base": "X", "rates": {"B": None}}}),
        (2, at(), spot("C", " 3 ")),
        (3, at(), {"data": {"base": "D"}}),
        (4, at(), spot(5, "1")),
    )
    expected = [
        ("map", "A", "1"),
        ("map", "data", "2"),
        ("envelope", "B", None),
        ("spot", "C", " 3 "),
        ("spot", "D", None),
    ]
    assert_rows(
        parse_mixed_payloads(messages_df).select("shape", "currency", "rate"), expected
    )


def test_text_lines_require_three_fields_and_valid_timestamp():
    valid = [",,2024-01-05 10:00:00", '"A", n/a ,2024-01-05 10:00:00']
    invalid_timestamps = [
        "2024-02-30 10:00:00",
        "2024-01-05 24:00:00",
        "2024-1-5 10:00:00",
        "2024-01-05",
        "",
    ]
    invalid = ["", "A,1", "A,1,2024-01-05 10:00:00,", "A,1, 2024-01-05 10:00:00"]
    lines_df = frame(
        zip([*valid, *invalid, *(f"A,1,{ts}" for ts in invalid_timestamps)]),
        "line_text string",
    )
    ticks_df = parse_text_lines(lines_df).where("ts IS NOT NULL").drop("line_text")
    assert_rows(ticks_df, [("", "", at()), ('"A"', " n/a ", at())])


def test_json_lines_are_classified_as_tick_blank_or_broken():
    expected_by_line = {
        '{"currency":"A","rate":1.50,"ts":"2024-01-05T12:00:00.000007+02:00"}': (
            ("A", "1.50", at(microseconds=7), "tick")
        ),
        '{"currency":"","ts":"2024-01-05T10:00:00","note":1}': ("", None, None, "tick"),
        '{"rate":"1"}': (None, "1", None, "broken"),
        '{"currency":"A"}{"currency":"B"}': (None, None, None, "broken"),
        '{"currency":"A","rate":"1': (None, None, None, "broken"),
        " ": (None, None, None, "blank"),
    }
    parsed_df = parse_json_lines(frame(zip(expected_by_line), "line_text string"))
    assert_rows(
        parsed_df, [(text, *fields) for text, fields in expected_by_line.items()]
    )


def test_json_injection_into_parser_wrapper_is_malformed():
    injection_payloads = [
        '{"A":"1"},{"_end_":""}]} junk',
        '{"A":"1"}],"_pair_":[{"B":"2"}',
    ]
    columns = payloads.snapshot_members("text"), payloads.snapshot_fault("text")
    assert_rows(
        frame(zip(injection_payloads), "text string").select(*columns),
        [(None, "malformed")] * 2,
    )


def test_nested_numbers_preserve_original_text():
    nested = ['{"x":0.00001,"y":"2"}', "[1.10,[123456789012345678901234567890.5]]"]
    texts_df = frame([(f'{{"A":{value}}}',) for value in nested], "text string")
    assert_rows(
        texts_df.select(payloads.snapshot_members("text")[0]["rate"]), zip(nested)
    )
