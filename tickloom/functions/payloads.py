"""Strict parsing of the feeds' JSON payloads.

Three payload formats are supported:

- a snapshot, or bare rate map: `{"XVK": "0.0000331", ...}`
- an API envelope wrapping a rate map: `{"data": {"rates": {...}}}`
- a spot quote: `{"data": {"base": "XVK", "currency": "ORU", "amount": "30211.4"}}`

Every parser returns null unless the text is exactly one complete JSON object. Rates remain strings
and unquoted numbers keep their original formatting, so nothing is lost before a rate is landed.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.binding import ColumnOrName, as_column, let

_MEMBERS_TYPE = "array<struct<currency:string,rate:string>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_RATE_MAP_TYPE = "map<string,string>"

# Wrapper and marker names used by the parsers. They are random so a payload cannot spoof them.
_PAIR, _END, _UNQUOTED = (f"_{secrets.token_hex(8)}" for _ in range(3))
_END_SENTINEL = f'{{"{_END}":""}}'

# Tokens of the JSON grammar.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_PATTERN = f'"{_STRING_TAIL_PATTERN}'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def _parse_with_sentinel(text: ColumnOrName, schema: str) -> Column:
    """Parse `[text, sentinel]` into the `_PAIR` field, with `damage` as the corrupt record column.

    `from_json` stops after the first value and would accept two concatenated lines. The sentinel
    is the second of two elements only if the text is a single value with no trailing content.
    """
    wrapped = F.concat(F.lit(f'{{"{_PAIR}":['), text, F.lit(f",{_END_SENTINEL}]}}"))
    return F.from_json(
        wrapped, f"{_PAIR} array<{schema}>, damage string", _STRICT_JSON_OPTIONS
    )


def _is_json(text: ColumnOrName) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f",{_END_SENTINEL}]"))
    trailing = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing.eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def _parse_object(
    text: ColumnOrName, fields: str | None, transform: Callable[[Column], Column]
) -> Column:
    """Parse an object as a struct of `fields` (a string map if None) and apply `transform`."""

    def transform_if_valid(parsed: Column) -> Column:
        pair = parsed[_PAIR]
        is_object = (
            (F.size(pair) == 2) & pair[1][_END].isNotNull() & pair[0].isNotNull()
        )
        # Spark keeps parsing after a type mismatch, and sometimes after a syntax error too.
        is_well_formed = parsed["damage"].isNull() | _is_json(text)
        return F.when(is_object & is_well_formed, transform(pair[0]))

    schema = f"struct<{fields},{_END}:string>" if fields else _RATE_MAP_TYPE
    return let(_parse_with_sentinel(text, schema), transform_if_valid)


def _parse_members(
    text: ColumnOrName, fields: str | None, get_rates: Callable[[Column], Column]
) -> Column:
    """Return the (currency, rate) entries of the map from `get_rates`, keeping duplicate keys."""

    def restore_number_format(member: Column, marked: Column) -> Column:
        original = F.regexp_replace(marked, f'"?{_UNQUOTED}({_NUMBER_PATTERN})"?', "$1")
        return member.withField("value", original)

    def parse(text: Column) -> Column:
        members = _parse_object(
            text, fields, lambda value: F.map_entries(get_rates(value))
        )
        # Spark reformats unquoted numbers (0.00001 becomes 1.0E-5). The rare payloads that contain
        # them are parsed again with their numbers, at any depth, converted to marked strings.
        number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'
        quoted = F.regexp_replace(text, number_pattern, f'$1"{_UNQUOTED}$2"')
        marked = _parse_object(
            quoted, fields, lambda value: F.map_values(get_rates(value))
        )
        has_numbers = text.rlike(r":\s*+[-\d\[]")
        return F.when(
            has_numbers, F.zip_with(members, marked, restore_number_format)
        ).otherwise(members)

    return let(as_column(text), parse).cast(_MEMBERS_TYPE)


def snapshot_members(text: ColumnOrName) -> Column:
    """Return an object's top-level members, with non-string values as JSON text."""
    return _parse_members(text, None, lambda snapshot: snapshot)


def envelope_members(text: ColumnOrName) -> Column:
    """Return the members of the object at data.rates, or null if there is no such object."""
    fields = f"data:struct<rates:{_RATE_MAP_TYPE}>"
    return _parse_members(text, fields, lambda envelope: envelope["data"]["rates"])


def _parse_fields(text: Column, fields: str, number_field: str) -> Column:
    """Parse an object as a struct, preserving the original text of an unquoted `number_field`."""
    quoted = F.regexp_replace(
        text, rf'("{number_field}"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )
    return _parse_object(quoted, fields, lambda value: value.dropFields(_END))


def _parse_fast_path(text: Column, template: str) -> Column:
    """Extract the @ placeholders of `template` as a struct if the text matches it exactly.

    Chain `otherwise` for the fallback. Nearly all small payloads use their producer's exact format
    with no escapes, and a regex match is several times cheaper than a new JSON parser per row.
    """
    pattern = re.escape(template).replace("@", r'[^"\\\x00-\x1f]*+')
    names = re.findall(r'"(\w+)": ?"@"', template)
    columns = (
        F.regexp_extract(text, f'"{name}": ?"([^"]*)', 1).alias(name) for name in names
    )
    return F.when(text.rlike(rf"^{pattern}\z"), F.struct(*columns))


def spot_fields(text: ColumnOrName) -> Column:
    """Parse a spot quote into (base, currency, amount): one `base` buys `amount` of `currency`."""

    def parse(text: Column) -> Column:
        fast_path = _parse_fast_path(
            text, '{"data": {"base": "@", "currency": "@", "amount": "@"}}'
        )
        fields = "data:struct<base:string,currency:string,amount:string>"
        return fast_path.otherwise(_parse_fields(text, fields, "amount")["data"])

    return let(as_column(text), parse)


def tick_fields(text: ColumnOrName) -> Column:
    """A landed JSON line's (currency, rate, ts), all as text."""
    text = as_column(text)
    fast_path = _parse_fast_path(text, '{"currency":"@","rate":"@","ts":"@"}')
    return fast_path.otherwise(
        _parse_fields(text, "currency:string,rate:string,ts:string", "rate")
    )


def payload_shape(text: ColumnOrName) -> Column:
    """Classify a payload as "envelope", "spot" or "map", in that order; null if none matches."""

    def classify(payload: Column) -> Column:
        data = payload["data"]
        return (
            F.when(data["rates"].isNotNull(), "envelope")
            .when(F.schema_of_variant(data["base"]) == "STRING", "spot")
            .when(data.isNull(), "map")
        )

    return _parse_object(
        text, f"data:struct<rates:{_RATE_MAP_TYPE},base:variant>", classify
    )


def snapshot_fault(payload: ColumnOrName) -> Column:
    """Return the reason message bytes are not a flat rate map, or null if they are valid."""

    def classify_error(text: Column) -> Column:
        return (
            F.when(~_is_json(text), "malformed")
            .when(~text.rlike(r"^\s*\{"), "not_object")
            .when(text.rlike(r"^\s*\{\s*\}"), "empty_object")
            .when(
                text.rlike(rf'^\s*\{{(?:[^"{{\[]++|{_STRING_PATTERN})*+[{{\[]'),
                "nested",
            )
        )

    return F.when(F.isnull(payload), "null_payload").otherwise(
        let(decode_payload(payload), classify_error)
    )


def listed_codes(text: ColumnOrName) -> Column:
    """Return the keys of a JSON object whose values are strings or numbers."""
    # After parsing, the string "true" and the literal true are indistinguishable. Prefixing every
    # string with 0 makes strings and numbers the only values that start with a digit or minus.
    prefixed = F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', '"0$1')

    def extract_codes(snapshot: Column) -> Column:
        entries = F.filter(
            F.map_entries(snapshot), lambda member: member["value"].rlike(r"^[-\d]")
        )
        return F.transform(entries, lambda member: F.substr(member["key"], F.lit(2)))

    return _parse_object(prefixed, None, extract_codes)
