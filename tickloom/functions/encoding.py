"""Serialize rate maps to the snapshot topic's ASCII wire format: `{"A": "1", "B": null}`."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.binding import ColumnOrName, as_column, let

# Two-character JSON escape sequences.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}

# Matches double quotes, backslashes and any character outside printable ASCII.
_NEEDS_ESCAPE = r"[^ !#-\[\]-~]"


def _escape_json_char(character: Column) -> Column:
    short_escape_map = F.create_map(
        *map(F.lit, chain.from_iterable(_SHORT_ESCAPES.items()))
    )
    code_units = F.lower(F.hex(F.encode(character, "UTF-16BE")))
    unicode_escape = F.regexp_replace(code_units, "(....)", r"\\u$1")
    escaped = F.coalesce(F.try_element_at(short_escape_map, character), unicode_escape)
    return F.when(character.rlike(_NEEDS_ESCAPE), escaped).otherwise(character)


def json_string(text: ColumnOrName) -> Column:
    """Encode `text` as an ASCII JSON string, or as the JSON literal `null` if it is null."""
    text = as_column(text)
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, _escape_json_char), "")
    body = F.when(text.rlike(_NEEDS_ESCAPE), escaped).otherwise(text)
    return F.coalesce(F.concat(F.lit('"'), body, F.lit('"')), F.lit("null"))


def encode_snapshot_json(entries: ColumnOrName) -> Column:
    """Serialize an array of (currency, rate) structs as one JSON object, preserving order."""
    encoded_entries = F.transform(
        entries,
        lambda entry: F.concat_ws(
            ": ", json_string(entry["currency"]), json_string(entry["rate"])
        ),
    )
    return F.concat(F.lit("{"), F.array_join(encoded_entries, ", "), F.lit("}"))


def deduplicate_currencies(entries: ColumnOrName) -> Column:
    """Deduplicate entries by currency code, keeping each code's first position and last rate."""

    def deduplicate(entries: Column) -> Column:
        def get_last_entry(code: Column) -> Column:
            position_from_end = F.array_position(
                F.reverse(entries["currency"]), code
            ).cast("int")
            return F.element_at(entries, -position_from_end)

        distinct_codes = F.array_distinct(entries["currency"])
        has_duplicates = F.size(distinct_codes) < F.size(entries)
        return F.when(
            has_duplicates, F.transform(distinct_codes, get_last_entry)
        ).otherwise(entries)

    return let(as_column(entries), deduplicate)
