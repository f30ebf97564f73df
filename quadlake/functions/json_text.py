"""Strict JSON parsing: a string is accepted only if it is exactly one valid JSON value.

Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped
in an envelope ending with a MIME-style boundary marker, which appears at the expected position
only if exactly one value precedes it. The marker is randomly generated per application, so input
cannot spoof it. Validation and parsing happen in a single pass.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOUNDARY = f"b{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_if_valid(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema`` into a one-element array, or an empty array for invalid JSON.

    Exploding the result parses and filters in one step, whereas filtering on a parsed column
    would parse twice. For valid JSON, fields that don't match the schema are null.
    """
    valid_envelopes = F.filter(
        F.array(_parse_in_envelope(text, schema)),
        lambda envelope: _is_valid_envelope(envelope) | _is_well_formed_json(text),
    )
    return F.transform(valid_envelopes, lambda envelope: envelope[_BOUNDARY]["value"])


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Returns false for null.

    Nearly all bodies are objects or arrays of objects, which are validated without being
    materialized.
    """

    def matches_schema(schema: str) -> Column:
        return F.exists(F.array(_parse_in_envelope(text, schema)), _is_valid_envelope)

    passes_fast_check = F.when(
        text.startswith("["), matches_schema("array<struct<>>")
    ).otherwise(matches_schema("struct<>"))
    return passes_fast_check | _is_well_formed_json(text)


def is_empty_json(text: Column) -> Column:
    """Check whether a valid JSON string is ``null``, an empty array or an empty object."""
    return F.regexp_like(text, F.lit(r"\A\s*+(?:null|\[\s*+\]|\{\s*+\})\s*+\z"))


def _parse_in_envelope(text: Column, schema: str) -> Column:
    prefix = f'{{"{_BOUNDARY}":{{"value":'
    suffix = f',"{_BOUNDARY}":null}}}}'
    envelope = F.concat(F.lit(prefix), text, F.lit(suffix))
    return F.from_json(
        envelope,
        f"{_BOUNDARY} map<string,{schema}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    key_after_value = F.get(F.map_keys(envelope[_BOUNDARY]), 1)
    return envelope["misfit"].isNull() & key_after_value.eqNullSafe(_BOUNDARY)


def _is_well_formed_json(text: Column) -> Column:
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_BOUNDARY}"]')))
    return F.try_variant_get(pair, "$[1]", "string").eqNullSafe(_BOUNDARY)
