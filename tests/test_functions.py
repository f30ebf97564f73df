"""Tests for column functions. The malformed strings, pages and tokens are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from quadlake.functions import text, times
from quadlake.functions.json_text import is_empty_json, is_json, parse_json_if_valid
from tests.campus import at, make_df


def apply_column_function(function, values, data_type="string") -> list:
    df = make_df(f"place int, value {data_type}", enumerate(values))
    return [
        result for _, result in sorted(df.select("place", function(df.value)).collect())
    ]


def assert_maps(function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, apply_column_function(function, expected, data_type)))
        == expected
    )


def test_digits_id_accepts_only_ascii_digits():
    invalid = ["", None, " 7", "7\n", "+7", "-7", "7.0", "0x1F", "1" * 19, "\u0663"]
    assert_maps(
        text.digits_id, {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)}
    )


def test_signed_integer_accepts_only_64_bit_integers():
    valid = {" +007 ": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1}
    invalid = ["9223372036854775808", "12.7", "1e3", "\t7", "+ 7", "-", "", None]
    assert_maps(text.signed_integer, valid | dict.fromkeys(invalid))
    assert_maps(lambda value: text.signed_integer(value, 2), {"-12": -12, "012": None})


def test_extracts_url_segments():
    assert_maps(
        text.last_path_segment, {"a/7?p=x/2": "7", "a/7/": "", "7": "7", None: None}
    )
    expected = {
        "x/courses/7/courses/8": "7",
        "courses/7?p": "7?p",
        "Courses/7": "",
        None: None,
    }
    assert_maps(lambda url: text.extract_segment_after(url, "courses/"), expected)


def test_extract_script_value_matches_greedy_regex():
    rng = random.Random(1)
    tokens = ["key", "KEY", '"', '"', "a", " ", "\n", "\r", "\u2028"]
    scripts = ["".join(rng.choices(tokens, k=12)) for _ in range(2_000)]
    matches = [re.search('key.*"(.*)"', script) for script in scripts]
    expected = [match and match[1] for match in matches]
    assert (
        apply_column_function(
            lambda script: text.extract_script_value(script, "key"), scripts
        )
        == expected
    )


def test_extract_script_value_handles_very_long_line():
    script = "key " * 200_000 + '"\nkey: "last"'
    assert apply_column_function(
        lambda value: text.extract_script_value(value, "key"), [script]
    ) == ["last"]


def test_time_parsers_require_valid_values_and_exact_format():
    invalid = [
        "2020-02-30T00:00:00Z",
        "2020-03-01T24:00:00Z",
        "2020-03-01T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "2020-03-01T09:30:00.5Z",
        "2020-03-01T09:30:00+00:00",
        "2020-3-1T09:30:00Z",
        "2020-03-01T09:30:00Z\n",
        None,
    ]
    in_session_dst_gap = {"2020-03-08T02:30:00Z": at("03-08 02:30")}
    assert_maps(times.parse_utc_time, in_session_dst_gap | dict.fromkeys(invalid))
    assert_maps(
        times.parse_plain_time, {"2020-03-08 02:30:00": at("03-08 02:30"), "2020": None}
    )
    assert_maps(
        times.parse_date,
        {"2020-02-29": date(2020, 2, 29), "2019-02-29": None, "2020": None},
    )


def test_parse_dates_matches_elementwise_parsing():
    values = [
        "2020-02-29",
        "2019-02-29",
        "2020-3-1",
        "2020-03-01 ",
        "2020-03-01|2020-03-02",
        None,
    ]
    arrays = [list(pair) for pair in product(values, repeat=2)] + [
        [],
        values[:1] * 50_000,
    ]
    expected = [
        [date(2020, 2, 29) if v == values[0] else None for v in array]
        for array in arrays
    ]
    assert apply_column_function(times.parse_dates, arrays, "array<string>") == expected


def test_parse_offset_time_converts_to_utc():
    expected = {
        "2020-03-07 22:30:00.5-0400": at("03-08 02:30:00.5"),
        "2020-04-29 18:00:00.123456+1800": at("04-29 00:00:00.123456"),
        "2020-04-29 18:00:00.1+1801": None,
        "2020-04-29 18:00:00.1+0060": None,
        "2020-04-29 18:00:00+0000": None,
        "loading": None,
    }
    assert_maps(times.parse_offset_time, expected)


def test_epoch_seconds_round_trip():
    assert_maps(times.from_epoch_seconds, {1583634600.9: at("03-08 02:30")}, "double")
    seconds = [-1, 0, 1583634600, 1583652600, 1604208600, 4102444800]

    def round_trip(value):
        timestamp = times.from_epoch_seconds(value)
        return F.array(
            times.to_epoch_seconds(timestamp),
            F.unix_seconds(times.to_instant(timestamp)),
        )

    assert apply_column_function(round_trip, seconds, "bigint") == [
        [value] * 2 for value in seconds
    ]


def test_truncates_timestamps_to_hour_minute_and_week():
    sunday = at("03-08 02:30:59.999999")
    assert_maps(times.hour_text, {sunday: "2020-03-08 02"}, "timestamp_ntz")
    assert_maps(times.minute_start, {sunday: at("03-08 02:30")}, "timestamp_ntz")
    week_starts = {sunday: date(2020, 3, 2), datetime(2020, 3, 9): date(2020, 3, 9)}
    assert_maps(times.week_start, week_starts, "timestamp_ntz")


def test_duration_text_does_not_wrap_at_24_hours():
    assert_maps(
        times.duration_text,
        {0: "00:00:00", 3661: "01:01:01", 360000: "100:00:00"},
        "bigint",
    )


def is_strictly_valid_json(value: str | None) -> bool:
    try:
        json.loads(value or "", parse_constant=int)
    except ValueError:
        return False
    return True


def generate_json_edge_cases() -> list[str | None]:
    rng = random.Random(2)
    valid = [
        '{"a":[{"b":1},{"b":"x\\"y"}],"c":null}',
        '[{"a":-1.5e3},{"d":{"e":true}}]',
        '"s"',
        "12",
    ]
    mutated = []
    for _ in range(4_000):
        value = rng.choice(valid)
        start = rng.randrange(len(value) + 1)
        end = start + rng.choice([0, 0, 1, 1, 3, 99])
        mutated.append(
            value[:start] + rng.choice(["", *"{}[],:\"'\\ \n\t0x"]) + value[end:]
        )
    trailing_data = [
        "{}{}",
        "{},{}",
        "1,2",
        '1,"x":2',
        '{"a":1},"b":{}',
        "{}}}",
        "[]]",
        "1] x",
    ]
    trailing_data += ['1,"b7c1f0e6d93a"', '{},"b7c1f0e6d93a":null}} junk']
    nonstandard = [
        "{'a':1}",
        "NaN",
        '{"a":Infinity}',
        "[1,]",
        "01",
        "/**/1",
        "\ufeff{}",
    ]
    return [
        *valid,
        *mutated,
        *trailing_data,
        *nonstandard,
        None,
        "",
        " ",
        "null",
        " \n[ ] ",
    ]


def test_is_json_matches_strict_parser():
    values = generate_json_edge_cases()
    assert_maps(is_json, {value: is_strictly_valid_json(value) for value in values})


@pytest.mark.parametrize(
    "schema", ["struct<a: array<struct<b: string>>>", "array<struct<a: int>>"]
)
def test_parsing_with_schema_accepts_same_inputs_as_strict_parser(schema):
    expected = {
        value: int(is_strictly_valid_json(value))
        for value in generate_json_edge_cases()
    }
    assert_maps(lambda value: F.size(parse_json_if_valid(value, schema)), expected)


def test_json_object_is_not_coerced_to_single_element_array():
    expected = {
        '{"id":1}': [None],
        '[{"id":9007199254740993}]': [[(2**53 + 1,)]],
        "[]": [[]],
    }
    assert_maps(
        lambda value: parse_json_if_valid(value, "array<struct<id: bigint>>"), expected
    )


def test_is_empty_json_detects_null_and_empty_containers():
    assert_maps(
        is_empty_json,
        {" null ": True, "[\n]": True, "{ }": True, "[0]": False, '""': False},
    )
