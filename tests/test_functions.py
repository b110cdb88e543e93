"""Tests for the shared column expressions, using Python reference results and fixed cases."""

import json
import random
import unicodedata
from datetime import datetime

import pytest

from tests.support import evaluate_column_function, create_df, rows
from tonearm import schemas
from tonearm.functions import display, numbers, text, times
from tonearm.functions.json_source import source_elements
from tonearm.functions.strict_json import array_elements
from tonearm.listening.messages import decode_messages


def assert_cases(spark, function, cases: dict, input_type: str = "string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, list(cases), input_type),
            )
        )
        == cases
    )


def test_name_key_only_strips_diacritics_and_lowercases(spark):
    def normalize_name(name):
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    names = [
        "Beyoncé",
        "BEYONCE\u0301",
        "İstanbul",
        "Straße",
        "Øre",
        "a\xa0b",
        "한국",
        "ΟΔΟΣ",
        "",
    ]
    names += [chr(code) for code in range(0xC0, 0x250)]
    assert_cases(
        spark,
        text.name_key,
        {name: normalize_name(name) for name in names} | {None: None},
    )


def test_strip_trims_unicode_whitespace(spark):
    cases = {
        "\t\xa0 a b\u3000\n": "a b",
        "\u200ba": "\u200ba",
        " \u2028": "",
        None: None,
    }
    assert_cases(spark, text.strip, cases)


def test_truncate_text_counts_code_points(spark):
    cases = {"🌙🌙": "🌙🌙", "🌙🌙x": "🌙🌙...", "": "", None: None}
    assert_cases(spark, lambda title: text.truncate_text(title, 2), cases)


def test_form_values_must_be_well_formed_utf8(spark):
    valid = {"a+b%2B": "a b+", "caf%C3%a9": "café", "%EF%BF%BD": "\ufffd", "é": "é"}
    invalid = [
        "%",
        "%4",
        "%zz",
        "%+1",
        "%C3",
        "%C3x%A9",
        "%ED%A0%80",
        "%C3%EF%BF%BD%A9",
    ]
    assert_cases(spark, text.decode_form_value, valid | dict.fromkeys(invalid))


def test_integers_are_truncated_and_null_on_overflow_or_invalid_input(spark):
    valid = {
        "12.7": 12,
        "-1.9": -1,
        "\xa01e2 ": 100,
        "2147483647.9": 2**31 - 1,
        "+.5": 0,
    }
    invalid = [
        "2147483648",
        "0,5",
        "3:45",
        "inf",
        "NaN",
        "1e999",
        "1d",
        "0x10",
        "",
        ".",
        None,
    ]
    assert_cases(spark, numbers.truncated_int, valid | dict.fromkeys(invalid))


def test_integers_are_not_rounded_before_truncation(spark):
    nines = "9" * 20
    cases = {
        f"0.{nines}": 0,
        f"2147483647.{nines}": 2**31 - 1,
        f"-2147483648.{nines}": -(2**31),
    }
    cases |= {
        f"{nines}e-19": 9,
        "0.0012E+4": 12,
        f"0e{nines}": 0,
        f"5e-{nines}": 0,
        "007.": 7,
    }
    assert_cases(
        spark, numbers.truncated_int, cases | {"-2147483649.0": None, "1e10": None}
    )


def test_floats_must_be_finite(spark):
    cases = {
        " 0.5": 0.5,
        "25E-2": 0.25,
        "1e-60": 0.0,
        "1e39": None,
        "Infinity": None,
        "1f": None,
    }
    assert_cases(spark, numbers.finite_float, cases)


def test_hours_round_half_away_from_zero(spark):
    cases = {179_999: 0.0, 180_000: 0.1, 1_260_000: 0.4, -900_000: -0.3, 4_140_000: 1.2}
    assert_cases(spark, numbers.hours, cases, "bigint")


def test_clock_time_parses_without_timezone_conversion(spark):
    valid = {
        "2021-03-14T02:30:00-05:00": datetime(2021, 3, 14, 2, 30),
        "2021-12-31 23:59:59.9999999Z": datetime(2021, 12, 31, 23, 59, 59, 999999),
        "2020-02-29": datetime(2020, 2, 29),
        "0001-01-01T00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        "2021-02-29",
        "2021",
        "2021-03-04Z",
        "2021-03-04T10:11",
        "0000-01-01",
        "",
        None,
    ]
    invalid += [
        "2021-03-04T24:00:00",
        "2021-03-04T10:11:12+25:00",
        "2021-03-04T10:11:12Z\n",
    ]
    assert_cases(spark, times.clock_time, valid | dict.fromkeys(invalid))


def test_log_time_is_converted_to_utc(spark):
    valid = {
        "01/Jan/2025:00:10:00 +0100": datetime(2024, 12, 31, 23, 10),
        "09/Mar/2025:02:30:00 -0030": datetime(2025, 3, 9, 3, 0),
    }
    invalid = [
        "30/Feb/2025:00:00:00 +0000",
        "01/Foo/2025:00:00:00 +0000",
        "1/Jan/2025",
        "xa",
        None,
    ]
    assert_cases(spark, times.log_time_utc, valid | dict.fromkeys(invalid))


def test_time_bucket_floors_before_and_after_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
        datetime(1970, 1, 1, 0, 30): 1,
    }
    assert_cases(
        spark, lambda time: times.time_bucket(time, 1800), cases, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            display.duration_text,
            {0: "0:00", 61_999: "1:01", 3_600_000: "60:00", -1: "-1:59"},
        ),
        (
            display.size_label,
            {1023: "1023 B", 1024: "1.0 KB", 1280: "1.3 KB", 2**20: "1.0 MB"},
        ),
        (display.size_label, {2**20 - 1: "1024.0 KB", 2**31: "2048.0 MB"}),
        (
            lambda count: display.format_count(count, "track"),
            {1: "1 track", 2: "2 tracks"},
        ),
    ],
)
def test_display_formats(spark, function, cases):
    assert_cases(spark, function, cases, "bigint")


def test_fixed_point_rounds_exact_float_value(spark):
    cases = {0.125: "0.13", 0.335: "0.34", 0.345: "0.34", -0.001: "0.00"}
    assert_cases(
        spark, lambda value: display.format_fixed_point(value, 2), cases, "float"
    )


def generate_corrupted_json(original: str, count: int) -> list[str]:
    """Return fuzzed copies of a JSON string, each with a few characters deleted or inserted."""
    rng = random.Random(0)
    tokens = [*"{}[],:\"'\\ 0.e-\n", "null", "true", "NaN", "\\u00e9", ""]
    positions = (rng.randrange(len(original) + 1) for _ in range(count))
    return [
        original[:pos] + rng.choice(tokens) + original[pos + rng.randrange(3) :]
        for pos in positions
    ]


def strict_json_loads(source: str, expected_type: type):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(source, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def test_decode_messages_matches_strict_json_parser(spark):
    original = (
        '{"ts":"12","platform":7,"ms_played":15,"x":{"y":["a\\n",1]},"skipped":true}'
    )
    payloads = [
        *generate_corrupted_json(original, 1500),
        '{"ts":1,"ts":"last"}',
        '{"_seal":1,"_error":"x"}',
    ]
    for edge_case in ('{"a":1,"a":2}', "1e999"):
        payloads.append(f'{{"ts":"x","skipped":true,"ms_played":{edge_case}}}')
    payloads.append('{"ts":{"a":1,"a":2},"skipped":[{"a":1,"a":2}],"ms_played":5}')
    python_types = {"string": str, "long": int, "boolean": bool}

    def build_expected_row(payload):
        event = strict_json_loads(payload, dict)
        values = (
            ((event or {}).get(f.name), python_types[f.dataType.typeName()])
            for f in fields
        )
        return (
            payload,
            event is not None,
            *(v if type(v) is py_type else None for v, py_type in values),
        )

    fields = schemas.REPORTED_EVENT
    decoded = decode_messages(create_df(spark, "payload string", zip(payloads)))
    assert rows(decoded) == [
        build_expected_row(payload) for payload in sorted(payloads)
    ]


@pytest.mark.parametrize("elements_of", [array_elements, source_elements])
def test_array_elements_match_strict_json_parser(spark, elements_of):
    sources = generate_corrupted_json(
        '[{"a":null,"b":["c"]},"\\"{}",1.5,null,[],""]', 1000
    )
    sources += generate_corrupted_json("[{},{}]", 300)
    for source, elements in zip(
        sources, evaluate_column_function(spark, elements_of, sources)
    ):
        actual = elements and [json.loads(element) for element in elements]
        assert actual == strict_json_loads(source, list), source
