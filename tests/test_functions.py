"""Test number, timestamp and JSON parsing. All malformed inputs are synthetic."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ledgerwake.functions import json_text, numbers, times
from ledgerwake.operators.frames import create_literal_df


@pytest.fixture(
    params=[("UTC", True), ("America/New_York", False)], ids=["utc-ansi", "ny-lenient"]
)
def check(request, spark):
    """Assert that an expression over column ``x`` maps each input to its expected value."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param[0])
    session.conf.set("spark.sql.ansi.enabled", request.param[1])

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        df = create_literal_df(session, [{"x": x} for x in cases], f"x {input_type}")
        results = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_to_integer_accepts_only_strict_64_bit_integers(check):
    invalid = ["", " 1", "1\n", "1.0", "1e3", "n/a", "١", str(2**63), None]
    valid = {"3000000000": 3_000_000_000, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1}
    check(numbers.to_integer("x"), valid | dict.fromkeys(invalid))


def test_to_double_accepts_only_finite_decimals(check):
    invalid = ["", "NaN", "Infinity", "1e999", "1f", "0x1p3", "1,000.5", ".", None]
    valid = {"-12.5": -12.5, "1.0E12": 1e12, ".5": 0.5, "3": 3.0}
    check(numbers.to_double("x"), valid | dict.fromkeys(invalid))


def test_money_rounds_half_up_to_cents_and_is_null_on_overflow(check):
    max_amount = Decimal("999999999999.99")
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "999999999999.994": max_amount,
        "999999999999.995": None,
        "1e-999999999": Decimal(0),
        "1e99999999999": None,
        "ten": None,
    }
    check(numbers.parse_money("x"), cases)
    check(
        numbers.to_money("x"),
        {1.005: Decimal("1.01"), 1e12: None, 1e300: None},
        "double",
    )


def test_parse_timestamp_accepts_all_epoch_units_and_iso_strings(check):
    new_year = datetime(2026, 1, 1)
    with_micros = new_year.replace(microsecond=123456)
    valid = {
        "1767225600": new_year,
        "1767225600123": new_year.replace(microsecond=123000),
        "1767225600123456": with_micros,
        "1767225600123456999": with_micros,
        "31535999999": datetime(2969, 5, 2, 23, 59, 59),
        "31536000000": datetime(1971, 1, 1),
        "31536000000000": datetime(1971, 1, 1),
        "31536000000000000": datetime(1971, 1, 1),
        "10000000000000000000": datetime(2286, 11, 20, 17, 46, 40),
        "2026-01-01T00:00:00.123456": with_micros,
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "2026-02-30 00:00:00",
        "2026-01-01",
        "2026-01-01T00:00:00Z",
        "-5",
        "9" * 40,
        "",
    ]
    invalid += ["0000-01-01 00:00:00", "2026-01-01 24:00:00"]
    check(times.parse_timestamp("x"), valid | dict.fromkeys(invalid))


def test_epoch_ms_conversions_ignore_session_time_zone(check):
    from_ms = {
        1767225600123: datetime(2026, 1, 1, 0, 0, 0, 123000),
        2**63 - 1: None,
        None: None,
    }
    check(times.from_epoch_ms("x"), from_ms, "bigint")
    to_ms = {"2026-03-08T02:30:00.0009": 1772937000000, "1969-12-31T23:59:59.9999": -1}
    check(times.epoch_ms("x"), to_ms, "timestamp_ntz")


def test_parse_instant_normalizes_to_utc(check):
    noon = datetime(2026, 1, 1, 12)
    iso_strings = [
        "2026-01-01T12:00:00Z",
        "2026-01-01T06:30:00-05:30",
        "2026-01-01T12:00:00",
    ]
    check(times.parse_instant("x"), dict.fromkeys(iso_strings, noon) | {"today": None})


def test_to_epoch_ms_converts_timezone_aware_datetimes():
    assert (
        times.to_epoch_ms(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )


def test_parse_object_requires_single_complete_json_object(check):
    invalid = [
        '{"a": 1} junk',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{}',
        '{"a": 1}]',
        '{"a": NaN}',
    ]
    invalid += ["{'a': 1}", '{"a": "cut', '[{"a": 1}]', "null", '""', "", None]
    invalid += ['{"a": 1},{"a": 2}]', '{"a": 1},null]']
    valid = {
        "{}": (None,),
        ' {"A": 1, "b": {"a": 2}} ': (None,),
        '{"a": [1, 2]}': ("[1,2]",),
    }
    check(json_text.parse_object("x", ["a"]), valid | dict.fromkeys(invalid))


def test_parse_members_distinguishes_null_from_missing(check):
    check(
        json_text.parse_members("x"), {'{"a": null}': {"a": None}, "{}": {}, "[]": None}
    )


def test_build_json_object_preserves_nulls_and_escapes_strings(check):
    json_col = json_text.build_json_object(
        a=json_text.to_json_value(col("x")), n=lit(1)
    )
    check(
        json_col,
        {'say "é"\n': '{"a":"say \\"é\\"\\n","n":1}', None: '{"a":null,"n":1}'},
    )


def test_extract_member_json_preserves_source_text(spark):
    nested_array = "[" * 40 + "]" * 40
    cases = {
        '{"a": { "x" : 1e999, "y": 1.10 } }': '{ "x" : 1e999, "y": 1.10 }',
        r'{"b": {"a": 1}, "c": "\"a\": 2}", "a": "é\\"}': r'"é\\"',
        '{"a": 1, "a":\n12345678901234567.89}': "12345678901234567.89",
        r'{"\u0061": "x"}': '"x"',
        f'{{"a": {nested_array}}}': nested_array,
        '{"a": null}': None,
        "{}": None,
    }
    df = create_literal_df(spark, [{"x": x} for x in cases], "x string")
    parsed_df = df.withColumn("parsed", json_text.parse_object("x", ["a"]))
    assert (
        dict(
            parsed_df.select(
                "x", json_text.extract_member_json("x", "parsed", "a")
            ).collect()
        )
        == cases
    )


def test_canonical_json_matches_only_for_equivalent_values(spark):
    equivalent = [
        '{"a":100,"b":"é"}',
        r'{ "b": "\u00e9", "a": 1e2 }',
        '{"b":"é","a":100.00}',
    ]
    different = [
        '{"a":"100","b":"é"}',
        '{"a":10,"b":"é"}',
        '{"a":100.00000000000000001,"b":"é"}',
    ]
    df = create_literal_df(
        spark, [{"x": x} for x in equivalent + different], "x string"
    )
    canonical = [text for (text,) in df.select(json_text.canonical_json("x")).collect()]
    assert [text == canonical[0] for text in canonical] == [True] * 3 + [False] * 3
