"""Tests for strict parsing and exact decimal arithmetic on money. All malformed values are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from pyspark.sql import functions as F

from tenderlens.functions import json_text, money, times
from tenderlens.operators.relational import with_json_object
from tests.comparing import assert_rows, collect_rows
from tests.samples import make_df


def assert_parses(spark, parser, expected):
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(input_df.select("text", parser(F.col("text"))))) == expected
    )


def test_read_money_parses_decimals_and_rounds_half_up(spark):
    valid_cases = {
        "1234.5": "1234.50",
        " 12.0 ": "12.00",
        "7e3": "7000.00",
        "+.5": "0.50",
        "5.": "5.00",
        "-1.005": "-1.01",
        "0.004": "0.00",
        "2.24E10": "22400000000.00",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_inputs = [
        "NaN",
        "inf",
        "true",
        "1_000",
        "12d",
        "$1,200",
        "1e16",
        "1e999999999",
        "12\n",
        "١٢",
        ".",
        "",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_parses(spark, money.read_money, expected)


def test_read_number_is_stricter_than_cast(spark):
    assert_parses(
        spark,
        money.read_number,
        {"1e-3": 0.001, "1e16": 1e16} | dict.fromkeys(["NaN", "12d", "0x1p3"]),
    )


def test_read_date_rejects_invalid_dates_and_trailing_text(spark):
    valid_cases = {
        "2026-5-5": date(2026, 5, 5),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "2026-02-30",
        "0000-01-01",
        "2026-05",
        "26-05-05",
        "2026-05-05T00:00:00",
        "2026-05-05\n",
        "",
        None,
    ]
    assert_parses(spark, times.read_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_read_timestamp_defaults_to_utc_without_offset(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30)
    valid_cases = {
        "2026-03-08T02:30:00": dst_gap_timestamp,
        "2026-03-08T02:30:00Z": dst_gap_timestamp,
        "2026-03-08T04:30:00+02:00": dst_gap_timestamp,
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "9999-12-31T23:59:59.999999": datetime.max,
    }
    invalid_inputs = [
        "pending",
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30",
        "2026-03-08T25:00:00",
        None,
    ]
    assert_parses(
        spark, times.read_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_ntz_conversion_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 30, 0, 120_000),
        datetime.min,
        datetime.max,
    ]
    ntz_col = F.col("clock")
    converted_df = make_df(
        spark, [(value,) for value in timestamps], "clock timestamp_ntz"
    ).select(
        times.from_utc_ntz(ntz_col),
        times.to_utc_ntz(times.from_utc_ntz(ntz_col)),
        times.format_iso_timestamp(ntz_col),
    )
    assert_rows(
        converted_df,
        [
            (value, value, value.isoformat(timespec="microseconds"))
            for value in timestamps
        ],
    )


def test_quotients_and_thresholds_match_exact_fractions(spark):
    rng = Random(1)
    counts = [rng.choice([1, 3, 8, 200, 10**12]) for _ in range(300)]
    cases = [
        (rng.randrange(1, count * 10 ** rng.choice([1, 4, 17])), count)
        for count in counts
    ]
    rows = [(Decimal(f"{cents}e-2"), count) for cents, count in cases]
    result_df = make_df(spark, rows, "total decimal(38,2), count bigint").select(
        money.rounded_quotient("total", "count").alias("mean"),
        money.multiple_of_mean("total", "count", 1.25),
    )
    exact_cents = [
        (Fraction(cents, count) + Fraction(1, 2), Fraction(5 * cents, 4 * count))
        for cents, count in cases
    ]
    assert_rows(
        result_df,
        [
            tuple(Decimal(f"{floor(cents)}e-2") for cents in pair)
            for pair in exact_cents
        ],
        ordered=True,
    )


def test_json_parsing_requires_single_complete_object(spark):
    valid_cases = {
        '{"a": "x"}': "x",
        ' {\n"a": 7 }\n': "7",
        '{"a": 1, "a": 2}': "2",
        '{"A": 1}': None,
        "{}": None,
    }
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]',
        "{'a': 1}",
        '[{"a": 1}]',
        "7",
        "null",
    ]
    sentinel_injection = '{"a": 1},{"__end_of_text__": ""}]'
    input_df = make_df(
        spark,
        [
            (text,)
            for text in (
                *valid_cases,
                *invalid_inputs,
                sentinel_injection,
                '"{}"',
                "",
                None,
            )
        ],
        "text string",
    )
    parsed_df = with_json_object(input_df, "object", F.col("text"), "a string").filter(
        "object IS NOT NULL"
    )
    assert_rows(parsed_df.select("text", "object.a"), valid_cases.items())


def test_json_parsing_preserves_numeric_literals(spark):
    literals = ["12345678.0", "1.50", "99999999999999.99", "1e400", "-1E-400", "-0"]
    expected = {f'{{"b": 1.0, "a" :\n{literal}}}': literal for literal in literals}
    expected |= {'{"a": "\\"a\\": 1.50"}': '"a": 1.50'}
    expected |= {
        f'{{"a": {invalid_literal}}}': None
        for invalid_literal in ("01", "1.", "1.5.5", "-", "1e")
    }
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    parsed_df = with_json_object(
        input_df, "object", F.col("text"), "a string", exact=["a"]
    )
    assert_rows(parsed_df.select("text", "object.a"), expected.items())


def test_add_fields_preserves_original_json_text(spark):
    json_strings = [
        '{"a": 1.50, "é": {"b": "}"}}',
        '{"tag": "old"} \r\n',
        " { } ",
        "{}",
    ]
    tag_struct = F.struct(F.lit("new").alias("tag"))
    input_df = make_df(spark, [(text,) for text in json_strings], "text string")
    for text, tagged_text in input_df.select(
        "text", json_text.add_fields(F.col("text"), tag_struct)
    ).collect():
        assert tagged_text.startswith(text.rstrip()[:-1])
        assert json.loads(tagged_text) == json.loads(text) | {"tag": "new"}
