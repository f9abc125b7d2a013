import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, from_json, lit

from parcelhouse.functions import periods, text, times
from parcelhouse.functions.json_text import (
    TEXT_FIELDS,
    quote_decimals,
    with_json_object,
)
from tests.support import settings


def apply_to_values(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column_fn("value")).collect())


def test_valid_time_enforces_timestamp_format_and_range(spark):
    valid = [
        "2024-02-29 23:59:59",
        "1900-01-01 00:00:00",
        "2099-12-31 00:00:00",
        "2024-03-10 02:30:00",
    ]
    invalid = [
        *[
            "2023-02-29 00:00:00",
            "0000-00-00 00:00:00",
            "1899-12-31 23:59:59",
            "2100-01-01 00:00:00",
        ],
        *[
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "2024-01-01T00:00:00",
            "2024-1-1 00:00:00",
        ],
        *[
            "2024-01-01 00:00:00\n",
            " 2024-01-01 00:00:00",
            "2024-01-01",
            "2023/6/2 9:05",
            "",
            None,
        ],
    ]
    expected = {
        **{value: datetime.fromisoformat(value) for value in valid},
        **dict.fromkeys(invalid),
    }
    assert apply_to_values(spark, times.valid_time, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Shanghai"])
def test_timestamp_formats_parse_to_same_instant_in_any_session_timezone(spark, zone):
    values_by_format = {
        "standard": "2023-03-12 02:05:00",
        "slashed": "2023/3/12 2:05",
        "worded": "Sun Mar 12 02:05:00 CST 2023",
        "epoch": "1678557900",
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_cols = [
            times.FORMS[format_name](lit(value))
            for format_name, value in values_by_format.items()
        ]
        actual = (
            spark.range(1)
            .select(
                *map(times.time_text, parsed_cols),
                *map(times.epoch_seconds, parsed_cols),
            )
            .first()
        )
    assert (
        list(actual)
        == [values_by_format["standard"]] * 4 + [int(values_by_format["epoch"])] * 4
    )


@pytest.mark.parametrize(
    ("start", "end", "whole_days", "calendar_days", "same_week"),
    [
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00", 0, 1, True),
        ("2024-01-03 01:00:00", "2024-01-01 23:00:00", -1, -2, True),
        ("2020-12-28 00:00:00", "2021-01-03 23:59:59", 6, 6, True),
        ("2024-03-09 12:00:00", "2024-03-11 12:00:00", 2, 2, False),
    ],
)
def test_timestamp_differences(spark, start, end, whole_days, calendar_days, same_week):
    timestamps = [times.valid_time(lit(value)) for value in (start, end)]
    result_cols = (
        times.whole_days_between(*timestamps),
        times.calendar_days_between(*timestamps),
        periods.same_week(*timestamps),
    )
    assert tuple(spark.range(1).select(*result_cols).first()) == (
        whole_days,
        calendar_days,
        same_week,
    )


@pytest.mark.parametrize(
    ("day", "unit", "offset", "first", "last"),
    [
        ("2024-03-31", "month", -1, "2024-02-01", "2024-02-29"),
        ("2024-01-01", "week", -1, "2023-12-25", "2023-12-31"),
        ("2023-12-31", "week", 0, "2023-12-25", "2023-12-31"),
        ("2024-05-31", "quarter", 0, "2024-04-01", "2024-06-30"),
        ("2024-12-31", "day", 1, "2025-01-01", "2025-01-01"),
    ],
)
def test_period_bounds(spark, day, unit, offset, first, last):
    bounds = [
        bound_fn(lit(day), unit, offset)
        for bound_fn in (periods.period_start, periods.period_end)
    ]
    assert list(map(str, spark.range(1).select(*bounds).first())) == [first, last]


def test_date_sequence_with_step(spark):
    dates_col = periods.date_sequence(lit("2024-02-26"), lit("2024-03-04"), step=3)
    assert spark.range(1).select(dates_col).first()[0] == [
        date(2024, 2, 26),
        date(2024, 2, 29),
        date(2024, 3, 3),
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                "7": 7,
                "-07": -7,
                "2147483648": None,
                "7.0": None,
                " 7": None,
                "７": None,
                "": None,
            },
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e3": None, "n/a": None},
        ),
        (
            "double",
            {
                "7": 7.0,
                "-0.5": -0.5,
                "1.5E3": 1500.0,
                "1e999": None,
                "NaN": None,
                "1d": None,
            },
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_values(spark, data_type, expected):
    assert (
        apply_to_values(
            spark,
            lambda col_name: expr(text.safe_cast_sql(col_name, data_type)),
            expected,
        )
        == expected
    )


def test_whole_part_truncates_toward_zero(spark):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "12t": None,
        "-": None,
        "2147483648": None,
        None: None,
    }
    assert apply_to_values(spark, text.whole_part, expected) == expected


def test_words_splits_on_ascii_whitespace_only(spark):
    expected = {
        "\x01 a\tB\x0bc　d \x02": ["a", "B", "c　d"],
        " \n": [],
        "a\x01 b": ["a\x01", "b"],
    }
    assert apply_to_values(spark, text.words, expected) == expected


def test_quote_decimals_preserves_number_formatting_and_strings(spark):
    document = (
        r'{"a": 12.50, "b":1e3,"c":-7,"d":"\":1.50,","e":":2.0}","f":100000000.10}'
    )
    actual = apply_to_values(
        spark,
        lambda col_name: from_json(quote_decimals(col_name), TEXT_FIELDS),
        [document],
    )
    assert actual[document] == json.loads(document, parse_float=str, parse_int=str)


def test_json_object_validation_matches_python_parser(spark):
    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    # Fuzz the parser with thousands of deliberately corrupted variants of one synthetic message.
    valid_json = '{"table":"a\\"b","skip":[1,{"x":null}],"after":{"id":-1.5e3,"ok":true},"id":12,"data":[{"k":"v"}]}'
    rng = random.Random(3)
    candidates = {
        valid_json[start:end]
        for start in range(len(valid_json))
        for end in range(start, len(valid_json) + 1)
    }
    for _ in range(4000):
        index = rng.randrange(len(valid_json) + 1)
        candidates.add(
            valid_json[:index]
            + rng.choice(["", *"{}[]\",:'0x \t\\"])
            + valid_json[index + rng.randrange(2) :]
        )
    df = spark.createDataFrame(
        [(candidate,) for candidate in candidates], "value string"
    )
    schema_ddl = f"table string, after {TEXT_FIELDS}, id bigint, data array<string>"
    for json_col in (col("value"), quote_decimals("value")):
        valid_df = with_json_object(df, "found", json_col, schema_ddl).where(
            "found IS NOT NULL"
        )
        assert {row.value for row in valid_df.collect()} == set(
            filter(is_json_object, candidates)
        )
