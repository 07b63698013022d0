"""Tests for column expressions against Python date arithmetic and hand-picked edge cases."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from recallyard.functions import calendar, text, times
from recallyard.functions.payload import decode_payload, encode_payload
from recallyard.settings import HOLIDAYS
from tests.support import day, make_df, utc_timestamp, settings, values


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(values(df.withColumn("result", function(col("value")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "reader, readable, unreadable",
    [
        (
            text.strict_date,
            {
                value: day(value)
                for value in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
            },
            [
                "",
                "2023-02-29",
                "2024-3-01",
                "2024-03",
                "0000-01-01",
                "2024-03-01\n",
                "2024-03-01 x",
            ],
        ),
        (
            text.strict_time,
            {
                value: utc_timestamp(value)
                for value in ("2024-03-10T02:30:00", "0001-01-01T00:00:01")
            },
            [
                "2024-03-10",
                "2024-03-10 02:30:00",
                "2024-03-10T24:00:00",
                "2024-03-10T02:30:00Z",
            ],
        ),
        (
            text.strict_number,
            {value: value for value in ("0", "-12.5", "999999999999.999999999")},
            [
                "",
                "12,50",
                "+1",
                "1e3",
                ".5",
                "1.",
                "1234567890123",
                "0.1234567890",
                "١٢",
            ],
        ),
        (
            text.date_in_name,
            {"a_20240229.csv": day("2024-02-29"), "v2_202401020915": day("2024-01-02")},
            ["a.csv", "a_2024010.csv", "a_20241345_20240101.csv"],
        ),
    ],
    ids=["date", "time", "number", "file date"],
)
def test_strict_parsers_accept_only_exact_format(
    spark, ansi, reader, readable, unreadable
):
    expected = readable | dict.fromkeys([None, *unreadable])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, reader, expected) == expected


@pytest.mark.parametrize(
    "function, wanted",
    [
        (
            text.has_content,
            {None: False, "": False, " \t\xa0\u2003\x85": False, " x": True},
        ),
        (text.tidy_id, {"  ab1 ": "AB1", "\tßé": "\tßé", None: None}),
        # The phone numbers and email addresses are synthetic.
        (text.phone_key, {"+9 (000) 00-1": "9000001", "12-34-56": None}),
        (text.email_key, {" Aé@X.example ": "aé@x.example", "É@": "É@", "none": None}),
    ],
    ids=["content", "id", "phone", "email"],
)
def test_text_validation_and_normalisation(spark, function, wanted):
    assert apply_column_function(spark, function, wanted) == wanted


@pytest.mark.parametrize("holidays", [HOLIDAYS, (), ((7, 4), (7, 4), (12, 31))])
def test_working_days_match_brute_force_count(spark, holidays):
    rng = random.Random(5)
    starts = [
        date.fromordinal(rng.randint(40, date.max.toordinal() - 2000))
        for _ in range(300)
    ]
    spans = [(start, start + timedelta(rng.randint(-30, 1500))) for start in starts]
    spans += [
        (day("2024-01-05"), day("2024-01-08")),
        (day("1599-12-20"), day("2400-01-05")),
    ]

    def count_working_days(start, end):
        days = (start + timedelta(offset + 1) for offset in range((end - start).days))
        return sum(d.weekday() < 5 and (d.month, d.day) not in holidays for d in days)

    working_days = calendar.working_days_between(col("start"), col("end"), holidays)
    df = make_df(spark, "start date, end date", [*spans, (date.min, None)])
    expected = [
        (date.min, None, None),
        *sorted((*span, count_working_days(*span)) for span in spans),
    ]
    assert values(df.withColumn("days", working_days)) == expected


@pytest.mark.parametrize(
    "first_month, on, wanted",
    [
        (4, "2024-03-31", (2024, 4, 12)),
        (4, "2024-04-01", (2025, 1, 1)),
        (1, "2024-12-31", (2024, 4, 12)),
        (12, "2024-12-01", (2025, 1, 1)),
    ],
)
def test_fiscal_year_is_labelled_by_end_year(spark, first_month, on, wanted):
    functions = (calendar.fiscal_year, calendar.fiscal_quarter, calendar.fiscal_month)
    columns = [
        func(lit(day(on)), first_month).alias(func.__name__) for func in functions
    ]
    assert values(spark.range(1), *columns) == [wanted]


def test_is_business_day_is_callable_from_sql(spark):
    calendar.register_sql_functions(spark)
    values_clause = "VALUES (DATE '2024-12-25'), (DATE '2024-12-28'), (NULL)"
    flags_df = spark.sql(
        f"SELECT col1, is_business_day(col1) AS flag FROM {values_clause}"
    )
    assert [flag for _, flag in values(flags_df)] == [None, True, False]


def test_utc_day_ignores_session_timezone_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        utc_timestamp("2024-01-01T00:30:00"),
        utc_timestamp("1969-12-31T23:59:59.999999"),
    ]
    assert apply_column_function(spark, times.utc_day, timestamps, "timestamp") == {
        t: t.date() for t in timestamps
    }


def test_payload_round_trip_distinguishes_null_from_empty_string(spark):
    df = make_df(
        spark, "a string, b string", [(None, ""), ('"\\\n\0😀', None), (None, None)]
    )
    decoded_df = df.select(
        decode_payload(encode_payload(["a", "b"]), ["a", "b"]).alias("row")
    )
    assert values(decoded_df.filter("row IS NOT NULL"), "row.*") == values(df)


def test_malformed_payloads_decode_to_null(spark):
    # Synthetic, deliberately malformed payloads.
    malformed = [
        None,
        b"",
        b"null",
        b'{"a":"x"',
        b'{"a":"x"}}',
        b'{"a":"x"}{}',
        b'[{"a":"x"}]',
    ]
    malformed += [b"{'a':'x'}", b'{"a":"x",}', b'{"a":"\xff"}', b'"text"']
    malformed += [
        b'{"a":"x"},"b":1',
        b'{"a":"x"},"complete":true} junk',
        b'{"a":"x"}]',
        b"{},{}",
    ]
    is_null = apply_column_function(
        spark, lambda raw: decode_payload(raw, ["a"]).isNull(), malformed, "binary"
    )
    assert is_null == dict.fromkeys(malformed, True)
