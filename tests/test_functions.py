from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from holdfast.functions import bands, dates, display, numbers, text
from holdfast.operators.frames import create_local_frame
from tests.support import collect_rows


@pytest.fixture(scope="module", params=["ansi-utc", "legacy-pacific"])
def session(spark, request):
    new_session = spark.newSession()
    if request.param == "legacy-pacific":
        new_session.conf.set("spark.sql.ansi.enabled", "false")
        new_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return new_session


def check(session, function, cases: dict, data_type: str = "string"):
    df = create_local_frame(session, zip(cases), f"value {data_type}")
    results = collect_rows(df.select(function(F.col("value")).alias("result")))
    assert dict(zip(cases, [row["result"] for row in results])) == cases


def test_null_markers_are_case_sensitive_and_ignore_only_surrounding_spaces(session):
    null_cases = dict.fromkeys([None, "", "  ", "n/a", " N/A ", "NA", "null", "None"])
    unchanged = {"NULL": "NULL", "none": "none", "\tNA": "\tNA", "NaN": "NaN"}
    check(
        session,
        lambda _: text.blank_to_null("value"),
        null_cases | unchanged | {" a ": " a "},
    )
    check(
        session,
        lambda _: text.strip_to_null("value"),
        null_cases | unchanged | {" a ": "a"},
    )


def test_parse_number_accepts_only_finite_ascii_decimals(session):
    valid = {
        "12": 12.0,
        "-0.5": -0.5,
        "+.5": 0.5,
        "3.": 3.0,
        "5e-04": 0.0005,
        "1E3": 1000.0,
    }
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "$5",
        "1,5",
        "5\n",
        "١٢",
        "-",
        None,
    ]
    check(session, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_int_rounds_half_away_from_zero_and_returns_null_on_overflow(session):
    rounded = {
        "12": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "0.49999999999999994": 0,
        "1e2": 100,
    }
    boundaries = {"2147483647.4": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(["2147483647.5", "99999999999", "1e999", "12 seats", "\t1"])
    check(session, numbers.parse_int, rounded | boundaries | invalid)


def test_parse_money_keeps_only_digits_decimal_points_and_minus_signs(session):
    amounts = {"$1,204.50": 1204.5, "USD 80.00": 80.0, "-$9.99": -9.99, "1e3": 13.0}
    check(
        session,
        numbers.parse_money,
        amounts | dict.fromkeys(["tbd", "100-200", "1.204.50"]),
    )


def test_percentages_are_rescaled_once(session):
    check(
        session,
        numbers.rescale_percent,
        {1.0: 1.0, 50.0: 0.5, 250.0: 2.5, None: None},
        "double",
    )


def test_parse_date_accepts_only_supported_formats(session):
    valid = dict.fromkeys(
        ["2023-08-01", "2023-08-01 23:59:59", "01/08/2023"], date(2023, 8, 1)
    )
    invalid_dates = [
        "08/13/2023",
        "1/8/2023",
        "2023-8-1",
        "2023-02-29",
        "2023-08",
        "0000-01-01",
        "never",
    ]
    invalid_times = ["2023-08-01 24:00:00", "2023-08-01T10:00:00", "2023-08-01 10:00"]
    check(
        session, dates.parse_date, valid | dict.fromkeys(invalid_dates + invalid_times)
    )


def test_parse_timestamp_uses_utc_regardless_of_session_time_zone(session):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "29/02/2024": datetime(2024, 2, 29),
        "2024-02-30 01:00:00": None,
    }
    check(session, dates.parse_timestamp, cases)


def test_calendar_months_between_ignores_day_of_month(session):
    cases = {
        date(2024, 2, 1): 1,
        date(2024, 1, 1): 0,
        date(2022, 12, 31): -13,
        None: None,
    }
    check(
        session,
        lambda col: dates.calendar_months_between(col, F.lit(date(2024, 1, 31))),
        cases,
        "date",
    )


def test_month_index_round_trips_to_month_start(session):
    cases = {date(1969, 12, 31): date(1969, 12, 1), date(2024, 2, 29): date(2024, 2, 1)}
    check(
        session,
        lambda col: dates.month_from_index(dates.month_index(col)),
        cases,
        "date",
    )


def test_bucketize_uses_right_closed_intervals(session):
    cases = {0.0: None, 0.1: "low", 1.0: "low", 1.1: "high", None: None}
    check(
        session,
        lambda value: bands.bucketize(value, [0, 1], [None, "low", "high"]),
        cases,
        "double",
    )
    with pytest.raises(ValueError, match="labels"):
        bands.bucketize(F.lit(1), [0, 1], ["low", "high"])


def test_ordinal_encode_returns_null_for_unknown_labels(session):
    cases = {"a": 1, "b": 2, "c": None, None: None}
    check(session, lambda label: bands.ordinal_encode(label, ["a", "b"]), cases)


def test_format_metric_rounds_half_to_even(session):
    currency_cases = {1234.5: "$1,234", 1235.5: "$1,236", -7.0: "$-7", None: None}
    check(
        session,
        lambda number: display.format_metric(number, "USD"),
        currency_cases,
        "double",
    )
    percent_cases = {
        0.0: "+0.0%",
        -0.04: "-0.0%",
        40.25: "+40.2%",
        -1234.56: "-1,234.6%",
    }
    check(
        session,
        lambda number: display.format_metric(number, "%", 1, True),
        percent_cases,
        "double",
    )


def test_parses_formatted_metrics(session):
    cases = {
        "$1,234 (Mar 2024)": 1234.0,
        "-7.5%": -7.5,
        "+0.0%": 0.0,
        "$-7": -7.0,
        "n/a": None,
    }
    check(session, display.parse_figure, cases)
