"""Test column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from offblock import domain
from offblock.functions import chance, labels, numbers, text, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression returns the expected value for each case, with ANSI mode on and off."""

    def assert_cases(
        expression, types: str, cases: dict, tolerance: float | None = None
    ):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types.split())
        )
        df = spark.createDataFrame(inputs, schema)
        actual = [
            row[0] for row in df.select(expression(*map(col, df.columns))).collect()
        ]
        expected = list(cases.values())
        assert actual == (
            pytest.approx(expected, abs=tolerance) if tolerance else expected
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_only_plain_decimals(check):
    invalid_inputs = [
        "45s",
        "T",
        "nan",
        "Infinity",
        "1e3",
        "5d",
        "",
        ".",
        "-",
        "1.2.3",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    valid_cases = {"12.70": 12.7, " -3 ": -3.0, "+.5": 0.5, "5.": 5.0}
    check(numbers.plain_decimal, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_flags_are_stripped(check):
    check(
        numbers.without_flags,
        "string",
        {"+0.03": "0.03", "-0.01s": "-0.01", None: None},
    )


def test_integer_conversion_truncates_toward_zero(check):
    cases = {
        12.7: 12,
        -12.7: -12,
        2147483647.9: 2147483647,
        2147483648.0: None,
        math.nan: None,
    }
    check(numbers.whole_number, "double", cases)


def test_date_parsing_is_strict(check):
    invalid_inputs = [
        "2019-02-29",
        "2019-1-1",
        " 2019-01-01",
        "2019-01-01\n",
        "2019-01-01T00",
        "0000-01-01",
        None,
    ]
    check(
        times.strict_date,
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_parses_unpadded_hhmm_times(check):
    def format_day_and_time(hhmm):
        return (
            times.make_local_timestamp(lit(date(2021, 3, 14)), hhmm)
            .cast("string")
            .substr(9, 8)
        )

    valid_cases = {
        5: "14 00:05",
        45: "14 00:45",
        230: "14 02:30",
        1745: "14 17:45",
        2400: "15 00:00",
    }
    check(
        format_day_and_time, "int", valid_cases | dict.fromkeys([1275, 2401, -1, None])
    )


def test_dst_transitions_use_the_earlier_offset(check):
    def to_utc_hours(local_time, zone):
        instant = times.to_utc(
            times.parse_local_timestamp(local_time), times.valid_timezone_or_null(zone)
        )
        return unix_seconds(instant) % times.DAY / times.HOUR

    cases = {
        ("2021-03-14T02:30:00", "America/New_York"): 7.5,
        ("2021-11-07T01:30:00", "America/New_York"): 5.5,
        ("2021-11-07T02:00:00", "America/New_York"): 7.0,
        ("2021-11-07T06:00:00", "Asia/Kolkata"): 0.5,
        ("2021-11-07T24:00:00", "Asia/Kolkata"): None,
        ("2021-11-07T06:00:00", "Mars/Olympus"): None,
        ("2021-11-07T06:00:00", ""): None,
    }
    check(to_utc_hours, "string string", cases)


def test_hours_are_floored_in_utc(check):
    def get_previous_hour(epoch_seconds):
        return unix_seconds(times.utc_hour(timestamp_seconds(epoch_seconds), -1))

    check(get_previous_hour, "long", {37200: 32400, 3600: 0, -1: -7200, None: None})


def test_pandemic_phase_start_dates_are_inclusive(check):
    cases = {
        "2020-01-16": 0,
        "2020-01-17": 1,
        "2020-03-15": 4,
        "2020-08-06": 3,
        "2021-04-02": 2,
        None: None,
    }
    check(
        lambda day: labels.step_function(day.cast("date"), 0, domain.PANDEMIC_PHASES),
        "string",
        cases,
    )


def test_cancellation_takes_precedence_over_delay(check):
    def compute_label(minutes, cancelled):
        return labels.outcome_label(
            labels.flag(minutes >= domain.DELAY_MINUTES), cancelled
        )

    check(
        compute_label,
        "int int",
        {(14, 0): 0, (15, 0): 1, (None, 1): 2, (40, 1): 2, (None, 0): 0},
    )


def test_parses_sky_condition_layers(check):
    sky = "SCT:04 130 SCT:04 180 BKN:07 220"
    check(
        lambda value: text.count_token(value, "SCT"),
        "string",
        {sky: 2, "sct": 0, "": 0, None: None},
    )
    check(lambda value: text.count_token(value, "VV"), "string", {"VVV": 1, "éVVVV": 2})
    check(
        lambda value: text.token_flag(value, ["SKC", "CLR"]),
        "string",
        {"CLR:00": 1, sky: 0, None: 0},
    )
    heights = {
        sky: 130,
        "SCT:04s 25 SCT:4 70s": 70,
        "SCT:04 12345": 123,
        "SCT:04": None,
        None: None,
    }
    check(lambda value: text.extract_layer_height(value, "SCT"), "string", heights)


def test_chi_square_tail_matches_reference_values(check):
    cases = {
        (3.841458820694124, 1): 0.05,
        (9.21034037197618, 2): 0.01,
        (4.351460191095526, 5): 0.5,
        (124.34211340400407, 100): 0.05,
        (1074.679448803441, 1000): 0.05,
        (1e-9, 3): 1.0,
        (1e9, 387): 0.0,
        (0.0, 4): 1.0,
        (0.0, 0): 1.0,
    }
    check(chance.chi_square_tail, "double int", cases, tolerance=1e-9)
