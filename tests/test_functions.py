"""Tests for column expressions against hand-computed values."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from adrank.functions import dates, draws, scores, text
from tests.support import INF, settings


def evaluate(spark, expression, inputs, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, cases, schema="value string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_ctr(spark):
    cases = {(1, 0): INF, (2, 1): 2.0, (1, 2): 0.5, (0, 3): 0.0, (0, 0): None}
    assert_maps(spark, scores.ctr(), cases, "click long, impression long")


def test_wilson_lower_bound_favors_larger_samples(spark):
    bound = scores.wilson_lower_bound(col("hits"), col("trials"))
    values = evaluate(
        spark, bound, [(0, 7), (1, 1), (50, 100)], "hits long, trials long"
    )
    assert values == [
        0.0,
        pytest.approx(0.206543, abs=1e-6),
        pytest.approx(0.403830, abs=1e-6),
    ]


def test_format_slot_fraction(spark):
    cases = {
        1: "0.05",
        3: "0.15",
        10: "0.50",
        20: "1.00",
        41: "2.05",
        10**12: "50000000000.00",
    }
    assert_maps(spark, scores.format_slot_fraction(col("value")), cases, "value long")
    assert_maps(
        spark, scores.format_slot_fraction(col("value"), 8), {1: "0.13"}, "value long"
    )


def test_try_parse_date_accepts_only_year_month_day(spark):
    # Synthetic, intentionally invalid dates.
    invalid = [
        "2024-06-31",
        "2023-02-29",
        "01/06/2024",
        "2024-06-01 10:00",
        "2024-06",
        "NaT",
    ]
    invalid += [
        " 2024-06-01",
        "2024-06-01\n",
        "24-6-1",
        "0000-01-01",
        "2024-006-01",
        "",
        None,
    ]
    cases = {"2024-6-1": date(2024, 6, 1), "2024-02-29": date(2024, 2, 29)}
    assert_maps(
        spark, dates.try_parse_date(col("value")), {**cases, **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_raises_on_invalid_date(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, dates.parse_date(col("value")), {None: None})
        with pytest.raises(Exception, match="not a year-month-day date: 2024-02-30"):
            evaluate(
                spark, dates.parse_date(col("value")), ["2024-02-30"], "value string"
            )


def test_calendar_helpers(spark):
    sunday = date(2024, 5, 5)
    monday = date(2024, 5, 6)
    day = col("value")
    week_starts = {sunday: date(2024, 4, 29), monday: monday}
    assert_maps(spark, dates.week_start(day), week_starts, "value date")
    assert_maps(spark, dates.format_date(day), {sunday: "2024-05-05"}, "value date")
    assert_maps(
        spark,
        dates.scheduled_load_time(day),
        {sunday: datetime(2024, 5, 6, 16)},
        "value date",
    )


def test_minutes_between_ignores_session_timezone_dst(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4, 0, 59, 999_999)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        minutes = dates.minutes_between(
            dates.timestamp_ntz_literal(start), dates.timestamp_ntz_literal(end)
        )
        assert spark.range(1).select(minutes).first()[0] == 180


def test_parse_csv_line(spark):
    # The last five lines have intentionally malformed quoting.
    cases = {
        "a,,c,": ["a", "", "c", ""],
        ' a\\,"b,""c""",""': [" a\\", 'b,"c"', ""],
        '""""': ['"'],
        '"a,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",b': None,
        '"a\\"",b': None,
    }
    assert_maps(spark, text.parse_csv_line(col("value")), cases)


def test_parse_csv_line_handles_very_long_lines(spark):
    lines = ['"' + 'x""' * 100_000 + '",y', '"a",' * 100_000 + "z"]
    field_counts = evaluate(
        spark, size(text.parse_csv_line(col("value"))), lines, "value string"
    )
    assert field_counts == [2, 100_001]


def test_normalize_id_only_trims_spaces_and_uppercases_ascii(spark):
    assert_maps(
        spark, text.normalize_id(col("value")), {"  aé b ": "Aé B", "\tß": "\tß"}
    )


@pytest.mark.parametrize("shape", [1, 2.5, 5000])
def test_sample_gamma_has_expected_mean_and_variance(spark, shape):
    sample_col = draws.sample_gamma(draws.random_key(3, "test", "id"), lit(shape))
    values = spark.range(40_000).select(sample_col).toArrow().column(0).to_numpy()
    assert values.min() > 0
    assert np.mean(values) == pytest.approx(shape, rel=0.02)
    assert np.var(values) == pytest.approx(shape, rel=0.05)
