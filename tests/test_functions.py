"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
)

from depotlens.functions.csv_text import split_record
from depotlens.functions.numbers import finite_or_null, parse_decimal, parse_zip
from depotlens.functions.sizing import (
    DEFAULT_POLICY,
    GROWTH_WEIGHTS,
    cluster_count,
    growth_factor,
    projected_customers,
)
from depotlens.functions.statistics import count_slope, pearson, trend_label
from depotlens.functions.times import (
    elapsed_days,
    format_year_month,
    parse_time,
    time_fault,
    format_timestamp,
)
from depotlens.operators.frames import literal_frame
from depotlens.operators.regression import fit_weighted_regression


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input (a value or tuple) to its expected result."""

    def assert_expression(expression, schema: str, expected: dict) -> None:
        df = literal_frame(
            spark,
            [key if isinstance(key, tuple) else (key,) for key in expected],
            schema,
        )
        results = df.select(expression(*map(col, df.columns))).collect()
        assert {
            key: result for key, (result,) in zip(expected, results, strict=True)
        } == expected

    return assert_expression


def test_timestamp_validation_requires_valid_value_and_exact_format(check):
    expected_errors = {
        None: None,
        "2020-02-29 23:59:59": None,
        "0001-01-01 00:00:00": None,
        "": "empty",
        "2019-02-29 00:00:00": "impossible",
        "0000-01-01 00:00:00": "impossible",
        "2019-01-01 24:00:00": "impossible",
        "2019-01-01 23:59:60": "impossible",
        "2019-01-01": "layout",
        "2019-01-01T10:00:00": "layout",
        "2019-01-01 10:00:00\n": "layout",
        "٢٠١٩-01-01 10:00:00": "layout",
    }
    check(time_fault, "text string", expected_errors)


def test_timestamp_in_session_dst_gap_is_preserved(check):
    dst_gap_time = "2018-11-04 00:30:00"
    check(parse_time, "text string", {dst_gap_time: datetime(2018, 11, 4, 0, 30)})
    check(
        lambda text: format_timestamp(parse_time(text)),
        "text string",
        {dst_gap_time: dst_gap_time, "junk": None},
    )
    check(
        lambda text: format_year_month(parse_time(text)),
        "text string",
        {"0987-12-31 23:59:59": "0987-12"},
    )


def test_elapsed_days_are_floored(check):
    expected_days = {
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00"): 0,
        ("2018-01-01 10:00:00", "2018-01-01 09:00:00"): -1,
        ("2018-01-02 10:00:00", "2018-01-01 10:00:00"): -1,
        ("2018-11-04 00:30:00", "2018-11-05 00:30:00"): 1,
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59"): 3_652_058,
        ("2018-01-01 10:00:00", None): None,
    }
    check(
        lambda start, end: elapsed_days(parse_time(start), parse_time(end)),
        "a string, b string",
        expected_days,
    )


def test_coordinates_are_finite_decimal_numbers(check):
    valid_cases = {
        " -23.5\t": -23.5,
        "+1.": 1.0,
        ".5e1": 5.0,
        "1E-2": 0.01,
        "720": 720.0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", ".", "NaN", "inf", "1e999", "1,5", "1.5°", "1d", "0x1p3", "1 2"]
    )
    check(
        lambda text: finite_or_null(parse_decimal(text)),
        "text string",
        valid_cases | invalid_cases,
    )


def test_parse_zip_accepts_integers_with_optional_zero_fraction(check):
    invalid_cases = dict.fromkeys(["12.00", "12.5", "-12", " 12", "9" * 19, ""])
    check(
        parse_zip,
        "text string",
        {"0012": 12, "12.0": 12, "9" * 18: 10**18 - 1} | invalid_cases,
    )


def test_split_record_follows_csv_quoting_rules(check):
    long_field = 'a""b,' * 40_000
    records = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"back\\", x ': ["back\\", " x "],
        f'"{long_field}"'
        + ",x" * 20_000: [long_field.replace('""', '"'), *["x"] * 20_000],
    }
    check(
        split_record,
        "line string",
        records | dict.fromkeys([None, "", '"open', 'a"b', '"a"b', ' "a"']),
    )


def test_size_tier_thresholds_are_exclusive(check):
    check(
        DEFAULT_POLICY.size,
        "share double",
        {0.015: "small", 0.0151: "medium", 0.04: "medium", 0.0401: "large"},
    )
    check(DEFAULT_POLICY.needs_split, "share double", {2 / 25: False, 0.0801: True})


def test_delivery_gain_is_capped_and_rounds_half_to_even(check):
    gains = {
        (0, 9): 10.0,
        (1, 20): 17.5,
        (1, 10): 25.0,
        (9, 9): 25.0,
        (1, 1200): 10.12,
        (3, 1200): 10.38,
    }
    check(DEFAULT_POLICY.delivery_gain_pct, "customers bigint, located bigint", gains)


def test_cluster_count(check):
    default_counts = {
        0: 5,
        8: 5,
        20: 10,
        30: 30,
        216_224: 30,
        216_225: 31,
        3_240_000: 120,
        10**18: 120,
    }
    check(cluster_count, "n bigint", default_counts)
    check(lambda n: cluster_count(n, 40), "n bigint", {39: 19, 40: 40, 10**9: 40})


def test_growth_factor_clamps_correlations_and_treats_null_as_zero(check):
    factors = {
        (1.0, 1.0, -1.0, None): Decimal("0.3"),
        (1.0, 0.682, 0.001, 0.788): Decimal("0.2847"),
        (None,) * 4: 0,
    }
    schema = ", ".join(f"{name} double" for name in GROWTH_WEIGHTS)
    check(
        lambda *columns: growth_factor(dict(zip(GROWTH_WEIGHTS, columns, strict=True))),
        schema,
        factors,
    )


def test_projections_use_exact_arithmetic_before_truncation(check):
    expected = {(101, Decimal("0.3")): [131, 170], (100, Decimal("0.15")): [115, 132]}
    expected[10**12 + 1, Decimal("0.2847")] = [1_284_700_000_001, 1_650_454_090_001]
    check(
        lambda n, growth: array(
            *[projected_customers(n, growth, years) for years in (1, 2)]
        ),
        "n bigint, growth decimal(5, 4)",
        expected,
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, None), (None, -50), (4, 8)], 1.0),
        ([(1, 0.1), (2, 0.1), (3, 0.1), (None, 7)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_pearson_uses_complete_pairs_and_is_null_when_undefined(spark, pairs, expected):
    (r,) = (
        literal_frame(spark, pairs, "x double, y double")
        .agg(pearson(col("x"), col("y")))
        .first()
    )
    assert r == pytest.approx(expected)


def test_flat_trend_has_exactly_zero_slope(spark):
    series_df = literal_frame(
        spark, enumerate([10**12 + 1, 7, 10**12, 7, 10**12 + 1]), "x int, y bigint"
    )
    slope = count_slope(col("x"), col("y"))
    assert tuple(series_df.agg(slope, trend_label(slope)).first()) == (0.0, "stable")


def test_weighted_regression_matches_unweighted_fit_on_repeated_rows(spark):
    df = literal_frame(
        spark,
        [(0.0, 1.0, 3), (1.0, 2.0, 1), (2.0, 7.0, 2)],
        "x double, y double, n int",
    )
    repeated_df = df.withColumn("copy", explode(sequence(lit(1), "n")))
    expected = repeated_df.agg(regr_slope("y", "x"), regr_intercept("y", "x")).first()
    fit = fit_weighted_regression(
        df.withColumn("key", lit(0)), "key", col("x"), col("y"), "n"
    ).first()
    assert (fit.slope, fit.intercept) == pytest.approx(tuple(expected))
