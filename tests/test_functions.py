import math
import re
from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, signum
from pyspark.sql.types import DoubleType, IntegerType

from farelane.functions.amounts import (
    to_cents,
    finite_or_null,
    partial_mean_state,
    merge_mean_states,
    rounded_mean,
)
from farelane.functions.csv_text import field_count, parse_header, parse_field
from farelane.functions.labels import file_key, payment_label
from farelane.functions.times import (
    add_seconds,
    file_month,
    hour_start,
    parse_dropoff,
    parse_pickup,
    parse_time,
    seconds_between,
)
from farelane.sources.small_tables import create_small_dataframe
from tests.support import assert_same_rows, collect_column, collect_rows

BASE_TIME = datetime(2019, 3, 1, 8)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return collect_column(df.select(expression.alias("y")), "y")

    return evaluate_expression


def test_pickup_accepts_three_formats_and_dropoff_accepts_two(evaluate):
    texts = ["2019-03-01 08:00:00", "2019-03-01T08:00:00", "03/01/2019 08:00:00"]
    assert evaluate(parse_pickup("x"), texts) == [BASE_TIME, BASE_TIME, BASE_TIME]
    assert evaluate(parse_dropoff("x"), texts) == [BASE_TIME, None, BASE_TIME]


def test_malformed_timestamps_parse_to_null(evaluate):
    # These malformed timestamps are synthetic test data.
    texts = [
        None,
        "",
        "2019-03-01",
        "2019-3-1 8:00:00",
        " 2019-03-01 08:00:00",
        "2019-03-01 08:00:00\n",
        "2019-03-01 08:00:00.5",
        "2019-03-01t08:00:00",
        "2019-03-01T08:00:00Z",
        "2019-02-29 08:00:00",
        "2019-03-01 24:00:00",
        "2019-03-01 23:59:60",
        "+2019-03-01 08:00:00",
        "２０１９-03-01 08:00:00",
        "2019-03-01 08:00:00;" * 500,
    ]
    assert evaluate(parse_pickup("x"), texts) == [None] * len(texts)


def test_parse_pickup_matches_strict_parser_on_correct_length_strings(evaluate):
    # These malformed timestamps are synthetic test data.
    valid_text = "2019-03-01 08:00:00"
    filler_chars = "0 \t+-.:TZé"
    texts = {
        valid_text[:pos] + char + valid_text[pos + 1 :]
        for pos in range(19)
        for char in filler_chars
    }
    for short_text in ("2019-3-1 8:00:00", "2019-03-01 8:0:0", "2019-03-01T08:00"):
        for padding in map("".join, product(filler_chars, repeat=3)):
            texts |= {padding[:pos] + short_text + padding[pos:] for pos in range(4)}
    texts = sorted(texts)

    def parse_strict(text):
        try:
            format_match = re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text)
            return format_match and datetime.fromisoformat(text)
        except ValueError:
            return None

    assert evaluate(parse_pickup("x"), texts) == list(map(parse_strict, texts))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=30, max_size=30))
def test_timestamps_round_trip_through_format_and_parse(evaluate, timestamps):
    timestamps = [timestamp.replace(microsecond=0) for timestamp in timestamps]
    patterns = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M:%S"] * 10
    assert (
        evaluate(parse_pickup("x"), map(datetime.strftime, timestamps, patterns))
        == timestamps
    )


def test_parse_time_accepts_custom_formats(evaluate):
    formats = ["MM.dd.yyyy HH:mm:ss", "dd.MM.yyyy HH:mm:ss", "d MMM yyyy h:mm a"]
    cases = {
        "03.01.2019 08:00:00": BASE_TIME,
        "13.01.2019 08:00:00": datetime(2019, 1, 13, 8),
        "10 Mar 2019 2:30 AM": datetime(2019, 3, 10, 2, 30),
        "03x01x2019 08:00:00": None,
    }
    assert evaluate(parse_time("x", formats), cases) == list(cases.values())


def test_time_functions_ignore_daylight_saving(evaluate):
    pickup_ts = parse_pickup("x")
    dst_gap_texts = ["2019-03-10 02:30:00"]
    one_hour_later = add_seconds(pickup_ts, lit(3600))
    assert evaluate(one_hour_later, dst_gap_texts) == [datetime(2019, 3, 10, 3, 30)]
    assert evaluate(seconds_between(pickup_ts, one_hour_later), dst_gap_texts) == [3600]
    assert evaluate(pickup_ts, dst_gap_texts) == [
        dst_gap_time := datetime(2019, 3, 10, 2, 30)
    ]
    assert evaluate(hour_start("x"), [dst_gap_time], "timestamp_ntz") == [
        datetime(2019, 3, 10, 2)
    ]


def test_file_month_requires_year_month_directly_before_extension(evaluate):
    names = [
        "a_2019-03.csv",
        "2020-12.csv",
        "a_2019-13.csv",
        "a_2019-03 (copy).csv",
        "a.csv",
        "",
    ]
    assert evaluate(file_month("x"), names) == [
        2019 * 12 + 2,
        2020 * 12 + 11,
        *[None] * 4,
    ]


def test_to_cents_rounds_half_away_from_zero(evaluate):
    amounts = [
        12.3,
        1.005,
        -1.005,
        2.675,
        0.004,
        -1e9,
        1e9 + 1,
        math.nan,
        math.inf,
        None,
    ]
    expected = [1230, 101, -101, 268, 0, -(10**11), None, None, None, None]
    assert evaluate(to_cents("x"), amounts, "double") == expected


def test_finite_or_null_replaces_nan_and_infinity(evaluate):
    assert evaluate(finite_or_null("x"), [1e308, math.nan, -math.inf], "double") == [
        1e308,
        None,
        None,
    ]


def compute_group_means(spark, rows):
    """Return each group's rounded mean, asserting that merged partial aggregates match it."""
    df = create_small_dataframe(spark, rows, "g int, x double")
    partials_df = df.groupBy("g", signum("x")).agg(
        partial_mean_state("x").alias("parts")
    )
    means = sorted(collect_rows(df.groupBy("g").agg(rounded_mean("x"))))
    assert_same_rows(
        partials_df.groupBy("g").agg(merge_mean_states("parts")), means, tolerance=0
    )
    return means


def test_rounded_mean_handles_ties_and_extreme_values(spark):
    cases = [
        ((1.0, 1.01), 1.01),
        ((-1.0, -1.01), -1.01),
        ((1.005,), 1.01),
        ((2.0, None), 2.0),
        ((1.004999999999,), 1.0),
        ((1e15, *[15.3] * 3_999), 250_000_000_015.30),
        ((*[15.3] * 3_999, 1e15), 250_000_000_015.30),
        ((1e30, 0.045, -1e30), 0.02),
        ((-1e30, -0.044, 1e30), -0.01),
        ((9e37, 9e37), 9e37),
        ((1e300,), 1e300),
        ((-1.0, math.inf), math.inf),
        ((1.0, math.nan), math.nan),
        ((None,), None),
    ]
    rows = [
        (index, value) for index, (values, _) in enumerate(cases) for value in values
    ]
    expected = [(index, mean) for index, (_, mean) in enumerate(cases)]
    assert_same_rows(compute_group_means(spark, rows), expected, tolerance=0)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-9_999, 9_999), min_size=1, max_size=4), min_size=40)
)
def test_rounded_mean_equals_exact_arithmetic(spark, groups):
    def exact_rounded_mean(thousandths):
        mean_cents = Fraction(sum(thousandths), 10 * len(thousandths))
        return (
            math.copysign(math.floor(abs(mean_cents) + Fraction(1, 2)), mean_cents)
            / 100
        )

    rows = [
        (index, value / 1000) for index, group in enumerate(groups) for value in group
    ]
    assert compute_group_means(spark, rows) == list(
        enumerate(map(exact_rounded_mean, groups))
    )


def test_unmapped_payment_codes_have_null_label(evaluate):
    labels = evaluate(payment_label("x"), [1, 5, 0, 7, None], "int")
    assert labels == ["Credit card", "Unknown", None, None, None]


def test_file_keys_are_path_safe_and_unique(evaluate):
    keys = evaluate(file_key("x"), ["a/b", "a=b", "a b", "", "x" * 500, "x" * 501])
    assert len(set(keys)) == 6
    assert all(
        len(key) < 100 and key.replace("_", "").replace("-", "").isalnum()
        for key in keys
    )


def test_quoted_commas_are_not_delimiters(evaluate):
    assert evaluate(field_count("x"), ["a", ",", '1,"2,3",4', '"a"",b",']) == [
        1,
        2,
        3,
        2,
    ]
    assert evaluate(parse_header("x"), [' A ,"B,c",,d']) == [["a", "b,c", "", "d"]]


def test_parse_field_casts_only_well_formed_numbers(evaluate):
    # These malformed fields are synthetic test data.
    integer_cases = {"7": 7, "007": 7, "+7": 7, "-7": -7}
    integer_cases |= dict.fromkeys(
        ["7.0", " 7", "7 ", "７", "2147483648", "-", "", None]
    )
    assert evaluate(parse_field("x", IntegerType()), integer_cases) == list(
        integer_cases.values()
    )

    double_cases = {"7": 7, "7.": 7, ".5": 0.5, "-1.25": -1.25, "1e2": 100}
    double_cases |= dict.fromkeys(
        ["7d", "$7", "1.2.3", ".", "inf", "nan", "0x1p3", "", None]
    )
    assert evaluate(parse_field("x", DoubleType()), double_cases) == list(
        double_cases.values()
    )
