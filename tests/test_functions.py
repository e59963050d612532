"""Tests for column functions and calendar periods."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cabstand.functions import clock, keys, money
from cabstand.functions.casts import lenient_cast, parse_field, strict_cast
from cabstand.functions.codes import map_codes, normalize_code
from cabstand.periods import Month, TimeWindow, month_range
from cabstand.services import VENDOR_NAMES
from cabstand.session import clone_session
from tests.support import table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    return clone_session(spark, {"spark.sql.ansi.enabled": request.param})


def evaluate(spark, dtype, cases, expression):
    """Evaluate ``expression`` with the inputs in ``cases`` as column ``v`` and return an input-to-result dict."""
    return dict(
        table(spark, f"v {dtype}", *((value,) for value in cases))
        .select("v", expression)
        .collect()
    )


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


# The malformed values are synthetic.
FIELD_CASES = {
    "int": {
        "2": 2,
        "2.0": 2,
        "-07": -7,
        "2.00": None,
        "+2": None,
        " 2": None,
        "１": None,
        "2147483648": None,
    },
    "bigint": {
        "2147483648": 2147483648,
        "9223372036854775808": None,
        "1\u2028": None,
        "": None,
        None: None,
    },
    "double": {
        "7": 7.0,
        ".90": 0.9,
        "-1.5": -1.5,
        "1.": None,
        "1e3": None,
        "NaN": None,
        "5d": None,
        "9" * 400: None,
    },
    "decimal(38,9)": {".90": Decimal("0.9"), "1" * 30: None, "-": None},
    "timestamp_ntz": {
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        "2019-02-30 10:00:00": None,
        "2019-01-01 24:00:00": None,
        "0000-01-01 00:00:00": None,
        "2019-01-01T10:00:00": None,
        "2019-01-01": None,
    },
}


@pytest.mark.parametrize("dtype", FIELD_CASES)
def test_parse_field_requires_exact_format_for_type(either_mode, dtype):
    assert (
        evaluate(either_mode, "string", FIELD_CASES[dtype], parse_field("v", dtype))
        == FIELD_CASES[dtype]
    )


@pytest.mark.parametrize(
    ("source", "cases"),
    [
        (
            "string",
            {
                "1.0": 1,
                "2.5": 3,
                "-2.5": -3,
                "2.4999999999999999": 2,
                " 1 ": 1,
                "\t1": None,
                "x": None,
            },
        ),
        ("string", {"9" * 10: None, "9" * 50: None, "": None}),
        ("double", {2.7: 3, 2.5: 2, 1e30: None}),
        ("bigint", {5: 5, 2**31: None}),
    ],
)
def test_lenient_cast_rounds_or_returns_null(either_mode, source, cases):
    assert (
        evaluate(either_mode, source, cases, lenient_cast("v", source, "int")) == cases
    )


@pytest.mark.parametrize(("source", "value"), [("string", "x"), ("bigint", 2**31)])
def test_strict_cast_raises_on_invalid_value_but_allows_null(
    either_mode, source, value
):
    assert evaluate(either_mode, source, [None], strict_cast("v", source, "int")) == {
        None: None
    }
    with pytest.raises(PySparkException, match=f"v does not fit int: {value}"):
        evaluate(either_mode, source, [value], strict_cast("v", source, "int"))


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2019-05-01 10:00:50", "2019-05-01 10:01:10", 1, 20),
        ("2019-05-01 10:00:01", "2019-05-01 10:00:59", 0, 58),
        ("2019-03-10 01:59:50", "2019-03-10 02:30:10", 31, 1820),
        ("2019-11-03 00:30:00", "2019-11-03 02:30:00", 120, 7200),
        ("1970-01-01 00:00:10", "1969-12-31 23:59:50", -1, -20),
        ("2019-05-01 10:00:00", None, None, None),
    ],
)
def test_durations_use_wall_clock_time(spark, start, end, minutes, seconds):
    df = table(spark, "a timestamp_ntz; b timestamp_ntz", (start, end))
    assert df.select(
        clock.minutes_between("a", "b"), clock.seconds_between("a", "b")
    ).first() == (minutes, seconds)


def test_timestamp_in_dst_gap_preserves_calendar_fields(spark):
    df = table(spark, "t timestamp_ntz", ("2019-03-10 02:30:00",))
    round_trip = clock.from_epoch_seconds(clock.epoch_seconds("t"))
    result_df = df.select(
        clock.to_day("t"),
        clock.month_start("t"),
        clock.period_label("t", "yyyy_MM"),
        round_trip,
    )
    assert result_df.first() == (
        date(2019, 3, 10),
        date(2019, 3, 1),
        "2019_03",
        datetime(2019, 3, 10, 2, 30),
    )


def test_time_window_includes_start_and_entire_last_day(spark):
    cases = {
        datetime(2019, 6, 1): True,
        datetime(2019, 6, 30, 23, 59, 59): True,
        datetime(2019, 7, 1): False,
    }
    june = TimeWindow.days("2019-06-01", "2019-06-30")
    assert (
        evaluate(spark, "timestamp_ntz", cases, clock.in_time_window("v", june))
        == cases
    )


def test_surrogate_key_with_null_hashes_empty_string_unless_placeholder_is_set(spark):
    df = table(spark, "a int; t timestamp_ntz", (1, "2019-03-10 02:30:00"), (1, None))
    actual = df.select(
        keys.surrogate_key(["a", "t"]), keys.surrogate_key(["a", "t"], "?")
    ).collect()
    assert actual == [(md5("1|2019-03-10 02:30:00"),) * 2, (md5(""), md5("1|?"))]


def test_row_hashes_collide_only_without_a_separator(spark):
    df = table(spark, "a int; b int", (1, 23), (12, 3), (None, 123))
    hashes = df.select(
        keys.row_hash_hex(["a", "b"]), keys.row_hash_binary(["a", "b"], ",")
    ).collect()
    assert [
        (undelimited_hash, delimited_hash.hex())
        for undelimited_hash, delimited_hash in hashes
    ] == [(md5("123"), md5(text)) for text in ("1,23", "12,3", ",123")]


def test_fingerprint_distinguishes_null_positions(spark):
    df = table(spark, "a int; b int", (1, None), (None, 1))
    assert df.select(keys.fingerprint(["a", "b"])).distinct().count() == 2


def test_normalize_number_strips_insignificant_zeros(either_mode):
    cases = {
        "70.00": "70",
        "100": "100",
        "1.50": "1.5",
        ".90": "0.9",
        "0.0": "0",
        "-.5": "-0.5",
        None: None,
    }
    cases |= {
        "1.00000010": "1.0000001",
        "-0.00": "0",
        "007": "7",
        "-10.0": "-10",
        ".0": "0",
    }
    assert evaluate(either_mode, "string", cases, keys.normalize_number("v")) == cases


def test_money_aggregates_are_exact_and_handle_all_null_groups(either_mode):
    df = table(
        either_mode,
        "k int; v double",
        *[(1, 0.1)] * 10,
        (1, 9999999.99),
        (1, None),
        (2, None),
    )
    totals_df = df.groupBy("k").agg(
        money.exact_sum("v"), money.exact_sum_or_zero("v"), money.exact_mean("v")
    )
    expected_sum = Decimal("10000000.99")
    assert totals_df.orderBy("k").collect() == [
        (1, expected_sum, expected_sum, 10000000.99 / 11),
        (2, None, 0, None),
    ]


def test_to_amount_preserves_precision_and_raises_on_overflow(either_mode):
    cases = {
        0.07: Decimal("0.07"),
        -9999999.99: Decimal("-9999999.99"),
        1.005: Decimal("1.005"),
        None: None,
    }
    assert evaluate(either_mode, "double", cases, money.to_amount("v")) == cases
    with pytest.raises(PySparkException):
        evaluate(either_mode, "double", [1e16], money.to_amount("v"))


def test_unmapped_codes_use_default(spark):
    assert evaluate(spark, "int", [4, 5], map_codes("v", VENDOR_NAMES)) == {
        4: "Unknown",
        5: None,
    }
    assert evaluate(spark, "int", [None], map_codes("v", VENDOR_NAMES, "other")) == {
        None: "other"
    }


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    cases = {
        " hx1 ": "HX1",
        "straße é": "STRAßE é",
        "\thx": "\tHX",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, "string", cases, normalize_code("v")) == cases


@pytest.mark.parametrize("month", [0, 13])
def test_rejects_out_of_range_month(month):
    with pytest.raises(ValueError, match="from 1 to 12"):
        Month(2021, month)


def test_time_window_ending_at_month_start_excludes_that_month():
    assert TimeWindow.parse("2019-11-15", "2020-02-01").months() == month_range(
        Month(2019, 11), Month(2020, 1)
    )


@given(
    st.sets(
        st.datetimes(datetime(2015, 1, 1), datetime(2025, 1, 1)), min_size=2, max_size=2
    ),
    st.integers(1, 14),
)
def test_split_windows_cover_full_range_without_overlap(bounds, months):
    window = TimeWindow(*sorted(bounds))
    parts = window.split(months)
    assert [window.start, *(part.end for part in parts)] == [
        *(part.start for part in parts),
        window.end,
    ]
    assert all(len(part.months()) <= months for part in parts)
