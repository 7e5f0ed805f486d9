"""Hand-computed cases for the column rules and cleaning operators."""

import datetime as dt

import pytest

from switchyard.functions import NOT_AVAILABLE
from switchyard.operators import cleaning as C

NA = NOT_AVAILABLE


def test_header_normalisation(spark):
    df = spark.createDataFrame([(1, 2)], "`Full Name` int, `Customer_Id` int")
    assert C.rename_columns(df).columns == ["full_name", "customer_id"]
    assert C.names_underscore(df).columns == ["Full_Name", "Customer_Id"]
    assert C.names_lowercase(df).columns == ["full name", "customer_id"]


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`Customer Id` int, `customer_id` int")
    with pytest.raises(ValueError, match="customer_id"):
        C.rename_columns(df)


def test_strings_to_date(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), (None,), (" 2024-03-01 ",),
                                ("2024/03/01",), ("01/03/2024",), ("",)], "d string")
    got = [r.d for r in C.strings_to_date(df, ["d"]).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 3, 1), None, None, None]


def test_strings_to_number_and_cast_or_null(spark):
    df = spark.createDataFrame([("1.5",), ("?",), (None,), (" -2.25 ",), ("1,200.00",), ("N/A",), ("",)],
                               "a string")
    assert [r.a for r in C.strings_to_number(df, ["a"]).collect()] == [1.5, 0.0, 0.0, -2.25, 0.0, 0.0, 0.0]
    assert [r.a for r in C.cast_or_null(df, ["a"]).collect()] == [1.5, None, None, -2.25, None, None, None]


def test_numbers_to_string_then_fill(spark):
    df = spark.createDataFrame([(5550000000,), (None,)], "customer_phone bigint")
    out = C.fill_not_available(C.numbers_to_string(df, ["customer_phone"]), ["customer_phone"])
    assert [r.customer_phone for r in out.collect()] == ["5550000000", NA]


def test_fill_matches_columns_without_case(spark):
    df = spark.createDataFrame([(None, "")], "ott string, msg string")
    out = C.fill_not_available(df, ["OTT", "msg"]).collect()[0]
    assert (out.ott, out.msg) == (NA, "")


def test_missing_column_is_skipped_with_warning(spark):
    df = spark.createDataFrame([("x",)], "a string")
    with pytest.warns(UserWarning, match="not found"):
        out = C.fill_not_available(df, ["nope"])
    assert out.collect()[0].a == "x"


def test_phone_rules(spark):
    df = spark.createDataFrame([("12345",), ("555-010-0000",), (None,), ("(201) 555-0123",),
                                ("+12015550123",), ("2015550123",)], "p string")
    digits = [r.p for r in C.validate_phone_digits(df, "p").collect()]
    length = [r.p for r in C.validate_phone_length(df, "p").collect()]
    assert digits == [NA, "555-010-0000", NA, "(201) 555-0123", NA, "2015550123"]
    assert length == ["12345", NA, None, NA, NA, "2015550123"]


def test_email_rule(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("a@b",), ("a b@c",), ("a@b\n",), (None,), ("x.y+z@mail.example",)], "e string")
    assert [r.e for r in C.validate_email(df, "e").collect()] == ["a@b", NA, NA, NA, "x.y+z@mail.example"]


def test_trim_keeps_tabs_and_is_idempotent(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tx\t",), ("   ",), (None,)], "t string")
    once = C.trim_columns(df, ["t"])
    assert [r.t for r in once.collect()] == ["a b", "\tx\t", "", None]
    assert once.collect() == C.trim_columns(once, ["t"]).collect()


def test_drop_null_rows(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "k string")
    assert [r.k for r in C.drop_null_rows(df, "k").collect()] == ["a", ""]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_does_not_depend_on_ansi(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("2024-13-01", "1e5"), ("2023-02-29", "abc")], "d string, a string")
        out = C.cast_or_null(C.strings_to_date(df, ["d"]), ["a"]).collect()
        assert [(r.d, r.a) for r in out] == [(None, None), (None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
