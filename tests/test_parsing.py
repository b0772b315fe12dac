"""Column parsers on hand-written text, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions import parsing as P


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def apply(spark, values, fn):
    return [r[0] for r in one_column(spark, values).select(fn(F.col("s"))).collect()]


def test_split_plain_drops_trailing_empty_fields(spark):
    got = apply(spark, ["a,b,,", "a,,b", "", ",,,", '"x,y",z', "a"], P.split_plain)
    assert got == [["a", "b"], ["a", "", "b"], [], [], ['"x', 'y"', "z"], ["a"]]


def test_split_quoted(spark):
    got = apply(spark, ['12,Fan,"Cool, Inc.",2', '"a ""b"" c",d,', '"open,x', 'ab"c,d', '"",x', ""], P.split_quoted)
    assert got == [["12", "Fan", "Cool, Inc.", "2"], ['a "b" c', "d"], None, ['ab"c', "d"], ["", "x"], []]


def test_field_count_of_blank_line_is_one(spark):
    got = apply(spark, ["", "a,b"], lambda c: P.field_count(P.split_plain(c)))
    assert got == [1, 2]


def test_integers(spark):
    values = ["+5", "007", "-0", " 5", "5 ", "9223372036854775807", "9223372036854775808", "1e3", "", None]
    assert apply(spark, values, P.parse_long) == [5, 7, 0, None, None, 9223372036854775807, None, None, None, None]
    assert apply(spark, ["2147483647", "2147483648", "-12"], P.parse_int) == [2147483647, None, -12]


@pytest.mark.parametrize(
    "text, value",
    [
        ("1299.99$", "1299.99"), (" 45.50$", "45.50"), ("249.99 $", "249.99"), ("$19.99", "19.99"),
        ("3e2$", "300.00"), ("1.005$", "1.01"), ("-1.005$", "-1.01"), ("12.5$", "12.50"),
        ("1,299.00$", None), ("free", None), ("N/A", None), ("", None), ("1_000$", None), ("NaN", None),
        ("99999999.995$", None), ("1e10$", None), (None, None),
    ],
)
def test_price(spark, text, value):
    got = apply(spark, [text], P.parse_price)[0]
    assert got == (Decimal(value) if value else None)


def test_lenient_dates(spark):
    values = ["2019-02-30 12:00:00", "2019-3-7 9:05:01", "2019-03-01 10:00:00 UTC", "31-12-2019 10:00:00",
              "2019/03/01 10:00:00", "not a date", "", "2019-12-31 23:59:60"]
    assert apply(spark, values, P.parse_timestamp_lenient) == [
        dt.datetime(2019, 3, 2, 12), dt.datetime(2019, 3, 7, 9, 5, 1), dt.datetime(2019, 3, 1, 10),
        dt.datetime(37, 6, 10, 10), None, None, None, dt.datetime(2020, 1, 1),
    ]


def test_strict_dates(spark):
    values = ["2019-03-01 10:00:00", "2019-02-30 12:00:00", "2019-3-7 9:05:01", "2019-03-01 10:00:00 UTC",
              "2019/03/01 10:00:00", "2019-03-01 24:00:00", "2019-03-01 10:00:60", "2020-02-29 00:00:00"]
    assert apply(spark, values, P.parse_timestamp_strict) == [
        dt.datetime(2019, 3, 1, 10), None, None, None, None, None, None, dt.datetime(2020, 2, 29)
    ]


def _encode(field: str, quote: bool) -> str:
    if quote or field.startswith('"') or "," in field:
        return '"' + field.replace('"', '""') + '"'
    return field


def test_quoted_split_round_trip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet=st.sampled_from(list('ab ,"é$1')), max_size=6)
    line = st.lists(st.tuples(text, st.booleans()), min_size=1, max_size=6)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(line, min_size=1, max_size=20))
    def check(lines):
        encoded = [",".join(_encode(f, q) for f, q in fields) for fields in lines]
        got = apply(spark, encoded, P.split_quoted)
        for fields, out in zip(lines, got):
            want = [f for f, _ in fields]
            while want and want[-1] == "":
                want.pop()
            assert out == want

    check()


def test_nothing_may_follow_an_integer_or_strict_date(spark):
    from tillstar.functions import parsing

    rows = spark.createDataFrame([("5\r", "2019-01-02 03:04:05\r"), ("5\n", "2019-01-02 03:04:05\n")], "n string, at string")
    found = rows.select(rows.n.rlike(parsing.INTEGER_TEXT), rows.at.rlike(parsing.STRICT_TIMESTAMP)).collect()
    assert {tuple(r) for r in found} == {(False, False)}
