"""Column functions against direct statements of their rules."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force as bf
from tillroll.functions.text import split_record, strip, to_double, to_int, unquote

# Small alphabets make quotes, commas and blanks collide often.
LINE_CHARS = st.text(alphabet='ab,"\t \r', max_size=24)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE_CHARS, min_size=1, max_size=200))
def test_split_record_matches_direct_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.f) for r in df.select("i", split_record("s").alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == bf.split_line(s), repr(s)


NUMBERS = [
    "1e1", ".5", "1.", "+2", "-0", "6.0", "1.5d", "2F", "0x1p3", "0X1.8P1", "NaN", "-NaN", "+Infinity",
    "Infinity", "nan", "inf", "infinity", "", "n/a", '"3"', "1e", "e1", ".", "+", "1_0", "١",
    "3\x7f", "2147483647", "2147483648", "-2147483648", "-2147483649", "007", "1 2", "1e400", "2.1E-03",
]


def test_number_rules(spark):
    df = spark.createDataFrame([(s,) for s in NUMBERS], "s string")
    rows = df.select("s", to_double("s").alias("d"), to_int("s").alias("i")).collect()
    for r in rows:
        want_d, want_i = bf.java_double(r.s), bf.java_int(r.s)
        if want_d is None:
            assert r.d is None, r.s
        elif math.isnan(want_d):
            assert math.isnan(r.d), r.s
        else:
            assert r.d == want_d, r.s
        assert r.i == want_i, r.s


def test_strip_and_unquote(spark):
    values = ["\x00\t a b\r\x1f ", '"x"', '""', '"', '"a""b"', ' "a" ', " a ", '"é"']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(strip("v").alias("s"), unquote("v").alias("u")).collect()
    for v, r in zip(values, rows):
        assert r.s == bf.strip(v)
        assert r.u == bf.unquote(v)


def test_decoding_replaces_invalid_bytes(spark):
    raw = [b"ab\xe9cd", b"\xe2\x82x", b"\xed\xa0\x80z", b"\xc0\xafq", b"\xf4\x90\x80\x80e", "ñ€😀".encode()]
    df = spark.createDataFrame([(bytearray(b),) for b in raw], "b binary")
    got = [r.s for r in df.select(F.make_valid_utf8(F.col("b").cast("string")).alias("s")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_long_lines_split_without_blowing_up(spark):
    # Made-up pathological lines: many quoted runs, many commas, a stray quote.
    lines = [
        "x," + '"a"b' * 50000 + ",y",
        ",a" * 3000,
        "a," * 2000 + '"' + "b," * 2000,
        '"' + "q" * 200000 + '"' + ",z" * 8,
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: list(r.f) for r in df.select("i", split_record("s").alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == bf.split_line(s)


def test_doubles_print_as_java_prints_them(spark):
    from tillroll.functions.text import java_double_text

    cases = {15.0: "15.0", 548.4: "548.4", 1.0e7: "1.0E7", 9999999.0: "9999999.0", 12345678.9: "1.23456789E7",
             0.001: "0.001", 0.0009999: "9.999E-4", -0.0: "-0.0", 1e21: "1.0E21",
             float("inf"): "Infinity", float("nan"): "NaN"}
    df = spark.createDataFrame([(v,) for v in cases], "d double")
    got = [r.s for r in df.select(java_double_text("d").alias("s")).collect()]
    assert got == list(cases.values())
