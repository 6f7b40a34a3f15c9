"""Text parsers against independent Python implementations on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_decimal, parse_index, parse_utc_time
from claimlens.sources.coordinates import line_problem

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

number_text = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.sampled_from(["", "0", "7", "152", "00012"]),
    st.sampled_from(["", ".", ".5", ".25", ".000"]),
    st.sampled_from(["", "E0", "e2", "E-1", "e+3"]),
    st.sampled_from(["", " ", "  "]),
)
noise = st.text(alphabet="0123456789.,-+eE $NaUSD x", max_size=8)


def python_decimal(text):
    if text is None:
        return None
    t = text.strip()
    if t == "NaN":
        return math.nan
    return float(t) if DECIMAL.fullmatch(t) else None


def python_time(text):
    if text is None:
        return None
    for layout, pattern in (
        ("%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"),
        ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
        ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return int(dt.datetime.strptime(text, layout).replace(tzinfo=dt.timezone.utc).timestamp())
            except ValueError:
                return None
    return None


def python_problem(line):
    fields = line.split(",")
    if len(fields) < 3:
        return "too_few_fields"
    for f in fields[:2]:
        if not re.fullmatch(r"-?[0-9]+", f) or not -(2**63) <= int(f) < 2**63:
            return "bad_index"
    return None if DECIMAL.fullmatch(fields[2].strip()) else "bad_value"


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


@SETTINGS
@given(texts=st.lists(st.one_of(number_text, noise, st.just("NaN"), st.none()), min_size=1, max_size=40))
def test_amount_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert all(same(g, python_decimal(t)) for g, t in zip(got, texts))


dates = st.builds(
    lambda y, m, d, h, mi, s, form: form.format(y=y, m=m, d=d, h=h, mi=mi, s=s),
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([
        "{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z", "{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        "{y:04d}-{m:02d}-{d:02d}", "{d:02d}/{m:02d}/{y:04d}", "{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}",
    ]),
)


@SETTINGS
@given(texts=st.lists(st.one_of(dates, st.just("TBD"), st.none()), min_size=1, max_size=40))
def test_service_time_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_utc_time("s"))).collect()]
    assert got == [python_time(t) for t in texts]


fields = st.one_of(st.integers(-(2**64), 2**64).map(str), number_text, noise, st.just(""))


@SETTINGS
@given(lines=st.lists(st.lists(fields, min_size=0, max_size=5).map(",".join), min_size=1, max_size=40))
def test_line_checks(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [r[0] for r in df.select(line_problem(F.col("line"))).collect()]
    assert got == [python_problem(t) for t in lines]
    parsed = [r[0] for r in df.select(parse_index(F.split("line", ",", -1).getItem(0))).collect()]
    for p, t in zip(parsed, lines):
        first = t.split(",")[0]
        ok = re.fullmatch(r"-?[0-9]+", first) and -(2**63) <= int(first) < 2**63
        assert p == (int(first) if ok else None)
