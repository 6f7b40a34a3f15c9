"""Coordinate text lines: lenient parsing, validation, strict loading and text round trips."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from claimlens.sources import coordinates as L

LINES = ["1,2,3.5", "0,x,2.0", "1,1", "", "2,2,3.0,9", "3,4, -2.5 ", "4,5,n/a", "9223372036854775808,1,1", "5,6,1e1"]


def lines(spark, texts=LINES):
    return spark.createDataFrame([("f.txt", n + 1, t) for n, t in enumerate(texts)], "file string, line_no bigint, line string")


def test_lenient_parse(spark):
    got = {r["line_no"]: (r["i"], r["j"], r["v"]) for r in L.parse_coordinate_lines(lines(spark)).collect()}
    assert 4 not in got  # empty line
    assert got[1] == (1, 2, 3.5) and got[2] == (0, None, 2.0) and got[3] == (1, 1, None)
    assert got[5] == (2, 2, 3.0) and got[6] == (3, 4, -2.5) and got[7] == (4, 5, None)
    assert got[8] == (None, 1, 1.0) and got[9] == (5, 6, 10.0)


def test_validation_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in L.validate_coordinate_lines(lines(spark)).collect()}
    assert got == {2: "bad_index", 3: "too_few_fields", 4: "too_few_fields", 7: "bad_value", 8: "bad_index"}


def test_strict_load_names_the_bad_line(spark):
    with pytest.raises(Exception, match=r"f\.txt:2"):
        L.strict_entries(lines(spark, ["1,2,3.5", "0,x,2.0"])).collect()
    assert L.strict_entries(lines(spark, ["1,2,3.5", "2,2,3.0,9"])).count() == 2


def test_values_and_indexes_end_where_the_text_ends(spark):
    lines = spark.createDataFrame([("f", 1, "1,2,NaN"), ("f", 2, "1,2\n,3.5"), ("f", 3, "1,2,3.5")], "file string, line_no bigint, line string")
    rows = {r["line_no"]: (r["i"], r["j"], r["v"]) for r in L.parse_coordinate_lines(lines).collect()}
    assert rows == {1: (1, 2, None), 2: (1, None, 3.5), 3: (1, 2, 3.5)}
    assert {r["line_no"]: r["reason"] for r in L.validate_coordinate_lines(lines).collect()} == {1: "bad_value", 2: "bad_index"}


TEXT_FILES = {
    "plain.txt": b"1,2,3\n4,5,6\n\nbad\n7,8,9.5",
    "mixed ends.txt": b"1,1,1\r\n2,2,2\r3,3,3\n\r\n\r\r4,x,4\r\n",
    "deep/inside.txt": b"".join(b"%d,%d,%d%s" % (i, i % 7, i, (b"\n", b"\r\n", b"\r")[i % 3]) for i in range(120)),
    "empty.txt": b"",
}
