"""Report rendering and writers: layouts, one file per key, write modes."""

from __future__ import annotations

import os
import random

import pytest

from phasewise.functions.numbers import java_double_string
from phasewise.sinks import text as sinks


def _java(v):
    """Java's shortest Double.toString layout, from Python's shortest repr."""
    if v == 0:
        return "-0.0" if str(v).startswith("-") else "0.0"
    sign, a = ("-" if v < 0 else ""), abs(v)
    mant, _, exp = f"{a!r}".partition("e")
    digits = mant.replace(".", "")
    point = mant.index(".") if "." in mant else len(mant)
    e = int(exp or 0) + point - 1 - (len(digits) - len(digits.lstrip("0")))
    digits = digits.strip("0") or "0"
    if 1e-3 <= a < 1e7:
        if e >= 0:
            return sign + digits[:e + 1].ljust(e + 1, "0") + "." + (digits[e + 1:] or "0")
        return sign + "0." + "0" * (-e - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(e)


def test_java_double_string(spark):
    rnd = random.Random(7)
    values = [10.0, 48.75, 1.3360881e7, 1e7, 9999999.0, 0.001, 0.0009, -0.0, 0.0, 2e23, -1.5, 123456.0,
              46.666666666666664, 250491.424744]
    values += [rnd.uniform(0, 1e6) / rnd.choice([1, 3, 7, 1000, 1e5]) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r.v, r.s) for r in df.select("v", java_double_string("v").alias("s")).collect()]
    assert [s for _, s in got] == [_java(v) for v, _ in got]


def test_result_lines(spark):
    df = spark.createDataFrame([(1, "104", 110.0), (2, "102", 1.3360881e7)], "rank int, job string, total double")
    lines = sorted(sinks.result_lines(df, ["job", "total"], ["rank"]).collect())
    assert [r.text for r in lines] == ["job;total", "104;110.0", "102;1.3360881E7"]
