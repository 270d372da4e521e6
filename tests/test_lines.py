"""Line validation on hand-made lines, including the unusual forms deliveries contain."""

from __future__ import annotations

import pytest

from canopy.functions.lines import feature_reason, feature_values, label_reason, label_value

GOOD = ";".join(f"{i}.5" for i in range(180))


def _line(fields):
    return ";".join(fields)


FEATURE_CASES = [
    (GOOD, None),
    (GOOD + "\r", None),                                      # one trailing carriage return
    (GOOD + ";", None),                                       # trailing empty field
    (GOOD + ";;", None),
    (_line([" 1.5 "] + ["2"] * 179), None),                   # spaces around a field, integer form
    (_line(["9.40197179799518778509e-01"] + ["1e-3"] * 179), None),  # long exponent form
    (_line(["+1.5", ".5", "5."] + ["0"] * 177), None),
    ("", "empty"),
    ("\r", "empty"),
    (";;;", "width"),
    (_line(["1"] * 179), "width"),
    (_line(["1"] * 181), "width"),
    (_line(["1", ""] + ["1"] * 178), "not_number"),           # empty inner field
    (_line(["n/a"] + ["1"] * 179), "not_number"),
    (_line(["x"] + ["1"] * 179), "not_number"),
    (_line(["1,5"] + ["1"] * 179), "not_number"),
    (_line(["--"] + ["1"] * 179), "not_number"),
    (_line(["0x1p3"] + ["1"] * 179), "not_number"),           # hexadecimal is not decimal
    (_line(["1d"] + ["1"] * 179), "not_number"),              # no type suffixes
    (_line(["NaN"] + ["1"] * 179), "not_finite"),
    (_line(["1"] * 179 + ["-Infinity"]), "not_finite"),
    (_line(["infinity"] + ["1"] * 179), "not_finite"),
    (_line(["1e999"] + ["1"] * 179), "not_finite"),           # beyond the double range
    (_line(["x", "NaN"] + ["1"] * 178), "not_number"),        # not_number comes first
    (_line(["1e"] + ["1"] * 179), "not_number"),
    (_line(["+-1"] + ["1"] * 179), "not_number"),
    (_line(["1.2.3"] + ["1"] * 179), "not_number"),
    (_line(["."] + ["1"] * 179), "not_number"),
    (_line(["e5"] + ["1"] * 179), "not_number"),
    (_line(["1 2"] + ["1"] * 179), "not_number"),
    (_line(["-.5e-3", "+7E+2", "  -0  "] + ["1"] * 177), None),
    (_line(["+NaN"] + ["1"] * 179), "not_finite"),
    (_line([" +Infinity "] + ["1"] * 179), "not_finite"),
]


@pytest.mark.parametrize("text,reason", FEATURE_CASES)
def test_feature_reason(spark, text, reason):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(feature_reason("text")).first()[0] == reason


def test_feature_values_are_nearest_doubles(spark):
    text = _line(["9.40197179799518778509e-01", " 0.1 ", "-3", "2e-1"] + ["1"] * 176) + ";\r"
    values = spark.createDataFrame([(text,)], "text string").select(feature_values("text")).first()[0]
    assert len(values) == 180
    assert values[:4] == [float("9.40197179799518778509e-01"), 0.1, -3.0, 0.2]


LABEL_CASES = [
    ("2", None, 2.0), ("2.0", None, 2.0), (" 3 ", None, 3.0), ("1e0", None, 1.0), ("0\r", None, 0.0),
    ("", "empty", None), ("\r", "empty", None), (" ", "not_number", None), ("x", "not_number", None),
    ("NaN", "not_finite", None), ("-Infinity", "not_finite", None), ("5", "not_class", None),
    ("2.5", "not_class", None), ("-1", "not_class", None), ("1e", "not_number", None),
    ("+Infinity", "not_finite", None), ("nan", "not_finite", None), ("4.0000", None, 4.0),
]


@pytest.mark.parametrize("text,reason,value", LABEL_CASES)
def test_label_reason(spark, text, reason, value):
    row = spark.createDataFrame([(text,)], "text string").select(label_reason("text"), label_value("text")).first()
    assert row[0] == reason
    if reason is None:
        assert row[1] == value


def test_only_one_line_ending_is_removed(spark):
    # made-up lines with unusual endings
    line = ";".join(["1"] * 180)
    df = spark.createDataFrame([(line + "\r", "2\r"), (line + "\r\r", "\r\r"), (line + "\u2028", "2\u2028")], "f string, l string")
    got = [tuple(r) for r in df.select(feature_reason("f"), label_reason("l")).collect()]
    assert got == [(None, None), ("not_number", "not_number"), ("not_number", "not_number")]
