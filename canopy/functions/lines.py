"""Validation and parsing of raw delimited lines, as plain column expressions.

A feature line holds 180 decimal numbers separated by ``;``.  Before it is
checked, one trailing carriage return and any trailing empty fields are
removed; every field may carry surrounding spaces.  A label line holds one
number, a whole class 0-4.  Checks run in a fixed order and the first that
fails names the reason a line is rejected:

* ``empty``      -- nothing left after removing the trailing carriage return
* ``width``      -- not exactly 180 fields (feature lines only)
* ``not_number`` -- a field is neither a decimal number nor NaN/Infinity
* ``not_finite`` -- NaN, an infinity, or a decimal beyond the double range
* ``not_class``  -- a label that is not a whole number 0-4

Whole-line regular expressions and array casts keep the work inside Spark's
generated code; there is no per-field Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COUNT = 180
CLASSES = (0.0, 1.0, 2.0, 3.0, 4.0)

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Hex forms, type suffixes and commas are not numbers.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Names of the non-finite values, in any letter case.
NONFINITE_NAME = r"[+-]?([Nn][Aa][Nn]|[Ii][Nn][Ff][Ii][Nn][Ii][Tt][Yy])"

# The same two patterns with possessive, non-capturing groups: they accept
# exactly the same text, but Java's engine never backtracks into them.
_DECIMAL_FAST = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NAME_FAST = r"[+-]?+(?:[Nn][Aa][Nn]|[Ii][Nn][Ff][Ii][Nn][Ii][Tt][Yy])"
_FIELD = rf" *+(?:{_DECIMAL_FAST}|{_NAME_FAST}) *+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(text: str | Column) -> Column:
    """The text without one trailing carriage return."""
    return F.regexp_replace(_c(text), r"\r\z", "")


def strip_trailing_empty(text: Column) -> Column:
    """The text without trailing empty fields (trailing ``;``)."""
    return F.regexp_replace(text, r";+\z", "")


def field_count(text: Column) -> Column:
    """Number of ``;``-separated pieces, empty pieces kept; 0 for empty text."""
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, ";", -1))).cast("int")


def _values_of(body: Column) -> Column:
    return F.split(body, ";", -1).try_cast("array<double>")


def _feature_reason_of(stripped: Column, body: Column, values: Column, width: int) -> Column:
    numbers_only = rf"^(?:{_FIELD};){{{width - 1}}}{_FIELD}\z"
    # Every field is a decimal or a non-finite name here; a name parses to NaN
    # or an infinity (or not at all), and a decimal beyond the double range to
    # an infinity.
    nonfinite = (
        F.isnan(F.array_max(values)) | (F.array_max(values) == F.lit(float("inf")))
        | (F.array_min(values) == F.lit(float("-inf"))) | (F.size(F.array_compact(values)) != F.size(values))
    )
    return (
        F.when(stripped == "", F.lit("empty"))
        .when(field_count(body) != width, F.lit("width"))
        .when(~body.rlike(numbers_only), F.lit("not_number"))
        .when(nonfinite, F.lit("not_finite"))
    )


def feature_values(text: str | Column) -> Column:
    """The fields of a feature line parsed as doubles (NULL where a field is not numeric)."""
    return _values_of(strip_trailing_empty(strip_cr(text)))


def feature_reason(text: str | Column, width: int = FEATURE_COUNT) -> Column:
    """Why a feature line is rejected, or NULL when it is valid."""
    stripped = strip_cr(text)
    body = strip_trailing_empty(stripped)
    return _feature_reason_of(stripped, body, _values_of(body), width)


def check_feature_text(df: DataFrame, text: str, reason: str = "reason", values: str = "values",
                       width: int = FEATURE_COUNT) -> DataFrame:
    """Add ``reason`` and ``values`` for the feature line in column ``text``.

    The line is stripped and parsed once into helper columns that the
    reason reuses (Catalyst keeps such expensive shared expressions in their
    own projection instead of repeating them per branch)."""
    staged = df.withColumn("_stripped", strip_cr(text))
    staged = staged.withColumn("_body", strip_trailing_empty(F.col("_stripped")))
    staged = staged.withColumn("_values", _values_of(F.col("_body")))
    out = staged.withColumns({
        reason: _feature_reason_of(F.col("_stripped"), F.col("_body"), F.col("_values"), width),
        values: F.col("_values"),
    })
    return out.drop("_stripped", "_body", "_values")


def label_value(text: str | Column) -> Column:
    """The label parsed as a double (NULL when not numeric)."""
    return F.trim(strip_cr(text)).try_cast("double")


def label_reason(text: str | Column, classes=CLASSES) -> Column:
    """Why a label line is rejected, or NULL when it is valid."""
    t1 = strip_cr(text)
    body = F.trim(t1)
    value = body.try_cast("double")
    return (
        F.when(t1 == "", F.lit("empty"))
        .when(~body.rlike(rf"^(?:{_DECIMAL_FAST}|{_NAME_FAST})\z"), F.lit("not_number"))
        .when(F.isnull(value) | F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit("not_finite"))
        .when(~value.isin(*[F.lit(c) for c in classes]), F.lit("not_class"))
    )
