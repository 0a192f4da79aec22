"""Parsing for lab results, which store numbers, words and bounds in a single text field."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, trim, when

from casemirror.functions.text import normalized

# A plain decimal number with an optional exponent. A cast alone would also accept 'NaN', 'inf' and '1d'.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def numeric_or_null(text: Column) -> Column:
    """Parse the trimmed text as a double, returning null if it is not a finite number."""
    trimmed = trim(text)
    value = trimmed.try_cast("double")
    return when(trimmed.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def qualitative_result(explicit: Column, text: Column) -> Column:
    """Return the explicit qualitative value, falling back to the result text if that is non-numeric."""
    return coalesce(explicit, when(numeric_or_null(text).isNull(), text))


def is_detected(text: Column) -> Column:
    """Return whether the substance was detected: the result is 'positive' or a number greater than zero."""
    return (normalized(text) == "positive") | (numeric_or_null(text) > 0)
