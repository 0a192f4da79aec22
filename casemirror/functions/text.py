"""Helpers for cleaning and searching free text."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    trim,
)
from pyspark.sql.types import StringType, StructField

from casemirror.functions.columns import quoted

# Characters that break delimited files downstream (CR, LF, tab, right single quote) and their replacement.
UNSAFE_CHARACTERS = ("\r", "\n", "\t", "’")
SAFE_CHARACTER = ";"


def sanitized(text: Column | str, replacement: str = SAFE_CHARACTER) -> Column:
    """Replace every unsafe character in the text with `replacement`.

    Chained `replace` calls search the bytes in place and take half the time of a single `translate`.
    """
    replacement_col = lit(replacement)
    for character in UNSAFE_CHARACTERS:
        text = replace(text, lit(character), replacement_col)
    return text


def sanitize_text(df: DataFrame) -> DataFrame:
    """Sanitize every string column, preserving column names, order and field metadata."""

    def sanitize_field(field: StructField) -> Column:
        text = sanitized(quoted(field.name))
        return (
            text.alias(field.name, metadata=field.metadata) if field.metadata else text
        )

    columns = {
        field.name: sanitize_field(field)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    return df.withColumns(columns) if columns else df


def unsafe_character_count(text: Column) -> Column:
    """Count the characters that sanitizing would replace."""
    return length(text) - length(sanitized(text, replacement=""))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase the text so that manually entered labels can be grouped."""
    return lower(trim(text))


def normalize_or_null(text: Column | str) -> Column:
    """Normalize the text, returning null if the result is empty."""
    return nullif(normalized(text), lit(""))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the text starts with any prefix. Supports predicate pushdown to Parquet and JDBC scans."""
    return reduce(
        operator.or_, (text.startswith(prefix) for prefix in prefixes), lit(False)
    )


def contains_all(text: Column, terms: Iterable[str]) -> Column:
    """Return whether the text contains every term as a literal, case-insensitive substring, in any order."""
    lowercase_text = lower(text)
    return reduce(
        operator.and_,
        (lowercase_text.contains(term.lower()) for term in terms),
        text.isNotNull(),
    )


def distinct_words(text: Column, min_letters: int = 3) -> Column:
    """Extract all distinct runs of at least `min_letters` ASCII letters, in lowercase.

    Words are extracted first because lowercasing maps a few non-ASCII letters to ASCII. They are lowercased
    as a single string because a higher-order array function would disable whole-stage code generation.
    """
    words = regexp_extract_all(text, lit(f"[A-Za-z]{{{min_letters},}}"), 0)
    return array_remove(array_distinct(split(lower(array_join(words, " ")), " ")), "")
