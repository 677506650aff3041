"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of ASCII words: every run of characters other than ASCII letters,
# digits and underscore (the meaning of \W in Java regular expressions).
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
# The same with Unicode letters and digits counted as word characters.
UNICODE_NON_WORD = r"(?U)\W+"
# An integer written as an optional sign followed by digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
EIGHT_DIGITS = r"\A[0-9]{8}\z"


__all__ = [
    "ASCII_NON_WORD",
    "UNICODE_NON_WORD",
    "SIGNED_DIGITS",
    "EIGHT_DIGITS",
    "split_regex",
    "ascii_word_tokens",
    "split_literal",
    "trim_whitespace",
    "is_blank",
    "split_whitespace",
    "lowercase",
    "parse_int_text",
    "parse_yyyymmdd",
    "cast_text",
    "array_element",
    "array_length",
    "array_tail_ids",
    "tenths_celsius_to_fahrenheit",
    "round_half_up",
    "round_half_even",
    "truncate_to_int",
    "square_root",
    "guarded_divide",
    "other_of_pair",
    "format_label",
    "explode_array",
    "utc_date",
    "utc_year",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_regex(c: Column | str, pattern: str = ASCII_NON_WORD) -> Column:
    """Splits on every match of ``pattern``, keeping empty leading and trailing pieces."""
    return F.split(_col(c), pattern, -1)


def ascii_word_tokens(c: Column | str, unicode: bool = False) -> Column:
    """Pieces between runs of non-word characters; an empty line gives one empty piece."""
    return split_regex(c, UNICODE_NON_WORD if unicode else ASCII_NON_WORD)


def split_literal(c: Column | str, sep: str) -> Column:
    """Splits at every occurrence of the literal ``sep``, keeping empty fields."""
    return F.split(_col(c), re.escape(sep), -1)


def trim_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty, or white-space-only text."""
    return _col(c).isNull() | (trim_whitespace(c) == F.lit(""))


def split_whitespace(c: Column | str) -> Column:
    """Tokens separated by runs of white space; no empty tokens for non-blank text."""
    return F.split(trim_whitespace(c), r"\s+", -1)


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def parse_int_text(c: Column | str, strict: bool = False, data_type: str = "int") -> Column:
    """Whole number from text that is, after trimming spaces, an optional sign and digits.

    Anything else (empty, decimals, words, a line break at the end, values outside the
    range of ``data_type``) is NULL; with ``strict`` such text raises instead.
    """
    trimmed = F.trim(_col(c))
    parsed = trimmed.try_cast(data_type)
    valid = trimmed.rlike(SIGNED_DIGITS) & parsed.isNotNull()
    if strict:
        return F.when(_col(c).isNull(), F.lit(None).cast(data_type)).when(valid, parsed).otherwise(
            F.raise_error(F.concat(F.lit("not an integer: "), _col(c))).cast(data_type)
        )
    return F.when(valid, parsed)


def parse_yyyymmdd(c: Column | str, strict: bool = False) -> Column:
    """Calendar date from ``YYYYMMDD`` text; NULL for anything that is not a valid date."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyyMMdd")
    valid = text.rlike(EIGHT_DIGITS) & parsed.isNotNull()
    if strict:
        return F.when(text.isNull(), F.lit(None).cast("date")).when(valid, parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a date: "), text)).cast("date")
        )
    return F.when(valid, parsed)


def cast_text(c: Column | str, data_type: str, strict: bool = False) -> Column:
    """Casts text to ``data_type``: NULL on bad input, or an error when ``strict``."""
    return _col(c).cast(data_type) if strict else _col(c).try_cast(data_type)


def array_element(c: Column | str, i: int) -> Column:
    """Zero-based element of an array, NULL past the end."""
    return F.get(_col(c), i)


def array_length(c: Column | str) -> Column:
    return F.array_size(_col(c))


def array_tail_ids(c: Column | str) -> Column:
    """All elements but the first, each cast to a 64-bit id (NULL if not numeric)."""
    arr = _col(c)
    return F.transform(F.slice(arr, 2, F.greatest(F.array_size(arr) - 1, F.lit(0))), lambda x: x.try_cast("bigint"))


def tenths_celsius_to_fahrenheit(c: Column | str) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit: x × 0.1 × 1.8 + 32, in double."""
    return _col(c).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    """Rounds ties away from zero (2.5 → 3, −2.5 → −3)."""
    return F.round(_col(c), scale)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Rounds ties to the even neighbour (2.5 → 2, 3.5 → 4)."""
    return F.bround(_col(c), scale)


def truncate_to_int(c: Column | str) -> Column:
    """Truncates toward zero to a 32-bit integer."""
    return _col(c).cast("int")


def square_root(c: Column | str) -> Column:
    return F.sqrt(_col(c))


def guarded_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den``, or 0.0 when the divisor is zero or NULL."""
    d = _col(den)
    return F.when(d.isNotNull() & (d != 0), _col(num) / d).otherwise(F.lit(0.0))


def other_of_pair(a: Column | str, b: Column | str, known: Column | object) -> Column:
    """The member of the pair ``(a, b)`` that is not ``known``."""
    k = known if isinstance(known, Column) else F.lit(known)
    return F.when(_col(a) == k, _col(b)).otherwise(_col(a))


def format_label(template: str, *cols: Column | str) -> Column:
    """printf-style label, e.g. ``format_label("%s:  %.2f", "id", "temp")``."""
    return F.format_string(template, *[_col(c) for c in cols])


def explode_array(c: Column | str) -> Column:
    return F.explode(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))
