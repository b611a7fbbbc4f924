"""Text to typed values, as Spark column expressions (no Python on the executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spells.functions.layout import Field

# Padding removed from both ends of every field: space, tab and carriage return.
PADDING = " \t\r"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction; padding may surround it.
DECIMAL_PATTERN = rf"^[{PADDING}]*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)[{PADDING}]*+$"
# Not-a-number as written by the stations, in any letter case.
NAN_PATTERN = rf"^[{PADDING}]*+[nN][aA][nN][{PADDING}]*+$"
# Either of the two with its padding, or padding alone: what a numeric field may hold.
NUMERIC_FIELD_PATTERN = rf"^[{PADDING}]*+([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)|[nN][aA][nN])?[{PADDING}]*+$"
# A character that is neither part of a plain decimal number nor padding.
NOT_PLAIN_PATTERN = rf"[^0-9.+\-{PADDING}]"
# The only accepted timestamp shape, checked before the calendar check of the cast.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# An ISO calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_padding(c: Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends.

    Removing a set of characters is slow for each one removed, so most of the padding, plain spaces, goes first.
    """
    return F.btrim(F.trim(c), F.lit(PADDING))


def cut(value: Column, field: Field, start: int = 0) -> Column:
    """The padded text of ``field`` in a line given from character ``start`` on; empty when the line ends before it."""
    if field.end is None:
        return F.substr(value, F.lit(field.start - start + 1))
    return F.substring(value, field.start - start + 1, field.end - field.start)


def blank_to_null(text: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(text, F.lit(""))


def parse_decimal(text: Column, keep_nan: bool = False) -> Column:
    """Text, padded or not, to double: decimal numbers parse, NaN stays NaN or becomes null, anything else is null."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if keep_nan:
        number = number.when(text.rlike(NAN_PATTERN), F.lit(float("nan")))
    return number


def parse_checked_decimal(text: Column, plain: Column) -> Column:
    """Like ``parse_decimal`` with NaN kept, for text without outer spaces; where ``plain``, it has no characters but those of numbers.

    Such text is a decimal number whenever it can be cast; an empty one is not tried, since failing is slow.
    """
    return F.when((text != "") & (plain | text.rlike(NUMERIC_FIELD_PATTERN)), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; any other shape or an impossible time is null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """ISO ``yyyy-MM-dd`` to date; any other shape or an impossible date is null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(c), c)
