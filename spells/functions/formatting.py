"""Text renderings of waves and daily readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column, decimal_comma: bool = False) -> Column:
    """A number with one decimal, a point or optionally a comma as separator."""
    text = F.format_string("%.1f", x)
    return F.regexp_replace(text, r"\.", ",") if decimal_comma else text


def heat_wave_line(decimal_comma: bool = False) -> Column:
    """'From date: F, to date: T, duration: D, Number Tropical Days: N, Max Temperature: M'."""
    return F.format_string(
        "From date: %s, to date: %s, duration: %d, Number Tropical Days: %d, Max Temperature: %s",
        F.date_format("from_date", "yyyy-MM-dd"),
        F.date_format("to_date", "yyyy-MM-dd"),
        F.col("duration_in_days"),
        F.col("number_tropical_days"),
        one_decimal(F.col("max_temperature"), decimal_comma),
    )


def cold_wave_line(decimal_comma: bool = False) -> Column:
    """'From date: F, to date: T, duration: D, Number Severe Frost Days: N, Min Temperature: M'."""
    return F.format_string(
        "From date: %s, to date: %s, duration: %d, Number Severe Frost Days: %d, Min Temperature: %s",
        F.date_format("from_date", "yyyy-MM-dd"),
        F.date_format("to_date", "yyyy-MM-dd"),
        F.col("duration_in_days"),
        F.col("number_severe_frost_days"),
        one_decimal(F.col("min_temperature"), decimal_comma),
    )


def daily_reading_line() -> Column:
    """'(date=YYYY-MM-DD, location=L, maxTemperature=M)'."""
    return F.format_string(
        "(date=%s, location=%s, maxTemperature=%s)",
        F.date_format("date", "yyyy-MM-dd"),
        F.col("location"),
        one_decimal(F.col("max_temperature")),
    )
