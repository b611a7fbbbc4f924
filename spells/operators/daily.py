"""Reduce readings to one row per series and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spells.functions.text import nan_to_null


def daily_extremes(readings: DataFrame, keys: Sequence[str] = ("station",), day: Column | None = None) -> DataFrame:
    """Per key and day: smallest minimum, largest maximum and the number of readings.

    Repeated readings cannot change an extreme.  ``day`` defaults to the date
    part of ``ts`` as written.  Partial aggregation runs before the shuffle, so
    only one row per task, key and day crosses the network.
    """
    day = F.to_date("ts") if day is None else day
    return (readings.groupBy(*keys, day.alias("date"))
            .agg(F.min("min_temperature").alias("min_temperature"),
                 F.max("max_temperature").alias("max_temperature"),
                 F.count(F.lit(1)).alias("n_readings")))


def daily_max(readings: DataFrame, keys: Sequence[str] = ("station",), day: Column | None = None) -> DataFrame:
    """Per key and day the largest non-null maximum; days without one are absent."""
    day = F.to_date("ts") if day is None else day
    return (readings.where(F.col("max_temperature").isNotNull())
            .groupBy(*keys, day.alias("date"))
            .agg(F.max("max_temperature").alias("max_temperature")))


def reduce_daily_table(daily: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """One row per key and date of a daily table: largest maximum and smallest minimum, NaN ignored.

    ``n_rows`` counts the input rows of the key and date.
    """
    return (daily.groupBy(*keys, "date")
            .agg(F.max(nan_to_null(F.col("max_temperature"))).alias("max_temperature"),
                 F.min(nan_to_null(F.col("min_temperature"))).alias("min_temperature"),
                 F.count(F.lit(1)).alias("n_rows")))


def daily_values(daily: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Clean daily values for detection: dates without a maximum are absent."""
    return (reduce_daily_table(daily, keys)
            .where(F.col("max_temperature").isNotNull())
            .select(*keys, "date", "max_temperature", "min_temperature"))
