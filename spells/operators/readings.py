"""Operators on readings ``(station, ts, temperature, min_temperature, max_temperature)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = ("temperature", "min_temperature", "max_temperature")


def filter_stations(readings: DataFrame, stations: Iterable[str], column: str = "station") -> DataFrame:
    """Keep the readings of the given station ids (exact, case-sensitive)."""
    return readings.where(F.col(column).isin(list(stations)))


def drop_missing(readings: DataFrame, column: str = "max_temperature") -> DataFrame:
    """Drop readings whose value is null or NaN."""
    c = F.col(column)
    return readings.where(c.isNotNull() & ~F.isnan(c))


def fill_extremes(readings: DataFrame) -> DataFrame:
    """Fill a missing minimum or maximum from the plain temperature and flag where that happened."""
    t = F.col("temperature")
    return readings.select(
        "station", "ts", "temperature",
        F.coalesce("min_temperature", t).alias("min_temperature"),
        F.coalesce("max_temperature", t).alias("max_temperature"),
        (F.col("min_temperature").isNull() & t.isNotNull()).alias("filled_min"),
        (F.col("max_temperature").isNull() & t.isNotNull()).alias("filled_max"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Exact repeats (equal in all columns, nulls equal) collapse to one row."""
    return readings.dropDuplicates(["station", "ts", *VALUE_COLUMNS])


def redelivery_rank(file_name_col: str = "file_name"):
    """How far a file supersedes others: a file named ``X_rN.txt`` re-delivers ``X.txt`` and ranks N."""
    n = F.regexp_extract(F.col(file_name_col), r"_r([0-9]+)\.txt$", 1)
    return F.when(n == F.lit(""), F.lit(0)).otherwise(n.cast("int"))


def corrected_readings(readings_with_file: DataFrame) -> DataFrame:
    """One reading per ``(station, ts)``, taken from the most superseding delivery that has it.

    Among that delivery's rows the largest maximum, then minimum, then
    temperature wins, nulls last.  This is one hash aggregation with map-side
    combine: the winner is the largest struct, and Spark orders nulls first so
    the largest struct skips them.
    """
    best = F.max(F.struct(
        redelivery_rank().alias("rank"),
        F.col("max_temperature"), F.col("min_temperature"), F.col("temperature"),
        F.col("file_name"),
    )).alias("best")
    return (readings_with_file.groupBy("station", "ts").agg(best)
            .select("station", "ts", "best.temperature", "best.min_temperature",
                    "best.max_temperature", "best.file_name"))
