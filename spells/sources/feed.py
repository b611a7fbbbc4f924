"""The live ten-minute feed: one row per delivered reading, with resends and corrections.

Columns: ``station, ts, received_at, t_dryb_10, tn_dryb_10, tx_dryb_10, u_10, source_file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spells.functions.dates import utc_date
from spells.functions.text import nan_to_null

FEED_COLUMNS = ["station", "ts", "received_at", "t_dryb_10", "tn_dryb_10", "tx_dryb_10", "u_10", "source_file"]
FEED_SCHEMA = ("station string, ts timestamp, received_at timestamp, t_dryb_10 double, tn_dryb_10 double, "
               "tx_dryb_10 double, u_10 double, source_file string")

# Which delivery of a reading wins: latest arrival, then largest maximum, minimum and temperature (nulls last).
PRECEDENCE = ["received_at", "tx_dryb_10", "tn_dryb_10", "t_dryb_10", "u_10", "source_file"]


def winner(precedence: list[str] = PRECEDENCE) -> Column:
    """The struct whose maximum is the winning delivery (Spark orders nulls first, so max skips them)."""
    rest = [c for c in FEED_COLUMNS if c not in precedence and c not in ("station", "ts")]
    return F.struct(*[F.col(c) for c in precedence + rest])


def latest_readings(feed: DataFrame) -> DataFrame:
    """One row per ``(station, ts)``: the latest delivery, values as delivered.

    A single aggregation of the winning struct: resends collapse map-side and
    only one row per task and key is shuffled.
    """
    return (feed.groupBy("station", "ts").agg(F.max(winner()).alias("_w"))
            .select("station", "ts", *[F.col(f"_w.{c}").alias(c) for c in FEED_COLUMNS[2:]]))


def clean_latest_readings(feed: DataFrame) -> DataFrame:
    """Latest deliveries with NaN read as null, so a NaN never wins a tie or counts as a value."""
    cleaned = feed.select("station", "ts", "received_at",
                          *[nan_to_null(F.col(c)).alias(c) for c in ("t_dryb_10", "tn_dryb_10", "tx_dryb_10", "u_10")],
                          "source_file")
    return latest_readings(cleaned)


def feed_as_readings(feed: DataFrame) -> DataFrame:
    """Feed rows as readings keyed by the UTC day of ``ts``."""
    return feed.select("station", "ts", F.col("t_dryb_10").alias("temperature"),
                       F.col("tn_dryb_10").alias("min_temperature"),
                       F.col("tx_dryb_10").alias("max_temperature"), utc_date(F.col("ts")).alias("date"))


def late_rows(feed: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Per station and UTC day: rows, late rows (arrived more than ``delay`` after ``ts``), largest lateness."""
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")  # exact, microseconds
    return (feed.groupBy("station", utc_date(F.col("ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(lateness > F.lit(delay_seconds * 1_000_000)).alias("n_late"),
                 F.max(F.floor(lateness / F.lit(60_000_000))).cast("bigint").alias("max_lateness_minutes")))


def station_day_health(feed: DataFrame, cadence_minutes: int = 10, delay_seconds: int = 3600) -> DataFrame:
    """Per station and UTC day: rows received, distinct reading times against the expected count, identical
    resends, corrections (extra versions of a reading) and late arrivals.

    Deliveries are first grouped per reading and version, then per reading,
    then per day; each step combines map-side, so a busy station never lands
    whole in one task.
    """
    values = ["t_dryb_10", "tn_dryb_10", "tx_dryb_10", "u_10"]
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(delay_seconds * 1_000_000)
    versions = (feed.groupBy("station", "ts", *values)
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")))
    readings = (versions.groupBy("station", "ts")
                .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"), F.sum("_late").alias("_late")))
    return (readings.groupBy("station", utc_date(F.col("ts")).alias("date"))
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_readings"),
                 F.sum(F.col("_n") - F.col("_versions")).alias("resends"),
                 F.sum(F.col("_versions") - 1).alias("corrections"),
                 F.sum("_late").alias("late_rows"))
            .withColumn("expected", F.lit(1440 // cadence_minutes).cast("bigint"))
            .select("station", "date", "n_rows", "n_readings", "expected", "resends", "corrections", "late_rows"))
