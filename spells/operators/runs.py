"""Runs of consecutive member days: gaps, labels, summaries and the merging of run fragments.

A run is a maximal set of one series' member days on consecutive dates.  Days
must be unique per key and date (reduce first), so ``date - row_number`` is
constant exactly within a run.  Every window is partitioned by the series keys
and holds at most one row per calendar day, so its size is bounded by the time
span, not by the volume of raw readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.rules import SpellRule


def series_window(keys: Sequence[str], order: str = "date"):
    """A window over one series, in date (or another column's) order."""
    return Window.partitionBy(*keys).orderBy(order)


def day_gaps(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Days since the previous row of the same series; null on its first row."""
    w = series_window(keys)
    return days.withColumn("gap_days", F.datediff("date", F.lag("date").over(w)))


def run_labels(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Give every day the first date of its run of consecutive days."""
    w = series_window(keys)
    gap = F.datediff("date", F.lag("date").over(w))
    starts = days.withColumn("_start", F.when(F.coalesce(gap != 1, F.lit(True)), F.col("date")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("run_start", F.max("_start").over(running)).drop("_start")


def run_id(keys: Sequence[str]) -> Column:
    """A value shared by the days of one run: the date minus the day's position in the series."""
    return F.date_sub(F.col("date"), F.row_number().over(series_window(keys)))


def summarise_runs(members: DataFrame, rule: SpellRule, keys: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per run of member days: first and last date, day count, severe count and peak.

    ``extra_keys`` split a series further (for instance into month buckets).
    """
    part = [*keys, *extra_keys]
    return (members.withColumn("_run", run_id(part))
            .groupBy(*part, "_run")
            .agg(F.min("date").alias("from_date"),
                 F.max("date").alias("to_date"),
                 F.count(F.lit(1)).alias("duration_in_days"),
                 F.count_if(F.coalesce(rule.severe.expr(), F.lit(False))).alias(rule.severe_name),
                 rule.peak_agg().alias(rule.peak_name))
            .drop("_run"))


def merge_fragments(fragments: DataFrame, rule: SpellRule, keys: Sequence[str]) -> DataFrame:
    """Join run fragments that touch (next start = previous end + 1) into whole runs.

    Fragments of one series never overlap.  A run of any length that crosses
    any number of fragment boundaries comes out as one row.  Only fragment
    summaries are shuffled, at most one per run and bucket.
    """
    w = series_window(keys, "from_date")
    touching = F.datediff("from_date", F.lag("to_date").over(w)) == 1
    flagged = fragments.withColumn("_new", F.when(touching, F.lit(0)).otherwise(F.lit(1)))
    labelled = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    peak = F.max if rule.peak == "max" else F.min
    return (labelled.groupBy(*keys, "_run")
            .agg(F.min("from_date").alias("from_date"),
                 F.max("to_date").alias("to_date"),
                 F.sum("duration_in_days").alias("duration_in_days"),
                 F.sum(rule.severe_name).alias(rule.severe_name),
                 peak(rule.peak_name).alias(rule.peak_name))
            .drop("_run"))


def qualifies(rule: SpellRule) -> Column:
    """Whether a run summary has enough days and severe days to count as a spell."""
    return (F.col("duration_in_days") >= rule.min_days) & (F.col(rule.severe_name) >= rule.min_severe)


def drop_leading_partial(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each series' earliest run when it starts on the 1st of a month, as it may have begun earlier."""
    first = F.min("from_date").over(Window.partitionBy(*keys)) if keys else F.min("from_date").over(Window.partitionBy())
    return (runs.withColumn("_first", first)
            .where(~((F.col("from_date") == F.col("_first")) & (F.dayofmonth("from_date") == 1)))
            .drop("_first"))
