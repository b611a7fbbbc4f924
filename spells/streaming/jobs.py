"""Streaming jobs over the feed: each returns a streaming DataFrame or runs a checkpointed query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.functions.dates import utc_date
from spells.rules import HEAT, SpellRule
from spells.streaming.feed import day_of, daily_window_aggregate, watermarked


def stream_daily_extremes(feed: DataFrame, delay: str = "2 days") -> DataFrame:
    """Daily minimum and maximum per station, each day emitted once, when the watermark passes it (append)."""
    days = daily_window_aggregate(feed, delay)
    return days.select("station", day_of().alias("date"), "min_temperature", "max_temperature", "n_rows")


def stream_waves(feed: DataFrame, rule: SpellRule = HEAT, delay: str = "2 days") -> DataFrame:
    """Waves on a stream, each emitted once it can no longer grow (append).

    Days are tumbling one-day windows; member days then form session windows
    with a one-day gap over the days' event times, so consecutive days join
    and a missing or non-member day closes the session.  Only complete
    sessions leave the state store, and only qualified ones are output.
    """
    days = daily_window_aggregate(feed, delay)
    members = (days.select("station", F.window_time("day").alias("day_time"), day_of().alias("date"),
                           "min_temperature", "max_temperature")
               .where(F.coalesce(rule.member.expr(), F.lit(False))))
    runs = (members.groupBy("station", F.session_window("day_time", "1 day").alias("run"))
            .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"),
                 F.count(F.lit(1)).alias("duration_in_days"),
                 F.count_if(F.coalesce(rule.severe.expr(), F.lit(False))).alias(rule.severe_name),
                 rule.peak_agg().alias(rule.peak_name)))
    return (runs.where((F.col("duration_in_days") >= rule.min_days) & (F.col(rule.severe_name) >= rule.min_severe))
            .select("station", "from_date", "to_date", "duration_in_days", rule.severe_name, rule.peak_name))


def stream_dedup(feed: DataFrame, delay: str = "2 days") -> DataFrame:
    """Pass each (station, ts) on once; its state is dropped when the watermark passes ``ts`` (append)."""
    return watermarked(feed, delay).dropDuplicates(["station", "ts"])


def days_to_repair(streamed: DataFrame, feed: DataFrame) -> DataFrame:
    """Station-days whose finished result in ``streamed`` lacks rows of the feed, because they came too late.

    ``streamed`` is the output of ``stream_daily_extremes``.  Days are finished
    in order, so each one up to the newest is; one that is absent lacks all rows.
    """
    newest = streamed.agg(F.max("date").alias("d")).collect()[0].d
    received = (feed.groupBy("station", utc_date(F.col("ts")).alias("date")).agg(F.count(F.lit(1)).alias("rows_received"))
                .where(F.col("date") <= F.lit(newest).cast("date")))
    counted = streamed.select(F.col("station").alias("_station"), F.col("date").alias("_date"), "n_rows")
    same = F.col("station").eqNullSafe(F.col("_station")) & (F.col("date") == F.col("_date"))
    return (received.join(counted, same, "left")
            .select("station", "date", "rows_received", F.coalesce("n_rows", F.lit(0)).alias("rows_streamed"))
            .where("rows_streamed < rows_received"))
