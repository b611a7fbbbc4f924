"""What waves are part of: events that span stations, and chains of heat that gaps in the data have cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.operators.runs import qualifies, run_id, series_window
from spells.rules import HEAT, SpellRule


def heat_events(days: DataFrame, waves: DataFrame) -> DataFrame:
    """Waves of all stations merged into events wherever they share a date, directly or through others.

    ``days`` has station, date and max_temperature, and ``waves`` what was
    detected in it.  Waves are first reduced to one row per calendar date, with
    the number of stations in a wave and whether one of these goes on to the next date.
    Only this calendar, which does not grow with the stations, is walked in one task.
    """
    calendar = (waves.select("to_date", F.explode(F.sequence("from_date", "to_date")).alias("date"))
                .groupBy("date").agg(F.count(F.lit(1)).alias("stations"), F.max(F.col("to_date") > F.col("date")).alias("goes_on")))
    in_order = Window.orderBy("date")
    starts = F.when(F.lag("goes_on").over(in_order), None).otherwise(F.col("date"))
    dated = calendar.withColumn("start", starts).withColumn("event", F.max("start").over(in_order)).drop("start", "goes_on")
    dated = dated.checkpoint()
    # the busiest date, and of several the earliest
    busiest = F.max_by(F.struct("date", "stations"), F.struct("stations", -F.unix_date("date"))).alias("busiest")
    events = dated.groupBy("event").agg(F.max("date").alias("to_date"), busiest)
    event_of = F.broadcast(dated.select("date", "event"))  # one row per calendar date
    hottest = F.max("max_temperature").alias("peak")
    of_station = (waves.join(event_of, F.col("from_date") == F.col("date")).groupBy("event", "station")
                  .agg(F.sum("duration_in_days").alias("station_days"), hottest))
    totals = of_station.groupBy("event").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("station_days").alias("station_days"),
        F.min(F.struct((-F.col("peak")).alias("cold"), "station", "peak")).alias("hottest"))
    reporting = (days.join(event_of, "date").select("event", "station").distinct()
                 .groupBy("event").agg(F.count(F.lit(1)).alias("n_reporting")))
    return (events.join(totals, "event").join(reporting, "event")
            .select(F.col("event").alias("from_date"), "to_date", "n_stations", "n_reporting", "station_days",
                    F.col("busiest.date").alias("busiest_date"), F.col("busiest.stations").alias("busiest_stations"),
                    F.col("hottest.peak").alias("max_temperature"), F.col("hottest.station").alias("peak_station")))


def possible_waves(days: DataFrame, max_gap: int = 3, rule: SpellRule = HEAT) -> DataFrame:
    """Chains of member days across gaps of up to ``max_gap`` missing dates that would be waves, had the gaps been severe.

    ``days`` has a row for each date that is not missing.  A chain is 'cut' if a
    wave was found within it all the same, otherwise 'hidden'.
    """
    in_order = series_window(["station"])
    member, severe = (F.coalesce(c.expr(), F.lit(False)) for c in (rule.member, rule.severe))
    flagged = days.select("station", "date", member.alias("member"), severe.alias("severe"))
    linked = F.lag("member").over(in_order) & (F.datediff("date", F.lag("date").over(in_order)) <= max_gap + 1)
    heat = flagged.withColumn("new", F.when(F.coalesce(linked, F.lit(False)), 0).otherwise(1)).where("member")
    chained = heat.withColumn("chain", F.sum("new").over(in_order)).withColumn("run", run_id(["station"]))
    runs = (chained.groupBy("station", "chain", "run")
            .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count(F.lit(1)).alias("duration_in_days"),
                 F.count_if("severe").alias(rule.severe_name)))
    chains = (runs.groupBy("station", "chain")
              .agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"),
                   F.sum("duration_in_days").alias("observed"), F.sum(rule.severe_name).alias(rule.severe_name),
                   F.max(qualifies(rule)).alias("has_wave")))
    length = (F.datediff("to_date", "from_date") + 1).cast("bigint")
    chains = chains.withColumn("duration_in_days", length).withColumn("missing_days", length - F.col("observed"))
    return (chains.where((F.col("missing_days") > 0) & (F.col("duration_in_days") >= rule.min_days)
                         & (F.col(rule.severe_name) + F.col("missing_days") >= rule.min_severe))
            .select("station", "from_date", "to_date", "duration_in_days", "missing_days", rule.severe_name,
                    F.when(F.col("has_wave"), "cut").otherwise("hidden").alias("status")))
