"""Heat and cold waves kept current while readings, late ones and corrections arrive.

A micro-batch can change any past day, and with it make, join, split or undo
waves.  What follows from it is worked out step by step, each from the stored
results of the step before and only around what was touched: its readings, the
days that they belong to, the runs of those stations' months, and the stations' waves.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.dates import utc_date
from spells.functions.text import nan_to_null
from spells.operators.readings import redelivery_rank
from spells.operators.waves import kind_runs, merge_kind_runs, qualified_kinds
from spells.rules import COLD, HEAT, SpellRule
from spells.sources import observations as OBS

_RUN = ("struct<kind: string, from_date: date, to_date: date, duration_in_days: bigint, number_severe_days: bigint, "
        "highest: double, lowest: double>")
_WAVE = ("struct<kind: string, from_date: date, to_date: date, duration_in_days: bigint, number_severe_days: bigint, "
         "peak_temperature: double>")

#: Stored tables.  Each is partitioned by the batch that wrote a row and by the year it is about.
TABLES = {
    "readings": "station string, date date, at long, rank long, max_temperature double, min_temperature double",
    "days": "station string, date date, max_temperature double, min_temperature double",
    "runs": f"station string, month date, last_day date, runs array<{_RUN}>",
    "waves": f"station string, last_day date, waves array<{_WAVE}>",
}


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows as deliveries: of those for one station and time the latest received counts; days are in UTC."""
    return feed.select("station", utc_date(F.col("ts")).alias("date"), F.unix_micros("ts").alias("at"),
                       F.unix_micros("received_at").alias("rank"), nan_to_null(F.col("tx_dryb_10")).alias("max_temperature"),
                       nan_to_null(F.col("tn_dryb_10")).alias("min_temperature"))


def file_deliveries(lines: DataFrame) -> DataFrame:
    """Lines (file_name, value) of observation files as deliveries: a re-delivery supersedes what it delivers again."""
    seconds = (F.unix_date(F.to_date("ts")).cast("long") * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts"))
    return (OBS.readings(lines, keep_file=True)
            .select("station", F.to_date("ts").alias("date"), seconds.cast("long").alias("at"), redelivery_rank().cast("long").alias("rank"),
                    "max_temperature", "min_temperature"))


class CurrentWaves:
    """A stored table of waves, brought up to date by ``merge`` after every batch of deliveries.

    Every step only adds rows, marked with the number of their batch, and the
    newest row of a station's day, month or wave list counts.  A batch that is
    replayed adds the same rows once more, and one that stopped half-way leaves
    every station's waves as they were or as they will be.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Sequence[SpellRule] = (HEAT, COLD)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules

    def _read(self, table: str) -> DataFrame:
        schema = f"{TABLES[table]}, batch long, year int"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as e:  # nothing was stored yet
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _add(self, table: str, rows: DataFrame, batch: int, of: str | None = None) -> DataFrame:
        """Store ``rows``, which are about the date in column ``of``, as part of a batch; returns them as stored."""
        year = F.year(of) if of else F.lit(0)
        (rows.withColumn("batch", F.lit(batch).cast("long")).withColumn("year", year)
         .write.mode("append").partitionBy("batch", "year").parquet(f"{self.root}/{table}"))
        return self._read(table).where(F.col("batch") == batch)

    @staticmethod
    def _newest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v")).select(*keys, "_v.*"))

    def merge(self, deliveries: DataFrame, batch: int) -> None:
        """Take in deliveries (station, date, at, rank, max_temperature, min_temperature) as batch number ``batch``."""
        extremes = ["max_temperature", "min_temperature"]
        winner = F.max(F.struct("rank", *extremes)).alias("_w")  # nulls are smallest, so any value beats them
        day, month = ["station", "date"], ["station", "month"]

        def latest(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*day, "at").agg(winner).select(*day, "at", "_w.*")

        new = self._add("readings", latest(deliveries.where(F.trim("station") != "")), batch, "date")
        first, last = new.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return

        def stored(table: str, first: dt.date, last: dt.date) -> DataFrame:
            return self._read(table).where(F.col("date").between(first, last) & F.col("year").between(first.year, last.year))

        readings = stored("readings", first, last).join(new.select(*day).distinct(), day, "left_semi")
        days = self._add("days", latest(readings).groupBy(*day).agg(
            F.max("max_temperature").alias("max_temperature"), F.min("min_temperature").alias("min_temperature")), batch, "date")

        of_month = F.trunc("date", "month").alias("month")
        days = (stored("days", first.replace(day=1), last.replace(day=calendar.monthrange(last.year, last.month)[1]))
                .select("*", of_month).join(days.select("station", of_month).distinct(), month, "left_semi"))
        days = self._newest(days, [*month, "date"], extremes)
        found = kind_runs(days.where(F.col("max_temperature").isNotNull()), self.rules, month)
        runs = found.groupBy(*month).agg(F.collect_list(F.struct(*[c for c in found.columns if c not in month])).alias("runs"))
        ends = days.groupBy(*month).agg(F.max(F.when(F.col("max_temperature").isNotNull(), F.col("date"))).alias("last_day"))
        runs = self._add("runs", ends.join(runs, month, "left"), batch, "month")

        months = self._newest(self._read("runs").join(runs.select("station").distinct(), "station", "left_semi"),
                              month, ["last_day", "runs"])
        waves = qualified_kinds(merge_kind_runs(months.select("station", F.inline("runs"))), self.rules)
        lists = waves.groupBy("station").agg(F.collect_list(F.struct(*waves.columns[1:])).alias("waves"))
        self._add("waves", months.groupBy("station").agg(F.max("last_day").alias("last_day")).join(lists, "station", "left"), batch)

    def current(self) -> DataFrame:
        """All waves so far; ``is_open`` if the station has no day after the wave yet, so that it may still grow."""
        return self._listed(self._newest(self._read("waves"), ["station"], ["last_day", "waves"]))

    def changed(self, batch: int) -> DataFrame:
        """The waves after a batch that hold one of the days it brought or changed."""
        days = self._read("days").where(F.col("batch") == batch).groupBy("station").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        waves = self._listed(self._read("waves").where(F.col("batch") == batch).dropDuplicates(["station"]))
        return (waves.join(days, "station").where((F.col("to_date") >= F.col("_first")) & (F.col("from_date") <= F.col("_last")))
                .drop("_first", "_last"))

    def newest_day(self) -> dt.date | None:
        """The latest day with a maximum of any station."""
        return self._read("waves").agg(F.max("last_day")).first()[0]

    @staticmethod
    def _listed(stations: DataFrame) -> DataFrame:
        return (stations.select("station", "last_day", F.inline("waves"))
                .withColumn("is_open", F.col("to_date") >= F.col("last_day")).drop("last_day"))

    def follow(self, source: DataFrame, checkpoint: str, deliveries: Callable[[DataFrame], DataFrame],
               also: Callable[[DataFrame, int], None] | None = None) -> None:
        """Take in what has arrived in a stream since the last call with this ``checkpoint``, then stop.

        ``deliveries`` turns its rows into deliveries; ``also`` gets every micro-batch and its number first.
        """
        def take(rows: DataFrame, batch: int) -> None:
            if also:
                also(rows, batch)
            self.merge(deliveries(rows), batch)

        query = (source.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def update_archive(lines: DataFrame, state: str) -> DataFrame:
    """Load the observation files of the ``lines`` stream that are new and return the heat and cold waves of all so far.

    The folder ``state`` keeps everything between runs: which files were loaded
    (the stream's checkpoint), lines without a valid time (``quarantine``), and the waves.
    """
    waves = CurrentWaves(lines.sparkSession, f"{state}/waves")

    def set_aside(rows: DataFrame, batch: int) -> None:
        OBS.quarantine(rows).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(f"{state}/quarantine")

    waves.follow(lines, f"{state}/checkpoint", file_deliveries, set_aside)
    return waves.current().drop("is_open")
