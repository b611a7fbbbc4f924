"""Monthly processing of daily series: open runs, rereads, the rolling recipe and exact carry-over.

Run state at a month end is the run of member days that reaches the month's
last day.  ``MonthlyWaves`` keeps that state between batches so that the wave
table after each month equals a full recompute over all data up to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.functions.dates import month_label
from spells.operators import runs as R
from spells.operators.waves import member_days, wave_columns
from spells.rules import HEAT, SpellRule
from spells.session import shared_root


def run_progress(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Every member day with its run start and the run's day count, severe count and peak up to that day."""
    labelled = R.run_labels(member_days(daily, rule), keys)
    w = (Window.partitionBy(*keys, "run_start").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peak = F.max if rule.peak == "max" else F.min
    return (labelled
            .withColumn("run_days", F.count(F.lit(1)).over(w))
            .withColumn("severe_days", F.sum(F.coalesce(rule.severe.expr(), F.lit(False)).cast("long")).over(w))
            .withColumn("run_peak", peak(rule.peak_column).over(w)))


def open_runs_at_month_end(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per series and month whose last day is a member day: the run open at that day, up to it."""
    p = run_progress(daily, rule, keys)
    return (p.where(F.col("date") == F.last_day("date"))
            .select(*keys, month_label(F.col("date")).alias("month"), "run_start", "run_days",
                    F.col("severe_days").alias("tropical_days" if rule.kind == "heat" else "severe_days"),
                    F.col("run_peak").alias(rule.peak_name)))


def wave_onsets(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """For each wave, the first day on which its run already qualified (enough days and severe days so far)."""
    p = run_progress(daily, rule, keys)
    ok = (F.col("run_days") >= rule.min_days) & (F.col("severe_days") >= rule.min_severe)
    return (p.where(ok).groupBy(*keys, "run_start")
            .agg(F.min("date").alias("onset_date"))
            .select(*keys, F.col("run_start").alias("from_date"), "onset_date"))


def series_to_reprocess(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Months M whose first day and the previous month's last day are both member days of a series.

    Such a series needs its previous month reread (or its carried run) when M
    is processed; every open run counts, qualified or not.
    """
    p = run_progress(daily, rule, keys)
    nxt = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    return (p.withColumn("_next", nxt)
            .where((F.col("date") == F.last_day("date")) & (F.col("_next") == F.date_add("date", 1)))
            .select(*keys, month_label(F.col("_next")).alias("month"),
                    F.col("run_start").alias("open_run_start"), F.col("run_days").alias("open_run_days")))


def rolling_pairs(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """The rolling recipe: detect in every window of months m and m+1, keep the latest window's wave per start.

    A window exists for each month in which the series has a date.  Each day
    belongs to its own month's window and, when the series has a date in the
    previous month, to that one's too; a run starting on the first day of the
    window's month m is dropped as possibly partial.  A wave touching three
    months is cut short, which is the recipe's known limit.  Whether the
    previous month has data comes from a window over the series' months, so
    the table is read once and the days are shuffled once, by series.
    """
    month_index = F.year("date") * 12 + F.month("date")
    earlier = (Window.partitionBy(*keys).orderBy("_mi")
               .rangeBetween(Window.unboundedPreceding, -1))
    days = (daily.withColumn("_mi", month_index)
            .withColumn("_prev_mi", F.max("_mi").over(earlier)))
    own = F.trunc("date", "month")
    pairs = F.when(F.col("_prev_mi") == F.col("_mi") - 1, F.array(own, F.add_months(own, -1))).otherwise(F.array(own))
    windows = days.withColumn("_w", F.explode(pairs))
    runs = R.summarise_runs(member_days(windows, rule), rule, keys, extra_keys=["_w"])
    runs = runs.where(~(F.col("from_date") == F.col("_w")) & R.qualifies(rule))
    cols = ["to_date", "duration_in_days", rule.severe_name, rule.peak_name]
    latest = F.max(F.struct(F.col("_w"), *[F.col(c) for c in cols])).alias("_v")
    return (runs.groupBy(*keys, "from_date").agg(latest)
            .select(*keys, "from_date", *[F.col(f"_v.{c}").alias(c) for c in cols]))


class MonthlyWaves:
    """Wave detection month by month with the open run carried between batches.

    Storage below ``root`` is append-only; every run writes a new attempt
    folder and nothing is ever deleted or overwritten:

    - ``runs/attempt=A/batch=YYYY-MM``: the runs within the month alone;
    - ``waves/attempt=A/batch=YYYY-MM``: waves found or grown in that month, open ones once they qualify;
    - ``carry/attempt=A/batch=YYYY-MM``: runs still open on the month's last day, qualified or not;
    - ``progress/attempt=A``: the months that attempt A completed, its number, and a checksum of each month's
      rows if one was given, written last.

    Readers take each month from its newest completed attempt, so an attempt
    that failed half-way is invisible and a corrected month replaces the old one.

    ``process`` runs one month from its own rows and the previous carry;
    ``backfill`` does the same for many months in one job, for history.
    ``waves`` reads the table after the last completed month: per start date,
    the version of the latest month.
    """

    def __init__(self, spark: SparkSession, root: str, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rule = rule
        self.keys = list(keys)
        shared_root(spark)  # makes sure checkpoint() has its shared folder

    # -- storage ---------------------------------------------------------------------------
    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _schema(self, daily_schema) -> str:
        types = {f.name: f.dataType.simpleString() for f in daily_schema.fields}
        key_types = ", ".join(f"{k} {types[k]}" for k in self.keys)
        r = self.rule
        return (f"{key_types}, from_date date, to_date date, duration_in_days bigint, "
                f"{r.severe_name} bigint, {r.peak_name} double, attempt string, batch string")

    def _read(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(part))
        except Exception as e:  # the folder does not exist before the first batch
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], schema)
            raise

    def _progress(self) -> DataFrame:
        """The newest completed attempt of each month."""
        done = self._read("progress", "batch string, number bigint, content string, attempt string")
        return (done.groupBy("batch").agg(F.max(F.struct("number", "attempt", "content")).alias("_newest"))
                .select("batch", "_newest.*"))

    def _committed(self, part: str, schema: str) -> DataFrame:
        return self._read(part, schema).join(self._progress(), ["attempt", "batch"], "left_semi").drop("attempt")

    def completed(self) -> list[str]:
        """Batch ids whose outputs are complete, ascending (one small row per month)."""
        return sorted(r.batch for r in self._progress().select("batch").collect())

    def with_completed(self, contents: DataFrame) -> DataFrame:
        """Months and the checksums of their rows (batch, content); completed months that have no rows any more get null."""
        return contents.join(self._progress().select("batch"), "batch", "full_outer")

    def first_changed(self, contents: DataFrame) -> str | None:
        """The earliest month that is new or whose rows were others when it was completed."""
        known = self._progress().select("batch", F.col("content").alias("_known"), F.lit(True).alias("_done"))
        same = F.col("_done") & F.col("content").eqNullSafe(F.col("_known"))
        return (contents.join(known, "batch", "left").where(~F.coalesce(same, F.lit(False)))
                .agg(F.min("batch")).first()[0])

    # -- processing ------------------------------------------------------------------------
    def _fragments(self, days: DataFrame) -> DataFrame:
        members = member_days(days, self.rule).withColumn("batch", month_label(F.col("date")))
        return R.summarise_runs(members, self.rule, self.keys, extra_keys=["batch"])

    def _carry_before(self, schema: str, done: list[str]) -> DataFrame:
        carry = self._committed("carry", schema)
        return carry.where(F.col("batch") == F.lit(done[-1])) if done else carry.limit(0)

    def process(self, daily_month: DataFrame, batch: str, contents: DataFrame | None = None) -> None:
        """Process month ``batch`` ('yyyy-MM') from its own daily rows and the carried runs.

        When later months are complete already, this is a correction: what they
        carried may have changed, so they are redone from their stored runs.
        """
        schema = self._schema(daily_month.schema)
        done = self.completed()
        later = [b for b in done if b > batch]
        runs = self._fragments(daily_month.where(month_label(F.col("date")) == F.lit(batch)))
        if later:
            runs = runs.unionByName(self._committed("runs", schema).where(F.col("batch") > F.lit(batch)))
        batches = self.spark.createDataFrame([(b,) for b in [batch, *later]], "batch string")
        known = self._progress().select("batch", "content") if contents is None else contents
        self._write(runs, self._carry_before(schema, [b for b in done if b < batch]), batches.join(known, "batch", "left"))

    def backfill(self, daily: DataFrame, since: str | None = None, contents: DataFrame | None = None) -> None:
        """Process every month of ``daily`` from ``since`` on, or after the last completed one, in one job per output.

        ``contents`` (batch, content) lists the months to complete with their
        checksums, by default those of ``daily``.
        """
        done = self.completed()
        month = month_label(F.col("date"))
        if since is not None:
            done = [b for b in done if b < since]
            daily = daily.where(month >= F.lit(since))
        elif done:
            daily = daily.where(month > F.lit(done[-1]))
        if contents is None:
            contents = daily.select(month.alias("batch"), F.lit(None).cast("string").alias("content")).distinct()
        self._write(self._fragments(daily), self._carry_before(self._schema(daily.schema), done), contents)

    def _write(self, runs: DataFrame, carry: DataFrame, batches: DataFrame) -> None:
        """Join each month's runs with those before them and write what the table needs to know of each month."""
        attempt = uuid.uuid4().hex
        number = (self._progress().agg(F.max("number").alias("n")).collect()[0].n or 0) + 1
        r = self.rule
        allf = runs.unionByName(carry.withColumn("_carried", F.lit(True)), allowMissingColumns=True)
        w = R.series_window(self.keys, "from_date")
        touching = F.datediff("from_date", F.lag("to_date").over(w)) == 1
        allf = allf.withColumn("_run", F.sum(F.when(touching, 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        rw = (Window.partitionBy(*self.keys, "_run").orderBy("from_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        peak = F.max if r.peak == "max" else F.min
        own = wave_columns(r, self.keys)
        state = (allf
                 .withColumn("_own", F.struct(*own))
                 .withColumn("_start", F.min("from_date").over(rw))
                 .withColumn("_days", F.sum("duration_in_days").over(rw))
                 .withColumn("_severe", F.sum(r.severe_name).over(rw))
                 .withColumn("_peak", peak(r.peak_name).over(rw))
                 .where(F.col("_carried").isNull())
                 .select(*self.keys, F.col("_start").alias("from_date"), "to_date",
                         F.col("_days").alias("duration_in_days"), F.col("_severe").alias(r.severe_name),
                         F.col("_peak").alias(r.peak_name), "batch", "_own"))
        state = state.checkpoint(eager=True)
        for part, rows in [("runs", state.select("_own.*", "batch")),
                           ("waves", state.where(R.qualifies(r)).drop("_own")),
                           ("carry", state.where(F.col("to_date") == F.last_day("to_date")).drop("_own"))]:
            rows.write.partitionBy("batch").parquet(f"{self._path(part)}/attempt={attempt}")
        (batches.withColumn("number", F.lit(number).cast("bigint")).coalesce(1)
         .write.parquet(f"{self._path('progress')}/attempt={attempt}"))

    def waves(self, daily_schema) -> DataFrame:
        """The wave table after the last completed batch: the latest batch's version of each start date."""
        r = self.rule
        stored = self._committed("waves", self._schema(daily_schema))
        cols = ["to_date", "duration_in_days", r.severe_name, r.peak_name]
        latest = F.max(F.struct("batch", *cols)).alias("_v")
        return (stored.groupBy(*self.keys, "from_date").agg(latest)
                .select(*self.keys, "from_date", *[F.col(f"_v.{c}").alias(c) for c in cols]))
