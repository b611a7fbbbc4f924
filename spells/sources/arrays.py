"""Daily series delivered as two parallel arrays per row: ``dates array<string>``, ``temperatures array<double>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.text import DATE_PATTERN, parse_date
from spells.rules import HEAT, SpellRule


def rejection_reason():
    """Why a series cannot be paired position by position, or null when it can."""
    d, t = F.col("dates"), F.col("temperatures")
    return (F.when(d.isNull(), F.lit("null_dates"))
            .when(t.isNull(), F.lit("null_temperatures"))
            .when(F.size(d) != F.size(t), F.lit("unequal_lengths")))


def split_series(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Series that can be paired position by position, and the rejected ones with their reason."""
    tagged = series.withColumn("_reason", rejection_reason())
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("series_id", F.col("_reason").alias("reason"))
    return good, bad


def positions(series: DataFrame) -> DataFrame:
    """One row per array position: ``pos``, the date text and the value."""
    return series.select("series_id", "station", F.posexplode(F.arrays_zip("dates", "temperatures")).alias("pos", "e")) \
        .select("series_id", "station", "pos", F.col("e.dates").alias("date_text"),
                F.col("e.temperatures").alias("max_temperature"))


def waves_from_arrays(series: DataFrame, rule: SpellRule = HEAT) -> DataFrame:
    """Waves per series where positions, not dates, define adjacency.

    Rejected series (null arrays or unequal lengths) yield nothing.  NaN and
    null values are not member days.  Each series is one input row, so the
    window over its positions is bounded by the array length.
    """
    good, _ = split_series(series)
    v = F.col("max_temperature")
    member = F.coalesce(rule.member.expr(), F.lit(False)) & ~F.isnan(v)
    days = positions(good).where(member)
    w = Window.partitionBy("series_id").orderBy("pos")
    runs = (days.withColumn("_run", F.col("pos") - F.row_number().over(w))
            .groupBy("series_id", "station", "_run")
            .agg(F.min("pos").alias("_first"), F.max("pos").alias("_last"),
                 F.min_by("date_text", "pos").alias("_from"), F.max_by("date_text", "pos").alias("_to"),
                 F.count(F.lit(1)).alias("duration_in_days"),
                 F.count_if(F.coalesce(rule.severe.expr(), F.lit(False))).alias(rule.severe_name),
                 rule.peak_agg().alias(rule.peak_name)))
    qualified = runs.where((F.col("duration_in_days") >= rule.min_days) & (F.col(rule.severe_name) >= rule.min_severe))
    return qualified.select("series_id", "station", parse_date(F.col("_from")).alias("from_date"),
                            parse_date(F.col("_to")).alias("to_date"), "duration_in_days", rule.severe_name,
                            rule.peak_name)


def array_checks(series: DataFrame) -> DataFrame:
    """Per series: sizes, equal length, null and NaN values, bad dates and date gaps, and an overall verdict."""
    d, t = F.col("dates"), F.col("temperatures")
    parsed = F.transform(d, lambda x: F.when(x.rlike(DATE_PATTERN), x.try_cast("date")))
    n_d = F.when(d.isNotNull(), F.size(d))
    n_t = F.when(t.isNotNull(), F.size(t))
    null_temps = F.when(t.isNotNull(), F.size(F.filter(t, lambda x: x.isNull())))
    nan_temps = F.when(t.isNotNull(), F.size(F.filter(t, lambda x: F.isnan(x))))
    bad_dates = F.when(d.isNotNull(), F.size(F.filter(parsed, lambda x: x.isNull())))
    head = F.slice(F.col("_p"), 1, F.greatest(F.size("_p") - 1, F.lit(0)))
    tail = F.slice(F.col("_p"), 2, F.greatest(F.size("_p") - 1, F.lit(0)))
    steps = F.zip_with(head, tail, lambda a, b: F.datediff(b, a) != 1)
    gaps = F.when(d.isNotNull(), F.size(F.filter(steps, lambda x: x)))
    checked = series.withColumn("_p", parsed).select(
        "series_id", n_d.cast("int").alias("n_dates"), n_t.cast("int").alias("n_temps"),
        F.coalesce(d.isNotNull() & t.isNotNull() & (F.size(d) == F.size(t)), F.lit(False)).alias("equal_length"),
        null_temps.cast("int").alias("null_temps"), nan_temps.cast("int").alias("nan_temps"),
        bad_dates.cast("int").alias("bad_dates"), gaps.cast("int").alias("date_gaps"))
    ok = (F.col("equal_length") & (F.coalesce("null_temps", F.lit(1)) == 0) & (F.coalesce("nan_temps", F.lit(1)) == 0)
          & (F.coalesce("bad_dates", F.lit(1)) == 0) & (F.coalesce("date_gaps", F.lit(1)) == 0))
    return checked.withColumn("ok", ok)
