"""Long daily series against their own past: warm spells, jumps and trends.

Every window and array here belongs to one station and holds at most a row per
day or year, so its size is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.operators.runs import run_id, series_window


def plausible(value: Column, lowest: float = -60.0, highest: float = 60.0) -> Column:
    """The value if it is a number within bounds, otherwise null."""
    return F.when(value.between(lowest, highest) & ~F.isnan(value), value)


def day_values(daily: DataFrame) -> DataFrame:
    """(station, date, value): the largest plausible maximum of each date that has one."""
    return (daily.select("station", "date", plausible(F.col("max_temperature")).alias("value")).where(F.col("value").isNotNull())
            .groupBy("station", "date").agg(F.max("value").alias("value")))


def calendar_day(date: Column) -> Column:
    """Month and day as one number, such as 1231."""
    return F.month(date) * 100 + F.dayofmonth(date)


def thresholds(values: DataFrame, days_around: int = 2, percent: int = 90) -> DataFrame:
    """(station, calendar_day, threshold) from the station's values of all years around each calendar day.

    The threshold is the smallest value that at least ``percent`` of the
    sample do not exceed.  29 February has no sample of its own.
    """
    around = F.explode(F.sequence(F.date_sub("date", days_around), F.date_add("date", days_around))).alias("near")
    sample = (values.select("station", "value", around).where(calendar_day(F.col("near")) != 229)
              .groupBy("station", calendar_day(F.col("near")).alias("calendar_day"))
              .agg(F.sort_array(F.collect_list("value")).alias("sample")))
    rank = F.expr(f"cast((size(sample) * {percent} + 99) div 100 as int)")
    return sample.select("station", "calendar_day", F.element_at("sample", rank).alias("threshold"))


def warm_spells(values: DataFrame, min_days: int = 6) -> DataFrame:
    """Runs of at least ``min_days`` days above the station's threshold for the time of year."""
    own = calendar_day(F.col("date"))
    dated = values.withColumn("calendar_day", F.when(own == 229, 228).otherwise(own))
    warm = dated.join(thresholds(values), ["station", "calendar_day"]).where(F.col("value") > F.col("threshold"))
    return (warm.withColumn("run", run_id(["station"])).groupBy("station", "run")
            .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count(F.lit(1)).alias("duration_in_days"),
                 F.round(F.max(F.col("value") - F.col("threshold")), 2).alias("max_excess"))
            .where(F.col("duration_in_days") >= min_days).drop("run"))


def breakpoints(values: DataFrame, min_days: int = 20) -> DataFrame:
    """The month from which each station's temperatures most likely lie higher or lower than before.

    Monthly means less the usual mean of their calendar month are standardised;
    the best split has the greatest sum of squared means on both sides, each
    times its number of months.  One pass of running sums gives all splits.
    """
    months = (values.groupBy("station", F.trunc("date", "month").alias("month"))
              .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_days))
    usual = F.avg("mean").over(Window.partitionBy("station", F.month("month")))
    anomalies = months.select("station", "month", (F.col("mean") - usual).alias("anomaly"))
    station = Window.partitionBy("station")
    so_far = series_window(["station"], "month").rowsBetween(Window.unboundedPreceding, -1)
    x, k, n, a, b = (F.col(c) for c in ("x", "k", "n", "before", "after"))
    split = (anomalies.withColumn("n", F.count(F.lit(1)).over(station)).withColumn("mean", F.avg("anomaly").over(station))
             .withColumn("deviation", F.stddev_pop("anomaly").over(station))
             .withColumn("largest", F.max(F.abs("anomaly")).over(station)).where(F.col("largest") >= 1e-9)
             .withColumn("x", F.col("anomaly") - F.col("mean"))
             .withColumn("k", F.count(F.lit(1)).over(so_far)).withColumn("sum", F.sum("x").over(so_far))
             .where(k > 0).withColumn("before", F.col("sum") / k).withColumn("after", -F.col("sum") / (n - k))
             .withColumn("statistic", (k * a * a + (n - k) * b * b) / (F.col("deviation") * F.col("deviation"))))
    best = F.max_by(F.struct("month", "statistic", (b - a).alias("shift")), F.struct(F.round("statistic", 9), -k)).alias("best")
    return (split.groupBy("station").agg(F.max("n").alias("n_months"), best)
            .select("station", "n_months", F.date_format("best.month", "yyyy-MM").alias("break_month"), "best.statistic", "best.shift"))


def trends(yearly: DataFrame, indices: list[str]) -> DataFrame:
    """Slope and strength of the trend of each yearly value (Theil-Sen slope, Mann-Kendall test with ties).

    ``yearly`` has station, year and the columns in ``indices``.  Stations with one year are left out.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("index"), F.col(i).cast("long").alias("v")) for i in indices])).alias("i")
    series = (yearly.select("station", "year", values).groupBy("station", F.col("i.index").alias("index"))
              .agg(F.sort_array(F.collect_list(F.struct("year", F.col("i.v").alias("v")))).alias("years")).where("size(years) > 1"))
    pairs = series.select("station", "index", F.expr("cast(size(years) as bigint)").alias("n_years"), F.expr(
        "flatten(transform(years, (a, i) -> transform(slice(years, i + 2, size(years)), b -> "
        "struct((b.v - a.v) / (b.year - a.year) as slope, sign(b.v - a.v) as sign))))").alias("pairs"), F.expr(
        "transform(array_distinct(years.v), v -> cast(size(filter(years, y -> y.v = v)) as bigint))").alias("ties"))
    slopes = pairs.withColumn("slopes", F.expr("array_sort(pairs.slope)")).withColumn(
        "s", F.expr("cast(aggregate(pairs.sign, 0D, (s, x) -> s + x) as bigint)"))
    median = F.expr("(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2")
    variance = F.expr("(n_years * (n_years - 1) * (2 * n_years + 5) - aggregate(ties, 0L, (s, t) -> s + t * (t - 1) * (2 * t + 5))) / 18")
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.sign("s")) / F.sqrt(variance))
    return slopes.select("station", "index", "n_years", (10 * median).alias("slope_per_decade"), "s", z.alias("z"))
