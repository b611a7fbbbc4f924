"""Jobs over the daily extremes table (``daily_obs``) and the stored wave table (``wave_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.functions.dates import month_label
from spells.operators import incremental as INC
from spells.operators import store as ST
from spells.operators.daily import daily_values, reduce_daily_table
from spells.operators.waves import detect, detect_kinds, detect_partitioned, validate_daily
from spells.operators.waves import wave_days as _wave_days
from spells.plans.sql import DAILY_VALUES_SQL, HEAT_DAILY_SQL, waves_sql
from spells.rules import COLD, HEAT, SpellRule, Condition
from spells.session import new_run_dir, read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_obs")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_values(_daily(spark, data_dir))


def daily_obs_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per station and date: largest maximum, smallest minimum, input row count."""
    return reduce_daily_table(_daily(spark, data_dir))


def _flags(days: DataFrame) -> list:
    def flag(test: Condition):
        return F.coalesce(test.expr(), F.lit(False))
    return [flag(HEAT.member).alias("is_summer_day"), flag(HEAT.severe).alias("is_tropical_day"),
            flag(COLD.member).alias("is_ice_day"), flag(COLD.severe).alias("is_severe_frost_day")]


def day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day classified as summer, tropical, ice and severe-frost day."""
    days = reduce_daily_table(_daily(spark, data_dir))
    return days.select("station", "date", "max_temperature", "min_temperature", *_flags(days))


def yearly_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: days, and summer, tropical, ice and severe-frost days."""
    days = reduce_daily_table(_daily(spark, data_dir))
    flagged = days.select("station", F.year("date").alias("year"), *_flags(days))
    return flagged.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("is_summer_day").alias("summer_days"),
        F.count_if("is_tropical_day").alias("tropical_days"),
        F.count_if("is_ice_day").alias("ice_days"),
        F.count_if("is_severe_frost_day").alias("severe_frost_days"))


def heat_waves_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves after checking the input columns; a station's first run is dropped when it starts on a 1st."""
    daily = validate_daily(_daily(spark, data_dir))
    return detect(daily_values(daily), HEAT, drop_leading=True)


def cold_waves_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold waves over each station's whole daily history."""
    return detect(_values(spark, data_dir), COLD)


def heat_waves_partitioned(spark: SparkSession, data_dir: str, bucket: str | int = "month") -> DataFrame:
    """Heat waves from per-bucket fragments, equal to whole-series detection for any bucket."""
    return detect_partitioned(_values(spark, data_dir), HEAT, bucket=bucket)


def spells_by_rule(spark: SparkSession, data_dir: str, rule: SpellRule = HEAT) -> DataFrame:
    """Spells under any rule, with generic column names for the severe count and the peak."""
    return detect(_values(spark, data_dir), rule.renamed("number_severe_days", "peak_temperature"))


def all_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat and cold waves of every station in one table, marked by kind, from one pass over the days."""
    return detect_kinds(_values(spark, data_dir), [HEAT, COLD])


def station_wave_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station over its whole daily history: heat and cold wave counts, the longest heat wave, the hottest
    and the coldest wave peak, and the first and last year with any wave."""
    spells = detect_kinds(_values(spark, data_dir), [HEAT, COLD])
    heat = F.col("kind") == F.lit("heat")
    cold = F.col("kind") == F.lit("cold")
    return (spells.groupBy("station")
            .agg(F.count_if(heat).alias("heat_waves"), F.count_if(cold).alias("cold_waves"),
                 F.max(F.when(heat, F.col("duration_in_days"))).alias("longest_heat_wave"),
                 F.max(F.when(heat, F.col("peak_temperature"))).alias("hottest"),
                 F.min(F.when(cold, F.col("peak_temperature"))).alias("coldest"),
                 F.min(F.year("from_date")).alias("first_year"), F.max(F.year("from_date")).alias("last_year")))


def heat_waves_of_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves of the daily table's clean daily values."""
    return detect(_values(spark, data_dir), HEAT)


def wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day inside a heat wave, linked to its wave."""
    days = _values(spark, data_dir)
    out = _wave_days(detect(days, HEAT), days, HEAT)
    return out.withColumnRenamed("is_severe", "is_tropical")


def yearly_wave_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year with data: number of heat waves, their days, the longest and the hottest."""
    days = reduce_daily_table(_daily(spark, data_dir))
    years = days.select("station", F.year("date").alias("year")).distinct()
    waves = detect(days.where(F.col("max_temperature").isNotNull()), HEAT)
    stats = (waves.groupBy("station", F.year("from_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_waves"), F.sum("duration_in_days").alias("wave_days"),
                  F.max("duration_in_days").alias("longest"), F.max("max_temperature").alias("hottest")))
    return (years.join(stats, ["station", "year"], "left")
            .select("station", "year", F.coalesce("n_waves", F.lit(0)).alias("n_waves"),
                    F.coalesce("wave_days", F.lit(0)).cast("bigint").alias("wave_days"), "longest", "hottest"))


def top_longest_waves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k longest heat waves of all stations, ties by tropical days, maximum, station and start."""
    order = [F.col("duration_in_days").desc(), F.col("number_tropical_days").desc(),
             F.col("max_temperature").desc(), F.col("station").asc(), F.col("from_date").asc()]
    top = heat_waves_of_daily(spark, data_dir).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def open_runs_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carry state of monthly processing: each run of heat days still open on a month's last day."""
    return INC.open_runs_at_month_end(_values(spark, data_dir), HEAT)


def heat_wave_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each heat wave, the day it first qualified, the earliest day an alert could go out."""
    return INC.wave_onsets(_values(spark, data_dir), HEAT)


def series_to_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and months whose previous month must be reread because a run crosses into the month."""
    return INC.series_to_reprocess(_values(spark, data_dir), HEAT)


def waves_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves by the rolling recipe over month pairs, latest version per start date."""
    return INC.rolling_pairs(_values(spark, data_dir), HEAT)


def waves_carry_over(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Monthly batches with the open run carried over; equals a full recompute.

    ``state`` is the folder that keeps the progress.  A later call with it starts
    at the first month that is new or has other rows than when it was
    completed, such as one that was still running, and with the runs carried into it.
    Months before the newest go through in one job; the newest runs as an
    ordinary monthly batch from its own days and the carried runs.
    """
    run = new_run_dir(spark, "waves_carry_over")
    proc = INC.MonthlyWaves(spark, state or f"{run}/state", HEAT)
    raw = _daily(spark, data_dir)
    month = month_label(F.col("date"))
    row = F.xxhash64("station", "date", "max_temperature", "min_temperature").cast("decimal(38, 0)")
    contents = raw.groupBy(month.alias("batch")).agg(F.concat_ws(" ", F.count(F.lit(1)), F.sum(row)).alias("content"))
    contents = proc.with_completed(contents).checkpoint()  # one row per month
    since = proc.first_changed(contents)
    if since is not None:
        daily_values(raw.where(month >= F.lit(since))).write.parquet(f"{run}/days")
        days = spark.read.parquet(f"{run}/days")
        last = contents.agg(F.max("batch")).first()[0]
        if since < last:
            earlier = contents.where((F.col("batch") >= since) & (F.col("batch") < last))
            proc.backfill(days.where(month < F.lit(last)), since, earlier)
        proc.process(days, last, contents)
    return proc.waves(_values(spark, data_dir).schema)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wave_store")


def compact_wave_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per station and start date: the latest written version."""
    return ST.compact_store(_stored(spark, data_dir))


def upsert_waves(spark: SparkSession, data_dir: str, state: str | None = None, new_state: str | None = None) -> DataFrame:
    """Fresh heat waves replace stored ones by station and start date; the result is the new stored state.

    ``state`` is the folder of an earlier result to go on from, by default the
    stored table.  The merged table is written to ``new_state``, by default a new
    folder, with the batch and time of each wave, so it can be merged into again.
    """
    values = ["to_date", "duration_in_days", "number_tropical_days", "max_temperature"]
    stored = ST.compact_store(spark.read.parquet(state) if state else _stored(spark, data_dir))
    fresh = heat_waves_of_daily(spark, data_dir).withColumns(
        {"batch_id": F.date_format("to_date", "yyyy-MM"), "written_at": F.current_timestamp()})
    out = new_state or new_run_dir(spark, "upsert_waves")
    ST.upsert(stored, fresh, value_columns=[*values, "batch_id", "written_at"]).write.parquet(out)
    return spark.read.parquet(out).drop("batch_id", "written_at")


def wave_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, withdrawn and unchanged waves between the stored table and a recompute."""
    return ST.diff(ST.compact_store(_stored(spark, data_dir)), heat_waves_of_daily(spark, data_dir))


def daily_obs_quality(spark: SparkSession, data_dir: str, lo: float = -60.0, hi: float = 60.0) -> DataFrame:
    """Per station and year of the daily table: repeats, conflicts, nulls, NaN, impossible values, missing days."""
    raw = _daily(spark, data_dir)
    mx, mn = F.col("max_temperature"), F.col("min_temperature")
    pair = F.struct(mx.alias("a"), mn.alias("b"))
    per_date = (raw.groupBy("station", "date")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.min(pair).alias("lo_pair"), F.max(pair).alias("hi_pair"),
                     F.count_if(mx.isNull()).alias("null_max"), F.count_if(mn.isNull()).alias("null_min"),
                     (F.count_if(F.isnan(mx)) + F.count_if(F.isnan(mn))).alias("nan_values"),
                     (F.count_if(~F.isnan(mx) & ~mx.between(lo, hi))
                      + F.count_if(~F.isnan(mn) & ~mn.between(lo, hi))).alias("out_of_range")))
    span = per_date.groupBy("station").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    year = F.year("date")
    per_year = (per_date.groupBy("station", year.alias("year"))
                .agg(F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_dates"),
                     F.count_if(F.col("rows") > 1).alias("repeated_dates"),
                     F.count_if(~F.col("lo_pair").eqNullSafe(F.col("hi_pair"))).alias("conflicting_dates"),
                     F.sum("null_max").alias("null_max"), F.sum("null_min").alias("null_min"),
                     F.coalesce(F.sum("nan_values"), F.lit(0)).alias("nan_values"),
                     F.coalesce(F.sum("out_of_range"), F.lit(0)).alias("out_of_range")))
    start = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least("last", F.make_date("year", F.lit(12), F.lit(31)))
    return (per_year.join(span, "station")
            .select("station", "year", "n_rows", "n_dates", "repeated_dates", "conflicting_dates",
                    "null_max", "null_min", "nan_values", "out_of_range",
                    (F.datediff(end, start) + 1 - F.col("n_dates")).cast("bigint").alias("missing_days")))


# --- The same results, stated in SQL over the table views ---------------------------------

DAILY_OBS_EXTREMES_SQL = DAILY_VALUES_SQL

_FLAGS = """coalesce(max_temperature >= 25.0, false) AS is_summer_day,
       coalesce(max_temperature >= 30.0, false) AS is_tropical_day,
       coalesce(max_temperature < 0.0, false) AS is_ice_day,
       coalesce(min_temperature < -10.0, false) AS is_severe_frost_day"""

DAY_FLAGS_SQL = f"SELECT station, date, max_temperature, min_temperature,\n       {_FLAGS}\nFROM ({DAILY_VALUES_SQL})"

YEARLY_DAY_COUNTS_SQL = f"""SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       count(CASE WHEN is_summer_day THEN 1 END) AS summer_days,
       count(CASE WHEN is_tropical_day THEN 1 END) AS tropical_days,
       count(CASE WHEN is_ice_day THEN 1 END) AS ice_days,
       count(CASE WHEN is_severe_frost_day THEN 1 END) AS severe_frost_days
FROM ({DAY_FLAGS_SQL}) GROUP BY 1, 2"""

HEAT_WAVES_OF_DAILY_SQL = "WITH " + waves_sql(
    HEAT_DAILY_SQL, "max_temperature >= 25.0", "max_temperature >= 30.0", "max(max_temperature)",
    "number_tropical_days", "max_temperature")

COLD_WAVES_DAILY_SQL = "WITH " + waves_sql(
    HEAT_DAILY_SQL, "max_temperature < 0.0", "min_temperature < -10.0", "min(min_temperature)",
    "number_severe_frost_days", "min_temperature")

HEAT_WAVES_PARTITIONED_SQL = HEAT_WAVES_OF_DAILY_SQL
WAVES_CARRY_OVER_SQL = HEAT_WAVES_OF_DAILY_SQL

HEAT_WAVES_DAILY_SQL = f"""WITH member_days AS (SELECT * FROM ({HEAT_DAILY_SQL}) WHERE max_temperature >= 25.0),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run
      FROM member_days),
runs AS (
  SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
         count(CASE WHEN max_temperature >= 30.0 THEN 1 END) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM r GROUP BY station, run),
ranked AS (SELECT *, min(from_date) OVER (PARTITION BY station) AS first_start FROM runs)
SELECT station, from_date, to_date, duration_in_days, number_tropical_days, max_temperature
FROM ranked
WHERE NOT (from_date = first_start AND day(from_date) = 1)
  AND duration_in_days >= 5 AND number_tropical_days >= 3"""

SPELLS_BY_RULE_SQL = f"""SELECT station, from_date, to_date, duration_in_days,
       number_tropical_days AS number_severe_days, max_temperature AS peak_temperature
FROM ({HEAT_WAVES_OF_DAILY_SQL})"""

ALL_SPELLS_SQL = f"""SELECT station, 'heat' AS kind, from_date, to_date, duration_in_days,
       number_tropical_days AS number_severe_days, max_temperature AS peak_temperature
FROM ({HEAT_WAVES_OF_DAILY_SQL})
UNION ALL
SELECT station, 'cold' AS kind, from_date, to_date, duration_in_days,
       number_severe_frost_days AS number_severe_days, min_temperature AS peak_temperature
FROM ({COLD_WAVES_DAILY_SQL})"""

STATION_WAVE_HISTORY_SQL = f"""SELECT station,
       count(CASE WHEN kind = 'heat' THEN 1 END) AS heat_waves, count(CASE WHEN kind = 'cold' THEN 1 END) AS cold_waves,
       max(CASE WHEN kind = 'heat' THEN duration_in_days END) AS longest_heat_wave,
       max(CASE WHEN kind = 'heat' THEN peak_temperature END) AS hottest,
       min(CASE WHEN kind = 'cold' THEN peak_temperature END) AS coldest,
       CAST(min(year(from_date)) AS INTEGER) AS first_year, CAST(max(year(from_date)) AS INTEGER) AS last_year
FROM ({ALL_SPELLS_SQL}) GROUP BY station"""

WAVE_DAYS_SQL = f"""SELECT d.station, d.date, w.from_date, CAST(d.date - w.from_date + 1 AS INTEGER) AS day_number,
       d.max_temperature, d.max_temperature >= 30.0 AS is_tropical
FROM ({HEAT_WAVES_OF_DAILY_SQL}) w
JOIN ({HEAT_DAILY_SQL}) d ON d.station = w.station AND d.date BETWEEN w.from_date AND w.to_date"""

YEARLY_WAVE_STATS_SQL = f"""WITH years AS (SELECT DISTINCT station, CAST(year(date) AS INTEGER) AS year FROM daily_obs),
w AS (SELECT station, CAST(year(from_date) AS INTEGER) AS year, count(*) AS n_waves,
             CAST(sum(duration_in_days) AS BIGINT) AS wave_days, max(duration_in_days) AS longest,
             max(max_temperature) AS hottest
      FROM ({HEAT_WAVES_OF_DAILY_SQL}) GROUP BY 1, 2)
SELECT y.station, y.year, coalesce(w.n_waves, 0) AS n_waves, coalesce(w.wave_days, 0) AS wave_days,
       w.longest, w.hottest
FROM years y LEFT JOIN w ON w.station = y.station AND w.year = y.year"""

TOP_LONGEST_WAVES_SQL = f"""SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY duration_in_days DESC, number_tropical_days DESC,
                                          max_temperature DESC, station, from_date) AS INTEGER) AS rank
  FROM ({HEAT_WAVES_OF_DAILY_SQL})) WHERE rank <= 10"""

_HEAT_PROGRESS = f"""heat AS (SELECT * FROM ({HEAT_DAILY_SQL}) WHERE max_temperature >= 25.0),
lab AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM heat),
prog AS (
  SELECT station, date, min(date) OVER (PARTITION BY station, run) AS run_start,
         count(*) OVER (PARTITION BY station, run ORDER BY date) AS run_days,
         count(CASE WHEN max_temperature >= 30.0 THEN 1 END) OVER (PARTITION BY station, run ORDER BY date)
           AS tropical_days,
         max(max_temperature) OVER (PARTITION BY station, run ORDER BY date) AS max_temperature,
         lead(date) OVER (PARTITION BY station ORDER BY date) AS next_date
  FROM lab)"""

OPEN_RUNS_AT_MONTH_END_SQL = f"""WITH {_HEAT_PROGRESS}
SELECT station, strftime(date, '%Y-%m') AS month, run_start, run_days, tropical_days, max_temperature
FROM prog WHERE date = last_day(date)"""

HEAT_WAVE_ONSETS_SQL = f"""WITH {_HEAT_PROGRESS}
SELECT station, run_start AS from_date, min(date) AS onset_date
FROM prog WHERE run_days >= 5 AND tropical_days >= 3 GROUP BY station, run_start"""

SERIES_TO_REPROCESS_SQL = f"""WITH {_HEAT_PROGRESS}
SELECT station, strftime(next_date, '%Y-%m') AS month, run_start AS open_run_start, run_days AS open_run_days
FROM prog WHERE date = last_day(date) AND next_date = date + 1"""

WAVES_ROLLING_SQL = f"""WITH d AS (SELECT station, date, max_temperature, CAST(date_trunc('month', date) AS DATE) AS m
           FROM ({HEAT_DAILY_SQL})),
present AS (SELECT DISTINCT station, m FROM d),
win AS (
  SELECT station, date, max_temperature, m AS w FROM d
  UNION ALL
  SELECT d.station, d.date, d.max_temperature, CAST(d.m - INTERVAL 1 MONTH AS DATE) AS w
  FROM d JOIN present p ON p.station = d.station AND p.m = CAST(d.m - INTERVAL 1 MONTH AS DATE)),
heat AS (SELECT * FROM win WHERE max_temperature >= 25.0),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station, w ORDER BY date) AS INTEGER) AS run FROM heat),
runs AS (
  SELECT station, w, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
         count(CASE WHEN max_temperature >= 30.0 THEN 1 END) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM r GROUP BY station, w, run),
kept AS (SELECT *, row_number() OVER (PARTITION BY station, from_date ORDER BY w DESC) AS rn
         FROM runs WHERE from_date <> w AND duration_in_days >= 5 AND number_tropical_days >= 3)
SELECT station, from_date, to_date, duration_in_days, number_tropical_days, max_temperature FROM kept WHERE rn = 1"""

COMPACT_WAVE_STORE_SQL = """SELECT station, from_date, to_date, duration_in_days, number_tropical_days, max_temperature,
       batch_id, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, from_date
                               ORDER BY written_at DESC, batch_id DESC, duration_in_days DESC,
                                        max_temperature DESC) AS rn
  FROM wave_store) WHERE rn = 1"""

UPSERT_WAVES_SQL = f"""WITH fresh AS ({HEAT_WAVES_OF_DAILY_SQL}), stored AS ({COMPACT_WAVE_STORE_SQL})
SELECT station, from_date, to_date, duration_in_days, number_tropical_days, max_temperature, 'fresh' AS source
FROM fresh
UNION ALL
SELECT s.station, s.from_date, s.to_date, s.duration_in_days, s.number_tropical_days, s.max_temperature,
       'stored' AS source
FROM stored s ANTI JOIN fresh f ON f.station = s.station AND f.from_date = s.from_date"""

WAVE_STORE_DIFF_SQL = f"""WITH fresh AS ({HEAT_WAVES_OF_DAILY_SQL}), stored AS ({COMPACT_WAVE_STORE_SQL})
SELECT coalesce(s.station, f.station) AS station, coalesce(s.from_date, f.from_date) AS from_date,
       CASE WHEN s.station IS NULL THEN 'new' WHEN f.station IS NULL THEN 'withdrawn'
            WHEN s.to_date = f.to_date AND s.duration_in_days = f.duration_in_days
                 AND s.number_tropical_days = f.number_tropical_days AND s.max_temperature = f.max_temperature
            THEN 'same' ELSE 'changed' END AS status,
       s.to_date AS stored_to_date, f.to_date AS fresh_to_date
FROM stored s FULL OUTER JOIN fresh f ON f.station = s.station AND f.from_date = s.from_date"""

DAILY_OBS_QUALITY_SQL = """WITH per_date AS (
  SELECT station, date, count(*) AS rows,
         count(DISTINCT coalesce(CAST(max_temperature AS VARCHAR), 'null') || '|' ||
                        coalesce(CAST(min_temperature AS VARCHAR), 'null')) AS variants,
         count(*) - count(max_temperature) AS null_max, count(*) - count(min_temperature) AS null_min,
         count(CASE WHEN isnan(max_temperature) THEN 1 END) + count(CASE WHEN isnan(min_temperature) THEN 1 END)
           AS nan_values,
         count(CASE WHEN NOT isnan(max_temperature) AND (max_temperature < -60.0 OR max_temperature > 60.0) THEN 1 END)
         + count(CASE WHEN NOT isnan(min_temperature) AND (min_temperature < -60.0 OR min_temperature > 60.0) THEN 1 END)
           AS out_of_range
  FROM daily_obs GROUP BY station, date),
span AS (SELECT station, min(date) AS first, max(date) AS last FROM daily_obs GROUP BY station),
per_year AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(sum(rows) AS BIGINT) AS n_rows, count(*) AS n_dates,
         count(CASE WHEN rows > 1 THEN 1 END) AS repeated_dates,
         count(CASE WHEN variants > 1 THEN 1 END) AS conflicting_dates,
         CAST(sum(null_max) AS BIGINT) AS null_max, CAST(sum(null_min) AS BIGINT) AS null_min,
         CAST(sum(nan_values) AS BIGINT) AS nan_values, CAST(sum(out_of_range) AS BIGINT) AS out_of_range
  FROM per_date GROUP BY 1, 2)
SELECT p.station, p.year, n_rows, n_dates, repeated_dates, conflicting_dates, null_max, null_min, nan_values,
       out_of_range,
       CAST(least(s.last, make_date(p.year, 12, 31)) - greatest(s.first, make_date(p.year, 1, 1)) + 1 - n_dates
            AS BIGINT) AS missing_days
FROM per_year p JOIN span s ON s.station = p.station"""
