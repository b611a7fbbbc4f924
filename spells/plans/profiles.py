"""Profiling jobs over the observation files: yearly profiles, completeness, coverage, duplicates, inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.functions import text as T
from spells.functions.formatting import daily_reading_line
from spells.functions.layout import FULL_LINE_LENGTH, field_by_name
from spells.operators import quality as Q
from spells.operators.daily import daily_max
from spells.plans.observations import _readings, obs_lines
from spells.plans.sql import DATA_LINES_SQL, PAD, field_sql, number_sql, ts_sql, with_readings
from spells.sources import observations as OBS


def yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: rows, distinct timestamps, and count, min and max of each temperature."""
    return Q.yearly_profile(_readings(spark, data_dir))


def station_yearly_profile(spark: SparkSession, data_dir: str, station: str = "701_T_a") -> DataFrame:
    """The yearly profile of one station's lines, invalid timestamps kept as a null year, ordered by year."""
    lines = OBS.station_lines(obs_lines(spark, data_dir), station)
    parsed = lines.select(
        OBS.field_value(field_by_name("dtg"), False).alias("ts"),
        *[OBS.field_value(field_by_name(src), False).alias(out)
          for out, src in (("temperature", "t_dryb_10"), ("min_temperature", "tn_dryb_10"),
                           ("max_temperature", "tx_dryb_10"))])
    return Q.profile_lines(parsed)


def yearly_completeness(spark: SparkSession, data_dir: str, cadence_minutes: int = 10) -> DataFrame:
    """Distinct reading times per station-year against a ten-minute cadence."""
    return Q.yearly_completeness(_readings(spark, data_dir), cadence_minutes)


def approx_yearly_completeness(spark: SparkSession, data_dir: str, cadence_minutes: int = 10) -> DataFrame:
    """Yearly completeness from an approximate distinct count, cheap on the full archive."""
    return Q.approx_yearly_completeness(_readings(spark, data_dir), cadence_minutes)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the air temperature per station and year."""
    return Q.approx_quantiles(_readings(spark, data_dir), "temperature")


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of each station-year without any reading."""
    return Q.month_coverage(_readings(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days absent between each station's first and last day of data."""
    days = _readings(spark, data_dir).select("station", F.to_date("ts").alias("date"))
    return Q.missing_days(days)


def plausibility_report(spark: SparkSession, data_dir: str, lo: float = -40.0, hi: float = 45.0) -> DataFrame:
    """Per station-year: out-of-bounds values, spread between column extremes, extra missing extremes."""
    return Q.plausibility(_readings(spark, data_dir), lo, hi)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-year: repeated timestamps, extra rows and conflicting repeats."""
    return Q.duplicate_readings(_readings(spark, data_dir))


def reading_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's reporting interval from its distinct reading times."""
    return Q.reading_cadence(_readings(spark, data_dir))


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station: most frequent name and position, first and last reading time, line count.

    Lines are counted per distinct (station, name, position) combination, of
    which a station has only a few; the combinations are then stacked into one
    row per attribute value and voted on, so the raw lines are read once.
    """
    lines = OBS.data_lines(obs_lines(spark, data_dir))
    parsed = lines.select(
        OBS.field_value(field_by_name("location"), False).alias("location"),
        OBS.field_value(field_by_name("dtg"), False).alias("ts"),
        *[OBS.field_value(field_by_name(a), False).alias(a) for a in CATALOG_ATTRIBUTES]
    ).where(F.col("ts").isNotNull())
    return Q.station_catalog(parsed, CATALOG_ATTRIBUTES)


CATALOG_ATTRIBUTES = ["name", "latitude", "longitude", "altitude"]


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines by kind, short lines, and the first and last valid reading time."""
    v = F.col("value")
    header = OBS.is_header(v)
    empty = ~header & OBS.is_blank(v)
    data = ~header & ~empty
    ts = T.parse_timestamp(T.strip_padding(T.cut(v, field_by_name("dtg"))))
    short = data & (F.length(F.regexp_replace(v, r"\r\z", "")) < F.lit(FULL_LINE_LENGTH))
    data_ts = F.when(data, ts)
    return (obs_lines(spark, data_dir).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(header).alias("n_header"),
                 F.count_if(empty).alias("n_empty"), F.count_if(data).alias("n_data"),
                 F.count_if(short).alias("n_short"), F.min(data_ts).alias("first_ts"),
                 F.max(data_ts).alias("last_ts")))


def preview_daily(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n days of each station's daily maxima, as reading text."""
    days = daily_max(_readings(spark, data_dir)).withColumnRenamed("station", "location")
    first = days.withColumn("_rn", F.row_number().over(Window.partitionBy("location").orderBy("date")))
    return first.where(F.col("_rn") <= n).select("location", "date", daily_reading_line().alias("line"))


# --- The same results, stated in SQL over the table views ---------------------------------

_PROFILE = """count(temperature) AS num_temps, min(temperature) AS min_temp, max(temperature) AS max_temp,
       count(min_temperature) AS num_min_temps, min(min_temperature) AS min_min_temp,
       max(min_temperature) AS max_min_temp,
       count(max_temperature) AS num_max_temps, min(max_temperature) AS min_max_temp,
       max(max_temperature) AS max_max_temp"""

YEARLY_PROFILE_SQL = with_readings(
    f"""SELECT station, CAST(year(ts) AS INTEGER) AS year, count(*) AS num_rows, count(DISTINCT ts) AS num_dates,
       {_PROFILE}
FROM readings GROUP BY 1, 2""")

STATION_YEARLY_PROFILE_SQL = f"""WITH lines AS (
  SELECT {ts_sql(field_sql('dtg'))} AS ts,
         {number_sql(field_sql('t_dryb_10'))} AS temperature,
         {number_sql(field_sql('tn_dryb_10'))} AS min_temperature,
         {number_sql(field_sql('tx_dryb_10'))} AS max_temperature
  FROM ({DATA_LINES_SQL}) WHERE {field_sql('location')} = '701_T_a')
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS num_rows, count(ts) AS num_dates,
       {_PROFILE}
FROM lines GROUP BY 1 ORDER BY 1 NULLS FIRST"""

YEARLY_COMPLETENESS_SQL = with_readings(
    """, y AS (SELECT station, ts, CAST(year(ts) AS INTEGER) AS year FROM readings)
SELECT station, year, CAST(dayofyear(make_date(year, 12, 31)) * 144 AS BIGINT) AS expected,
       count(*) AS n_rows, count(DISTINCT ts) AS n_distinct,
       count(DISTINCT ts) / (dayofyear(make_date(year, 12, 31)) * 144.0) AS completeness
FROM y GROUP BY station, year""")

MONTH_COVERAGE_SQL = with_readings(
    """, sy AS (SELECT DISTINCT station, CAST(year(ts) AS INTEGER) AS year FROM readings),
seen AS (SELECT DISTINCT station, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
         FROM readings)
SELECT sy.station, sy.year, CAST(m.month AS INTEGER) AS month
FROM sy CROSS JOIN (SELECT unnest(range(1, 13)) AS month) m
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.station IS NOT DISTINCT FROM sy.station
                  AND s.year = sy.year AND s.month = m.month)""")

MISSING_DAYS_SQL = with_readings(
    """, d AS (SELECT DISTINCT station, CAST(ts AS DATE) AS date FROM readings),
g AS (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM d)
SELECT station, CAST(unnest(generate_series(prev + 1, date - 1, INTERVAL 1 DAY)) AS DATE) AS date
FROM g WHERE date - prev > 1""")

PLAUSIBILITY_REPORT_SQL = with_readings(
    """, a AS (
  SELECT station, CAST(year(ts) AS INTEGER) AS year,
         count(CASE WHEN temperature < -40.0 OR temperature > 45.0 THEN 1 END)
         + count(CASE WHEN min_temperature < -40.0 OR min_temperature > 45.0 THEN 1 END)
         + count(CASE WHEN max_temperature < -40.0 OR max_temperature > 45.0 THEN 1 END) AS n_out_of_bounds,
         abs(max(max_temperature) - max(temperature)) AS g1, abs(min(min_temperature) - min(temperature)) AS g2,
         count(CASE WHEN temperature IS NOT NULL AND min_temperature IS NULL THEN 1 END) AS extra_null_min,
         count(CASE WHEN temperature IS NOT NULL AND max_temperature IS NULL THEN 1 END) AS extra_null_max
  FROM readings GROUP BY 1, 2)
SELECT station, year, n_out_of_bounds,
       CASE WHEN g1 IS NULL OR g2 IS NULL THEN NULL ELSE greatest(g1, g2) END AS max_gap,
       extra_null_min, extra_null_max
FROM a""")

DUPLICATE_READINGS_SQL = with_readings(
    """, t AS (
  SELECT station, ts, count(*) AS n,
         count(DISTINCT coalesce(CAST(temperature AS VARCHAR), 'null') || '|' ||
                        coalesce(CAST(min_temperature AS VARCHAR), 'null') || '|' ||
                        coalesce(CAST(max_temperature AS VARCHAR), 'null')) AS variants
  FROM readings GROUP BY 1, 2)
SELECT station, CAST(year(ts) AS INTEGER) AS year, count(*) AS repeated_ts, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       count(CASE WHEN variants > 1 THEN 1 END) AS conflicting_ts
FROM t WHERE n > 1 GROUP BY 1, 2""")

READING_CADENCE_SQL = with_readings(
    """, d AS (SELECT DISTINCT station, ts FROM readings),
i AS (SELECT station, date_diff('second', lag(ts) OVER (PARTITION BY station ORDER BY ts), ts) AS interval FROM d),
c AS (SELECT station, interval, count(*) AS c FROM i WHERE interval IS NOT NULL GROUP BY 1, 2),
m AS (SELECT station, arg_max(interval, c * 1000000000 - interval) AS modal_interval_s,
             min(interval) AS min_interval_s FROM c GROUP BY 1),
n AS (SELECT station, count(*) AS n_distinct FROM d GROUP BY 1)
SELECT n.station, n.n_distinct, CAST(m.modal_interval_s AS BIGINT) AS modal_interval_s,
       CAST(m.min_interval_s AS BIGINT) AS min_interval_s
FROM n LEFT JOIN m ON m.station IS NOT DISTINCT FROM n.station""")

STATION_CATALOG_SQL = f"""WITH p AS (
  SELECT * FROM (
    SELECT nullif({field_sql('location')}, '') AS location, {ts_sql(field_sql('dtg'))} AS ts,
           nullif({field_sql('name')}, '') AS name,
           {number_sql(field_sql('latitude'))} AS latitude, {number_sql(field_sql('longitude'))} AS longitude,
           {number_sql(field_sql('altitude'))} AS altitude
    FROM ({DATA_LINES_SQL})) WHERE ts IS NOT NULL),
s AS (SELECT location, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_lines FROM p GROUP BY 1),
nm AS (SELECT location, name AS v, count(*) AS c FROM p WHERE name IS NOT NULL GROUP BY 1, 2),
la AS (SELECT location, latitude AS v, count(*) AS c FROM p WHERE latitude IS NOT NULL GROUP BY 1, 2),
lo AS (SELECT location, longitude AS v, count(*) AS c FROM p WHERE longitude IS NOT NULL GROUP BY 1, 2),
al AS (SELECT location, altitude AS v, count(*) AS c FROM p WHERE altitude IS NOT NULL GROUP BY 1, 2),
bn AS (SELECT location, v FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY c DESC, v) rn FROM nm)
       WHERE rn = 1),
bla AS (SELECT location, v FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY c DESC, v) rn FROM la)
        WHERE rn = 1),
blo AS (SELECT location, v FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY c DESC, v) rn FROM lo)
        WHERE rn = 1),
bal AS (SELECT location, v FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY c DESC, v) rn FROM al)
        WHERE rn = 1)
SELECT s.location, bn.v AS name, bla.v AS latitude, blo.v AS longitude, bal.v AS altitude,
       s.first_ts, s.last_ts, s.n_lines
FROM s LEFT JOIN bn ON bn.location IS NOT DISTINCT FROM s.location
LEFT JOIN bla ON bla.location IS NOT DISTINCT FROM s.location
LEFT JOIN blo ON blo.location IS NOT DISTINCT FROM s.location
LEFT JOIN bal ON bal.location IS NOT DISTINCT FROM s.location"""

FILE_INVENTORY_SQL = f"""WITH k AS (
  SELECT file_name, value,
         starts_with(value, '#') AS is_header,
         NOT starts_with(value, '#') AND trim(value, {PAD}) = '' AS is_empty
  FROM obs_lines),
d AS (SELECT *, NOT is_header AND NOT is_empty AS is_data,
             {ts_sql(field_sql('dtg'))} AS ts FROM k)
SELECT file_name, count(*) AS n_lines, count(CASE WHEN is_header THEN 1 END) AS n_header,
       count(CASE WHEN is_empty THEN 1 END) AS n_empty, count(CASE WHEN is_data THEN 1 END) AS n_data,
       count(CASE WHEN is_data AND length(regexp_replace(value, '\\r$', '')) < 329 THEN 1 END) AS n_short,
       min(CASE WHEN is_data THEN ts END) AS first_ts, max(CASE WHEN is_data THEN ts END) AS last_ts
FROM d GROUP BY file_name"""

PREVIEW_DAILY_SQL = with_readings(
    """, d AS (SELECT station AS location, CAST(ts AS DATE) AS date, max(max_temperature) AS max_temperature
           FROM readings WHERE max_temperature IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date) AS rn FROM d)
SELECT location, date,
       '(date=' || strftime(date, '%Y-%m-%d') || ', location=' || location || ', maxTemperature='
       || printf('%.1f', max_temperature) || ')' AS line
FROM r WHERE rn <= 5""")
