"""Jobs over the raw observation files (table ``obs_lines``: one row per text line).

Every job parses lines with the same column expressions (see
``spells.sources.observations``), so Spark only evaluates the fields it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.operators import readings as RD
from spells.operators import runs as R
from spells.operators.daily import daily_extremes as _daily_extremes
from spells.operators.daily import daily_max as _daily_max
from spells.operators.waves import all_runs, waves_from_readings
from spells.functions.layout import OBSERVATION_LAYOUT
from spells.plans.sql import (DATA_LINES_SQL, DECIMAL_RE, READINGS_SQL, field_sql, kinds_sql, number_sql, ts_sql, waves_sql,
                              with_readings)
from spells.rules import COLD, HEAT
from spells.session import read_table
from spells.sources import observations as OBS


def obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw observation lines of ``data_dir``: a folder with the table, or text files (a path or glob ending in .txt)."""
    if data_dir.endswith(".txt"):
        return OBS.read_observation_files(spark, data_dir)
    return read_table(spark, data_dir, "obs_lines")


def _readings(spark: SparkSession, data_dir: str, keep_file: bool = False) -> DataFrame:
    return OBS.readings(obs_lines(spark, data_dir), keep_file=keep_file)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 17 typed fields of every data line with a valid timestamp, with its file name."""
    return OBS.parse_observations(obs_lines(spark, data_dir))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, station and 10-minute maximum of every data line with a valid timestamp."""
    return OBS.parse_readings(obs_lines(spark, data_dir))


def bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: data lines that do not parse cleanly, with the first reason."""
    return OBS.bad_lines(obs_lines(spark, data_dir))


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table every later job uses: station, time and three temperatures."""
    return _readings(spark, data_dir)


def station_readings(spark: SparkSession, data_dir: str,
                     stations: Sequence[str] = ("701_T_a", "1001_T_a")) -> DataFrame:
    """Readings of the chosen stations only."""
    return RD.filter_stations(_readings(spark, data_dir), stations)


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose missing minimum or maximum is filled from the plain temperature."""
    return RD.fill_extremes(_readings(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with exact repeats removed."""
    return RD.distinct_readings(_readings(spark, data_dir))


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per station and time, re-deliveries replacing the original files."""
    return RD.corrected_readings(_readings(spark, data_dir, keep_file=True))


def daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day the highest 10-minute maximum."""
    return _daily_max(_readings(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day the lowest minimum, the highest maximum and the number of readings."""
    return _daily_extremes(_readings(spark, data_dir))


def summer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose maximum reaches 25.0, with a flag for 30.0 or more."""
    days = _summer_days(spark, data_dir)
    return days.select("station", "date", "max_temperature", HEAT.severe.expr().alias("is_tropical"))


def _summer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose maximum reaches the heat threshold; cooler readings are dropped before the shuffle."""
    return _daily_max(_readings(spark, data_dir).where(HEAT.member.expr()))


def day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the station's previous summer day, null for its first."""
    return R.day_gaps(_summer_days(spark, data_dir)).select("station", "date", "gap_days")


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summer day with the first date of its run."""
    return R.run_labels(_summer_days(spark, data_dir)).select("station", "date", "run_start")


def heat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of summer days, qualified or not."""
    return all_runs(_summer_days(spark, data_dir), HEAT)


def cold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of ice days (daily maximum below 0.0), qualified as a cold wave or not."""
    days = _daily_extremes(_readings(spark, data_dir)).where(F.col("max_temperature").isNotNull())
    return all_runs(days, COLD)


def bad_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and reason, how many lines the quarantine holds."""
    return (OBS.bad_lines(obs_lines(spark, data_dir)).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's heat waves straight from the observation lines, in one plan."""
    return waves_from_readings(_readings(spark, data_dir), HEAT)


def cold_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's cold waves straight from the observation lines."""
    return waves_from_readings(_readings(spark, data_dir), COLD)


def heat_waves_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves after re-deliveries replaced the original readings."""
    return waves_from_readings(corrected_readings(spark, data_dir), HEAT)


# --- The same results, stated in SQL over the table views ---------------------------------

TEMPERATURE_READINGS_SQL = f"""SELECT station, ts, temperature, min_temperature, max_temperature
FROM ({READINGS_SQL})"""

PARSE_OBSERVATIONS_SQL = "SELECT * FROM (SELECT file_name, " + ",\n  ".join(
    [f"{ts_sql(field_sql('dtg'))} AS dtg",
     f"nullif({field_sql('location')}, '') AS location",
     f"nullif({field_sql('name')}, '') AS name"]
    + [f"{number_sql(field_sql(n), keep_nan=True)} AS {n}" for n in (
        "latitude", "longitude", "altitude", "u_bool_10", "t_dryb_10", "tn_10cm_past_6h_10", "t_dewp_10",
        "t_dewp_sea_10", "t_dryb_sea_10", "tn_dryb_10", "t_wetb_10", "tx_dryb_10", "u_10", "u_sea_10")]
) + f"\nFROM ({DATA_LINES_SQL})) WHERE dtg IS NOT NULL"

_BAD_NUMBER = " OR ".join(
    f"({field_sql(f.name)} <> '' AND NOT regexp_full_match({field_sql(f.name)}, {DECIMAL_RE}) "
    f"AND lower({field_sql(f.name)}) <> 'nan')"
    for f in OBSERVATION_LAYOUT if f.kind == "double")

BAD_LINES_SQL = f"""SELECT * FROM (
  SELECT file_name, value,
         CASE WHEN {ts_sql(field_sql('dtg'))} IS NULL THEN 'bad_timestamp'
              WHEN length(regexp_replace(value, '\\r$', '')) < 329 THEN 'short_line'
              WHEN {_BAD_NUMBER} THEN 'bad_number' END AS reason
  FROM ({DATA_LINES_SQL})) WHERE reason IS NOT NULL"""

PARSE_READINGS_SQL = with_readings(
    "SELECT CAST(ts AS DATE) AS date, station AS location, max_temperature FROM readings")

STATION_READINGS_SQL = with_readings(
    "SELECT station, ts, temperature, min_temperature, max_temperature FROM readings "
    "WHERE station IN ('701_T_a', '1001_T_a')")

FILLED_READINGS_SQL = with_readings(
    """SELECT station, ts, temperature,
       coalesce(min_temperature, temperature) AS min_temperature,
       coalesce(max_temperature, temperature) AS max_temperature,
       min_temperature IS NULL AND temperature IS NOT NULL AS filled_min,
       max_temperature IS NULL AND temperature IS NOT NULL AS filled_max
FROM readings""")

DISTINCT_READINGS_SQL = with_readings(
    "SELECT DISTINCT station, ts, temperature, min_temperature, max_temperature FROM readings")

CORRECTED_READINGS_SQL = with_readings(
    """SELECT station, ts, temperature, min_temperature, max_temperature, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY
      CASE WHEN regexp_matches(file_name, '_r[0-9]+\\.txt$')
           THEN CAST(regexp_extract(file_name, '_r([0-9]+)\\.txt$', 1) AS INTEGER) ELSE 0 END DESC,
      max_temperature DESC NULLS LAST, min_temperature DESC NULLS LAST, temperature DESC NULLS LAST,
      file_name DESC) AS rn
  FROM readings) WHERE rn = 1""")

DAILY_MAX_SQL = with_readings(
    """SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS max_temperature
FROM readings WHERE max_temperature IS NOT NULL GROUP BY 1, 2""")

DAILY_EXTREMES_SQL = with_readings(
    """SELECT station, CAST(ts AS DATE) AS date, min(min_temperature) AS min_temperature,
       max(max_temperature) AS max_temperature, count(*) AS n_readings
FROM readings GROUP BY 1, 2""")

_SUMMER_DAYS = """summer AS (
  SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS max_temperature
  FROM readings WHERE max_temperature IS NOT NULL GROUP BY 1, 2 HAVING max(max_temperature) >= 25.0)"""

SUMMER_DAYS_SQL = with_readings(
    f", {_SUMMER_DAYS}\nSELECT station, date, max_temperature, max_temperature >= 30.0 AS is_tropical FROM summer")

DAY_GAPS_SQL = with_readings(
    f", {_SUMMER_DAYS}\nSELECT station, date, "
    "CAST(date - lag(date) OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS gap_days FROM summer")

RUN_LABELS_SQL = with_readings(
    f""", {_SUMMER_DAYS}, r AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM summer)
SELECT station, date, min(date) OVER (PARTITION BY station, run) AS run_start FROM r""")

HEAT_RUNS_SQL = with_readings(
    f""", {_SUMMER_DAYS}, r AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM summer)
SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       count(CASE WHEN max_temperature >= 30.0 THEN 1 END) AS number_tropical_days,
       max(max_temperature) AS max_temperature,
       count(*) >= 5 AND count(CASE WHEN max_temperature >= 30.0 THEN 1 END) >= 3 AS is_wave
FROM r GROUP BY station, run""")

COLD_RUNS_SQL = with_readings(
    """, daily AS (SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS tx, min(min_temperature) AS tn
               FROM readings GROUP BY 1, 2),
ice AS (SELECT * FROM daily WHERE tx < 0.0),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM ice)
SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       count(CASE WHEN tn < -10.0 THEN 1 END) AS number_severe_frost_days, min(tn) AS min_temperature,
       count(*) >= 5 AND count(CASE WHEN tn < -10.0 THEN 1 END) >= 3 AS is_wave
FROM r GROUP BY station, run""")

BAD_LINE_SUMMARY_SQL = f"SELECT file_name, reason, count(*) AS n_lines FROM ({BAD_LINES_SQL}) GROUP BY 1, 2"

HEAT_WAVES_SQL = with_readings(", " + waves_sql(
    "SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS tx FROM readings GROUP BY 1, 2",
    "tx >= 25.0", "tx >= 30.0", "max(tx)", "number_tropical_days", "max_temperature"))

COLD_WAVES_SQL = with_readings(", " + waves_sql(
    "SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS tx, min(min_temperature) AS tn "
    "FROM readings GROUP BY 1, 2",
    "tx < 0.0", "tn < -10.0", "min(tn)", "number_severe_frost_days", "min_temperature"))

HEAT_WAVES_CORRECTED_SQL = (
    f"WITH corrected AS ({CORRECTED_READINGS_SQL}), " + waves_sql(
        "SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS tx FROM corrected GROUP BY 1, 2",
        "tx >= 25.0", "tx >= 30.0", "max(tx)", "number_tropical_days", "max_temperature"))

# Heat and cold waves of all observation files, re-deliveries replacing the original readings.
WAVE_ARCHIVE_SQL = kinds_sql(f"""SELECT station, CAST(ts AS DATE) AS date, max(max_temperature) AS max_temperature,
       min(min_temperature) AS min_temperature FROM ({CORRECTED_READINGS_SQL}) WHERE trim(station) <> '' GROUP BY 1, 2""")
