"""Jobs over daily series given as parallel arrays (table ``series_arrays``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spells.rules import HEAT
from spells.session import read_table
from spells.sources import arrays as A


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_arrays")


def heat_waves_from_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves per array series, positions adjacent by index; unequal or null arrays are rejected."""
    return A.waves_from_arrays(_series(spark, data_dir), HEAT)


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series that wave detection rejects, with the reason."""
    return A.split_series(_series(spark, data_dir))[1]


def series_array_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: the checks to run before wave detection."""
    return A.array_checks(_series(spark, data_dir))


HEAT_WAVES_FROM_ARRAYS_SQL = """WITH good AS (
  SELECT * FROM series_arrays
  WHERE dates IS NOT NULL AND temperatures IS NOT NULL AND len(dates) = len(temperatures)),
pos AS (
  SELECT series_id, station, i AS pos, dates[i] AS date_text, temperatures[i] AS t
  FROM good, range(1, len(dates) + 1) r(i)),
heat AS (SELECT * FROM pos WHERE t >= 25.0 AND NOT isnan(t)),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS run FROM heat)
SELECT series_id, station, CAST(try_strptime(arg_min(date_text, pos), '%Y-%m-%d') AS DATE) AS from_date,
       CAST(try_strptime(arg_max(date_text, pos), '%Y-%m-%d') AS DATE) AS to_date,
       count(*) AS duration_in_days, count(CASE WHEN t >= 30.0 THEN 1 END) AS number_tropical_days,
       max(t) AS max_temperature
FROM runs GROUP BY series_id, station, run
HAVING count(*) >= 5 AND count(CASE WHEN t >= 30.0 THEN 1 END) >= 3"""

REJECTED_SERIES_SQL = """SELECT series_id, CASE WHEN dates IS NULL THEN 'null_dates'
                          WHEN temperatures IS NULL THEN 'null_temperatures'
                          ELSE 'unequal_lengths' END AS reason
FROM series_arrays
WHERE dates IS NULL OR temperatures IS NULL OR len(dates) <> len(temperatures)"""

SERIES_ARRAY_CHECKS_SQL = """WITH p AS (
  SELECT series_id, dates, temperatures,
         list_transform(dates, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                         THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END) AS pd
  FROM series_arrays),
c AS (
  SELECT series_id, CAST(len(dates) AS INTEGER) AS n_dates, CAST(len(temperatures) AS INTEGER) AS n_temps,
         coalesce(dates IS NOT NULL AND temperatures IS NOT NULL AND len(dates) = len(temperatures), false)
           AS equal_length,
         CAST(len(list_filter(temperatures, lambda x: x IS NULL)) AS INTEGER) AS null_temps,
         CAST(len(list_filter(temperatures, lambda x: isnan(x))) AS INTEGER) AS nan_temps,
         CAST(len(list_filter(pd, lambda x: x IS NULL)) AS INTEGER) AS bad_dates,
         CAST(CASE WHEN dates IS NULL THEN NULL
                   ELSE (SELECT count(*) FROM range(1, len(pd)) r(i) WHERE pd[i + 1] - pd[i] <> 1) END AS INTEGER)
           AS date_gaps
  FROM p)
SELECT *, equal_length AND coalesce(null_temps, 1) = 0 AND coalesce(nan_temps, 1) = 0
          AND coalesce(bad_dates, 1) = 0 AND coalesce(date_gaps, 1) = 0 AS ok
FROM c"""
