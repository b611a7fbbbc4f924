"""Batch jobs over the live feed (table ``feed_obs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.operators.daily import daily_extremes
from spells.operators.waves import waves_from_readings
from spells.rules import HEAT
from spells.session import read_table
from spells.sources import feed as FD


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_obs")


def feed_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per station and time; a later delivery replaces an earlier one."""
    return FD.latest_readings(_feed(spark, data_dir))


def daily_extremes_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day, the extremes of the corrected feed."""
    r = FD.feed_as_readings(FD.clean_latest_readings(_feed(spark, data_dir)))
    return daily_extremes(r, day=F.col("date"))


def heat_waves_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves from the corrected feed, days in UTC."""
    r = FD.feed_as_readings(FD.clean_latest_readings(_feed(spark, data_dir)))
    return waves_from_readings(r, HEAT, day=F.col("date"))


def late_rows_report(spark: SparkSession, data_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Per station and UTC day: rows, late rows and the largest lateness in minutes."""
    return FD.late_rows(_feed(spark, data_dir), delay_seconds)


def feed_station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day of the feed: rows, readings against the 144 expected, resends, corrections, late rows."""
    return FD.station_day_health(_feed(spark, data_dir))


_LATEST = """SELECT station, ts, received_at, t_dryb_10, tn_dryb_10, tx_dryb_10, u_10, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY received_at DESC, tx_dryb_10 DESC NULLS LAST,
         tn_dryb_10 DESC NULLS LAST, t_dryb_10 DESC NULLS LAST, u_10 DESC NULLS LAST, source_file DESC) AS rn
  FROM {src}) WHERE rn = 1"""

FEED_LATEST_READINGS_SQL = _LATEST.format(src="feed_obs")

_CLEAN = """(SELECT station, ts, received_at,
        CASE WHEN NOT isnan(t_dryb_10) THEN t_dryb_10 END AS t_dryb_10,
        CASE WHEN NOT isnan(tn_dryb_10) THEN tn_dryb_10 END AS tn_dryb_10,
        CASE WHEN NOT isnan(tx_dryb_10) THEN tx_dryb_10 END AS tx_dryb_10,
        CASE WHEN NOT isnan(u_10) THEN u_10 END AS u_10, source_file FROM feed_obs)"""

_UTC_DAY = "CAST(timezone('UTC', ts) AS DATE)"

DAILY_EXTREMES_FEED_SQL = f"""WITH latest AS ({_LATEST.format(src=_CLEAN)})
SELECT station, {_UTC_DAY} AS date, min(tn_dryb_10) AS min_temperature, max(tx_dryb_10) AS max_temperature,
       count(*) AS n_readings
FROM latest GROUP BY 1, 2"""

HEAT_WAVES_FEED_SQL = f"""WITH latest AS ({_LATEST.format(src=_CLEAN)}),
daily AS (SELECT station, {_UTC_DAY} AS date, max(tx_dryb_10) AS tx FROM latest GROUP BY 1, 2),
member_days AS (SELECT * FROM daily WHERE tx >= 25.0),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run
         FROM member_days)
SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       count(CASE WHEN tx >= 30.0 THEN 1 END) AS number_tropical_days, max(tx) AS max_temperature
FROM runs GROUP BY station, run
HAVING count(*) >= 5 AND count(CASE WHEN tx >= 30.0 THEN 1 END) >= 3"""

LATE_ROWS_REPORT_SQL = f"""SELECT station, {_UTC_DAY} AS date, count(*) AS n_rows,
       count(CASE WHEN epoch(received_at) - epoch(ts) > 3600 THEN 1 END) AS n_late,
       CAST(max(floor((epoch(received_at) - epoch(ts)) / 60)) AS BIGINT) AS max_lateness_minutes
FROM feed_obs GROUP BY 1, 2"""

FEED_STATION_HEALTH_SQL = f"""WITH v AS (
  SELECT station, ts, count(*) AS n,
         count(CASE WHEN epoch(received_at) - epoch(ts) > 3600 THEN 1 END) AS late
  FROM feed_obs GROUP BY station, ts, t_dryb_10, tn_dryb_10, tx_dryb_10, u_10),
r AS (SELECT station, ts, sum(n) AS n, count(*) AS versions, sum(late) AS late FROM v GROUP BY station, ts)
SELECT station, {_UTC_DAY} AS date, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_readings,
       CAST(144 AS BIGINT) AS expected, CAST(sum(n - versions) AS BIGINT) AS resends,
       CAST(sum(versions - 1) AS BIGINT) AS corrections, CAST(sum(late) AS BIGINT) AS late_rows
FROM r GROUP BY 1, 2"""
