"""Streaming jobs run over the feed table as a stream, each into a checkpointed table that is then read back.

The feed table, one file or a folder of part files, is the stream's source.
``state`` is the folder that keeps a job's output and progress: a later call with
the same folder reads only what has been added since.  The default is a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spells.plans.feed import DAILY_EXTREMES_FEED_SQL, FEED_LATEST_READINGS_SQL
from spells.plans.sql import kinds_sql
from spells.rules import COLD, HEAT
from spells.session import new_run_dir, table_path
from spells.streaming import jobs as J
from spells.streaming.current import CurrentWaves, feed_deliveries
from spells.streaming.feed import feed_stream
from spells.streaming.sinks import follow_latest_readings, run_to_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream(spark, table_path(data_dir, "feed_obs") + "*")


def _run(spark: SparkSession, stream: DataFrame, job: str, state: str | None) -> DataFrame:
    root = state or new_run_dir(spark, job)
    run_to_table(stream, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_waves(spark: SparkSession, data_dir: str, delay: str = "2 days", state: str | None = None) -> DataFrame:
    """Heat waves detected on the feed stream, each emitted once complete."""
    return _run(spark, J.stream_waves(_feed(spark, data_dir), HEAT, delay), "stream_waves", state)


def stream_cold_waves(spark: SparkSession, data_dir: str, delay: str = "2 days", state: str | None = None) -> DataFrame:
    """Cold waves detected on the feed stream, each emitted once complete."""
    return _run(spark, J.stream_waves(_feed(spark, data_dir), COLD, delay), "stream_cold_waves", state)


def stream_daily_extremes(spark: SparkSession, data_dir: str, delay: str = "2 days", state: str | None = None) -> DataFrame:
    """Daily extremes per station on the feed stream, each day emitted once final."""
    return _run(spark, J.stream_daily_extremes(_feed(spark, data_dir), delay), "stream_daily_extremes", state)


def stream_dedup_readings(spark: SparkSession, data_dir: str, delay: str = "2 days", state: str | None = None) -> DataFrame:
    """Each (station, ts) of the feed stream passed on once."""
    return _run(spark, J.stream_dedup(_feed(spark, data_dir), delay), "stream_dedup_readings", state)


def stream_latest_readings(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The current delivery of every reading of the feed stream; a later delivery replaces an earlier one."""
    return follow_latest_readings(_feed(spark, data_dir), state or new_run_dir(spark, "stream_latest_readings"))


def stream_current_waves(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Heat and cold waves of the feed stream so far, open ones included, mended when late or corrected readings arrive."""
    root = state or new_run_dir(spark, "stream_current_waves")
    waves = CurrentWaves(spark, f"{root}/waves")
    waves.follow(_feed(spark, data_dir), f"{root}/checkpoint", feed_deliveries)
    return waves.current()


STREAM_LATEST_READINGS_SQL = FEED_LATEST_READINGS_SQL

STREAM_CURRENT_WAVES_SQL = f"""WITH daily AS (
  SELECT station, date, max_temperature, min_temperature FROM ({DAILY_EXTREMES_FEED_SQL}) WHERE max_temperature IS NOT NULL),
last AS (SELECT station, max(date) AS last_day FROM daily GROUP BY station)
SELECT w.*, w.to_date = last_day AS is_open FROM ({kinds_sql("SELECT * FROM daily")}) w JOIN last USING (station)"""
