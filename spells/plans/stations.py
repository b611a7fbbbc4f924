"""Jobs that look at all stations of the observation files together, or at one station through all its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.dates import utc_date
from spells.functions.layout import field_by_name
from spells.operators import events as E
from spells.operators import neighbours as N
from spells.operators.climate import plausible
from spells.operators.history import merge_sources, with_wave_start
from spells.operators.readings import corrected_readings
from spells.operators.waves import detect
from spells.plans.feed import _LATEST, _UTC_DAY
from spells.plans.observations import CORRECTED_READINGS_SQL, DAILY_MAX_SQL, HEAT_WAVES_SQL, daily_max, obs_lines
from spells.plans.profiles import STATION_CATALOG_SQL
from spells.plans.sql import READINGS_SQL, waves_sql
from spells.session import read_table, shared_root
from spells.sources import observations as OBS
from spells.sources.feed import latest_readings


def neighbour_check(spark: SparkSession, data_dir: str, k: int = 5, limit: float = 5.0) -> DataFrame:
    """Each station-day's maximum against the median of the nearest stations on that day; far off ones are suspect.

    The lines are read once, into one row per station, day and position given.
    """
    shared_root(spark)  # makes sure checkpoint() has its shared folder
    lines = OBS.data_lines(obs_lines(spark, data_dir))
    fields = {"station": "location", "ts": "dtg", "latitude": "latitude", "longitude": "longitude", "max_temperature": "tx_dryb_10"}
    counted = (lines.select(*[OBS.field_value(field_by_name(f), False).alias(name) for name, f in fields.items()])
               .where("ts is not null and station is not null")
               .groupBy("station", F.to_date("ts").alias("date"), "latitude", "longitude")
               .agg(F.count(F.lit(1)).alias("n"), F.max("max_temperature").alias("max_temperature")).checkpoint())
    days = (counted.where("max_temperature is not null").groupBy("station", "date")
            .agg(F.max("max_temperature").alias("max_temperature")))
    return N.neighbour_check(days, N.usual_positions(counted), k, limit)


def _named_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_max(spark, data_dir).where(F.col("station").isNotNull())


def heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat waves of all stations merged into nationwide events that do not overlap."""
    shared_root(spark)
    days = _named_days(spark, data_dir).checkpoint()
    return E.heat_events(days, detect(days))


def possible_waves(spark: SparkSession, data_dir: str, max_gap: int = 3) -> DataFrame:
    """Heat waves that short gaps in the data may have hidden or cut."""
    return E.possible_waves(_named_days(spark, data_dir), max_gap)


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily history per station from the observation files, the live feed and the daily table, in this order."""
    def clean(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.withColumns({c: plausible(F.col(c)) for c in columns})

    def extremes(rows: DataFrame, date, high: str, low: str) -> DataFrame:
        return rows.groupBy("station", date.alias("date")).agg(F.max(high).alias("max_temperature"), F.min(low).alias("min_temperature"))

    sides = ("max_temperature", "min_temperature")
    archive = corrected_readings(clean(OBS.readings(obs_lines(spark, data_dir), keep_file=True), *sides))
    feed = latest_readings(clean(read_table(spark, data_dir, "feed_obs"), "tx_dryb_10", "tn_dryb_10"))
    daily = clean(read_table(spark, data_dir, "daily_obs"), *sides)
    return with_wave_start(merge_sources({
        "archive": extremes(archive, F.to_date("ts"), *sides),
        "feed": extremes(feed, utc_date(F.col("ts")), "tx_dryb_10", "tn_dryb_10"),
        "daily": extremes(daily, F.col("date"), *sides)}))


# --- The same results, stated in SQL over the table views ---------------------------------

NEIGHBOUR_CHECK_SQL = f"""WITH p AS (
  SELECT location AS station, cos(radians(latitude)) * cos(radians(longitude)) AS x,
         cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
  FROM ({STATION_CATALOG_SQL}) WHERE location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT * FROM ({DAILY_MAX_SQL}) JOIN p USING (station)),
pairs AS (
  SELECT a.station, a.date, a.max_temperature, b.max_temperature AS other,
         row_number() OVER (PARTITION BY a.station, a.date ORDER BY
           round(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2), 12), b.station) AS nth
  FROM d a JOIN d b ON a.date = b.date AND a.station <> b.station),
e AS (SELECT station, date, max_temperature, CAST(count(*) AS INTEGER) AS n_neighbours, median(other) AS expected_max
      FROM pairs WHERE nth <= 5 GROUP BY ALL)
SELECT *, round(max_temperature - expected_max, 2) AS difference, abs(round(max_temperature - expected_max, 2)) > 5.0 AS suspect
FROM e"""

HEAT_EVENTS_SQL = f"""WITH w AS (SELECT * FROM ({HEAT_WAVES_SQL}) WHERE station IS NOT NULL),
o AS (SELECT *, max(to_date) OVER (ORDER BY from_date, to_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM w),
g AS (SELECT *, count(CASE WHEN before IS NULL OR from_date > before THEN 1 END) OVER (ORDER BY from_date, to_date
             ROWS UNBOUNDED PRECEDING) AS event FROM o),
e AS (SELECT event, min(from_date) AS from_date, max(to_date) AS to_date, count(DISTINCT station) AS n_stations,
             CAST(sum(duration_in_days) AS BIGINT) AS station_days FROM g GROUP BY event),
days AS (SELECT event, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS date FROM g),
busy AS (SELECT event, date, count(*) AS n, row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, date) AS nth
         FROM days GROUP BY event, date),
peak AS (SELECT *, row_number() OVER (PARTITION BY event ORDER BY max_temperature DESC, station) AS nth FROM g)
SELECT e.from_date, e.to_date, n_stations,
       (SELECT count(DISTINCT station) FROM ({DAILY_MAX_SQL}) d WHERE d.date BETWEEN e.from_date AND e.to_date) AS n_reporting,
       station_days, busy.date AS busiest_date, busy.n AS busiest_stations, peak.max_temperature, peak.station AS peak_station
FROM e JOIN busy ON busy.event = e.event AND busy.nth = 1 JOIN peak ON peak.event = e.event AND peak.nth = 1"""

POSSIBLE_WAVES_SQL = f"""WITH d AS (
  SELECT *, lag(date) OVER s AS before, lag(max_temperature) OVER s AS warmth
  FROM ({DAILY_MAX_SQL}) WHERE station IS NOT NULL WINDOW s AS (PARTITION BY station ORDER BY date)),
h AS (SELECT *, count(CASE WHEN warmth >= 25.0 AND date - before <= 4 THEN NULL ELSE 1 END)
             OVER (PARTITION BY station ORDER BY date) AS chain FROM d WHERE max_temperature >= 25.0),
c AS (SELECT station, min(date) AS from_date, max(date) AS to_date, max(date) - min(date) + 1 AS duration_in_days,
             max(date) - min(date) + 1 - count(*) AS missing_days,
             count(CASE WHEN max_temperature >= 30.0 THEN 1 END) AS number_tropical_days FROM h GROUP BY station, chain)
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM ({HEAT_WAVES_SQL}) w WHERE w.station = c.station
                            AND w.from_date BETWEEN c.from_date AND c.to_date) THEN 'cut' ELSE 'hidden' END AS status
FROM c WHERE missing_days > 0 AND duration_in_days >= 5 AND number_tropical_days + missing_days >= 3"""


def _clean_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) AND {column} BETWEEN -60.0 AND 60.0 THEN {column} END AS {column}"


_CLEAN_ARCHIVE = CORRECTED_READINGS_SQL.replace(READINGS_SQL, f"""SELECT file_name, station, ts, temperature,
  {_clean_sql('min_temperature')}, {_clean_sql('max_temperature')} FROM ({READINGS_SQL})""")
_CLEAN_FEED = _LATEST.format(src=f"""(SELECT station, ts, received_at, t_dryb_10, u_10, source_file,
  {_clean_sql('tn_dryb_10')}, {_clean_sql('tx_dryb_10')} FROM feed_obs)""")

_HISTORY_WAVES = waves_sql("SELECT station, date, coalesce(a, f, d) AS t FROM h", "t >= 25.0", "t >= 30.0", "max(t)",
                           "number_tropical_days", "max_temperature")
STATION_HISTORY_SQL = f"""WITH s AS (
  SELECT station, CAST(ts AS DATE) AS date, max_temperature AS hi, min_temperature AS lo, 'a' AS src FROM ({_CLEAN_ARCHIVE})
  UNION ALL SELECT station, {_UTC_DAY}, tx_dryb_10, tn_dryb_10, 'f' FROM ({_CLEAN_FEED})
  UNION ALL SELECT station, date, {_clean_sql('max_temperature')}, {_clean_sql('min_temperature')}, 'd' FROM daily_obs),
h AS (SELECT station, date, max(hi) FILTER (src = 'a') AS a, max(hi) FILTER (src = 'f') AS f, max(hi) FILTER (src = 'd') AS d,
             min(lo) FILTER (src = 'a') AS la, min(lo) FILTER (src = 'f') AS lf, min(lo) FILTER (src = 'd') AS ld
      FROM s WHERE trim(station) <> '' GROUP BY station, date),
w AS (WITH {_HISTORY_WAVES})
SELECT h.station, date, coalesce(a, f, d) AS max_temperature,
       CASE WHEN a IS NOT NULL THEN 'archive' WHEN f IS NOT NULL THEN 'feed' WHEN d IS NOT NULL THEN 'daily' END AS max_source,
       coalesce(la, lf, ld) AS min_temperature,
       CASE WHEN la IS NOT NULL THEN 'archive' WHEN lf IS NOT NULL THEN 'feed' WHEN ld IS NOT NULL THEN 'daily' END AS min_source,
       CASE WHEN (a IS NOT NULL)::INT + (f IS NOT NULL)::INT + (d IS NOT NULL)::INT > 1
            THEN round(greatest(a, f, d) - least(a, f, d), 2) END AS max_spread, w.from_date AS wave_start
FROM h LEFT JOIN w ON w.station = h.station AND h.date BETWEEN w.from_date AND w.to_date
WHERE coalesce(a, f, d, la, lf, ld) IS NOT NULL"""
