"""Jobs that compare each station's daily history (``daily_obs``) with its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.operators import climate as C
from spells.operators.daily import reduce_daily_table
from spells.operators.history import with_wave_start
from spells.plans.daily import YEARLY_DAY_COUNTS_SQL, YEARLY_WAVE_STATS_SQL, _flags
from spells.session import read_table


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.day_values(read_table(spark, data_dir, "daily_obs"))


def warm_spells(spark: SparkSession, data_dir: str, min_days: int = 6) -> DataFrame:
    """Spells that are unusually warm for the station and the time of year, in any season."""
    return C.warm_spells(_values(spark, data_dir), min_days)


def station_breakpoints(spark: SparkSession, data_dir: str, min_days: int = 20) -> DataFrame:
    """The month in which each station's temperatures most likely jumped, and by how much."""
    return C.breakpoints(_values(spark, data_dir), min_days)


def climate_trends(spark: SparkSession, data_dir: str, min_days: int = 350) -> DataFrame:
    """Trend of the yearly number of summer, tropical, ice, severe-frost and heat-wave days at each station.

    Each day counts in its own year, and once more, if it is in a wave, in the
    year in which the wave began; so the table is read and reduced once.
    """
    days = with_wave_start(reduce_daily_table(read_table(spark, data_dir, "daily_obs")))
    names = ["summer_days", "tropical_days", "ice_days", "severe_frost_days"]
    own = [flag.cast("int").alias(name) for flag, name in zip(_flags(days), names)]
    as_day = F.struct(F.year("date").alias("year"), F.lit(1).alias("n_days"), *own, F.lit(0).alias("wave_days"))
    as_wave = F.struct(F.year("wave_start").alias("year"), F.lit(0).alias("n_days"), *[F.lit(0).alias(n) for n in names],
                       F.lit(1).alias("wave_days"))
    counted = days.select("station", F.inline(F.array(as_day, as_wave))).where(F.col("year").isNotNull())
    yearly = counted.groupBy("station", "year").agg(*[F.sum(c).alias(c) for c in ("n_days", *names, "wave_days")])
    return C.trends(yearly.where(F.col("n_days") >= min_days), [*names, "wave_days"])


# --- The same results, stated in SQL over the table views ---------------------------------

_VALUES = """v AS (SELECT station, date, max(max_temperature) AS value FROM daily_obs
      WHERE NOT isnan(max_temperature) AND max_temperature BETWEEN -60.0 AND 60.0 GROUP BY station, date)"""

WARM_SPELLS_SQL = f"""WITH {_VALUES},
near AS (SELECT station, value, CAST(date + o AS DATE) AS date FROM v, (VALUES (-2), (-1), (0), (1), (2)) t(o)),
ranked AS (SELECT station, strftime(date, '%m%d') AS md, value,
                  row_number() OVER (PARTITION BY station, strftime(date, '%m%d') ORDER BY value) AS r,
                  count(*) OVER (PARTITION BY station, strftime(date, '%m%d')) AS n FROM near),
t AS (SELECT station, md, min(value) AS threshold FROM ranked WHERE 10 * r >= 9 * n GROUP BY station, md),
warm AS (SELECT v.station, date, value - threshold AS excess,
                date - CAST(row_number() OVER (PARTITION BY v.station ORDER BY date) AS INTEGER) AS run
         FROM v JOIN t ON t.station = v.station AND t.md = replace(strftime(date, '%m%d'), '0229', '0228') WHERE value > threshold)
SELECT station, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days, round(max(excess), 2) AS max_excess
FROM warm GROUP BY station, run HAVING count(*) >= 6"""

STATION_BREAKPOINTS_SQL = f"""WITH {_VALUES},
m AS (SELECT station, date_trunc('month', date) AS month, avg(value) AS mean FROM v GROUP BY 1, 2 HAVING count(*) >= 20),
a AS (SELECT station, month, mean - avg(mean) OVER (PARTITION BY station, month(month)) AS x,
             row_number() OVER (PARTITION BY station ORDER BY month) AS i FROM m),
s AS (SELECT station, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS sd FROM a GROUP BY station HAVING max(abs(x)) >= 1e-9),
k AS (SELECT a.station, a.i, any_value(s.n) AS n, any_value(a.month) AS month,
             avg((b.x - s.mean) / s.sd) FILTER (b.i < a.i) AS before, avg((b.x - s.mean) / s.sd) FILTER (b.i >= a.i) AS after,
             avg(b.x) FILTER (b.i >= a.i) - avg(b.x) FILTER (b.i < a.i) AS shift
      FROM a JOIN a b ON b.station = a.station JOIN s ON s.station = a.station WHERE a.i > 1 GROUP BY a.station, a.i),
t AS (SELECT *, (i - 1) * before ** 2 + (n - i + 1) * after ** 2 AS statistic FROM k)
SELECT station, n AS n_months, strftime(month, '%Y-%m') AS break_month, statistic, shift
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY round(statistic, 9) DESC, i) AS nth FROM t) WHERE nth = 1"""

CLIMATE_TRENDS_SQL = f"""WITH y AS (
  SELECT c.*, w.wave_days FROM ({YEARLY_DAY_COUNTS_SQL}) c JOIN ({YEARLY_WAVE_STATS_SQL}) w USING (station, year) WHERE n_days >= 350),
u AS (SELECT station, year, index, v FROM y UNPIVOT (v FOR index IN (summer_days, tropical_days, ice_days, severe_frost_days, wave_days))),
p AS (SELECT a.station, a.index, 10 * median((b.v - a.v) / (b.year - a.year)) AS slope, CAST(sum(sign(b.v - a.v)) AS BIGINT) AS s
      FROM u a JOIN u b ON a.station = b.station AND a.index = b.index AND a.year < b.year GROUP BY 1, 2),
t AS (SELECT station, index, sum(n) AS n, sum(n * (n - 1) * (2 * n + 5)) AS ties
      FROM (SELECT station, index, v, count(*) AS n FROM u GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT station, index, CAST(n AS BIGINT) AS n_years, slope AS slope_per_decade, s,
       CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18) END AS z
FROM p JOIN t USING (station, index)"""
