"""Building blocks for the SQL statements that restate what the jobs compute.

Each job module keeps its own statements as top-level constants; this module
only holds the shared fragments they are assembled from.  The statements use
portable SQL (DuckDB dialect) over views named like the tables.
"""

from __future__ import annotations

from spells.functions.layout import OBSERVATION_LAYOUT

PAD = "' ' || chr(9) || chr(13)"
DECIMAL_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
TS_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def field_sql(name: str) -> str:
    """SQL for the trimmed text of a layout field."""
    f = next(x for x in OBSERVATION_LAYOUT if x.name == name)
    length = (f.end - f.start) if f.end is not None else 1048576
    return f"trim(substr(value, {f.start + 1}, {length}), {PAD})"


def number_sql(text: str, keep_nan: bool = False) -> str:
    """SQL turning trimmed text into a double: decimals parse, NaN optionally kept, anything else null."""
    nan = f" WHEN lower({text}) = 'nan' THEN CAST('NaN' AS DOUBLE)" if keep_nan else ""
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_RE}) THEN CAST({text} AS DOUBLE){nan} END"


def ts_sql(text: str) -> str:
    """SQL turning trimmed text into a timestamp when it has the exact yyyy-MM-dd HH:mm:ss shape."""
    return f"CASE WHEN regexp_full_match({text}, {TS_RE}) THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


DATA_LINES_SQL = f"""SELECT file_name, value FROM obs_lines
WHERE NOT starts_with(value, '#') AND trim(value, {PAD}) <> ''"""

# Readings of every data line with a valid timestamp; NaN and malformed numbers are null.
READINGS_SQL = f"""SELECT * FROM (
  SELECT file_name,
         nullif({field_sql('location')}, '') AS station,
         {ts_sql(field_sql('dtg'))} AS ts,
         {number_sql(field_sql('t_dryb_10'))} AS temperature,
         {number_sql(field_sql('tn_dryb_10'))} AS min_temperature,
         {number_sql(field_sql('tx_dryb_10'))} AS max_temperature
  FROM ({DATA_LINES_SQL})
) WHERE ts IS NOT NULL"""


def with_readings(body: str) -> str:
    """Prefix a statement with the readings of the observation lines as a named subquery."""
    return f"WITH readings AS ({READINGS_SQL})\n{body}"


def waves_sql(daily: str, member: str, severe: str, peak: str, severe_name: str, peak_name: str,
              keys: str = "station") -> str:
    """Runs of member days in ``daily`` (one row per key and date), qualified as 5 days with 3 severe."""
    return f"""member_days AS (SELECT * FROM ({daily}) WHERE {member}),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY {keys} ORDER BY date) AS INTEGER) AS run
  FROM member_days)
SELECT {keys}, min(date) AS from_date, max(date) AS to_date, count(*) AS duration_in_days,
       count(CASE WHEN {severe} THEN 1 END) AS {severe_name}, {peak} AS {peak_name}
FROM runs GROUP BY {keys}, run
HAVING count(*) >= 5 AND count(CASE WHEN {severe} THEN 1 END) >= 3"""


def kinds_sql(daily: str) -> str:
    """Heat and cold waves of ``daily`` (station, date, max_temperature, min_temperature), marked by kind."""
    heat = waves_sql(daily, "max_temperature >= 25.0", "max_temperature >= 30.0", "max(max_temperature)",
                     "number_severe_days", "peak_temperature")
    cold = waves_sql(daily, "max_temperature < 0.0", "min_temperature < -10.0", "min(min_temperature)",
                     "number_severe_days", "peak_temperature")
    columns = "from_date, to_date, duration_in_days, number_severe_days, peak_temperature"
    return (f"SELECT station, 'heat' AS kind, {columns} FROM (WITH {heat})\nUNION ALL\n"
            f"SELECT station, 'cold' AS kind, {columns} FROM (WITH {cold})")


# Daily values of the daily table: largest maximum and smallest minimum, NaN ignored; no maximum, no row.
DAILY_VALUES_SQL = """SELECT station, date,
       max(CASE WHEN NOT isnan(max_temperature) THEN max_temperature END) AS max_temperature,
       min(CASE WHEN NOT isnan(min_temperature) THEN min_temperature END) AS min_temperature,
       count(*) AS n_rows
FROM daily_obs GROUP BY station, date"""

HEAT_DAILY_SQL = f"SELECT * FROM ({DAILY_VALUES_SQL}) WHERE max_temperature IS NOT NULL"
