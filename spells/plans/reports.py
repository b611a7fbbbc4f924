"""Text reports of one station's waves, straight from the observation files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spells.functions.formatting import cold_wave_line, heat_wave_line
from spells.operators.readings import filter_stations
from spells.operators.waves import waves_from_readings
from spells.plans.observations import COLD_WAVES_SQL, HEAT_WAVES_SQL, _readings
from spells.rules import COLD, HEAT
from spells.session import new_run_dir, shared_root
from spells.sources import observations as OBS
from spells.sources.report import read_report, write_report, write_station_reports


def _report(spark: SparkSession, data_dir: str, station: str, rule, line, job: str, path: str | None) -> DataFrame:
    """Write the station's report as the new version at ``path`` (by default the report folder of this input
    and station below the shared root) and return the report's lines."""
    readings = filter_stations(_readings(spark, data_dir), [station])
    waves = waves_from_readings(readings, rule)
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()  # one report folder per input
    path = path or f"{shared_root(spark)}/spells/reports/{job}/source={source}/station={station}"
    write_report(waves, line, path)
    return read_report(spark, path)


def heat_wave_report(spark: SparkSession, data_dir: str, station: str = "701_T_a",
                     path: str | None = None, decimal_comma: bool = False) -> DataFrame:
    """Write one station's heat waves as a text report and return its lines."""
    return _report(spark, data_dir, station, HEAT, heat_wave_line(decimal_comma), "heat_wave_report", path)


def cold_wave_report(spark: SparkSession, data_dir: str, station: str = "701_T_a",
                     path: str | None = None, decimal_comma: bool = False) -> DataFrame:
    """Write one station's cold waves as a text report and return its lines."""
    return _report(spark, data_dir, station, COLD, cold_wave_line(decimal_comma), "cold_wave_report", path)


def waves_from_text_files(spark: SparkSession, path: str, stations: Sequence[str] | None = None,
                          reports: str | None = None) -> DataFrame:
    """Heat waves in raw observation files, with a text report per station as the newest version in ``reports``.

    ``path`` is a file, a folder with all that lies in it, or a glob; files may
    be gzip-compressed, and their names mean nothing.  ``stations`` are the ids to
    keep, by default all.  A path without any file is an error.  Reports go to a new folder unless given one.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    if lines.isEmpty() and not lines.inputFiles():
        raise FileNotFoundError(f"no file matches {path}")
    readings = OBS.readings(lines)
    if stations is not None:
        readings = filter_stations(readings, stations)
    waves = waves_from_readings(readings, HEAT)
    out = new_run_dir(spark, "waves_from_text_files")
    waves.write.parquet(f"{out}/waves")
    waves = spark.read.parquet(f"{out}/waves")
    write_station_reports(waves, heat_wave_line(), reports or f"{out}/reports")
    return waves


HEAT_WAVE_REPORT_SQL = f"""SELECT 'From date: ' || strftime(from_date, '%Y-%m-%d') || ', to date: ' ||
       strftime(to_date, '%Y-%m-%d') || ', duration: ' || duration_in_days || ', Number Tropical Days: ' ||
       number_tropical_days || ', Max Temperature: ' || printf('%.1f', max_temperature) AS line
FROM ({HEAT_WAVES_SQL}) WHERE station = '701_T_a'"""

COLD_WAVE_REPORT_SQL = f"""SELECT 'From date: ' || strftime(from_date, '%Y-%m-%d') || ', to date: ' ||
       strftime(to_date, '%Y-%m-%d') || ', duration: ' || duration_in_days || ', Number Severe Frost Days: ' ||
       number_severe_frost_days || ', Min Temperature: ' || printf('%.1f', min_temperature) AS line
FROM ({COLD_WAVES_SQL}) WHERE station = '701_T_a'"""
