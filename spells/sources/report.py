"""Plain-text wave reports: one UTF-8 line per wave, in date order.

A report folder keeps every version it was given, each in its own
``version=...`` folder named so that names sort by time; the newest version
is the report.  Writing a report therefore replaces the previous one for
every reader without deleting anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(path: str) -> str:
    """A folder for a new version of the report at ``path``."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return f"{path.rstrip('/')}/version={version}"


def write_station_reports(waves: DataFrame, line: Column, path: str) -> str:
    """Write one text file per station, its waves by start date, as the new version of the reports at ``path``."""
    out = new_version(path)
    (waves.select("station", "from_date", line.alias("value")).repartition("station").sortWithinPartitions("station", "from_date")
     .select("station", "value").write.partitionBy("station").option("encoding", "UTF-8").text(out))
    return out


def write_report(waves: DataFrame, line: Column, path: str, order: tuple[str, ...] = ("from_date",)) -> str:
    """Write ``line`` of every wave, sorted, as the new version of the report at ``path``; returns its folder.

    A report holds the waves of one station, a few lines per year, so it is
    written as a single ordered file.
    """
    out = new_version(path)
    (waves.select(*order, line.alias("value")).orderBy(*order).coalesce(1)
     .select("value").write.option("encoding", "UTF-8").text(out))
    return out


def report_versions(spark: SparkSession, path: str) -> list[str]:
    """The version folders of a report, oldest first (a listing of one folder, done on the driver)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()]
    done = [n for n in names if n.startswith("version=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{n}/_SUCCESS"))]
    return sorted(f"{path.rstrip('/')}/{n}" for n in done)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the newest complete version of the report at ``path``."""
    versions = report_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], "line string")
    return spark.read.text(versions[-1]).select(F.col("value").alias("line"))
