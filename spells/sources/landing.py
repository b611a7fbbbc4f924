"""The landing folder of observation files: what has arrived and what comes after a cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_files(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """One row per file in ``folder``: name, path, size and modification time; file contents are not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("filename"), "path",
                        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def files_after(files: DataFrame, cursor: str, n: int | None = None) -> DataFrame:
    """Files whose name sorts after ``cursor``, in name order, at most ``n``."""
    after = files.where(F.col("filename") > F.lit(cursor)).orderBy("filename")
    return after.limit(n) if n else after
