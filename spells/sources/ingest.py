"""Incremental loading of observation files into a typed table partitioned by month.

A Structured Streaming file source over the landing folder remembers in its
checkpoint which files it has read, and the file sink commits its output in
a metadata log, so a run with ``trigger(availableNow=True)`` loads exactly
the files not loaded before, and a run stopped at any point resumes without
loss or duplicates.  One query reads each file once: parsed rows land in
``kind=row`` partitions by month, lines with an invalid timestamp in
``kind=quarantine`` with the raw line and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.layout import OBSERVATION_LAYOUT
from spells.sources.observations import data_lines, typed_fields

LINES = "lines"


def observation_table_schema() -> str:
    """The DDL schema of the loaded observation table."""
    types = {"timestamp": "timestamp_ntz", "string": "string", "double": "double"}
    cols = ["file_name string"] + [f"{f.name} {types[f.kind]}" for f in OBSERVATION_LAYOUT] + ["month string"]
    return ", ".join(cols)


def landing_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_name, value)`` lines of the text files arriving in ``path``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_name").alias("file_name"), "value")


def with_month(observations: DataFrame) -> DataFrame:
    """Add the 'yyyy-MM' month of the observation time, the table's partition column."""
    return observations.withColumn("month", F.date_format("dtg", "yyyy-MM"))


def ingest(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Load every line of the files in the ``lines`` stream not yet loaded, then stop.

    ``table`` receives ``lines/`` partitioned by kind and month; ``checkpoint``
    holds the query's progress.  Run it again whenever new files have landed.
    """
    parsed = typed_fields(data_lines(lines), ["file_name", "value"])
    bad = F.col("dtg").isNull()
    out = with_month(parsed).select(
        "file_name", *[f.name for f in OBSERVATION_LAYOUT],
        F.when(bad, F.col("value")).alias("line"),
        F.when(bad, F.lit("bad_timestamp")).alias("reason"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("row")).alias("kind"),
        "month")
    q = (out.writeStream.format("parquet").partitionBy("kind", "month")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(f"{table}/{LINES}"))
    q.awaitTermination()


def _lines(spark: SparkSession, table: str) -> DataFrame:
    schema = observation_table_schema().replace(", month string", "")
    schema += ", line string, reason string, kind string, month string"
    return spark.read.schema(schema).parquet(f"{table}/{LINES}")


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The loaded observations; only files committed by the sink are visible."""
    cols = [c.split(" ")[0] for c in observation_table_schema().split(", ")]
    return _lines(spark, table).where(F.col("kind") == "row").select(*cols)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Lines the loader set aside because their timestamp is invalid."""
    return (_lines(spark, table).where(F.col("kind") == "quarantine")
            .select("file_name", F.col("line").alias("value"), "reason"))
