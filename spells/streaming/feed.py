"""Feed streams and the shared first step of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.functions.dates import utc_date
from spells.functions.text import nan_to_null
from spells.sources.feed import FEED_SCHEMA


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed rows from the Parquet delivery files that land in ``folder``."""
    reader = (spark.readStream.format("parquet").schema(FEED_SCHEMA)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def watermarked(feed: DataFrame, delay: str) -> DataFrame:
    """Feed rows with event time ``ts``; rows more than ``delay`` behind the newest ``ts`` seen may be dropped."""
    return feed.withWatermark("ts", delay)


def daily_window_aggregate(feed: DataFrame, delay: str) -> DataFrame:
    """Per station and UTC day, over all accepted rows: smallest minimum, largest maximum, row count.

    No value filter runs before this aggregate, so every row moves the
    watermark and a day is emitted as soon as the watermark passes its end.
    """
    return (watermarked(feed, delay)
            .groupBy("station", F.window("ts", "1 day").alias("day"))
            .agg(F.min(nan_to_null(F.col("tn_dryb_10"))).alias("min_temperature"),
                 F.max(nan_to_null(F.col("tx_dryb_10"))).alias("max_temperature"),
                 F.count(F.lit(1)).alias("n_rows")))


def day_of(window_col: str = "day"):
    """The UTC date on which a one-day event-time window starts."""
    return utc_date(F.col(f"{window_col}.start"))
