"""Running streaming jobs into checkpointed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spells.sources.feed import FEED_COLUMNS, FEED_SCHEMA, latest_readings


def run_to_table(stream: DataFrame, table: str, checkpoint: str, output_mode: str = "append",
                 available_now: bool = True, partition_by: list[str] | None = None):
    """Write a stream to a Parquet table with exactly-once commits; restarts resume from ``checkpoint``.

    With ``available_now`` the query processes what has arrived, then stops;
    the call returns when it has.
    """
    w = (stream.writeStream.format("parquet").outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start(table)
    if available_now:
        q.awaitTermination()
    return q


def follow_latest_readings(feed: DataFrame, root: str) -> DataFrame:
    """Take in what has arrived in the feed stream and return the current delivery of every ``(station, ts)``.

    Deliveries are appended to a table below ``root``, each exactly once, and
    the latest of each reading is chosen when the table is read.  That choice
    does not depend on the order or split of the micro-batches.
    """
    run_to_table(feed.select(*FEED_COLUMNS), f"{root}/table", f"{root}/checkpoint")
    return latest_readings(feed.sparkSession.read.schema(FEED_SCHEMA).parquet(f"{root}/table"))
