"""Waves reported while they are still going."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.operators.waves import wave_columns
from spells.rules import HEAT, SpellRule
from spells.streaming.current import CurrentWaves, feed_deliveries


class LiveWaves:
    """The waves of a feed stream so far, with a report of the changed ones after each micro-batch.

    ``state`` is the stored wave table, which reads only what lies around the
    days of a micro-batch; ``updates/batch=N`` holds the waves that have one of
    these days, with their end, length and peak so far.  A wave is 'open' until
    the newest day is more than ``delay_days`` past the day after its end; rows
    that come later than that still count.
    """

    def __init__(self, spark: SparkSession, root: str, rule: SpellRule = HEAT, delay_days: int = 2):
        self.root = root.rstrip("/")
        self.rule = rule
        self.delay_days = delay_days
        self.waves = CurrentWaves(spark, f"{self.root}/state", [rule])

    def _reported(self, waves: DataFrame, newest: dt.date | None) -> DataFrame:
        closed = F.date_add("to_date", 1 + self.delay_days) < F.lit(newest).cast("date")
        named = waves.withColumnsRenamed({"number_severe_days": self.rule.severe_name, "peak_temperature": self.rule.peak_name})
        return named.select(*wave_columns(self.rule, ["station"]), F.when(closed, F.lit("final")).otherwise(F.lit("open")).alias("status"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch and report the waves that its days belong to."""
        self.waves.merge(feed_deliveries(batch), batch_id)
        changed = self._reported(self.waves.changed(batch_id), self.waves.newest_day())
        changed.write.parquet(f"{self.root}/updates/batch={batch_id}/attempt={uuid.uuid4().hex}")

    def current(self) -> DataFrame:
        """All waves of the feed so far, 'open' or 'final'."""
        return self._reported(self.waves.current(), self.waves.newest_day())

    def follow(self, feed: DataFrame, checkpoint: str):
        """Process what has arrived since the last call with this ``checkpoint``."""
        q = (feed.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q
