"""spells: find sustained hot and cold spells in weather-station time series with Spark.

The library reduces raw observations (fixed-width text lines, a live feed, daily
extremes or parallel arrays) to one row per station and day, then detects runs of
consecutive days that satisfy a configurable rule.  Heat waves and cold waves are
the two presets.  Every job is a ``DataFrame -> DataFrame`` transformation built
from Spark's own column expressions, joins, aggregations and windows, so Catalyst
plans it and it scales with the cluster.
"""

from spells.rules import COLD, HEAT, SpellRule, Condition

__all__ = ["COLD", "HEAT", "SpellRule", "Condition"]
