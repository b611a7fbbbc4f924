"""One daily history per station from several sources of unequal standing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.operators.runs import qualifies, run_id
from spells.rules import HEAT, SpellRule


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Daily extremes of several sources side by side; each value comes from the first source that has one.

    A source has station, date, max_temperature and min_temperature, null where
    unknown, once per station and date.  ``max_spread`` says how far apart their maxima are.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select("station", "date", "max_temperature", "min_temperature", F.lit(name).alias("source")) for name, df in sources.items()])
    names = list(sources)

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("source") == name, F.col(column)))

    rows = (rows.where(F.trim("station") != "").groupBy("station", "date")
            .agg(*[of(n, f"{side}_temperature").alias(f"{side}_{n}") for n in names for side in ("max", "min")]))

    def first(side: str) -> list[Column]:
        columns = [F.col(f"{side}_{n}") for n in names]
        source = F.coalesce(*[F.when(c.isNotNull(), n) for c, n in zip(columns, names)])
        return [F.coalesce(*columns).alias(f"{side}_temperature"), source.alias(f"{side}_source")]

    maxima = F.array_compact(F.array(*[F.col(f"max_{n}") for n in names]))
    spread = F.when(F.size(maxima) > 1, F.round(F.array_max(maxima) - F.array_min(maxima), 2)).alias("max_spread")
    return (rows.select("station", "date", *first("max"), *first("min"), spread)
            .where("max_temperature is not null or min_temperature is not null"))


def with_wave_start(days: DataFrame, rule: SpellRule = HEAT) -> DataFrame:
    """Days with the first date of the wave that each is in, or null."""
    member = F.coalesce(rule.member.expr(), F.lit(False))
    run = Window.partitionBy("station", "_member", "_run")
    severe = F.count_if(F.coalesce(rule.severe.expr(), F.lit(False))).over(run)
    found = (days.withColumn("_member", member).withColumn("_run", run_id(["station", "_member"]))
             .withColumn("duration_in_days", F.count(F.lit(1)).over(run)).withColumn(rule.severe_name, severe)
             .withColumn("_start", F.min("date").over(run)))
    return found.select(*days.columns, F.when(F.col("_member") & qualifies(rule), F.col("_start")).alias("wave_start"))
