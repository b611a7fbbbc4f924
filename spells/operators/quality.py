"""Data-quality profiles of readings: yearly profiles, completeness, coverage, duplicates and cadence.

All profiles are hash aggregations with map-side combine.  Where a result
needs neighbouring readings of one station (cadence, missing days), the
window is bounded by a day or by the series' calendar span, never by the
number of raw readings of a busy station.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.functions.dates import days_in_year

VALUES = {"temp": "temperature", "min_temp": "min_temperature", "max_temp": "max_temperature"}


def _profile_aggs(per_ts: bool) -> list[Column]:
    """Counts, minima and maxima of the three temperatures (from raw rows or per-timestamp partials)."""
    out = []
    for short, col in VALUES.items():
        n = f"num_{short}s"
        if per_ts:
            out += [F.sum(f"_n_{col}").alias(n), F.min(f"_min_{col}").alias(f"min_{short}"),
                    F.max(f"_max_{col}").alias(f"max_{short}")]
        else:
            out += [F.count(col).alias(n), F.min(col).alias(f"min_{short}"), F.max(col).alias(f"max_{short}")]
    return out


def yearly_profile(readings: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key and year of ``ts``: rows, distinct timestamps, and count, min and max of each temperature.

    Readings are first reduced per timestamp, so the distinct count needs no
    second distinct aggregation: the second stage counts the per-timestamp rows.
    """
    partial = []
    for col in VALUES.values():
        partial += [F.count(col).alias(f"_n_{col}"), F.min(col).alias(f"_min_{col}"), F.max(col).alias(f"_max_{col}")]
    per_ts = readings.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("_rows"), *partial)
    return (per_ts.groupBy(*keys, F.year("ts").alias("year"))
            .agg(F.sum("_rows").alias("num_rows"), F.count(F.lit(1)).alias("num_dates"), *_profile_aggs(True)))


def profile_lines(parsed: DataFrame) -> DataFrame:
    """The yearly profile of one station's parsed lines; lines without a timestamp form a null year."""
    return (parsed.groupBy(F.year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("num_rows"), F.count("ts").alias("num_dates"), *_profile_aggs(False))
            .orderBy("year"))


def yearly_completeness(readings: DataFrame, cadence_minutes: int = 10, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Distinct timestamps per key and year against the count a regular cadence gives."""
    per_ts = readings.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("_rows"))
    year = F.year("ts").alias("year")
    expected = F.floor(days_in_year(F.col("year")) * 1440 / cadence_minutes).cast("bigint")
    return (per_ts.groupBy(*keys, year)
            .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .select(*keys, "year", expected.alias("expected"), "n_rows", "n_distinct",
                    (F.col("n_distinct") / expected).alias("completeness")))


def approx_yearly_completeness(readings: DataFrame, cadence_minutes: int = 10, rsd: float = 0.01,
                               keys: Sequence[str] = ("station",)) -> DataFrame:
    """Completeness from a HyperLogLog++ estimate of distinct timestamps: no shuffle of raw timestamps."""
    year = F.year("ts").alias("year")
    expected = F.floor(days_in_year(F.col("year")) * 1440 / cadence_minutes).cast("bigint")
    return (readings.groupBy(*keys, year)
            .agg(F.approx_count_distinct("ts", rsd).alias("_est"))
            .select(*keys, "year", expected.alias("expected"), (F.col("_est") / expected).alias("completeness")))


def approx_quantiles(readings: DataFrame, column: str = "temperature", probabilities=(0.05, 0.5, 0.95),
                     accuracy: int = 10000, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Approximate percentiles per key and year from mergeable sketches (rank error about n / accuracy)."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    agg = (readings.where(F.col(column).isNotNull())
           .groupBy(*keys, F.year("ts").alias("year"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return agg.select(*keys, "year", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def month_coverage(readings: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Months 1 to 12 without any reading, for every key-year that has readings.

    Each reading sets its month's bit; ``bit_or`` combines the bits map-side,
    so one integer per task and key-year crosses the shuffle.
    """
    bit = F.expr("shiftleft(1, month(ts))")
    seen = readings.groupBy(*keys, F.year("ts").alias("year")).agg(F.bit_or(bit).alias("_seen"))
    missing = F.expr("filter(sequence(1, 12), m -> (_seen >> m) & 1 = 0)")
    return seen.select(*keys, "year", F.explode(missing).alias("month"))


def missing_days(days: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Calendar days absent strictly between a series' first and last present day."""
    present = days.select(*keys, "date").distinct()
    prev = F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    gaps = present.withColumn("_prev", prev).where(F.datediff("date", "_prev") > 1)
    return gaps.select(*keys, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("date", 1))).alias("date"))


def plausibility(readings: DataFrame, lo: float = -40.0, hi: float = 45.0,
                 keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key and year: values outside [lo, hi], the spread between the columns' extremes, extra nulls."""
    t, mn, mx = F.col("temperature"), F.col("min_temperature"), F.col("max_temperature")
    out = sum(((c.isNotNull() & ~c.between(lo, hi)).cast("long") for c in (t, mn, mx)), F.lit(0).cast("long"))
    agg = (readings.groupBy(*keys, F.year("ts").alias("year"))
           .agg(F.sum(out).alias("n_out_of_bounds"),
                F.max(mx).alias("_mxx"), F.max(t).alias("_mxt"), F.min(mn).alias("_mnn"), F.min(t).alias("_mnt"),
                F.count_if(t.isNotNull() & mn.isNull()).alias("extra_null_min"),
                F.count_if(t.isNotNull() & mx.isNull()).alias("extra_null_max")))
    a = F.abs(F.col("_mxx") - F.col("_mxt"))
    b = F.abs(F.col("_mnn") - F.col("_mnt"))
    gap = F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))
    return agg.select(*keys, "year", "n_out_of_bounds", gap.alias("max_gap"), "extra_null_min", "extra_null_max")


def duplicate_readings(readings: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key and year: timestamps read more than once, the extra rows, and those whose values disagree."""
    vals = F.struct(*[F.col(c) for c in VALUES.values()])
    per_ts = (readings.groupBy(*keys, "ts")
              .agg(F.count(F.lit(1)).alias("_n"), F.min(vals).alias("_lo"), F.max(vals).alias("_hi")))
    return (per_ts.where(F.col("_n") > 1)
            .groupBy(*keys, F.year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("repeated_ts"), F.sum(F.col("_n") - 1).alias("extra_rows"),
                 F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting_ts")))


def _seconds_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def reading_cadence(readings: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Per key: distinct timestamps, the most frequent interval (ties: the smallest) and the smallest.

    Intervals between neighbours are taken inside each day (a window over one
    key-day) and across day boundaries (a window over one row per key-day), so
    a station sending a reading every few seconds never lands in one task.
    One window pass gives each timestamp its predecessor and each day its
    first and last timestamp.  The distinct timestamps, a small fraction of
    the raw lines, are checkpointed to the shared folder first, so the two
    branches re-read them instead of scanning and parsing the lines twice.
    """
    distinct = readings.select(*keys, "ts").distinct().checkpoint(eager=True)
    ts = distinct.withColumn("_day", F.to_date("ts"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("ts")
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stepped = (ts.withColumn("_prev", F.lag("ts").over(in_day))
               .withColumn("_last", F.max("ts").over(whole_day))
               .withColumn("_n", F.count(F.lit(1)).over(whole_day)))
    inner = (stepped.where(F.col("_prev").isNotNull())
             .select(*keys, _seconds_between(F.col("_prev"), F.col("ts")).alias("interval")))
    days = stepped.where(F.col("_prev").isNull()).select(*keys, "_day", F.col("ts").alias("_first"), "_last", "_n")
    across_w = Window.partitionBy(*keys).orderBy("_day")
    across = (days.withColumn("interval", _seconds_between(F.lag("_last").over(across_w), F.col("_first")))
              .where(F.col("interval").isNotNull()).select(*keys, "interval"))
    counts = inner.unionByName(across).groupBy(*keys, "interval").agg(F.count(F.lit(1)).alias("_c"))
    modal = (counts.groupBy(*keys)
             .agg(F.max(F.struct(F.col("_c"), (-F.col("interval")).alias("_neg"))).alias("_m"),
                  F.min("interval").alias("min_interval_s"))
             .select(*keys, (-F.col("_m._neg")).alias("modal_interval_s"), "min_interval_s"))
    n = days.groupBy(*keys).agg(F.sum("_n").alias("n_distinct"))
    same = reduce(and_, [n[k].eqNullSafe(modal[k]) for k in keys])  # a blank station id is a key of its own
    return (n.join(modal, same, "left")
            .select(*[n[k] for k in keys], "n_distinct", F.col("modal_interval_s").cast("bigint"),
                    F.col("min_interval_s").cast("bigint")))


def station_catalog(parsed: DataFrame, attributes: Sequence[str], key: str = "location") -> DataFrame:
    """Per key: the most frequent non-null value of each attribute (ties: the smallest), time span, line count.

    ``parsed`` has the key, ``ts`` and the attributes (strings or doubles).
    The first aggregation collapses lines to the few distinct attribute
    combinations of each key; those are stacked into (attribute, value) rows
    and voted on in two further small aggregations.
    """
    combos = (parsed.groupBy(key, *attributes)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    types = dict(parsed.dtypes)
    slots = []
    for a in attributes:
        text = F.col(a) if types[a] == "string" else F.lit(None).cast("string")
        number = F.col(a).cast("double") if types[a] != "string" else F.lit(None).cast("double")
        slots.append(F.struct(F.lit(a).alias("k"), text.alias("s"), number.alias("d")))
    stacked = combos.select(key, "_n", "_first", "_last", F.explode(F.array(*slots)).alias("e"))
    votes = (stacked.groupBy(key, F.col("e.k").alias("k"), F.col("e.s").alias("s"), F.col("e.d").alias("d"))
             .agg(F.sum("_n").alias("_w"), F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    first_attr = attributes[0]
    aggs = [F.sum(F.when(F.col("k") == first_attr, F.col("_w"))).alias("n_lines"),
            F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts")]
    for a in attributes:
        v = "s" if types[a] == "string" else "d"
        pick = F.when((F.col("k") == a) & F.col(v).isNotNull(), F.struct((-F.col("_w")).alias("_neg"), F.col(v).alias("v")))
        aggs.append(F.min(pick).alias(f"_{a}"))
    out = votes.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_{a}.v").cast(types[a]).alias(a) for a in attributes],
                      "first_ts", "last_ts", F.col("n_lines").cast("bigint").alias("n_lines"))
