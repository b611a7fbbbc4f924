"""Wave detection: daily values to qualified runs under a rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from spells.operators import runs as R
from spells.operators.daily import daily_extremes, daily_max
from spells.rules import HEAT, SpellRule


def wave_columns(rule: SpellRule, keys: Sequence[str]) -> list[str]:
    """The output columns of a wave table under a rule."""
    return [*keys, "from_date", "to_date", "duration_in_days", rule.severe_name, rule.peak_name]


def member_days(daily: DataFrame, rule: SpellRule) -> DataFrame:
    """The days that pass the rule's member test; a null value never does."""
    return daily.where(F.coalesce(rule.member.expr(), F.lit(False)))


def all_runs(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Every run of member days, qualified or not, with an ``is_wave`` flag."""
    runs = R.summarise_runs(member_days(daily, rule), rule, keys)
    return runs.select(*wave_columns(rule, keys), R.qualifies(rule).alias("is_wave"))


def detect(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",),
           drop_leading: bool = False) -> DataFrame:
    """Waves of a daily frame with one row per key and date.

    Member days are kept, each series is numbered by date in a window
    partitioned by its keys, and ``date - row_number`` groups each run; the
    run aggregate reuses the window's partitioning, so the plan has a single
    exchange on the keys.  With ``drop_leading`` the earliest run of each
    series is dropped when it starts on the 1st of a month.
    """
    runs = R.summarise_runs(member_days(daily, rule), rule, keys)
    if drop_leading:
        runs = R.drop_leading_partial(runs, keys)
    return runs.where(R.qualifies(rule)).select(*wave_columns(rule, keys))


def kind_runs(daily: DataFrame, rules: Sequence[SpellRule], keys: Sequence[str] = ("station",)) -> DataFrame:
    """Every run of each rule's member days, marked by the rule's ``kind``, with its highest and lowest peak value.

    Each day is copied once for every rule it is a member of, with that
    rule's severe flag and peak value; runs are then found per series and
    kind, so the daily table is read and shuffled once for all rules.
    """
    tagged = []
    for r in rules:
        member = F.coalesce(r.member.expr(), F.lit(False))
        tagged.append(F.when(member, F.struct(F.lit(r.kind).alias("kind"),
                                              F.coalesce(r.severe.expr(), F.lit(False)).alias("severe"),
                                              F.col(r.peak_column).alias("value"))))
    days = daily.select(*keys, "date", F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("t"))
    days = days.select(*keys, "date", "t.kind", "t.severe", "t.value")
    part = [*keys, "kind"]
    return (days.withColumn("_run", R.run_id(part))
            .groupBy(*part, "_run")
            .agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"),
                 F.count(F.lit(1)).alias("duration_in_days"),
                 F.count_if("severe").alias("number_severe_days"),
                 F.max("value").alias("highest"), F.min("value").alias("lowest"))
            .drop("_run"))


def merge_kind_runs(runs: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Join runs of one series and kind that touch, as when a series was split into months."""
    part = [*keys, "kind"]
    w = R.series_window(part, "from_date")
    starts = F.when(F.datediff("from_date", F.lag("to_date").over(w)) == 1, 0).otherwise(1)
    return (runs.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(w))
            .groupBy(*part, "_run")
            .agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"),
                 F.sum("duration_in_days").alias("duration_in_days"), F.sum("number_severe_days").alias("number_severe_days"),
                 F.max("highest").alias("highest"), F.min("lowest").alias("lowest"))
            .drop("_run"))


def qualified_kinds(runs: DataFrame, rules: Sequence[SpellRule], keys: Sequence[str] = ("station",)) -> DataFrame:
    """The runs that are spells under the rule of their kind, each with its peak."""
    keep = F.lit(False)
    peak = F.lit(None).cast("double")
    for r in rules:
        is_kind = F.col("kind") == F.lit(r.kind)
        keep = keep | (is_kind & (F.col("duration_in_days") >= r.min_days)
                       & (F.col("number_severe_days") >= r.min_severe))
        peak = F.when(is_kind, F.col("highest" if r.peak == "max" else "lowest")).otherwise(peak)
    return runs.where(keep).select(*keys, "kind", "from_date", "to_date", "duration_in_days", "number_severe_days",
                                   peak.alias("peak_temperature"))


def detect_kinds(daily: DataFrame, rules: Sequence[SpellRule], keys: Sequence[str] = ("station",)) -> DataFrame:
    """Spells of several rules in one pass, one row per spell marked by the rule's ``kind``.

    Columns: keys, kind, from_date, to_date, duration_in_days, number_severe_days, peak_temperature.
    """
    return qualified_kinds(kind_runs(daily, rules, keys), rules, keys)


def bucket_column(bucket: str | int) -> Column:
    """The split unit of a series: 'month', 'year', 'week' or a number of days."""
    if isinstance(bucket, int):
        return F.floor(F.unix_date("date") / F.lit(bucket))
    if bucket in ("month", "year", "week"):
        return F.date_trunc(bucket, F.col("date")).cast("date")
    raise ValueError(f"bucket must be 'month', 'year', 'week' or a number of days, got {bucket!r}")


def detect_partitioned(daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",),
                       bucket: str | int = "month") -> DataFrame:
    """Waves computed from per-bucket fragments, for series too long for one task.

    Each ``(keys, bucket)`` slice is summarised into run fragments in parallel;
    fragments that touch are then merged per series and only the merged runs
    are qualified, so a wave crossing any number of bucket edges stays whole
    and the result equals ``detect`` for every bucket size.
    """
    members = member_days(daily, rule).withColumn("_bucket", bucket_column(bucket))
    fragments = R.summarise_runs(members, rule, keys, extra_keys=["_bucket"]).drop("_bucket")
    merged = R.merge_fragments(fragments, rule, keys)
    return merged.where(R.qualifies(rule)).select(*wave_columns(rule, keys))


def waves_from_readings(readings: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",),
                        day: Column | None = None) -> DataFrame:
    """Readings to waves in one plan: daily reduction, then detection.

    When the rule allows it (see ``SpellRule.reading_prefilter``) readings that
    cannot make a member day are dropped before the daily aggregate.
    """
    pre = rule.reading_prefilter()
    if pre is not None:
        readings = readings.where(pre.expr())
    if rule.columns() == {"max_temperature"}:
        daily = daily_max(readings, keys, day)
    else:
        daily = daily_extremes(readings, keys, day).where(F.col("max_temperature").isNotNull())
    return detect(daily, rule, keys)


def wave_days(waves: DataFrame, daily: DataFrame, rule: SpellRule = HEAT, keys: Sequence[str] = ("station",)) -> DataFrame:
    """One row per day of each wave, joined back to its daily value.

    Each wave expands into its dates with ``sequence``; the join on keys and
    date then picks up the day's value.
    """
    days = waves.select(*keys, "from_date",
                        F.posexplode(F.sequence("from_date", "to_date")).alias("pos", "date"))
    return (days.join(daily, [*keys, "date"], "inner")
            .select(*keys, "date", "from_date", (F.col("pos") + 1).cast("int").alias("day_number"),
                    F.col(rule.peak_column).alias(rule.peak_column),
                    F.coalesce(rule.severe.expr(), F.lit(False)).alias("is_severe")))


REQUIRED_DAILY_COLUMNS = {"date": DateType(), "max_temperature": DoubleType()}


def validate_daily(df: DataFrame, required: dict | None = None) -> DataFrame:
    """Fail before any work when a required column is missing or has another type."""
    required = REQUIRED_DAILY_COLUMNS if required is None else required
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required.items():
        if name not in fields:
            raise ValueError(f"column '{name}' is missing; expected type {dtype.simpleString()}")
        if fields[name] != dtype:
            raise ValueError(f"column '{name}' has type {fields[name].simpleString()}; "
                             f"expected type {dtype.simpleString()}")
    return df
