"""Monthly processing equals a full recompute, however the months are fed, replayed or resumed."""

import datetime as dt
import random

from pyspark.sql import functions as F

from spells.functions.dates import month_label
from spells.operators.incremental import MonthlyWaves, open_runs_at_month_end, rolling_pairs, series_to_reprocess
from spells.operators.waves import detect, detect_partitioned
from spells.rules import COLD, HEAT
from tests.helpers import rows_of, series

DAILY = "station string, date date, max_temperature double, min_temperature double"


def synthetic_days(seed=7, stations=("A", "B"), start=dt.date(2003, 6, 1), n=200):
    """Made-up daily values with long hot spells crossing month ends, gaps and a cold winter."""
    rnd = random.Random(seed)
    rows = []
    for st in stations:
        for i in range(n):
            day = start + dt.timedelta(days=i)
            if rnd.random() < 0.03:
                continue  # a missing day
            hot = 24.0 + 9.0 * rnd.random() if day.month in (7, 8) else 15.0 + 12.0 * rnd.random()
            cold = -4.0 - 10.0 * rnd.random() if day.month in (12, 1) else 5.0
            mx = hot if day.month in (6, 7, 8, 9) else cold
            rows.append((st, day, round(mx, 1), round(mx - 3.0 - 5 * rnd.random(), 1)))
    # a wave touching three months
    for i in range(40):
        rows.append(("C", dt.date(2004, 7, 25) + dt.timedelta(days=i), 31.0, 20.0))
    return rows


def test_partitioned_detection_equals_whole_series_for_any_bucket(spark):
    df = spark.createDataFrame(synthetic_days(), DAILY)
    whole = rows_of(detect(df, HEAT))
    assert whole
    for bucket in ("month", "year", "week", 1, 3, 10):
        assert rows_of(detect_partitioned(df, HEAT, bucket=bucket)) == whole
    assert rows_of(detect_partitioned(df, COLD)) == rows_of(detect(df, COLD))


def test_result_ignores_row_order_partitioning_and_repeats(spark):
    rows = synthetic_days()
    df = spark.createDataFrame(rows, DAILY)
    base = rows_of(detect(df, HEAT))
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    df2 = spark.createDataFrame(shuffled, DAILY).repartition(7)
    assert rows_of(detect(df2, HEAT)) == base


def test_monthly_batches_equal_full_recompute(spark, scratch):
    df = spark.createDataFrame(synthetic_days(), DAILY)
    full = rows_of(detect(df, HEAT))
    months = sorted(r.m for r in df.select(month_label(F.col("date")).alias("m")).distinct().collect())
    proc = MonthlyWaves(spark, f"{scratch}/seq", HEAT)
    for m in months:
        proc.process(df, m)
        # after each batch the table equals the waves of all data up to the end of that month
        upto = df.where(month_label(F.col("date")) <= m)
        assert rows_of(proc.waves(df.schema)) == rows_of(detect(upto, HEAT))
    assert rows_of(proc.waves(df.schema)) == full
    # replaying a batch changes nothing
    proc.process(df, months[3])
    assert rows_of(proc.waves(df.schema)) == full


def test_backfill_then_monthly_equals_full(spark, scratch):
    df = spark.createDataFrame(synthetic_days(), DAILY)
    full = rows_of(detect(df, HEAT))
    months = sorted(r.m for r in df.select(month_label(F.col("date")).alias("m")).distinct().collect())
    cut = months[len(months) // 2]
    proc = MonthlyWaves(spark, f"{scratch}/mixed", HEAT)
    proc.backfill(df.where(month_label(F.col("date")) < cut))
    assert proc.completed() == [m for m in months if m < cut]
    for m in [m for m in months if m >= cut]:
        proc.process(df, m)
    assert rows_of(proc.waves(df.schema)) == full
    # a second backfill of the remaining months after a stop is a no-op for finished batches
    proc.backfill(df)
    assert rows_of(proc.waves(df.schema)) == full


def test_wave_starting_on_last_day_of_a_batch(spark, scratch):
    rows = [("S", dt.date(2004, 6, 30) + dt.timedelta(days=i), 31.0, 20.0) for i in range(5)]
    df = spark.createDataFrame(rows, DAILY)
    proc = MonthlyWaves(spark, f"{scratch}/edge", HEAT)
    proc.process(df, "2004-06")
    assert proc.waves(df.schema).count() == 0
    proc.process(df, "2004-07")
    assert rows_of(proc.waves(df.schema), ["from_date", "duration_in_days"]) == [(dt.date(2004, 6, 30), 5)]


def test_open_runs_and_rereads(spark):
    rows = [("S", dt.date(2004, 6, 28) + dt.timedelta(days=i), 31.0 if i % 2 else 26.0, 15.0) for i in range(6)]
    df = spark.createDataFrame(rows, DAILY)
    open_runs = open_runs_at_month_end(df, HEAT).collect()
    assert [(r.month, r.run_start, r.run_days, r.tropical_days) for r in open_runs] == [
        ("2004-06", dt.date(2004, 6, 28), 3, 1)]
    again = series_to_reprocess(df, HEAT).collect()
    assert [(r.month, r.open_run_start, r.open_run_days) for r in again] == [("2004-07", dt.date(2004, 6, 28), 3)]


def test_rolling_recipe_cuts_three_month_waves(spark):
    rows = [("C", dt.date(2004, 7, 25) + dt.timedelta(days=i), 31.0, 20.0) for i in range(40)]
    df = spark.createDataFrame(rows, DAILY)
    full = detect(df, HEAT).collect()
    rolled = rolling_pairs(df, HEAT).collect()
    assert full[0].duration_in_days == 40
    assert max(r.duration_in_days for r in rolled) < 40


def test_rolling_recipe_loses_a_wave_after_an_empty_month(spark):
    rows = [("S", dt.date(2004, 6, 10), 20.0, 10.0)]
    rows += [("S", dt.date(2004, 8, 1) + dt.timedelta(days=i), 31.0, 20.0) for i in range(5)]
    df = spark.createDataFrame(rows, DAILY)
    assert detect(df, HEAT).count() == 1
    assert rolling_pairs(df, HEAT).count() == 0
    with_july = df.unionByName(spark.createDataFrame([("S", dt.date(2004, 7, 20), 20.0, 10.0)], DAILY))
    assert rows_of(rolling_pairs(with_july, HEAT), ["from_date", "duration_in_days"]) == [(dt.date(2004, 8, 1), 5)]


def test_wave_onset_is_the_first_qualifying_day(spark):
    from spells.operators.incremental import wave_onsets

    vals = [26.0, 31.0, 26.0, 26.0, 31.0, 26.0, 31.0, 26.0]  # 3rd tropical day is the 7th day
    rows = [("S", dt.date(2004, 7, 1) + dt.timedelta(days=i), v, 15.0) for i, v in enumerate(vals)]
    out = wave_onsets(spark.createDataFrame(rows, DAILY), HEAT).collect()
    assert [(r.from_date, r.onset_date) for r in out] == [(dt.date(2004, 7, 1), dt.date(2004, 7, 7))]


def test_a_corrected_month_replaces_the_old_one(spark, scratch):
    rows = [("S", dt.date(2004, 6, 10) + dt.timedelta(days=i), 31.0, 20.0) for i in range(60)]
    df = spark.createDataFrame(rows, DAILY)
    proc = MonthlyWaves(spark, f"{scratch}/corrected", HEAT)
    proc.backfill(df)
    cool = [dt.date(2004, 6, 14), dt.date(2004, 6, 28)]  # the run now breaks twice in June and goes on in July
    corrected = spark.createDataFrame([(s, d, 20.0 if d in cool else x, n) for s, d, x, n in rows], DAILY)
    proc.process(corrected, "2004-06")
    assert rows_of(proc.waves(df.schema)) == rows_of(detect(corrected, HEAT))


def test_a_job_goes_on_from_its_state(spark, scratch):
    from spells.plans.daily import waves_carry_over

    df = spark.createDataFrame(synthetic_days(), DAILY)
    df.where("date < '2003-08-01'").write.parquet(f"{scratch}/a/daily_obs.parquet")
    df.write.parquet(f"{scratch}/b/daily_obs.parquet")
    state = f"{scratch}/state"
    first = rows_of(waves_carry_over(spark, f"{scratch}/a", state))
    attempts = spark.read.parquet(f"{state}/progress").count()
    assert rows_of(waves_carry_over(spark, f"{scratch}/a", state)) == first
    assert spark.read.parquet(f"{state}/progress").count() == attempts
    assert rows_of(waves_carry_over(spark, f"{scratch}/b", state)) == rows_of(detect(df, HEAT))


def test_months_that_grow_change_or_vanish_are_done_again(spark, scratch):
    """Made-up days: a wave over the end of June that goes on, a month before it that is corrected, and one that goes."""
    from spells.plans.daily import waves_carry_over
    april, may, june = (dt.date(2004, m, 1) for m in (4, 5, 6))
    runs = {"april": series("31 31 31 31 31", april), "may": series("20 20 20 20 31 31 31 26 27", may),
            "june": series("31 31 31 30 30 30 26 26", june.replace(day=25))}
    corrected = series("31", may.replace(day=4))
    late = series("29 30", dt.date(2004, 7, 3))
    tables = [runs["april"] + runs["may"] + runs["june"][:4], runs["april"] + runs["may"] + runs["june"],
              runs["april"] + runs["may"] + corrected + runs["june"] + late, runs["may"] + corrected + runs["june"] + late]
    for i, rows in enumerate(tables):
        df = spark.createDataFrame([(*r, None) for r in rows], "station string, date date, max_temperature double, min_temperature double")
        df.write.parquet(f"{scratch}/{i}/daily_obs.parquet")
        got = rows_of(waves_carry_over(spark, f"{scratch}/{i}", f"{scratch}/state"))
        assert got == rows_of(detect(df.groupBy("station", "date").agg(F.max("max_temperature").alias("max_temperature")), HEAT))
        assert got
