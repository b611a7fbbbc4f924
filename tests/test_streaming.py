"""Streaming jobs: flushed results equal batch results, restarts neither lose nor repeat, replays are harmless."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from spells.operators.waves import waves_from_readings
from spells.rules import COLD, HEAT
from spells.sources.feed import FEED_SCHEMA, feed_as_readings, latest_readings
from spells.streaming import jobs as J
from spells.streaming.feed import feed_stream
from spells.streaming.sinks import follow_latest_readings, run_to_table
from spells.streaming.updates import LiveWaves
from tests.helpers import rows_of

UTC = dt.timezone.utc
# Made-up daily maxima for one station: a six-day wave from day 2, then cool days; negative days make a cold wave.
HEAT_DAYS = [20, 26, 31, 32, 30, 27, 26, 18, 17, 16, 15, 15, 14, 14]
COLD_DAYS = [-2, -3, -4, -2, -1, -1, 3, 4, 5, 5, 6, 6, 6, 6]


def feed_rows(maxima, station="S", start=dt.datetime(2019, 7, 1, tzinfo=UTC), minima_offset=8.0, late_hours=0):
    rows = []  # made-up feed deliveries, four per day
    for day, mx in enumerate(maxima):
        for hour in range(0, 24, 6):
            ts = start + dt.timedelta(days=day, hours=hour)
            v = float(mx) - (0.0 if hour == 12 else 2.0)
            mn = v - minima_offset
            rows.append((station, ts, ts + dt.timedelta(minutes=10, hours=late_hours), v, mn, v, 80.0, f"f{day}"))
    return rows


def deliver(spark, rows, folder, per_file_days=1):
    """Write rows as one delivery file per arrival day, in arrival order."""
    days = sorted({r[2].date() for r in rows})
    for d in days:
        part = [r for r in rows if r[2].date() == d]
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/{d.isoformat()}")


def batch_waves(spark, rows, rule):
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    r = feed_as_readings(latest_readings(df))
    return rows_of(waves_from_readings(r, rule, day=F.col("date")))


@pytest.mark.parametrize("files_per_trigger", [1, 2, 20])
def test_stream_waves_equal_batch_after_flush(spark, scratch, files_per_trigger):
    rows = feed_rows(HEAT_DAYS)
    deliver(spark, rows, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=files_per_trigger)
    run_to_table(J.stream_waves(stream, HEAT, "1 day"), f"{scratch}/out", f"{scratch}/ckpt")
    got = rows_of(spark.read.parquet(f"{scratch}/out"))
    assert got == batch_waves(spark, rows, HEAT)
    assert len(got) == 1


def test_stream_cold_waves(spark, scratch):
    rows = feed_rows(COLD_DAYS, minima_offset=9.5)
    deliver(spark, rows, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=3)
    run_to_table(J.stream_waves(stream, COLD, "1 day"), f"{scratch}/out", f"{scratch}/ckpt")
    got = rows_of(spark.read.parquet(f"{scratch}/out"))
    assert got == batch_waves(spark, rows, COLD)
    assert len(got) == 1


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, scratch):
    rows = feed_rows(HEAT_DAYS)
    first = [r for r in rows if r[1].day <= 5]
    rest = [r for r in rows if r[1].day > 5]
    deliver(spark, first, f"{scratch}/landing")
    src = f"{scratch}/landing/*"
    run_to_table(J.stream_waves(feed_stream(spark, src, max_files_per_trigger=1), HEAT, "1 day"),
                 f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").count() == 0  # the wave can still grow
    deliver(spark, rest, f"{scratch}/landing")
    run_to_table(J.stream_waves(feed_stream(spark, src, max_files_per_trigger=1), HEAT, "1 day"),
                 f"{scratch}/out", f"{scratch}/ckpt")
    run_to_table(J.stream_waves(feed_stream(spark, src, max_files_per_trigger=1), HEAT, "1 day"),
                 f"{scratch}/out", f"{scratch}/ckpt")
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == batch_waves(spark, rows, HEAT)


def test_daily_extremes_stream(spark, scratch):
    rows = feed_rows(HEAT_DAYS)
    deliver(spark, rows, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=4)
    run_to_table(J.stream_daily_extremes(stream, "1 day"), f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() >= len(HEAT_DAYS) - 2
    assert got.groupBy("date").count().where("count > 1").count() == 0
    first = got.where(F.col("date") == dt.date(2019, 7, 3)).collect()[0]
    assert (first.max_temperature, first.n_rows) == (31.0, 4)


def test_dedup_passes_each_reading_once(spark, scratch):
    rows = feed_rows(HEAT_DAYS)
    resent = [(s, ts, rec + dt.timedelta(minutes=5), t, tn, tx, u, f + "_resend") for s, ts, rec, t, tn, tx, u, f in rows[:10]]
    deliver(spark, rows + resent, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=2)
    run_to_table(J.stream_dedup(stream, "40 days"), f"{scratch}/out", f"{scratch}/ckpt")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == len(rows)
    assert out.select("station", "ts").distinct().count() == len(rows)


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_readings_in_any_order_and_after_a_restart(spark, scratch, reverse):
    rows = feed_rows(HEAT_DAYS[:3])
    correction = [(s, ts, rec + dt.timedelta(hours=1), t, tn, tx + 5.0, u, "fix") for s, ts, rec, t, tn, tx, u, f in rows[:2]]
    batches = [rows[:6], correction, rows[6:], rows[3:8]]  # the last repeats deliveries
    for i, b in enumerate(reversed(batches) if reverse else batches):
        spark.createDataFrame(b, FEED_SCHEMA).write.parquet(f"{scratch}/landing/{i}")
        current = follow_latest_readings(feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1), f"{scratch}/t")
    assert rows_of(current) == rows_of(latest_readings(spark.createDataFrame(rows + correction, FEED_SCHEMA)))


def test_days_that_lost_late_rows_are_listed(spark, scratch):
    rows = feed_rows(HEAT_DAYS)
    arrival = rows[-1][2]  # made-up late deliveries: one for a finished day, one for a day still open
    late = [("S", dt.datetime(2019, 7, 3, 1, tzinfo=UTC), arrival, 1.0, 1.0, 1.0, 80.0, "too late"),
            ("S", dt.datetime(2019, 7, 13, 1, tzinfo=UTC), arrival, 1.0, 1.0, 1.0, 80.0, "in time")]
    deliver(spark, rows, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    run_to_table(J.stream_daily_extremes(stream, "2 days"), f"{scratch}/out", f"{scratch}/ckpt")
    spark.createDataFrame(late, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/late")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    run_to_table(J.stream_daily_extremes(stream, "2 days"), f"{scratch}/out", f"{scratch}/ckpt")
    feed = spark.createDataFrame(rows + late, FEED_SCHEMA)
    assert rows_of(J.days_to_repair(spark.read.parquet(f"{scratch}/out"), feed)) == [("S", dt.date(2019, 7, 3), 5, 4)]


@pytest.mark.parametrize("files_per_trigger, delay_days", [(1, 1), (5, 10), (50, 1)])
def test_live_waves_report_an_open_wave(spark, scratch, files_per_trigger, delay_days):
    rows = feed_rows(HEAT_DAYS)
    deliver(spark, rows, f"{scratch}/landing")
    live = LiveWaves(spark, f"{scratch}/live", HEAT, delay_days)
    live.follow(feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=files_per_trigger), f"{scratch}/ckpt")
    updates = spark.read.parquet(f"{scratch}/live/updates").collect()
    if files_per_trigger == 1:
        assert [r.duration_in_days for r in sorted(updates, key=lambda r: r.batch)][:2] == [5, 6]
        assert updates[0].status == "open"
    assert updates
    wave = live.current().collect()
    assert [tuple(r)[:-1] for r in wave] == batch_waves(spark, rows, HEAT)
    assert wave[0].status == ("open" if delay_days == 10 else "final")


def test_out_of_order_rows_within_delay_still_count(spark, scratch):
    rows = feed_rows(HEAT_DAYS)
    # the hottest day's readings arrive a day late, after the next day's, but within the delay
    hot_day = dt.datetime(2019, 7, 4, tzinfo=UTC).date()
    shifted = [(s, ts, rec + dt.timedelta(days=1, hours=1) if ts.date() == hot_day else rec, t, tn, tx, u, f)
               for s, ts, rec, t, tn, tx, u, f in rows]
    deliver(spark, shifted, f"{scratch}/landing")
    stream = feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
    run_to_table(J.stream_waves(stream, HEAT, "3 days"), f"{scratch}/out", f"{scratch}/ckpt")
    assert rows_of(spark.read.parquet(f"{scratch}/out")) == batch_waves(spark, rows, HEAT)
