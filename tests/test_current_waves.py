"""The stored wave table equals a recompute over all deliveries, in whatever order, split or repetition they came."""

import datetime as dt
import random

from spells.functions.layout import OBSERVATION_LAYOUT
from spells.sources.feed import FEED_SCHEMA
from spells.streaming.current import CurrentWaves, feed_deliveries, update_archive
from spells.streaming.feed import feed_stream
from tests.helpers import rows_of

UTC = dt.timezone.utc


def feed_row(day, hottest, coldest, received=0, station="S", hour=12):
    """A made-up delivery for a day counted from 28 December 2019."""
    ts = dt.datetime(2019, 12, 28, hour, tzinfo=UTC) + dt.timedelta(days=day)
    return (station, ts, ts + dt.timedelta(minutes=received), 0.0, coldest, hottest, 50.0, "f")


HEAT = [feed_row(d, t, t - 9) for d, t in enumerate([20.0, 26.0, 31.0, 30.0, 27.0, 33.0, 25.0, 19.0])]
COLD = [feed_row(d, -1.0, -12.0, station="N") for d in range(6)]


def day(n):
    return dt.date(2019, 12, 28) + dt.timedelta(days=n)


def merged(spark, root, *batches):
    waves = CurrentWaves(spark, root)
    for number, rows in enumerate(batches):
        waves.merge(feed_deliveries(spark.createDataFrame(rows, FEED_SCHEMA)), number)
    return rows_of(waves.current())


def test_waves_across_the_new_year_open_and_closed(spark, scratch):
    assert merged(spark, scratch, HEAT[:3], HEAT[5:] + COLD, HEAT[3:5]) == [
        ("N", "cold", day(0), day(5), 6, 6, -12.0, True), ("S", "heat", day(1), day(6), 6, 3, 33.0, False)]


def test_late_and_corrected_readings(spark, scratch):
    """Each station has the same heat wave and then one more delivery."""
    changes = {
        "cooler": (feed_row(3, 24.0, 10.0, 5), []),  # a later delivery cools the middle day: the wave is gone
        "older": (feed_row(3, 24.0, 10.0, -5), [(day(1), day(6), 6, 3, 33.0, False)]),  # an earlier one that came late
        "no value": (feed_row(3, float("nan"), None, 5), []),  # the day loses its only value
        "longer": (feed_row(7, 40.0, 10.0, 5), [(day(1), day(7), 7, 4, 40.0, True)]),
        "sooner": (feed_row(0, 28.0, 10.0, hour=15), [(day(0), day(6), 7, 3, 33.0, False)]),  # one more reading of the first day
    }
    got = merged(spark, scratch, [(s, *r[1:]) for s in changes for r in HEAT], [(s, *r[1:]) for s, (r, _) in changes.items()])
    assert got == sorted((s, "heat", *w) for s, (_, waves) in changes.items() for w in waves)


def test_any_order_split_replay_and_restart(spark, scratch):
    """Made-up readings of two stations with corrections, dealt at random; one folder is filled in two runs."""
    draw = random.Random(2)
    rows = [feed_row(d, round(draw.gauss(28 if s == "A" else -2, 4), 1), round(draw.gauss(-11, 4), 1), draw.choice([0, 0, 9]), s, h)
            for s in "AB" for d in range(70) for h in (3, 12) for _ in range(draw.choice([1, 1, 2]))]
    expected = merged(spark, f"{scratch}/once", rows)
    assert {r[1] for r in expected} == {"heat", "cold"}
    draw.shuffle(rows)
    third = len(rows) // 3
    waves = CurrentWaves(spark, f"{scratch}/many")
    for number, part in ((0, rows[third:2 * third]), (1, rows[:third]), (1, rows[:third]), (2, rows[2 * third:] + rows[:9])):
        waves.merge(feed_deliveries(spark.createDataFrame(part, FEED_SCHEMA)), number)
    assert rows_of(waves.current()) == expected
    followed = CurrentWaves(spark, f"{scratch}/followed")
    for number, part in enumerate((rows[:third], rows[third:])):
        spark.createDataFrame(part, FEED_SCHEMA).repartition(2).write.parquet(f"{scratch}/landing/{number}")
        followed.follow(feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1), f"{scratch}/checkpoint", feed_deliveries)
    assert rows_of(followed.current()) == expected


def test_nothing_has_arrived(spark, scratch):
    waves = CurrentWaves(spark, scratch)
    assert waves.current().collect() == []
    waves.merge(feed_deliveries(spark.createDataFrame([feed_row(0, 30.0, 20.0, station=" ")], FEED_SCHEMA)), 0)
    assert waves.current().collect() == []


def line(date, hottest):
    """A made-up observation line of station S."""
    values = {"dtg": f"{date} 12:00:00", "location": "S", "tx_dryb_10": str(hottest), "tn_dryb_10": "12.0"}
    return "".join(values.get(f.name, "").ljust((f.end or f.start) - f.start) for f in OBSERVATION_LAYOUT)


def test_archive_takes_each_file_once_and_corrections_first(spark, scratch):
    def land(name, *lines):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/landing/file_name={name}")

    def run():
        lines = (spark.readStream.format("text").option("lineSep", "\n").schema("value string, file_name string")
                 .load(f"{scratch}/landing"))
        return rows_of(update_archive(lines, f"{scratch}/state"))

    days = [f"2004-07-{30 + i}" if i < 2 else f"2004-08-{i - 1:02}" for i in range(6)]
    land("b_r1.txt", line(days[2], 35.0))  # the correction arrives before the file that it corrects
    assert run() == []
    land("a.txt", "# header", *[line(d, 31.0) for d in days[:2]], line("2004-13-01", 50.0))
    land("b.txt", *[line(d, 26.0) for d in days[2:]])
    expected = [("S", "heat", dt.date(2004, 7, 30), dt.date(2004, 8, 4), 6, 3, 35.0)]
    assert run() == expected
    assert run() == expected  # nothing new
    assert spark.read.parquet(f"{scratch}/state/quarantine").count() == 1
    land("b_r2.txt", line(days[2], 20.0))
    assert run() == []
