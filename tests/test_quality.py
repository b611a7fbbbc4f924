"""Profiles on small made-up readings: cadence across midnight, coverage of partial years, missing days."""

import datetime as dt

from spells.operators import quality as Q

READINGS = "station string, ts timestamp_ntz, temperature double, min_temperature double, max_temperature double"


def test_cadence_counts_intervals_across_midnight_and_ignores_repeats(spark):
    base = dt.datetime(2019, 12, 31, 23, 30)
    rows = [("A", base + dt.timedelta(minutes=10 * i), 1.0, 0.0, 2.0) for i in range(6)]  # crosses New Year
    rows += rows[:2]  # repeated readings
    rows += [("B", base + dt.timedelta(seconds=12 * i), 1.0, 0.0, 2.0) for i in range(400)]
    rows += [("C", base, 1.0, 0.0, 2.0)]
    out = {r.station: r for r in Q.reading_cadence(spark.createDataFrame(rows, READINGS)).collect()}
    assert (out["A"].n_distinct, out["A"].modal_interval_s, out["A"].min_interval_s) == (6, 600, 600)
    assert (out["B"].n_distinct, out["B"].modal_interval_s, out["B"].min_interval_s) == (400, 12, 12)
    assert (out["C"].n_distinct, out["C"].modal_interval_s, out["C"].min_interval_s) == (1, None, None)


def test_cadence_tie_goes_to_the_smaller_interval(spark):
    t = dt.datetime(2020, 1, 1)
    offsets = [0, 60, 120, 420, 720]  # two gaps of 60 s, two of 300 s
    rows = [("A", t + dt.timedelta(seconds=o), 1.0, 0.0, 2.0) for o in offsets]
    r = Q.reading_cadence(spark.createDataFrame(rows, READINGS)).collect()[0]
    assert (r.modal_interval_s, r.min_interval_s) == (60, 60)


def test_month_coverage_of_partial_years(spark):
    rows = [("A", dt.datetime(2003, m, 5), 1.0, 0.0, 2.0) for m in (4, 5, 7)]
    got = sorted((r.year, r.month) for r in Q.month_coverage(spark.createDataFrame(rows, READINGS)).collect())
    assert got == [(2003, m) for m in (1, 2, 3, 6, 8, 9, 10, 11, 12)]


def test_missing_days_between_first_and_last(spark):
    days = [dt.date(2004, 2, 27), dt.date(2004, 3, 2), dt.date(2004, 3, 3)]
    df = spark.createDataFrame([("A", d) for d in days], "station string, date date")
    got = sorted(r.date for r in Q.missing_days(df).collect())
    assert got == [dt.date(2004, 2, 28), dt.date(2004, 2, 29), dt.date(2004, 3, 1)]


def test_yearly_completeness_expects_leap_days(spark):
    rows = [("A", dt.datetime(2004, 1, 1, 0, 0) + dt.timedelta(minutes=10 * i), 1.0, None, None) for i in range(3)]
    rows.append(rows[0])
    r = Q.yearly_completeness(spark.createDataFrame(rows, READINGS)).collect()[0]
    assert (r.expected, r.n_rows, r.n_distinct) == (52704, 4, 3)
