"""Warm spells, jumps, trends, events, gaps and merged sources, on made-up days with the answers written out."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from spells.functions.layout import OBSERVATION_LAYOUT
from spells.operators import climate, events, history, neighbours
from spells.operators.waves import detect
from spells.plans.reports import waves_from_text_files
from spells.sources.report import report_versions
from tests.helpers import d, rows_of, series, wave

DAILY = "station string, date date, max_temperature double"


def days(spark, *values, start=dt.date(2004, 6, 1)):
    """One station for each text of daily maxima, from the same day on; the stations are A, B, C …"""
    return spark.createDataFrame([r for n, v in enumerate(values) for r in series(v, start, "ABCDEFG"[n])], DAILY)


def test_events_join_waves_that_share_a_date(spark):
    table = days(spark,
                 "30 30 30 30 30 20 20 20 20 20 20 20 20 20 31 30 30 30 30",  # 1 to 5 and 15 to 19 June
                 "20 20 20 20 31 30 30 30 30 20 20 20 20 20 20 20 20 20 20",  # 5 to 9 June: shares the 5th with A
                 "20 20 20 20 20 20 20 20 20 30 30 30 31 30 20 20 20 20 20",  # 10 to 14 June: only follows B
                 "_ _ 20")
    got = [tuple(r) for r in events.heat_events(table, detect(table)).orderBy("from_date").collect()]
    assert got == [(d("06-01"), d("06-09"), 2, 4, 10, d("06-05"), 2, 31.0, "B"),
                   (d("06-10"), d("06-14"), 1, 3, 5, d("06-10"), 1, 31.0, "C"),
                   (d("06-15"), d("06-19"), 1, 3, 5, d("06-15"), 1, 31.0, "A")]


def test_gaps_that_cut_or_hide_a_wave(spark):
    table = days(spark, "30 30 30 30 30 _ _ 26 20", "26 30 _ 30 26 20", "26 30 _ _ _ _ 30 30 30", "26 30 20 30 30 30", "_ 26 _ 26 _ 26 _ 20")
    assert rows_of(events.possible_waves(table)) == [
        ("A", d("06-01"), d("06-08"), 8, 2, 5, "cut"), ("B", d("06-01"), d("06-05"), 5, 1, 2, "hidden")]
    assert [r[0] for r in rows_of(events.possible_waves(table, max_gap=4))] == ["A", "B", "C"]


def test_warm_spells_across_the_new_year_and_29_february(spark):
    """Ten years of 10.0 with two warm weeks in the last winter; elsewhere each value equals its threshold."""
    start, rows = dt.date(2010, 3, 1), []
    for i in range(3660):
        date = start + dt.timedelta(days=i)
        warm = dt.date(2019, 12, 29) <= date <= dt.date(2020, 1, 4) or dt.date(2020, 2, 26) <= date <= dt.date(2020, 3, 3)
        rows.append(("A", date, 10.0 + warm * (5.0 + (date.day == 29) * 1.25)))
    rows += [("A", rows[-1][1], 999.9), ("A", rows[0][1], float("nan")), ("A", rows[1][1], None)]
    values = climate.day_values(spark.createDataFrame(rows, DAILY))
    assert values.count() == 3660
    limits = {r.calendar_day: r.threshold for r in climate.thresholds(values).collect()}
    assert len(limits) == 365 and 229 not in limits
    assert rows_of(climate.warm_spells(values)) == [
        ("A", dt.date(2019, 12, 29), dt.date(2020, 1, 4), 7, 6.25), ("A", dt.date(2020, 2, 26), dt.date(2020, 3, 3), 7, 6.25)]


def test_the_month_of_a_jump(spark):
    rows = [("A", dt.date(2000 + m // 12, m % 12 + 1, day), 10.0 + m % 12 + (2.0 if m >= 20 else 0.0)) for m in range(48) for day in range(1, 26)]
    rows += [("B", dt.date(2000, m, day), 5.0) for m in (1, 2) for day in range(1, 26)]  # always as usual: no row
    rows += [("A", dt.date(2004, 1, day), 40.0) for day in range(1, 20)]  # too few days
    (got,) = climate.breakpoints(climate.day_values(spark.createDataFrame(rows, DAILY))).collect()
    assert (got.station, got.n_months, got.break_month) == ("A", 48, "2001-09")
    anomalies = np.array([2.0 * (m >= 20) - 2.0 * np.mean([k >= 20 for k in range(m % 12, 48, 12)]) for m in range(48)])
    x = (anomalies - anomalies.mean()) / anomalies.std()
    assert got.statistic == pytest.approx(20 * x[:20].mean() ** 2 + 28 * x[20:].mean() ** 2)
    assert got["shift"] == pytest.approx(anomalies[20:].mean() - anomalies[:20].mean())


def test_trends_with_ties_and_missing_years(spark):
    rows = [("A", y, v, 3) for y, v in ((2000, 1), (2001, 2), (2003, 2), (2004, 5))] + [("B", 2000, 1, 1)]
    got = {r["index"]: tuple(r)[2:] for r in climate.trends(spark.createDataFrame(rows, "station string, year int, x int, y int"), ["x", "y"]).collect()}
    # slopes 1, 1/3, 1, 0, 1, 3; five pairs rise; one pair of equal values: (4 * 3 * 13 - 2 * 1 * 9) / 18
    assert got["x"] == pytest.approx((4, 10.0, 5, 4 / (138 / 18) ** 0.5))
    assert got["y"] == (4, 0.0, 0, 0.0)


def test_sources_fill_each_other_and_waves_span_them(spark):
    def source(rows):
        return spark.createDataFrame([("A", d(day), *v) for day, v in rows.items()],
                                     "station string, date date, max_temperature double, min_temperature double")

    first = source({"06-01": (30.0, None), "06-02": (31.0, 9.0), "06-06": (None, None)})
    second = source({"06-02": (20.0, 8.0), "06-03": (30.0, 7.0), "06-01": (None, 5.0)})
    third = source({"06-04": (26.0, None), "06-05": (27.0, 1.0), "06-02": (35.55, 2.0), "06-07": (None, 3.0)})
    got = history.with_wave_start(history.merge_sources({"x": first, "y": second, "z": third}))
    start = d("06-01")
    assert [tuple(r)[1:] for r in got.orderBy("date").collect()] == [
        (start, 30.0, "x", 5.0, "y", None, start), (d("06-02"), 31.0, "x", 9.0, "x", 15.55, start),
        (d("06-03"), 30.0, "y", 7.0, "y", None, start), (d("06-04"), 26.0, "z", None, None, None, start),
        (d("06-05"), 27.0, "z", 1.0, "z", None, start), (d("06-07"), None, None, 3.0, "z", None, None)]


def test_nearest_places_equal_all_pairs():
    draw = np.random.default_rng(5)
    lat = np.r_[np.degrees(np.arcsin(draw.uniform(-1, 1, 900))), [52.0] * 20, 89.9, 89.9]
    lon = np.r_[draw.uniform(-180, 180, 900), [5.0] * 20, 0.0, 180.0]
    p, q = np.radians(lat), np.radians(lon)
    points = np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)], axis=1)
    away = np.round(np.linalg.norm(points[:, None] - points[None], axis=2), 12)
    np.fill_diagonal(away, np.inf)
    assert (neighbours.nearest(lat, lon, 5) == np.argsort(away, axis=1, kind="stable")[:, :5]).all()
    assert neighbours.nearest(lat[:2], lon[:2], 5)[:, :2].tolist() == [[1, -1], [0, -1]]


def test_neighbours_are_those_that_report_that_day(spark):
    places = spark.createDataFrame([("a", 52.0, 179.9), ("b", 52.0, -179.9), ("c", 52.0, 178.0), ("d", 0.0, 0.0), ("e", None, 1.0)],
                                   "station string, latitude double, longitude double")
    first, second = d("06-01"), d("06-02")
    table = spark.createDataFrame([("a", first, 20.0), ("b", first, 26.0), ("c", first, 21.0), ("d", first, 0.0), ("e", first, 1.0),
                                   ("a", second, 20.0), ("d", second, 15.0), ("a", d("06-03"), 9.0)], DAILY)
    assert rows_of(neighbours.neighbour_check(table, places, k=2)) == [
        ("a", first, 20.0, 2, 23.5, -3.5, False), ("a", second, 20.0, 1, 15.0, 5.0, False),
        ("b", first, 26.0, 2, 20.5, 5.5, True), ("c", first, 21.0, 2, 23.0, -2.0, False),
        ("d", first, 0.0, 2, 20.5, -20.5, True), ("d", second, 15.0, 1, 20.0, -5.0, False)]


def test_text_files_of_all_kinds(spark, scratch):
    def line(day, value, station):
        values = {"dtg": f"2004-06-{day:02} 12:00:00", "location": station, "tx_dryb_10": str(value)}
        return "".join(values.get(f.name, "").ljust((f.end or f.start) - f.start) for f in OBSERVATION_LAYOUT)

    rows = [line(day, 31.0, s) for s in ("A", "B") for day in range(1, 7)]
    for i, (part, compression) in enumerate(((rows[:4], "gzip"), (["# header", *rows[4:]], "none"))):
        (spark.createDataFrame([(r,) for r in part], "value string").coalesce(1).write.option("compression", compression)
         .text(f"{scratch}/files/{i}"))
    expected = [wave("06-01", "06-06", 6, 6, 31.0, s) for s in "AB"]
    for path in (f"{scratch}/files", f"{scratch}/files/*", f"{scratch}/files/[01]/*.txt*"):
        assert rows_of(waves_from_text_files(spark, path, reports=f"{scratch}/reports")) == expected
    assert rows_of(waves_from_text_files(spark, f"{scratch}/files", ["B"], f"{scratch}/reports")) == expected[1:]
    versions = report_versions(spark, f"{scratch}/reports")
    assert len(versions) == 4 and {r.station for r in spark.read.text(versions[0]).collect()} == {"A", "B"}
    (report,) = spark.read.text(versions[-1]).collect()
    assert report.value.startswith("From date: 2004-06-01, to date: 2004-06-06, duration: 6") and report.station == "B"
    spark.range(0).select(F.col("id").cast("string")).write.text(f"{scratch}/none")
    for path in (f"{scratch}/missing", f"{scratch}/files/*/*.csv"):
        with pytest.raises(Exception, match="PATH_NOT_FOUND|no file"):
            waves_from_text_files(spark, path)
