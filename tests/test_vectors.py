"""The published example vectors of the heat-wave rule and the edge cases of its three variants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spells.operators.waves import detect, detect_partitioned, validate_daily
from spells.rules import COLD, HEAT
from spells.sources.arrays import split_series, waves_from_arrays
from tests.helpers import rows_of, series, wave

DAILY = "station string, date date, max_temperature double"
WAVE_COLS = ["station", "from_date", "to_date", "duration_in_days", "number_tropical_days", "max_temperature"]

VECTORS = {
    "java-one": ("_ 25.9 26.1 30.6 30.0 25.3 31.8 25.1 _ 25.4", [wave("06-02", "06-08", 7, 3, 31.8)]),
    "java-two": ("_ 25.9 26.1 30.6 30.0 25.3 31.8 25.1 _ 25.4 _ _ 26.1 30.6 30.0 25.3 34.1 25.1 _ 25.4",
                 [wave("06-02", "06-08", 7, 3, 31.8), wave("06-13", "06-18", 6, 3, 34.1)]),
    "java-none": ("_ 25.9 26.1 30.6 30.0 _ 31.8 25.1 _ 25.4", []),
    "window-one": ("21.0 25.9 26.1 24.6 30.0 25.3 31.8 25.1 22.1 27.4 29.3 25.1 32.4 29.5 30.9 31.0 27.8 25.3 "
                   "22.4 25.4 27.4", [wave("06-10", "06-18", 9, 3, 32.4)]),
    "window-first-kept": ("21.0 25.9 26.1 25.6 30.0 25.3 31.8 30.1 22.1", [wave("06-02", "06-08", 7, 3, 31.8)]),
}

DROP_LEADING = {
    "window-first-dropped": ("25.0 25.9 26.1 25.6 30.0 25.3 31.8 30.1 22.1", []),
    "window-several": ("25.0 25.9 30.1 30.6 30.0 24.3 31.8 30.1 22.1 25.0 25.9 26.1 25.6 30.0 25.3 31.8 30.1 24.0 "
                       "25.9 26.1 25.6 30.0 25.3 31.8 30.1 28.1 34.1 32.1 30.3 30.2 30.0 24.1",
                       [wave("06-10", "06-17", 8, 3, 31.8), wave("06-19", "07-01", 13, 8, 34.1)]),
}


@pytest.mark.parametrize("name", sorted(VECTORS))
def test_published_vectors(spark, name):
    values, expected = VECTORS[name]
    df = spark.createDataFrame(series(values), DAILY)
    assert rows_of(detect(df, HEAT), WAVE_COLS) == sorted(expected)
    assert rows_of(detect_partitioned(df, HEAT), WAVE_COLS) == sorted(expected)


@pytest.mark.parametrize("name", sorted(DROP_LEADING))
def test_drop_leading_vectors(spark, name):
    values, expected = DROP_LEADING[name]
    df = spark.createDataFrame(series(values), DAILY)
    assert rows_of(detect(df, HEAT, drop_leading=True), WAVE_COLS) == sorted(expected)


def test_without_drop_leading_first_runs_stay(spark):
    df = spark.createDataFrame(series(DROP_LEADING["window-first-dropped"][0]), DAILY)
    assert rows_of(detect(df, HEAT), WAVE_COLS) == [wave("06-01", "06-08", 8, 3, 31.8)]
    df = spark.createDataFrame(series(DROP_LEADING["window-several"][0]), DAILY)
    assert wave("06-01", "06-05", 5, 3, 30.6) in rows_of(detect(df, HEAT), WAVE_COLS)


@pytest.mark.parametrize("values,ok", [
    ("30 30 30 25 25", True),     # 5 days, 3 tropical
    ("30 30 30 25", False),       # 4 days
    ("30 30 25 25 25", False),    # 2 tropical
    ("30 30 25 25 25 25 25", False),
])
def test_limits(spark, values, ok):
    df = spark.createDataFrame(series(values), DAILY)
    assert (detect(df, HEAT).count() == 1) == ok


def test_summer_day_on_first_then_wave_next_month_kept_by_drop_leading(spark):
    rows = series("26.0", start=dt.date(2004, 6, 1)) + series("31 31 31 26 26", start=dt.date(2004, 7, 1))
    df = spark.createDataFrame(rows, DAILY)
    assert rows_of(detect(df, HEAT, drop_leading=True), WAVE_COLS) == [wave("07-01", "07-05", 5, 3, 31.0)]


def test_cool_day_before_wave_on_first_is_kept_without_drop(spark):
    rows = series("20.0", start=dt.date(2004, 5, 31)) + series("31 31 31 26 26", start=dt.date(2004, 6, 1))
    df = spark.createDataFrame(rows, DAILY)
    assert detect(df, HEAT).count() == 1
    assert detect(df, HEAT, drop_leading=True).count() == 0


def test_two_stations_on_alternate_days_make_no_wave(spark):
    rows = []
    for i in range(10):
        st = "A" if i % 2 == 0 else "B"
        rows += series("31.0", start=dt.date(2004, 6, 1) + dt.timedelta(days=i), station=st)
    assert detect(spark.createDataFrame(rows, DAILY), HEAT).count() == 0


def test_null_day_splits_a_run(spark):
    df = spark.createDataFrame(series("31 31 31 26 26") + [("S", dt.date(2004, 6, 6), None)]
                               + series("31 31 31 26 26", start=dt.date(2004, 6, 7)), DAILY)
    assert detect(df, HEAT).count() == 2


def test_cold_thresholds_are_strict(spark):
    schema = "station string, date date, max_temperature double, min_temperature double"
    base = dt.date(2010, 1, 1)
    rows = [("S", base + dt.timedelta(days=i), -1.0, -11.0) for i in range(5)]
    df = spark.createDataFrame(rows, schema)
    assert detect(df, COLD).count() == 1
    edge = [("S", base + dt.timedelta(days=i), 0.0 if i == 2 else -1.0, -11.0) for i in range(5)]
    assert detect(spark.createDataFrame(edge, schema), COLD).count() == 0
    frost = [("S", base + dt.timedelta(days=i), -1.0, -10.0 if i < 3 else -11.0) for i in range(5)]
    assert detect(spark.createDataFrame(frost, schema), COLD).count() == 0


def test_cold_wave_across_new_year_and_leap_day(spark):
    schema = "station string, date date, max_temperature double, min_temperature double"
    for start in (dt.date(2003, 12, 29), dt.date(2004, 2, 26)):
        rows = [("S", start + dt.timedelta(days=i), -2.0, -12.0) for i in range(6)]
        df = spark.createDataFrame(rows, schema)
        out = detect(df, COLD).collect()
        assert len(out) == 1 and out[0].duration_in_days == 6 and out[0].min_temperature == -12.0
        assert detect_partitioned(df, COLD).count() == 1


def test_empty_input_has_full_schema(spark):
    df = spark.createDataFrame([], DAILY)
    out = detect(df, HEAT)
    assert out.count() == 0
    assert out.columns == WAVE_COLS


def test_validation_names_column_and_type(spark):
    df = spark.createDataFrame([("S", "2004-06-01", 30.0)], "station string, date string, max_temperature double")
    with pytest.raises(ValueError, match="date.*expected type date"):
        validate_daily(df)
    with pytest.raises(ValueError, match="max_temperature.*missing"):
        validate_daily(spark.createDataFrame([("S", dt.date(2004, 6, 1))], "station string, date date"))


ARRAYS = "series_id bigint, station string, dates array<string>, temperatures array<double>"


def _dates(n, start=dt.date(2004, 6, 1)):
    return [(start + dt.timedelta(days=i)).isoformat() for i in range(n)]


def _vals(s):
    return [float(x) for x in s.split()]


@pytest.mark.parametrize("values,expected", [
    ("21.0 25.9 26.1 30.6 30.0 25.3 31.8 25.1 22.1 25.4", [(1, "S", "06-02", "06-08", 7, 3, 31.8)]),
    ("21.0 25.9 26.1 30.6 30.0 25.3 31.8 25.1 22.1 25.4 21.0 22.0 26.1 30.6 30.0 25.3 34.1 25.1 22.1 25.4",
     [(1, "S", "06-02", "06-08", 7, 3, 31.8), (1, "S", "06-13", "06-18", 6, 3, 34.1)]),
    ("21.0 25.9 26.1 30.6 30.0 22.1 31.8 25.1 22.1 25.4", []),
    ("30.0 30.0 30.0 25.0 25.0", [(1, "S", "06-01", "06-05", 5, 3, 30.0)]),  # starts at index 0
])
def test_array_vectors(spark, values, expected):
    v = _vals(values)
    df = spark.createDataFrame([(1, "S", _dates(len(v)), v)], ARRAYS)
    got = rows_of(waves_from_arrays(df, HEAT))
    want = sorted((i, s, dt.date.fromisoformat(f"2004-{a}"), dt.date.fromisoformat(f"2004-{b}"), n, t, m)
                  for i, s, a, b, n, t, m in expected)
    assert got == want


def test_array_adjacency_is_positional(spark):
    dates = _dates(3) + _dates(2, dt.date(2004, 6, 5))  # skips 06-04
    df = spark.createDataFrame([(1, "S", dates, [31.0, 31.0, 31.0, 26.0, 26.0])], ARRAYS)
    assert waves_from_arrays(df).count() == 1


def test_arrays_rejected(spark):
    df = spark.createDataFrame([(1, "S", _dates(2), [30.0]), (2, "S", None, [30.0]), (3, "S", [], []),
                                (4, "S", _dates(1), None)], ARRAYS)
    good, bad = split_series(df)
    assert sorted((r.series_id, r.reason) for r in bad.collect()) == [
        (1, "unequal_lengths"), (2, "null_dates"), (4, "null_temperatures")]
    assert waves_from_arrays(df).count() == 0


def test_array_nan_and_null_break_runs(spark):
    v = [31.0, 31.0, float("nan"), 31.0, 26.0, 26.0, None, 31.0, 31.0]
    df = spark.createDataFrame([(1, "S", _dates(len(v)), v)], ARRAYS)
    assert waves_from_arrays(df).count() == 0


def test_rule_from_parameters_equals_presets(spark):
    from spells.rules import SpellRule

    cold = SpellRule.of(("max", "<", 0.0), ("min", "<", -10.0), peak=("min", "min"))
    assert (cold.member, cold.severe, cold.peak, cold.peak_column) == (COLD.member, COLD.severe, "min",
                                                                       "min_temperature")
    heat = SpellRule.of(("max", ">=", 25.0), ("max", ">=", 30.0))
    assert (heat.member, heat.severe, heat.peak_column) == (HEAT.member, HEAT.severe, "max_temperature")
    with pytest.raises(ValueError):
        SpellRule.of(("mean", ">=", 1.0), ("max", ">=", 2.0))


def test_drop_missing_and_cursor(spark):
    from spells.operators.readings import drop_missing
    from spells.sources.listings import cursor_for

    df = spark.createDataFrame([("S", 1.0), ("S", None), ("S", float("nan"))], "station string, max_temperature double")
    assert drop_missing(df).count() == 1
    c = spark.createDataFrame([(dt.date(2016, 1, 1),)], "d date").select(cursor_for("TENMIN_OBS_L2_", F.col("d")).alias("c"))
    assert c.collect()[0].c == "TENMIN_OBS_L2_20160101"
