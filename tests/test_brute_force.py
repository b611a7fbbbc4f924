"""The Spark detectors agree with a plain Python scan over many random series."""

import datetime as dt
import random

import pytest

from spells.operators.waves import all_runs, detect, detect_partitioned
from spells.rules import COLD, HEAT, SpellRule, Condition
from spells.sources.arrays import waves_from_arrays

DAILY = "station string, date date, max_temperature double, min_temperature double"


def random_series(seed, n_stations=120):
    """Made-up daily series: warm and cold stretches, missing days, null values, month and year edges."""
    rnd = random.Random(seed)
    rows = []
    for s in range(n_stations):
        start = dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3000))
        level = rnd.choice([27.0, 29.0, -2.0, 10.0])
        for i in range(rnd.randrange(1, 90)):
            if rnd.random() < 0.06:
                continue
            mx = None if rnd.random() < 0.03 else round(level + rnd.uniform(-5, 5), 1)
            mn = None if rnd.random() < 0.03 else (None if mx is None else round(mx - rnd.uniform(2, 14), 1))
            rows.append((f"S{s}", start + dt.timedelta(days=i), mx, mn))
    return rows


def passes(test: Condition, row) -> bool:
    v = row[2] if test.column == "max_temperature" else row[3]
    if v is None:
        return False
    return {">=": v >= test.threshold, ">": v > test.threshold, "<=": v <= test.threshold,
            "<": v < test.threshold}[test.op]


def brute_force(rows, rule: SpellRule, qualified_only=True):
    out = []
    by_station = {}
    for r in rows:
        by_station.setdefault(r[0], []).append(r)
    for st, days in by_station.items():
        days.sort(key=lambda r: r[1])
        run = []
        for r in days + [None]:
            if r is not None and passes(rule.member, r) and (not run or run[-1][1] + dt.timedelta(days=1) == r[1]):
                run.append(r)
                continue
            if run:
                severe = sum(passes(rule.severe, x) for x in run)
                vals = [x[2] if rule.peak_column == "max_temperature" else x[3] for x in run]
                vals = [v for v in vals if v is not None]
                peak = (max(vals) if rule.peak == "max" else min(vals)) if vals else None
                ok = len(run) >= rule.min_days and severe >= rule.min_severe
                if ok or not qualified_only:
                    out.append((st, run[0][1], run[-1][1], len(run), severe, peak))
            run = [r] if r is not None and passes(rule.member, r) else []
    return sorted(out)


RULES = [HEAT, COLD, SpellRule("mild", Condition("max_temperature", ">", 8.0), Condition("min_temperature", "<=", 0.0),
                               min_days=3, min_severe=1, peak="min", peak_column="min_temperature")]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("rule", RULES, ids=[r.kind for r in RULES])
def test_detect_matches_brute_force(spark, seed, rule):
    rows = random_series(seed)
    df = spark.createDataFrame(rows, DAILY)
    expected = brute_force(rows, rule)
    cols = ["station", "from_date", "to_date", "duration_in_days", rule.severe_name, rule.peak_name]
    got = sorted(tuple(r[c] for c in cols) for r in detect(df, rule).collect())
    assert got == expected
    got_p = sorted(tuple(r[c] for c in cols) for r in detect_partitioned(df, rule, bucket=7).collect())
    assert got_p == expected
    runs = sorted(tuple(r[c] for c in cols) for r in all_runs(df, rule).collect())
    assert runs == brute_force(rows, rule, qualified_only=False)


def test_arrays_match_brute_force(spark):
    rnd = random.Random(5)
    series = []
    expected = []
    for sid in range(150):
        n = rnd.randrange(0, 40)
        start = dt.date(2001, 1, 1) + dt.timedelta(days=rnd.randrange(0, 500))
        dates = [(start + dt.timedelta(days=i + (1 if rnd.random() < 0.05 else 0))).isoformat() for i in range(n)]
        temps = [None if rnd.random() < 0.03 else round(rnd.uniform(22, 33), 1) for _ in range(n)]
        series.append((sid, f"S{sid % 7}", dates, temps))
        run = []
        for i in range(n + 1):
            hot = i < n and temps[i] is not None and temps[i] >= 25.0
            if hot:
                run.append(i)
                continue
            if len(run) >= 5 and sum(temps[j] >= 30.0 for j in run) >= 3:
                expected.append((sid, f"S{sid % 7}", dt.date.fromisoformat(dates[run[0]]),
                                 dt.date.fromisoformat(dates[run[-1]]), len(run),
                                 sum(temps[j] >= 30.0 for j in run), max(temps[j] for j in run)))
            run = []
    df = spark.createDataFrame(series, "series_id bigint, station string, dates array<string>, temperatures array<double>")
    got = sorted(tuple(r) for r in waves_from_arrays(df).collect())
    assert got == sorted(expected)


def test_detect_kinds_equals_one_rule_at_a_time(spark):
    from spells.operators.waves import detect_kinds

    rows = random_series(3)
    df = spark.createDataFrame(rows, DAILY)
    got = sorted(tuple(r) for r in detect_kinds(df, RULES).collect())
    want = []
    for rule in RULES:
        for st, a, b, n, sev, peak in brute_force(rows, rule):
            want.append((st, rule.kind, a, b, n, sev, peak))
    assert got == sorted(want)


def test_hot_reading_prefilter_changes_nothing(spark):
    from spells.operators.daily import daily_extremes
    from spells.operators.waves import waves_from_readings

    rnd = random.Random(11)
    rows = []
    for s in range(30):
        start = dt.datetime(2003, 6, 1) + dt.timedelta(days=rnd.randrange(0, 60))
        for i in range(rnd.randrange(5, 40) * 6):  # made-up readings, six per day
            ts = start + dt.timedelta(hours=4 * i)
            v = None if rnd.random() < 0.05 else round(rnd.uniform(18, 34), 1)
            rows.append((f"S{s}", ts, v, None if v is None else v - 2, v))
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, temperature double, "
                                     "min_temperature double, max_temperature double")
    assert HEAT.reading_prefilter() is not None
    with_filter = sorted(tuple(r) for r in waves_from_readings(df, HEAT).collect())
    days = daily_extremes(df).where("max_temperature IS NOT NULL")
    without = sorted(tuple(r) for r in detect(days, HEAT).collect())
    assert with_filter == without and with_filter
