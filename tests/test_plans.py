"""Physical plans of the batch jobs: no Python evaluation, no single-partition shuffle, few exchanges."""

import pytest

from spells.plans import daily, observations, profiles
from spells.rules import COLD, HEAT


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


KEYED_JOBS = [observations.heat_waves, observations.cold_waves, observations.heat_runs, daily.heat_waves_daily,
              daily.heat_waves_partitioned, daily.cold_waves_daily, daily.all_spells, profiles.reading_cadence,
              profiles.yearly_profile, observations.corrected_readings]


@pytest.mark.parametrize("job", KEYED_JOBS, ids=[j.__name__ for j in KEYED_JOBS])
def test_no_python_and_no_single_partition(spark, data_root, job):
    p = plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "SinglePartition" not in p


def test_heat_waves_shuffle_twice_and_filter_hot_readings_first(spark, data_root):
    p = plan(observations.heat_waves(spark, f"{data_root}/sf0.001"))
    assert p.count("Exchange hashpartitioning") == 2
    assert ">= 25.0" in p


def test_cold_waves_keep_every_reading_before_the_daily_aggregate(spark, data_root):
    assert COLD.reading_prefilter() is None
    assert HEAT.reading_prefilter() is not None


def test_parsing_prunes_to_the_text_column(spark, data_root):
    p = plan(observations.daily_max(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in p


def test_month_coverage_combines_integers_map_side(spark, data_root):
    p = plan(profiles.month_coverage(spark, f"{data_root}/sf0.001"))
    assert "partial_bit_or" in p and "collect_set" not in p


def test_reading_cadence_never_windows_a_whole_station(spark, data_root):
    p = plan(profiles.reading_cadence(spark, f"{data_root}/sf0.001"))
    windows = [line for line in p.splitlines() if "Window [" in line]
    # raw timestamps are windowed per station and day; only one row per station-day is windowed per station
    assert any("_day" in line and "lag(ts" in line for line in windows)
