"""Approximate profiles stay within their stated error of the exact answer."""

import math

import duckdb
import pytest

from spells.plans import profiles
from spells.plans.sql import READINGS_SQL


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_completeness_within_five_percent(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    exact = {(r.station, r.year): r for r in profiles.yearly_completeness(spark, folder).collect()}
    approx = {(r.station, r.year): r for r in profiles.approx_yearly_completeness(spark, folder).collect()}
    assert set(exact) == set(approx) and exact
    for k, a in approx.items():
        e = exact[k]
        assert a.expected == e.expected
        assert abs(a.completeness - e.completeness) <= 0.05 * e.completeness


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    rows = profiles.approx_temperature_quantiles(spark, folder).collect()
    assert rows
    con = duckdb.connect()
    con.execute(f"CREATE VIEW obs_lines AS SELECT * FROM '{folder}/obs_lines.parquet'")
    con.execute(f"CREATE TABLE t AS SELECT station, CAST(year(ts) AS INTEGER) AS year, temperature "
                f"FROM ({READINGS_SQL}) WHERE temperature IS NOT NULL")
    for r in rows:
        n, = con.execute("SELECT count(*) FROM t WHERE station = ? AND year = ?", [r.station, r.year]).fetchone()
        assert r.n == n
        lo_hi = con.execute("SELECT min(temperature), max(temperature) FROM t WHERE station = ? AND year = ?",
                            [r.station, r.year]).fetchone()
        assert lo_hi[0] <= r.p05 <= r.p50 <= r.p95 <= lo_hi[1]
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            below, upto = con.execute(
                "SELECT count(*) FILTER (WHERE temperature < ?), count(*) FILTER (WHERE temperature <= ?) "
                "FROM t WHERE station = ? AND year = ?", [v, v, r.station, r.year]).fetchone()
            target = math.ceil(q * n)
            # some rank of v (below + 1 .. upto) lies within 1 % of n of the exact rank
            nearest = min(max(target, below + 1), upto)
            assert abs(nearest - target) <= 0.01 * n + 1e-9
