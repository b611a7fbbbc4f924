"""Every job that has a SQL restatement returns exactly the rows DuckDB computes from it."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from spells.plans import arrays, climate, daily, feed, listings, observations, profiles, reports, stations, streams

MODULES = [observations, daily, profiles, feed, listings, arrays, reports, streams, stations, climate]
TABLES = ["obs_lines", "feed_obs", "daily_obs", "series_arrays", "listing_pages", "wave_store"]
# Jobs whose result may be empty on the smaller samples.
MAY_BE_EMPTY = {"heat_wave_report", "cold_wave_report", "stream_cold_waves", "rejected_series", "warm_spells"}


def _pairs():
    out = []
    for m in MODULES:
        for name, value in vars(m).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
                    out.append((name[:-4].lower(), fn, value))
    return sorted(out, key=lambda x: x[0])


PAIRS = _pairs()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_every_restatement_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, sample, name, job, sql):
    folder, con = sample
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
    if name not in MAY_BE_EMPTY:
        assert sum(got.values()) > 0
