"""Builders for small test inputs."""

from __future__ import annotations

import datetime as dt

START = dt.date(2004, 6, 1)


def series(values: str, start: dt.date = START, station: str = "S"):
    """Rows (station, date, max_temperature) from a space-separated vector; '_' is a day without a row."""
    rows = []
    for i, v in enumerate(values.split()):
        if v != "_":
            rows.append((station, start + dt.timedelta(days=i), float(v)))
    return rows


def d(mmdd: str, year: int = 2004) -> dt.date:
    m, day = mmdd.split("-")
    return dt.date(year, int(m), int(day))


def wave(frm: str, to: str, days: int, severe: int, peak: float, station: str = "S", year: int = 2004):
    return (station, d(frm, year), d(to, year), days, severe, peak)


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
