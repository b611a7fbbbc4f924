"""Each station's days compared with those of the nearest stations that report on the same day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEAF = 256


def leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of ``points`` in groups that lie close together, by halving the widest side."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= _LEAF:
            yield rows
            continue
        side = points[rows, np.ptp(points[rows], axis=0).argmax()]
        order = np.argsort(side, kind="stable")
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]


def nearest(latitude: np.ndarray, longitude: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest others of each place on a sphere, -1 where there are fewer; ties to the earlier row.

    Places are compared in groups: those whose box is farther away than the
    k-th neighbour found so far are left out.  Distances equal to within some
    micrometres on the globe count as ties.
    """
    lat, lon = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    groups = list(leaves(points))
    low, high = (np.stack([f(points[g], axis=0) for g in groups]) for f in (np.min, np.max))
    out = np.full((len(points), k), -1)
    for i, own in enumerate(groups):
        gap = np.maximum(np.maximum(low - high[i], low[i] - high), 0)
        away = np.sqrt((gap * gap).sum(axis=1))
        rows, far = np.zeros((len(own), 0), dtype=int), np.zeros((len(own), 0))
        for j in np.argsort(away, kind="stable"):
            if far.shape[1] == k and away[j] > far[:, -1].max() + 1e-9:
                break
            apart = points[own, None] - points[None, groups[j]]
            distance = np.round(np.sqrt((apart * apart).sum(axis=2)), 12)
            distance[own[:, None] == groups[j]] = np.inf
            far = np.hstack([far, distance])
            rows = np.hstack([rows, np.broadcast_to(groups[j], distance.shape)])
            best = np.lexsort((rows, far), axis=1)[:, :k]
            far, rows = np.take_along_axis(far, best, axis=1), np.take_along_axis(rows, best, axis=1)
        out[own, :rows.shape[1]] = np.where(np.isfinite(far), rows, -1)
    return out


def usual_positions(counted: DataFrame) -> DataFrame:
    """Each station's most frequent latitude and longitude, ties to the smaller, from rows that stand for ``n`` lines."""
    sides = F.explode(F.create_map(F.lit("latitude"), "latitude", F.lit("longitude"), "longitude")).alias("side", "value")
    votes = (counted.select("station", "n", sides).where(F.col("value").isNotNull())
             .groupBy("station", "side", "value").agg(F.sum("n").alias("n")))

    def winner(side: str):
        return F.min(F.when(F.col("side") == side, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(side)

    return votes.groupBy("station").agg(winner("latitude"), winner("longitude"))


def neighbour_check(days: DataFrame, places: DataFrame, k: int = 5, limit: float = 5.0) -> DataFrame:
    """Each station-day's maximum against the median of the ``k`` nearest stations that have one on that date.

    ``days`` has station, date and max_temperature, once per station and date;
    ``places`` has station, latitude and longitude, and stations not in it take no part.
    Neighbours are searched among one date's stations, month by month, so a task
    never holds more than 31 rows per station.  Equal distances go to the smaller station id.
    """
    def compare(month: pd.DataFrame) -> pd.DataFrame:
        named = month.iloc[np.argsort([s.encode() for s in month["station"]], kind="stable")]
        month = named.sort_values("date", kind="stable", ignore_index=True)
        lat, lon, maxima = (month[c].to_numpy() for c in ("latitude", "longitude", "max_temperature"))
        rows = np.full((len(month), k), -1)
        first = np.flatnonzero(~month["date"].duplicated())
        for start, end in zip(first, np.r_[first[1:], len(month)]):
            if end - start > 1:
                near = nearest(lat[start:end], lon[start:end], k)
                rows[start:end] = np.where(near >= 0, near + start, -1)
        found = (rows >= 0).sum(axis=1)
        values = np.sort(np.where(rows >= 0, maxima[rows], np.nan), axis=1)  # NaN goes last
        at = np.arange(len(found))
        middle = (values[at, np.maximum(found - 1, 0) // 2] + values[at, found // 2]) / 2
        out = month[["station", "date", "max_temperature"]].assign(n_neighbours=found, expected_max=middle)
        return out[found > 0]

    placed = places.where("station is not null and latitude is not null and longitude is not null")
    checked = (days.join(placed.select("station", "latitude", "longitude"), "station").groupBy(F.trunc("date", "month"))
               .applyInPandas(compare, "station string, date date, max_temperature double, n_neighbours int, expected_max double"))
    difference = F.round(F.col("max_temperature") - F.col("expected_max"), 2)
    return checked.withColumn("difference", difference).withColumn("suspect", F.abs("difference") > limit)
