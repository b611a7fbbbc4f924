"""Embedding operators against all pairs, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spells.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, near copies, exact copies, and rows that cannot take part."""
    draw = np.random.default_rng(8)
    base = draw.normal(size=(150, 24))
    rows = [*base, *(base[:40] + draw.normal(0, 0.05, (40, 24))), *[base[0]] * 12]
    rows = [[float(x) for x in r] for r in rows]
    rows += [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [None] + [1.0] * 23, [math.inf] * 24, [1.0, 2.0]]
    return spark.createDataFrame([(i * 5, v, 1, "x") for i, v in enumerate(rows)], SCHEMA).repartition(4).cache()


def usable(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    good = sorted((i, v) for i, v in rows if v and len(v) == 24 and all(x is not None and math.isfinite(x) for x in v) and any(v))
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good], dtype=np.float64)
    return ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_links_equal_all_pairs(vectors):
    ids, unit = usable(vectors)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = {int(i): int(i) for i in ids}
    for a, b in np.argwhere(near):
        old, new = sorted((component[ids[a]], component[ids[b]]), reverse=True)
        component = {i: new if c == old else c for i, c in component.items()}
    links = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    got = near_vectors.link(vectors).collect()
    assert len(got) == vectors.count()
    for r in got:
        assert (r.n_links, r.component_id) == (links.get(r.vec_id, 0), component.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id)


def test_links_of_vectors_with_a_common_direction(spark):
    """Pairs just above the threshold, in a table whose unit vectors have a mean of squared length 0.5."""
    draw = np.random.default_rng(5)
    own = draw.normal(size=(400, 64))
    own[:, 0] = 0
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    other = draw.normal(size=(400, 64))
    other[:, 0] = 0
    other -= (other * own).sum(axis=1, keepdims=True) * own
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.81 * own + math.sqrt(1 - 0.81 ** 2) * other  # cosine 0.905 with the common part
    rows = np.vstack([own, near])
    rows[:, 0] = 1
    table = spark.createDataFrame([(i, [float(x) for x in r], 1, "x") for i, r in enumerate(rows)], SCHEMA)
    got = {r.vec_id: r.n_links for r in near_vectors.link(table).collect()}
    assert sum(got[i] >= 1 for i in range(400)) >= 398


def test_work_per_vector_grows_slower_than_the_table():
    unit = np.random.default_rng(3).normal(size=(2000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)

    def work(count):
        width, tables = near_vectors.search_plan(unit, count, 0.9)
        return tables * count / 2 ** width

    assert work(10_000_000) < 20 * work(100_000)


def test_links_of_vectors_that_are_nearly_parallel(spark):
    """A mean of squared length 0.9: most pairs are near the threshold, on either side."""
    rows = np.random.default_rng(6).normal(0, 1 / 24, size=(300, 64))
    rows[:, 0] = 1
    table = spark.createDataFrame([(i, [float(x) for x in r], 1, "x") for i, r in enumerate(rows)], SCHEMA)
    unit = rows.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert 0 < expected.sum() < 300 * 299
    assert {r.vec_id: r.n_links for r in near_vectors.link(table).collect()} == dict(enumerate(expected.tolist()))


def test_large_buckets_are_compared_in_parts(vectors, monkeypatch):
    whole = sorted(tuple(r) for r in near_vectors.link(vectors).collect())
    monkeypatch.setattr(near_vectors, "PART_ROWS", 7)
    monkeypatch.setattr(near_vectors, "BLOCK", 10)
    assert sorted(tuple(r) for r in near_vectors.link(vectors).collect()) == whole


def test_neighbours_equal_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", 50)
    monkeypatch.setattr(neighbours, "LEAF", 8)
    ids, unit = usable(vectors)
    got = neighbours.nearest(vectors, F.col("id") % 50 == 0).toPandas()
    hits = total = 0
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round(unit @ unit[i], 12)
        score[i] = -2
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        mine = got[got["query_id"] == ids[i]].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        hits, total = hits + len(set(best) & set(mine["vec_id"])), total + 5
    assert hits >= 0.9 * total and got["query_id"].nunique() * 5 == total


def test_few_and_no_vectors(vectors):
    assert neighbours.nearest(vectors.filter("vec_id in (0, 50)"), F.col("id") == 0).select("vec_id").collect()[0][0] == 50
    assert neighbours.nearest(vectors.limit(0), F.col("id") == 0).count() == 0
    assert near_vectors.link(vectors.limit(0)).count() == 0


def test_repeated_rows_are_one_vector(vectors):
    twice = vectors.union(vectors)
    once = sorted(tuple(r) for r in near_vectors.link(vectors).collect())
    assert sorted(tuple(r) for r in near_vectors.link(twice).collect()) == sorted(once * 2)
    found = lambda table: sorted(tuple(r) for r in neighbours.nearest(table, F.col("id") % 50 == 0).collect())
    assert found(twice) == found(vectors)
