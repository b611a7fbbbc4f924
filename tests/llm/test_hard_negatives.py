"""Hard negatives against a search through all rows, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spells.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def searched(rows, positives=5, negatives=10):
    good = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in set(rows)
                  if label is not None and v and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v))
    out = []
    for a, label, v in (r for r in good if r[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in good if i != a)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            window = [s for s in scored if not s[2] and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            out += [(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(window)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random vectors of which a third share a label, many copies of one, a repeated row, and rows that take no part."""
    draw = np.random.default_rng(3)
    made = [*draw.normal(0.2, 1, size=(240, 12)).round(2).tolist(), *[[0.5] * 12] * 60, [0.0] * 12]
    made += [None, [], [1.0], [math.nan] + [1.0] * 11, [None] + [1.0] * 11, [math.inf] * 12]
    table = [(i, v if v is None else tuple(v), None if i % 41 == 7 else 0 if i % 3 else i % 7, "clash") for i, v in enumerate(made)]
    return [*table, table[10]]


@pytest.mark.parametrize("rows_per_block, scale", [(20_000, 1), (25, 1), (25, 1 << 20)])
def test_equals_a_search_through_all_rows(spark, rows, monkeypatch, rows_per_block, scale):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", rows_per_block)
    big = [(i, v and tuple(x and x * scale for x in v), label, s) for i, v, label, s in rows]
    got = hard_negatives.mine(spark.createDataFrame(big, SCHEMA).repartition(3), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == searched(big)


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
