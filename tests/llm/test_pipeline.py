"""The steps from raw documents to training sequences, on made-up documents."""

import random

import pytest

import corpus_pipeline
from spells.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def after(spark, rows, steps):
    """What the first ``steps`` steps leave of (doc_id, text) rows."""
    docs = spark.createDataFrame([(i, t, "xx", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    for name, stage in corpus_pipeline.STAGES[:steps]:
        docs = staged(stage(spark, docs, ""), name)
    return docs


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return [sentence(rng, 120) for _ in range(12)]


def test_repeated_and_missing_ids_keep_one_whole_copy(spark, texts):
    """Invented rows: some twice with one id, some without any id, and two texts under the same id."""
    rows = [(i, t) for i, t in enumerate(texts[:4])] * 2 + [(None, t) for t in texts[4:8]] + [(None, texts[4])]
    rows += [(50, texts[8]), (50, texts[9]), (None, texts[10]), (60, texts[10])]
    left = after(spark, rows, 3).collect()
    expected = [(i, t) for i, t in enumerate(texts[:4])] + [(None, t) for t in texts[4:8]]
    expected += [(50, texts[8]), (50, texts[9]), (60, texts[10])]
    assert sorted((r.text, r.doc_id) for r in left) == sorted((t, i) for i, t in expected)
    assert len({r.row_id for r in left}) == len(left)


def test_every_drawn_row_is_packed_once(spark, texts):
    rows = [(None if i % 2 else 7, t) for i, t in enumerate(texts)]
    drawn = after(spark, rows, 4)
    packed = corpus_pipeline.packed(spark, drawn, "").collect()
    assert 0 < len(packed) and sorted((r.row_id, r.doc_id or 0) for r in packed) == sorted((r.row_id, r.doc_id or 0) for r in drawn.collect())
