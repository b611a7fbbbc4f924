"""Quality classifier: a small byte-level convolutional network in numpy.

A filter looks at ``WIDTH`` consecutive bytes; its response is a sum of learned
per-byte weights, so the convolution over a text is a handful of table lookups.
Responses are max-pooled over overlapping chunks that cover the whole document,
a hidden layer judges each chunk, and the mean and the maximum of those
judgements make one probability.  Training runs on a bounded sample; scoring
runs in the scan's own partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import fold_of, hashed_sample
from spells.session import read_table

WIDTH, FILTERS, HIDDEN = 6, 16, 16
#: A chunk is ``SPAN`` cells of ``CELL`` bytes and starts one cell after the chunk before it.
CELL, SPAN = 64, 4
#: Training holds about this many whole texts of each class in the driver's memory.
DOCUMENTS_PER_CLASS = 1500
#: Bytes of text in one training batch, unless a single text has more.
BATCH_BYTES = 1 << 20
#: Bytes of text scored at once, and bytes per step of the convolution.
BLOCK, STEP = 1 << 20, 1 << 14


class QualityModel(NamedTuple):
    """Filter weights by byte, hidden layer and output weights; every array is a parameter that training adjusts."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    shift: np.ndarray  # FILTERS
    hidden: np.ndarray  # FILTERS x HIDDEN
    hidden_shift: np.ndarray  # HIDDEN
    out: np.ndarray  # 2 HIDDEN: of the chunks' mean and of their maximum
    out_shift: np.ndarray  # 1


def cells_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, each padded with zeros to whole cells, and the first cell of each text."""
    sizes = np.array([max(1, -(-len(t) // CELL)) for t in texts])
    joined = b"".join(t.ljust(int(n) * CELL, b"\0") for t, n in zip(texts, sizes)) + b"\0" * (WIDTH - 1)
    return np.frombuffer(joined, dtype=np.uint8), np.r_[0, np.cumsum(sizes)]


def respond(codes: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Response of every filter at every byte position."""
    size = len(codes) - WIDTH + 1
    total = filters[0][codes[:size]]
    for j in range(1, WIDTH):
        total += filters[j][codes[j:j + size]]
    return total


def paired(filters: np.ndarray) -> list[np.ndarray]:
    """The weights of two neighbouring bytes added up for all 65,536 pairs, which halves the lookups in scoring."""
    return [(filters[j][:, None] + filters[j + 1][None]).reshape(-1, FILTERS) for j in range(0, WIDTH, 2)]


def best_in_cells(codes: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Highest response of every filter in each cell, block by block so that the work stays in the processor's cache."""
    best = []
    for at in range(0, len(codes) - WIDTH + 1, STEP):
        part = codes[at:at + STEP + WIDTH - 1].astype(np.intp)
        pair = (part[:-1] << 8) | part[1:]
        size = len(part) - WIDTH + 1
        total = np.take(pairs[0], pair[:size], axis=0, mode="clip")
        for j in range(1, len(pairs)):
            total += np.take(pairs[j], pair[2 * j:2 * j + size], axis=0, mode="clip")
        total = total.reshape(-1, CELL, FILTERS)
        while total.shape[1] > 1:
            half = total.shape[1] // 2
            total = np.maximum(total[:, :half], total[:, half:])
        best.append(total[:, 0])
    return np.concatenate(best)


def chunk_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First cells of all chunks and their texts; a text shorter than a chunk is one chunk."""
    sizes = np.diff(first)
    chunks = np.maximum(1, sizes - SPAN + 1)
    owner = np.repeat(np.arange(len(sizes)), chunks)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks), owner


def pool(best: np.ndarray, starts: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Highest response of every filter in each chunk, from the highest in each cell."""
    last = first[owner + 1] - 1
    out = best[starts]
    for j in range(1, SPAN):
        np.maximum(out, best[np.minimum(starts + j, last)], out=out)
    return out


def judge(pooled: np.ndarray, m: QualityModel) -> np.ndarray:
    """What the hidden layer makes of each chunk."""
    return np.maximum(np.maximum(pooled + m.shift, 0) @ m.hidden + m.hidden_shift, 0)


def probabilities(texts: list[bytes], m: QualityModel) -> np.ndarray:
    """Probability of good quality for each whole text; long texts are read in blocks of cells."""
    pairs = paired(m.filters)
    result = np.empty(len(texts))
    at = 0
    while at < len(texts):
        end, held = at + 1, len(texts[at])
        while end < len(texts) and held + len(texts[end]) < BLOCK:
            held += len(texts[end])
            end += 1
        codes, first = cells_of(texts[at:end])
        best = best_in_cells(codes, pairs)
        starts, owner = chunk_starts(first)
        seen = judge(pool(best, starts, owner, first), m)
        edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        mean = np.add.reduceat(seen, edges) / np.diff(np.r_[edges, len(owner)])[:, None]
        top = np.maximum.reduceat(seen, edges)
        result[at:end] = np.hstack([mean, top]) @ m.out + m.out_shift[0]
        at = end
    return 1 / (1 + np.exp(-np.clip(result, -30, 30)))


def batches_of(order: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """``order`` in batches of at most ``most`` texts and ``BATCH_BYTES`` together; a longer text is a batch of its own."""
    at = 0
    while at < len(order):
        held = np.cumsum(sizes[order[at:at + most]])
        end = at + max(1, int(np.searchsorted(held, BATCH_BYTES, side="right")))
        yield order[at:end]
        at = end


def best_windows(codes: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of every filter in each cell and where in the cell it is, block by block to bound memory."""
    best, where = [], []
    for at in range(0, len(codes) - WIDTH + 1, BATCH_BYTES // 4):
        response = respond(codes[at:at + BATCH_BYTES // 4 + WIDTH - 1], filters).reshape(-1, CELL, FILTERS)
        where.append(response.argmax(axis=1).astype(np.uint8))
        best.append(response.max(axis=1))
    return np.concatenate(best), np.concatenate(where)


def fit(texts: list[bytes], good: np.ndarray, epochs: int = 8, batch: int = 32,
        rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Train by Adam on the cross-entropy; a max-pooled response passes its gradient to the one window that made it."""
    draw = np.random.default_rng(seed)
    f32 = np.float32
    m = QualityModel(draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(f32), np.zeros(FILTERS, f32),
                     draw.normal(0, 0.35, (FILTERS, HIDDEN)).astype(f32), np.zeros(HIDDEN, f32),
                     draw.normal(0, 0.2, 2 * HIDDEN).astype(f32), np.zeros(1, f32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in m]
    step = 0
    sizes = np.array([len(t) for t in texts])
    for epoch in range(epochs):
        for rows in batches_of(draw.permutation(len(texts)), sizes, batch):
            codes, first = cells_of([texts[i] for i in rows])
            best, where = best_windows(codes, m.filters)
            starts, owner = chunk_starts(first)
            last = first[owner + 1] - 1
            cells = np.stack([np.minimum(starts + j, last) for j in range(SPAN)])
            from_cell = best[cells].argmax(axis=0)
            cell = np.take_along_axis(cells[:, :, None], from_cell[None], axis=0)[0]
            pooled = best[cell, np.arange(FILTERS)]
            active = np.maximum(pooled + m.shift, 0)
            seen = np.maximum(active @ m.hidden + m.hidden_shift, 0)
            edges = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            counts = np.diff(np.r_[edges, len(owner)])
            mean = np.add.reduceat(seen, edges) / counts[:, None]
            top = np.maximum.reduceat(seen, edges)
            both = np.hstack([mean, top])
            chance = 1 / (1 + np.exp(-np.clip(both @ m.out + m.out_shift[0], -30, 30)))
            error = ((chance - good[rows]) / len(rows)).astype(f32)
            back = error[:, None] * m.out
            is_top = seen == top[owner]
            into_seen = (back[owner, :HIDDEN] / counts[owner][:, None]
                         + back[owner, HIDDEN:] * is_top / np.maximum(np.add.reduceat(is_top, edges, dtype=f32), 1)[owner])
            into_seen = into_seen * (seen > 0)
            into_active = into_seen @ m.hidden.T * (active > 0)
            into_filters = np.zeros_like(m.filters)
            position = cell * CELL + where[cell, np.arange(FILTERS)]
            column = np.broadcast_to(np.arange(FILTERS), position.shape)
            for j in range(WIDTH):
                slot = codes[position + j].astype(np.int64) * FILTERS + column
                into_filters[j] = np.bincount(slot.ravel(), weights=into_active.ravel(),
                                              minlength=256 * FILTERS).reshape(256, FILTERS)
            gradients = (into_filters, into_active.sum(axis=0), active.T @ into_seen, into_seen.sum(axis=0),
                         both.T @ error, np.array([error.sum()]))
            step += 1
            pace = rate * (0.1 if epoch >= epochs * 2 // 3 else 1.0)
            for value, slope, (one, two) in zip(m, gradients, moments):
                one += 0.1 * (slope - one)
                two += 0.001 * (slope * slope - two)
                value -= (pace * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.999 ** step)) + 1e-8)).astype(f32)
    return m


def train(documents: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> QualityModel | None:
    """Fit on about ``per_class`` documents of each ``quality`` value of the (doc_id, quality) labels.

    The sample's classes are drawn alike, so the output is shifted back to
    their true shares.  None when fewer than two classes are present or no text is.
    """
    known = labels.select("doc_id", "quality").dropna()
    sizes = dict(known.groupBy("quality").count().toPandas().itertuples(index=False))
    if len(sizes) < 2:
        return None
    drawn = hashed_sample(known, "doc_id", "quality", per_class, seed=9)
    sample = (documents.select("doc_id", "text").filter(F.length("text") > 0)
              .join(F.broadcast(drawn), "doc_id").toPandas().sort_values("doc_id"))
    good = (sample["quality"] == 1).to_numpy(dtype=np.float32)
    if sample.empty:
        return None
    m = fit([t.encode("utf-8", "replace") for t in sample["text"]], good)
    share = np.log(max(good.sum(), 1) / max((1 - good).sum(), 1))
    m.out_shift[0] += np.log(sizes.get(1, 0.5) / sizes.get(0, 0.5)) - share
    return m


def score_quality(documents: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``documents`` with ``quality_score`` from 0 to 1 for the whole text.

    A null text is scored as an empty one; without a model every score is 0.5.
    """
    if model is None:
        return documents.withColumn("quality_score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast([np.array(p) for p in model])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = QualityModel(*shared.value)
        for texts in batches:
            yield pd.Series(probabilities(list(texts), m))

    return documents.withColumn("quality_score", score(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them; the rest is marked as held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = train(documents, labels.filter(~held_out))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.3, 1).otherwise(0).alias("predicted"))
