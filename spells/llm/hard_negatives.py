"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Scores are inner products of whole numbers, so windows of scores are exact.  With
one more component that brings all rows to the same length, a window of scores
becomes a ring of distances around the anchor.  Rows are dealt to the nearest of
several split points (a multiway tree of hyperplanes, after GNAT); each split
point knows the least and greatest distance to the rows of every other one, and
where these ranges miss the ring nothing is searched.  What is left is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spells.llm.staging import staged

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these shares, in per cent, of the positive's.
LOWEST, HIGHEST = 30, 90
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Split points of the upper level at most, and of the level inside a block of rows.
SPLIT_POINTS = 64
INNER_SPLIT_POINTS = 16
ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 5_000
_ANY = 1 << 62


def usable(embeddings: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, v, square): whole-numbered vectors with a label, and their squared length.

    Left out are rows without key, label or vector, with null or non-finite
    components, or of another length than most; of rows that share a key one
    counts, that with the smallest label and vector.
    """
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                             F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"),
                             fine.alias("fine")).filter("id is not null and label is not null and fine and size(v) > 0")
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = (rows.filter(F.size("v") == (size["n"] if size else 0))
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    return rows.withColumn("square", F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))


class Splits:
    """Split points, and for each pair of them the range of distances from the first to the rows of the second."""

    def __init__(self, points: np.ndarray, longest: float):
        self.points, self.longest = points, longest
        self.squares = (points * points).sum(axis=1)
        self.low = np.full((len(points), len(points)), np.inf)
        self.high = np.full((len(points), len(points)), -np.inf)

    def distances(self, v: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """From rows to the split points, with the component that evens out lengths."""
        missing = np.sqrt(np.maximum(self.longest - squares, 0))[:, None] * np.sqrt(np.maximum(self.longest - self.squares, 0))
        return np.sqrt(np.maximum(2 * self.longest - 2 * (v @ self.points.T + missing), 0))

    def include(self, away: np.ndarray, of: np.ndarray) -> None:
        for j in np.unique(of):
            self.low[:, j] = np.minimum(self.low[:, j], away[of == j].min(axis=0))
            self.high[:, j] = np.maximum(self.high[:, j], away[of == j].max(axis=0))

    def reached(self, v: np.ndarray, squares: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each anchor and split point, whether rows there can score from ``least`` to ``most``."""
        length = squares + self.longest
        inner, outer = (np.sqrt(np.maximum(length - 2 * s.astype(float), 0)) for s in (most, least))
        away = np.sqrt(np.maximum(length[:, None] - 2 * (v @ self.points.T), 0))
        slack = 1e-6 * math.sqrt(self.longest) + 1e-6  # distances are rounded
        out = np.repeat(np.isfinite(self.high).any(axis=0)[None], len(v), axis=0)
        for i in range(len(self.points)):
            near = np.maximum(self.low[i] - away[:, i, None], away[:, i, None] - self.high[i])
            out &= (near <= outer[:, None] + slack) & (away[:, i, None] + self.high[i] >= inner[:, None] - slack)
        return out


def search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, same_label: bool, longest: float) -> pd.DataFrame:
    """The best ``k`` of ``rows`` for each query, among those in its window with its own, or another, label."""
    rows = rows.sort_values("id", ignore_index=True)
    v, labels, ids = np.stack(rows["v"]), rows["label"].to_numpy(), rows["id"].to_numpy()
    asked, squares = np.stack(queries["v"]), queries["square"].to_numpy()
    least, most = queries["least"].to_numpy(), queries["most"].to_numpy()
    splits = Splits(v[np.linspace(0, len(v) - 1, min(INNER_SPLIT_POINTS, len(v))).astype(int)], longest)
    away = splits.distances(v, rows["square"].to_numpy())
    group = away.argmin(axis=1)
    splits.include(away, group)
    reached = splits.reached(asked, squares, least, most)
    if longest >= 2 ** 53:  # beyond this doubles skip whole numbers
        v, asked = (np.vectorize(int, otypes=[object])(x) for x in (v, asked))
    found = []
    for j in np.unique(group):
        here = np.flatnonzero(group == j)
        for some in np.array_split(q := np.flatnonzero(reached[:, j]), len(q) // 512 + 1):
            score = asked[some] @ v[here].T
            fits = (labels[here] == queries["label"].to_numpy()[some, None]) == same_label
            fits &= (score >= least[some, None]) & (score <= most[some, None])
            fits &= ids[here] != queries["anchor"].to_numpy()[some, None]
            if len(here) > k:
                kth = np.partition(np.where(fits, score, -np.inf), len(here) - k, axis=1)[:, len(here) - k]
                fits &= score >= kth[:, None]
            at, row = np.nonzero(fits)
            found.append(pd.DataFrame({"at": some[at], "id": ids[here[row]], "score": score[at, row].astype(np.int64)}))
    best = pd.concat(found).sort_values(["at", "score", "id"], ascending=[True, False, True])
    best = best[best.groupby("at").cumcount() < k]
    return pd.DataFrame({"anchor": queries["anchor"].to_numpy()[best["at"]], "positive": queries["positive"].to_numpy()[best["at"]],
                         "id": best["id"], "score": best["score"]})


class Index:
    """Rows dealt to split points, ready to be searched.

    The split points come from a bounded sample; every row is indexed, and the
    ranges of distances cover all rows.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        count, longest = rows.agg(F.count(F.lit(1)), F.max("square")).first()
        self.longest = longest or 0.0
        wanted = min(SPLIT_POINTS, -(-count // ROWS_PER_BLOCK))
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").toPandas()
        self.splits = splits = Splits(np.stack(sample["v"]) if wanted else np.zeros((0, 1)), self.longest)
        if not wanted:
            return

        def deal(batches):
            for b in batches:
                if len(b):
                    away = splits.distances(np.stack(b["v"]), b["square"].to_numpy())
                    yield b.assign(cell=away.argmin(axis=1), away=list(away))

        dealt = staged(rows.mapInPandas(deal, "id long, label string, v array<double>, square double, cell int, away array<double>"),
                       "hard_negatives")
        ranges = (dealt.select("cell", F.posexplode("away").alias("i", "d")).groupBy("i", "cell")
                  .agg(F.min("d"), F.max("d"), F.count(F.lit(1))).collect())
        blocks = [0] * wanted
        for i, cell, low, high, size in ranges:
            splits.low[i, cell], splits.high[i, cell], blocks[cell] = low, high, -(-size // ROWS_PER_BLOCK)
        self.blocks = blocks
        of_cell = F.element_at(F.array(*map(F.lit, blocks)), F.col("cell") + 1)
        self.rows = dealt.drop("away").withColumn("block", F.pmod(F.xxhash64("id"), of_cell).cast("int"))

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The best ``k`` rows of each query (anchor, positive, label, v, square, cell, least, most).

        The anchor's own cell is searched first.  What it gives narrows the
        window, and only cells that can still hold something better follow.
        """
        names = ["anchor", "positive", "label", "v", "square", "cell", "least", "most"]
        queries = staged(queries.select(names), "hard_negatives")
        parts = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
        splits, blocks, longest = self.splits, self.blocks, self.longest

        def elsewhere(batches):
            for b in batches:
                if len(b):
                    reached = splits.reached(np.stack(b["v"]), b["square"].to_numpy(), b["least"].to_numpy(), b["most"].to_numpy())
                    reached[np.arange(len(b)), b["cell"]] = False
                    at, cell = np.nonzero(reached)
                    yield b.iloc[at].assign(cell=cell)

        def one(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            if len(rows) and len(queries):
                return search(rows, queries, k, same_label, longest)
            return pd.DataFrame({"anchor": [], "positive": [], "id": [], "score": []})

        def in_cells(routed: DataFrame) -> DataFrame:
            of_cell = F.element_at(F.array(*map(F.lit, blocks)), F.col("cell") + 1)
            asked = (routed.withColumn("block", F.explode(F.sequence(F.lit(0), of_cell - 1)))
                     .withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts)).cast("int")))
            spread = self.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
            return (spread.groupBy("cell", "block", "part").cogroup(asked.groupBy("cell", "block", "part"))
                    .applyInPandas(one, "anchor long, positive long, id long, score long"))

        top = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        first = staged(in_cells(queries), "hard_negatives")
        reach = (first.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") == k)
                 .select("anchor", "positive", F.col("score").alias("kth")))
        left = (queries.join(reach, ["anchor", "positive"], "left")
                .withColumn("least", F.greatest("least", F.coalesce("kth", "least"))).select(names))
        schema = "anchor long, positive long, label string, v array<double>, square double, cell int, least long, most long"
        found = first.union(in_cells(left.mapInPandas(elsewhere, schema)))
        return found.withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= k)


def mine(embeddings: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
         scale: int = SCALE) -> DataFrame:
    """Hard negatives of each row for which ``is_anchor`` (an expression on ``id``) holds.

    An anchor's positives are its best-scoring other rows of its label.  For
    each, the best-scoring rows of other labels within the window are returned:
    anchor_id, positive_id, rank, negative_id and both scores, ties to the smaller
    key.  Fewer candidates give fewer rows; an empty table gives none.
    """
    index = Index(staged(usable(embeddings, key, vector, label, scale), "hard_negatives"))
    if not len(index.splits.points):
        return embeddings.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = index.rows.filter(is_anchor).select(F.col("id").alias("anchor"), "label", "v", "square", "cell")
    none = F.lit(0).cast("long")
    near = index.best(anchors.select("*", none.alias("positive"), F.lit(-_ANY).alias("least"), F.lit(_ANY).alias("most")),
                      positives, True)
    near = staged(near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "hard_negatives")
    p = "cast(positive_score as decimal(38, 0))"
    windows = near.filter("positive_score >= 0").select(
        "anchor", "positive", F.expr(f"({lowest} * {p} + 99) div 100").alias("least"), F.expr(f"{highest} * {p} div 100").alias("most"))
    found = index.best(anchors.join(windows, "anchor"), negatives, False)
    return (found.join(near, ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
