"""Approximate nearest neighbours by few stable projections and a kd-tree.

Vectors of unit length are projected on a few random normal directions.  A
neighbour at distance r has a squared projected distance of r² times a
chi-square variable, so once the next projected neighbours lie beyond the
chi-square bound of the k-th distance found so far, the search can stop with a
known chance of missing one.  A kd-tree over the projections deals the vectors
into cells; a query searches its own cell first, which bounds its k-th
distance, and then only the cells that this bound still reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spells.llm.staging import staged
from spells.llm.vectors import usable
from spells.session import read_table

PROJECTIONS = 8
NEIGHBOURS = 5
#: Chance that a true neighbour lies within the searched projected distance.
CONFIDENCE = 0.99
ROWS_PER_CELL = 20_000
QUERIES_PER_BLOCK = 1_000
LEAF = 128
SAMPLE_ROWS = 50_000


def chi_square_bound(confidence: float, degrees: int) -> float:
    """Value that a chi-square variable of an even number of degrees stays below with the given probability."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (low, x) if 1 - beyond > confidence else (x, high)
    return high


def split_tree(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """A complete kd-tree as (dimension, threshold) per inner node, heap order, each split at the median of the widest dimension."""
    nodes: list[tuple[int, float]] = []
    level = [points]
    while len(level) < leaves:
        below = []
        for part in level:
            dim = int(part.std(axis=0).argmax()) if len(part) else 0
            at = float(np.median(part[:, dim])) if len(part) else 0.0
            nodes.append((dim, at))
            below += [part[part[:, dim] <= at], part[part[:, dim] > at]]
        level = below
    return nodes


def leaf_of(points: np.ndarray, nodes: list[tuple[int, float]]) -> np.ndarray:
    """Leaf number of every point."""
    at = np.zeros(len(points), dtype=np.int64)
    if nodes:
        dims, cuts = np.array([n[0] for n in nodes]), np.array([n[1] for n in nodes])
        for _ in range((len(nodes) + 1).bit_length() - 1):
            at = 2 * at + 1 + (points[np.arange(len(points)), dims[at]] > cuts[at])
    return at - len(nodes)


def leaf_boxes(nodes: list[tuple[int, float]], degrees: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corner of every leaf's region."""
    boxes = [(np.full(degrees, -np.inf), np.full(degrees, np.inf))]
    for dim, cut in nodes:
        low, high = boxes.pop(0)
        left, right = high.copy(), low.copy()
        left[dim], right[dim] = cut, cut
        boxes += [(low, left), (right, high)]
    return np.stack([b[0] for b in boxes]), np.stack([b[1] for b in boxes])


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    off = np.maximum(np.maximum(low - point, point - high), 0)
    return (off * off).sum(axis=1)


def search(data: pd.DataFrame, queries: pd.DataFrame, k: int, bound: float) -> Iterator[tuple]:
    """The best ``k`` rows of ``data`` for each query as (query key, id, score), unless its known distance rules them out."""
    vectors, projected = np.stack(data["v"]), np.stack(data["p"])
    norms, ids = data["norm"].to_numpy(), data["id"].to_numpy()
    nodes = split_tree(projected, 1 << max(0, (len(data) // LEAF).bit_length() - 1))
    leaf = leaf_of(projected, nodes)
    order = np.argsort(leaf, kind="stable")
    vectors, projected, norms, ids = vectors[order], projected[order], norms[order], ids[order]
    edges = np.r_[np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0]), len(order)]
    low = np.minimum.reduceat(projected, edges[:-1])
    high = np.maximum.reduceat(projected, edges[:-1])
    for key, v, p, norm, reach in zip(queries["key"], queries["v"], queries["p"], queries["norm"], queries["reach"]):
        away = box_distance(p, low, high)
        nearest = np.argsort(away, kind="stable")
        found_score, found_id = np.empty(0), np.empty(0, dtype=np.int64)
        at, step = 0, 4
        while at < len(nearest) and away[nearest[at]] <= bound * reach:
            rows = np.concatenate([np.arange(edges[i], edges[i + 1]) for i in nearest[at:at + step]])
            score = (vectors[rows] * v).sum(axis=1) / (norms[rows] * norm)
            found_score, found_id = np.r_[found_score, score], np.r_[found_id, ids[rows]]
            best = np.lexsort((found_id, -found_score))[:k]
            found_score, found_id = found_score[best], found_id[best]
            if len(best) == k:  # a hair more, so that equal distances are not cut by rounding
                reach = min(reach, 2 - 2 * found_score[-1] + 1e-9)
            at, step = at + step, step * 2
        yield from ((key, int(i), float(s)) for i, s in zip(found_id, found_score))


def nearest(embeddings: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
            confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` rows nearest by cosine to each row for which ``is_query`` holds, itself left out.

    Returns query_id, rank, ``key`` and score, ties to the smaller key.  Of
    exact copies only the ``k + 1`` with the smallest keys are searched, since
    no others can be among the nearest, and queries that are copies are
    searched once.  Fewer candidates give fewer rows; unusable vectors give none.
    A row that occurs twice takes part once; an id with several different
    vectors takes part with each.
    """
    spark = embeddings.sparkSession
    rows = usable(embeddings, key, vector)
    first = rows.limit(1).collect()
    if not first:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    directions = np.random.default_rng(11).normal(size=(len(first[0]["v"]), PROJECTIONS))
    bound = chi_square_bound(confidence, PROJECTIONS)

    @F.pandas_udf("array<double>")
    def project(v: pd.Series, norm: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(v) @ directions / norm.to_numpy()[:, None]))

    of_copies = Window.partitionBy("same").orderBy("id")
    repeated = F.coalesce(F.lag("id").over(of_copies) == F.col("id"), F.lit(False))
    indexed = (rows.withColumns({"nth": F.dense_rank().over(of_copies), "repeated": repeated})
               .filter((F.col("nth") <= k + 1) & ~F.col("repeated")).drop("repeated"))
    indexed = staged(indexed.withColumn("p", project("v", "norm")), "neighbours")
    count = indexed.count()
    share = min(1.0, SAMPLE_ROWS / count)
    sample = indexed.filter(F.pmod("same.h1", F.lit(1 << 30)) < int(share * (1 << 30))).select("p").limit(2 * SAMPLE_ROWS).toPandas()
    cells = 1 << max(0, math.ceil(math.log2(count / ROWS_PER_CELL)))
    nodes = split_tree(np.stack(sample["p"]) if len(sample) else np.zeros((0, PROJECTIONS)), cells)
    low, high = leaf_boxes(nodes, PROJECTIONS)

    @F.pandas_udf("long")
    def own_cell(p: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(np.stack(p), nodes))

    @F.pandas_udf("array<long>")
    def other_cells(p: pd.Series, cell: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series([[int(c) for c in np.flatnonzero(box_distance(x, low, high) <= bound * r) if c != own]
                          for x, own, r in zip(p, cell, reach)])

    data = indexed.withColumn("cell", own_cell("p"))
    asked = rows.filter(is_query).select("id", "same").distinct()
    # the first of each group of copies stands for all queries of the group
    queries = staged(data.filter("nth = 1").join(asked.select("same").distinct(), "same")
                     .select(F.col("id").alias("key"), "same", "v", "norm", "p", "cell"), "neighbours")

    def search_cells(routed: DataFrame) -> DataFrame:
        """Search each query in its ``cell``; a cell with many queries is searched by several tasks."""
        blocks = routed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_BLOCK).cast("long").alias("blocks"))
        spread = data.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        dealt = routed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))

        def one(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            found = search(data, queries, k + 1, bound) if len(data) and len(queries) else []
            return pd.DataFrame(found, columns=["key", "id", "score"])

        return (spread.select("cell", "block", "id", "v", "norm", "p").groupBy("cell", "block")
                .cogroup(dealt.select("cell", "block", "key", "v", "norm", "p", "reach").groupBy("cell", "block"))
                .applyInPandas(one, "key long, id long, score double"))

    at_home = staged(search_cells(queries.withColumn("reach", F.lit(float("inf")))), "neighbours")
    worst = at_home.groupBy("key").agg(F.when(F.count(F.lit(1)) > k, 2 - 2 * F.min("score") + 1e-9)
                                       .otherwise(float("inf")).alias("reach"))
    away = (queries.join(worst, "key").withColumn("cell", F.explode(other_cells("p", "cell", "reach"))))
    found = at_home.union(search_cells(away))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    of_query = asked.withColumnRenamed("id", "query_id").join(queries.select("same", "key"), "same").select("query_id", "key")
    top = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    short = found.withColumn("nth", F.row_number().over(top)).filter(F.col("nth") <= k + 1)
    return (of_query.join(short, "key").filter("query_id <> id").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
