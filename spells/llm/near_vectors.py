"""Near duplicates among embeddings by iterative quantisation and hash tables.

Rotations learned on a bounded sample turn every vector into a few balanced
binary codes.  The codes are cut into substrings, each the key of one table, and
vectors that share a key are compared by cosine on the original vectors, a block
of rows at a time.  Keys lengthen with the table, so that buckets keep their
size, and there are as many tables as it takes to miss less than one pair in a
thousand at the threshold, judged by the angle that such a pair has once the
mean is taken off.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.components import connected_components
from spells.llm.staging import staged
from spells.llm.vectors import usable
from spells.session import read_table

COSINE = 0.9
SAMPLE_ROWS = 20_000
BITS = 64
#: Share of the pairs at the threshold that may meet in no table.
MISSED = 1e-3
#: Shortest and longest keys, and the most tables; if they do not suffice, one table compares every pair.
WIDTHS, MOST_TABLES = range(4, 25), 64
#: Comparisons that take as long as bringing one more row to its bucket.
ENTRY_COST = 4000
#: Buckets with more rows are split, and each two of their parts compared by themselves.
PART_ROWS = 8192
#: Comparisons made at once, and how far single precision may err in them.
BLOCK, SLACK = 1 << 20, 1e-5


def search_plan(unit: np.ndarray, count: int, cosine: float) -> tuple[int, int]:
    """Bits of a key and number of tables for ``count`` vectors, of which ``unit`` is a sample; (0, 1) compares all pairs.

    Taking off the mean leaves a pair's distance as it is but shortens both
    vectors, which widens their angle; short ones among the sample decide.
    """
    left = np.quantile(((unit - unit.mean(axis=0)) ** 2).sum(axis=1), 0.05)
    same = 1 - math.acos(max(-1.0, min(1 - (1 - cosine) / max(left, 1e-9), cosine))) / math.pi
    tables = {w: math.ceil(math.log(MISSED) / math.log1p(-max(same, 1e-3) ** w)) for w in WIDTHS}
    fit = [w for w in WIDTHS if tables[w] < min(2 ** w, MOST_TABLES + 1)]
    if not fit:
        return 0, 1
    width = min(fit, key=lambda w: tables[w] * (count / 2 ** w + ENTRY_COST))
    return width, tables[width]


def learn_rotation(vectors: np.ndarray, bits: int = BITS, rounds: int = 30, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection: principal directions, rotated so that signs lose the least of the values.

    Vectors with fewer dimensions than ``bits`` are first spread over more by random directions.
    Seeds other than 1 start from random directions alone, so that codes err independently.
    """
    draw = np.random.default_rng(seed)
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    top = directions[:, ::-1][:, :bits if seed == 1 else 0]
    if top.shape[1] < bits:
        top = np.hstack([top, draw.normal(0, vectors.shape[1] ** -0.5, (vectors.shape[1], bits - top.shape[1]))])
    values = centred @ top
    rotation = np.linalg.qr(draw.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(values @ rotation).T @ values)
        rotation = (left @ right).T
    return mean, top @ rotation


def with_keys(vectors: DataFrame, cosine: float = COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``vectors`` (v, norm, same) with ``keys``, the bucket that each vector has in every table."""
    count = vectors.count()
    share = F.pmod(F.col("same.h1"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_rows / max(count, 1)))
    sample = vectors.filter(share).select("v", "norm").limit(2 * sample_rows).toPandas()
    width, tables = 0, 1
    if len(sample):
        unit = np.stack(sample["v"]) / sample["norm"].to_numpy()[:, None]
        width, tables = search_plan(unit, count, cosine)
    if not width:
        return vectors.withColumn("keys", F.array(F.lit(0)))
    a_code = BITS // width
    turns = [learn_rotation(unit, seed=n + 1) for n in range(math.ceil(tables / a_code))]
    projection = np.hstack([p[:, :a_code * width] for _, p in turns])[:, :tables * width]
    shared = vectors.sparkSession.sparkContext.broadcast((turns[0][0], projection))

    @F.pandas_udf("array<int>")
    def keys(v: pd.Series, norm: pd.Series) -> pd.Series:
        mean, projection = shared.value
        signs = (np.stack(v) / norm.to_numpy()[:, None] - mean) @ projection > 0
        return pd.Series(list((signs.reshape(len(v), tables, width) @ (1 << np.arange(width))).astype(np.int32)))

    return vectors.withColumn("keys", keys("v", "norm"))


def join_roots(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``root``, the first row of every row's component, once the rows ``x`` are linked with the rows ``y``."""
    while True:
        x, y = root[x], root[y]
        apart = x != y
        if not apart.any():
            return root
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links within a bucket, or between two parts of one: per linked row their number, copies included, and its component.

    A pair that shares the bucket of an earlier table was counted there.
    """
    slot, one, two = (rows[c][0].as_py() for c in ("slot", "one", "two"))
    ids, norm, copies, part = (rows[c].to_numpy() for c in ("id", "norm", "copies", "part"))
    v, keys = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1) for c in ("v", "keys"))
    v = v.astype(np.float64)
    unit = (v / norm[:, None]).astype(np.float32)
    a, b = np.flatnonzero(part == one), np.flatnonzero(part == two)
    across, v, keys = unit[b].T, v.T.copy(), keys.T.copy()
    n, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    step = max(1, BLOCK // max(len(b), 1))
    for start in range(0, len(a), step):
        some = a[start:start + step]
        near = unit[some] @ across
        x, y = np.nonzero(near >= cosine - SLACK)
        near = near[x, y]
        x, y = some[x], b[y]
        linked = (x < y) if one == two else np.ones(len(x), dtype=bool)
        for earlier in keys[:slot]:
            linked &= earlier[x] != earlier[y]
        x, y, near = x[linked], y[linked], near[linked]
        unsure = np.flatnonzero(near < cosine + SLACK)
        dot = np.zeros(len(unsure))
        for values in v:
            dot += values[x[unsure]] * values[y[unsure]]
        linked = np.ones(len(x), dtype=bool)
        linked[unsure] = dot / (norm[x[unsure]] * norm[y[unsure]]) >= cosine
        x, y = x[linked], y[linked]
        np.add.at(n, x, copies[y])
        np.add.at(n, y, copies[x])
        root = join_roots(root, x, y)
    found = np.flatnonzero(n)
    return pa.table({"id": ids[found], "n": n[found], "root": ids[root[found]]})


def bucket_links(keyed: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(id, n, root): links found in each bucket by ``compare``, at most one row per vector, table and part of a bucket."""
    sizes = keyed.select(F.posexplode("keys").alias("slot", "key")).groupBy("slot", "key").count()
    large = staged(sizes.filter(F.col("count") > PART_ROWS)
                   .select("slot", "key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")), "near-vectors")
    parts = F.coalesce("parts", F.lit(1))
    entries = (keyed.select("*", F.posexplode("keys").alias("slot", "key")).join(large, ["slot", "key"], "left")
               .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
               .drop("parts", "other"))
    return (entries.groupBy("slot", "key", "one", "two")
            .applyInArrow(lambda rows: compare(rows, cosine), "id long, n long, root long"))


def link(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``key``, n_links, component_id and kept.

    Exact copies are linked through the one with the smallest id and counted,
    not paired.  Unusable vectors are alone in their component.  Every row gives
    one row; rows that repeat an id are one vector, that with the smallest
    fingerprint.
    """
    vectors = usable(embeddings, key, vector)
    members = vectors.groupBy("id").agg(F.min("same").alias("same"))
    groups = staged(members.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "near-vectors")
    first = vectors.join(groups, ["id", "same"]).dropDuplicates(["id"])
    keyed = with_keys(first, cosine).withColumn("v", F.col("v").cast(embeddings.schema[vector].dataType))
    links = staged(bucket_links(staged(keyed.drop("same"), "near-vectors"), cosine), "near-vectors")
    partners = links.groupBy("id").agg(F.sum("n").alias("n"))
    joined = links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    found = (groups.join(partners, "id", "left")
             .join(connected_components(joined).withColumnRenamed("node", "id"), "id", "left")
             .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    members = members.join(found, "same").drop("same")
    out = embeddings.select(F.col(key)).join(members.withColumnRenamed("id", key), key, "left")
    component = F.coalesce("component_id", F.col(key).cast("long"))
    return out.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (component == F.col(key)).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components over all embeddings at cosine 0.9 or more."""
    return link(read_table(spark, data_dir, "embeddings"))
