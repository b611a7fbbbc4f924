"""Embedding rows as the similarity operators need them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v, norm, same): vectors in double precision, and a 128-bit fingerprint that exact copies share.

    Left out are null and zero vectors, those with null or non-finite parts,
    and any whose length differs from the table's most frequent one.
    """
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(F.col(key).cast("long").alias("id"), v.alias("v")).filter(
        F.col("v").isNotNull() & (F.size("v") > 0) & ~F.coalesce(bad, F.lit(True)))
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("v") == (size["n"] if size else 0))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return (rows.withColumn("norm", norm).filter("norm > 0")
            .withColumn("same", F.struct(F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), F.col("v")).alias("h2"))))
