"""Intermediate results written once to the cluster's shared folder and read back.

A written table cuts the plan's lineage and outlives any executor, so a stage
that several later steps read is computed once and never again after a loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.session import new_run_dir


#: Makes Spark remove a query's shuffle files as soon as the query ends, not when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The folder of each table that was written here.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    What was shuffled for it is removed once it is written, since nothing reads it again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``staged`` wrote and that nothing reads any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def fold_of(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def hashed_sample(df: DataFrame, key: str, strata: str, per_stratum: int, seed: int) -> DataFrame:
    """About ``per_stratum`` rows of each value of ``strata``, the same rows however the table is laid out.

    A row is kept when the hash of its key falls below its stratum's sampling
    rate, so nothing is sorted and one stratum may hold most of the table.  The
    strata are class labels: their sizes, a row each, are sent to all tasks so
    that the texts are not shuffled.
    """
    sizes = df.groupBy(F.col(strata).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (df.join(F.broadcast(sizes), F.col(strata) == F.col("_stratum"))
            .filter(draw * F.col("_size") < per_stratum)
            .drop("_stratum", "_size"))


def text_pieces(texts: list[str], overlap: int, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of ``texts`` in blocks of about ``limit``, with the index of the text that each belongs to.

    Texts are set apart by ``overlap`` zeros.  A text longer than a block goes
    on in the next one, which repeats its last ``overlap`` characters, so every
    run of ``overlap + 1`` characters lies whole in exactly one block.
    """
    gap = "\0" * overlap
    parts: list[str] = []
    owners: list[int] = []
    held = 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return codes, np.repeat(np.array(owners), [len(p) for p in parts])

    for i, text in enumerate(texts):
        start = 0
        while start < len(text):
            piece = text[start:start + limit]
            parts.append(piece + gap)
            owners.append(i)
            held += len(piece) + overlap
            if start + limit >= len(text):
                break
            start += limit - overlap
            if held >= limit:
                yield block()
                parts, owners, held = [], [], 0
        if held >= limit:
            yield block()
            parts, owners, held = [], [], 0
    if parts:
        yield block()


def strings(column: pa.Array) -> list[str]:
    """The column's texts, null as empty."""
    return [t or "" for t in column.to_pylist()]


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
