"""The stored wave table: compaction, upserts and reconciliation with a recompute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.rules import HEAT, SpellRule

STORE_KEYS = ("station", "from_date")


def compact_store(stored: DataFrame, keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """One row per key: latest ``written_at``, then latest ``batch_id``, largest duration, largest maximum.

    A single hash aggregation over a struct whose field order is the tie order,
    so replayed copies collapse map-side before the shuffle.
    """
    cols = [c for c in stored.columns if c not in keys]
    order = ["written_at", "batch_id", "duration_in_days", "max_temperature"]
    rest = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (stored.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols]))


def upsert(stored: DataFrame, fresh: DataFrame, keys: Sequence[str] = STORE_KEYS,
           value_columns: Sequence[str] | None = None) -> DataFrame:
    """Fresh rows replace stored rows with the same key; stored rows without a fresh match stay.

    ``source`` says which side each row came from.  An anti join plus a union:
    both sides are shuffled once on the keys, whatever their sizes.
    """
    value_columns = list(value_columns) if value_columns is not None else [c for c in fresh.columns if c not in keys]
    cols = [*keys, *value_columns]
    kept = stored.select(*cols).join(fresh.select(*keys), list(keys), "left_anti")
    return (fresh.select(*cols, F.lit("fresh").alias("source"))
            .unionByName(kept.withColumn("source", F.lit("stored"))))


def diff(stored: DataFrame, fresh: DataFrame, rule: SpellRule = HEAT,
         keys: Sequence[str] = STORE_KEYS) -> DataFrame:
    """Status of every key in either table: 'new', 'withdrawn', 'same' or 'changed'."""
    values = ["to_date", "duration_in_days", rule.severe_name, rule.peak_name]
    s = stored.select(*keys, *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("_s"))
    f = fresh.select(*keys, *[F.col(c).alias(f"f_{c}") for c in values], F.lit(True).alias("_f"))
    j = s.join(f, list(keys), "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (F.when(F.col("_s").isNull(), F.lit("new"))
              .when(F.col("_f").isNull(), F.lit("withdrawn"))
              .when(same, F.lit("same"))
              .otherwise(F.lit("changed")))
    return j.select(*keys, status.alias("status"), F.col("s_to_date").alias("stored_to_date"),
                    F.col("f_to_date").alias("fresh_to_date"))
