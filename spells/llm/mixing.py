"""Mixing sources to target weights by iterative proportional fitting, with DataFrame operations only.

Documents are summed into cells of source, language and topic.  The tokens to
keep in each cell are raked to one dimension's target shares after the other,
never beyond what the cell has, until all three hold.  A cell's kept share is
then the probability with which each of its documents is drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import staged
from spells.session import read_table

DIMENSIONS = ("source", "lang", "topic")
KEPT_SHARE = 0.5
#: Exponent on a value's own share when no target is given: below 1 it lifts small sources over large ones.
TEMPERATURE = 0.7
#: Share of all kept tokens by which a value may miss its target; fitting also ends when a round gains less than a tenth of it.
TOLERANCE = 0.005
NO_VALUE = "(none)"


def text_form(text: Column) -> Column:
    """A coarse topic read from the text's form: table, shouting, note (under 100 words) or prose."""
    bars = F.length(text) - F.length(F.translate(text, "|", ""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (F.when(text.isNull() | (text == ""), NO_VALUE)
            .when(bars * 50 > F.length(text), "table")
            .when(capitals * 2 > F.length(text), "shouting")
            .when(F.length(text) < 600, "note")
            .otherwise("prose"))


def in_cells(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``_tokens`` (words) and one ``_cell_*`` column per dimension, null as its own value.

    A table without a ``topic`` column gets the text's form as its topic.
    """
    topic = F.col("topic") if "topic" in documents.columns else text_form(F.col(text))
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    return documents.withColumns(
        {"_tokens": F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("double")}
        | {f"_cell_{d}": F.coalesce(v.cast("string"), F.lit(NO_VALUE)) for d, v in values.items()})


def tempered_targets(cells: DataFrame, temperature: float = TEMPERATURE) -> dict[str, DataFrame]:
    """Target shares per dimension: every value's token share raised to ``temperature``, made to add up to 1."""
    targets = {}
    for d in DIMENSIONS:
        lifted = cells.groupBy(F.col(f"_cell_{d}").alias("value")).agg(F.pow(F.sum("_tokens"), F.lit(temperature)).alias("lifted"))
        total = lifted.agg(F.sum("lifted")).first()[0] or 1.0
        targets[d] = lifted.select("value", (F.col("lifted") / total).alias("share"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float = KEPT_SHARE) -> DataFrame:
    """``cells`` with ``_probability``, the share of each cell's tokens to keep.

    Values that a target does not list are left out.  Targets that the cells
    cannot meet together are met as far as the tokens go.
    """
    total = cells.agg(F.sum("_tokens")).first()[0]
    budget = (total or 0.0) * kept_share
    now = cells.withColumn("_kept", F.col("_tokens"))
    for d in DIMENSIONS:
        now = now.join(targets[d].select(F.col("value").alias(f"_cell_{d}"), F.col("share").alias(f"_share_{d}")),
                       f"_cell_{d}", "left").fillna(0.0, [f"_share_{d}"])
    furthest = float("inf")
    while True:
        for d in DIMENSIONS:
            sums = now.groupBy(f"_cell_{d}").agg(F.sum("_kept").alias("_sum"))
            factor = F.when(F.col("_sum") > 0, F.col(f"_share_{d}") * budget / F.col("_sum")).otherwise(0.0)
            now = now.join(sums, f"_cell_{d}").withColumn("_kept", F.col("_kept") * factor).drop("_sum")
        now = staged(now.withColumn("_kept", F.least("_kept", "_tokens")), "mixing")
        off = [now.groupBy(f"_cell_{d}").agg(F.abs(F.sum("_kept") - F.first(f"_share_{d}") * budget).alias("off"))
               for d in DIMENSIONS]
        before, furthest = furthest, off[0].union(off[1]).union(off[2]).agg(F.max("off")).first()[0] or 0.0
        if furthest <= TOLERANCE * budget or before - furthest <= TOLERANCE / 10 * budget:
            break
    return now.select(*[f"_cell_{d}" for d in DIMENSIONS],
                      F.when(F.col("_tokens") > 0, F.col("_kept") / F.col("_tokens")).otherwise(0.0).alias("_probability"))


def mix(documents: DataFrame, key: str = "doc_id", targets: dict[str, DataFrame] | None = None,
        kept_share: float = KEPT_SHARE, seed: int = 17) -> DataFrame:
    """The drawn documents with their cell, tokens and ``_probability``.

    ``targets`` maps source, lang and topic to (value, share) rows and defaults
    to tempered shares.  The draw depends on the key and seed alone, so a rerun
    keeps the same rows.  Documents without any word carry no tokens to mix and
    are kept with the probability of their cell.
    """
    placed = in_cells(documents)
    cells = staged(placed.groupBy(*[f"_cell_{d}" for d in DIMENSIONS]).agg(F.sum("_tokens").alias("_tokens")), "mixing")
    rates = rake(cells, targets or tempered_targets(cells), kept_share)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return placed.join(rates, [f"_cell_{d}" for d in DIMENSIONS]).filter(draw < F.col("_probability"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that half the tokens stay, with small sources, languages and topics lifted."""
    drawn = mix(read_table(spark, data_dir, "documents"))
    return drawn.select("doc_id", F.col("_cell_source").alias("source"), F.col("_cell_lang").alias("lang"),
                        F.col("_cell_topic").alias("topic"), F.col("_tokens").cast("long").alias("n_tokens"),
                        F.col("_probability").alias("probability"))
