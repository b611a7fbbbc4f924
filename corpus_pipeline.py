"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents that it keeps, in their own columns; the last returns
where each piece of a document lies in the training sequences.  The first step
numbers the rows in ``row_id``, by which all others tell them apart, since a
``doc_id`` may be missing or occur more than once.  Every step's
result is written to the shared folder, so a lost executor or a restart never
repeats the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm import language, mixing, near_texts, packing, passages
from spells.llm.staging import staged
from spells.session import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that is recognised; texts without letters and undecided ones go."""
    return language.keep_identified(docs.withColumn("row_id", F.monotonically_increasing_id()), key="row_id")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents one row: that with the smallest ``doc_id``, if any has one."""
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = (near_texts.components(docs, "row_id").join(docs.select("row_id", "doc_id"), "row_id")
             .groupBy("component_id").agg(F.min(rank).alias("first")).select("first.row_id"))
    return docs.join(first, "row_id", "left_semi")


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that occur more than once."""
    # words go as a whole, so what is left is valid text
    left = passages.without_repeats(docs, "row_id", in_words=True).select("row_id", F.col("kept").cast("string").alias("text"), "n_removed")
    changed = left.filter("n_removed > 0").withColumnRenamed("text", "_rest").drop("n_removed")
    text = F.coalesce("_rest", "text")
    return (docs.join(changed, "row_id", "left")
            .withColumn("n_chars", F.when(F.col("_rest").isNull(), F.col("n_chars")).otherwise(F.length("_rest")))
            .withColumn("text", text).select(docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and forms of text reach their target shares of tokens."""
    # drawn by what the row holds, so the draw is the same however the table is laid out
    return mixing.mix(docs.withColumn("_content", F.xxhash64("doc_id", "text")), "_content").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = staged(packing.token_pieces(docs, packing.default_vocabulary(), "row_id"), "packing")
    return packing.pack(pieces).withColumnRenamed("doc_id", "row_id").join(docs.select("row_id", "doc_id"), "row_id")


STAGES = [
    ("language_id", identified),
    ("ngram_jaccard_join", one_of_each),
    ("suffix_array_dedup", without_passages),
    ("source_mixing", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
