"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the 1- to 3-grams of a bounded sample of labelled documents;
the resulting log-probability matrix (buckets x languages, a fixed size per
language) is broadcast, and every document is scored over its whole text with
numpy lookups inside the scan's own partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import fold_of, hashed_sample, strings, text_pieces
from spells.session import read_table

UNDETERMINED = "und"
BUCKET_BITS = 16
N_GRAMS = (1, 2, 3)
DOCUMENTS_PER_LANGUAGE = 3000

_SPACE = 32
_letters: list[np.ndarray] = []


def _letters_only(codes: np.ndarray) -> np.ndarray:
    """Every code point that is no letter becomes a space; letters beyond the basic plane stay."""
    if not _letters:
        _letters.append(np.array([i if chr(i).isalpha() else _SPACE for i in range(1 << 16)], dtype=np.uint32))
    return np.where(codes < (1 << 16), _letters[0][np.minimum(codes, (1 << 16) - 1)], codes)


def n_gram_buckets(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hash buckets of the letter n-grams; grams without a letter are skipped."""
    letters = _letters_only(codes).astype(np.uint64)
    for n in N_GRAMS:
        size = len(letters) - n + 1
        if size <= 0:
            continue
        mixed = np.full(size, n, dtype=np.uint64)
        some = np.zeros(size, dtype=bool)
        for j in range(n):
            part = letters[j:j + size]
            mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            some |= part != _SPACE
        at = np.flatnonzero(some)
        yield at, (mixed[at] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class LanguageModel(NamedTuple):
    """Languages in name order with their log priors and the log probability of every bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


def posteriors(texts: list[str], log_prior: np.ndarray, log_probability: np.ndarray) -> np.ndarray:
    """Posterior probability of every language for each text."""
    total = np.tile(log_prior, (len(texts), 1))
    for codes, owner in text_pieces([t.lower() for t in texts], max(N_GRAMS) - 1):
        for at, bucket in n_gram_buckets(codes):
            if len(at):
                of = owner[at]
                first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
                total[of[first]] += np.add.reduceat(log_probability[bucket], first, axis=0, dtype=np.float64)
    total -= total.max(axis=1, keepdims=True)
    chance = np.exp(total)
    return chance / chance.sum(axis=1, keepdims=True)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = DOCUMENTS_PER_LANGUAGE, smoothing: float = 0.5) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of every language; None when no row has both text and language."""
    known = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sample = hashed_sample(known, "key", "lang", per_language, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array([t.lower() for t in strings(batch.column("text"))], dtype=object)
            for one in sorted(set(langs)):
                seen = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
                for codes, _ in text_pieces(list(texts[langs == one]), max(N_GRAMS) - 1):
                    for _, bucket in n_gram_buckets(codes):
                        seen += np.bincount(bucket, minlength=len(seen))
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([one] * len(at), pa.string()),
                                                  "bucket": at, "n": seen[at]})

    counts = (sample.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    seen = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    seen[counts["bucket"], counts["lang"].map(languages.index)] += counts["n"]
    sizes = dict(known.groupBy("lang").count().toPandas().itertuples(index=False))
    prior = np.array([sizes[x] for x in languages], dtype=np.float64)
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(seen / seen.sum(axis=0)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and its probability ``lang_score`` from the whole text.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text when there is no model.  Columns of those names are replaced.
    """
    kept = documents.drop("lang_pred", "lang_score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, log_prior, log_probability = shared.value
        chance = posteriors(texts.tolist(), log_prior, log_probability)
        best = chance.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(languages, dtype=object)[best],
                             "lang_score": chance[np.arange(len(best)), best]})

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = kept.withColumn("_found", predict(F.when(lettered, F.col(text)).otherwise("")))
    return (found.withColumns({"lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNDETERMINED),
                               "lang_score": F.when(lettered, F.col("_found.lang_score")).otherwise(0.0)})
            .drop("_found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them; the rest is marked as held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = train(documents.filter(~held_out))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def keep_identified(documents: DataFrame, min_score: float = 0.5, key: str = "doc_id") -> DataFrame:
    """Documents whose text is in a recognised language; those undetermined or below ``min_score`` go."""
    model = train(documents, key)
    told = identify(documents, model)
    return told.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)).select(documents.columns)
