"""Toxicity scoring that reads through disguised spelling.

Disguised words (``1d10t``, ``s t u p i d``, ``looooser``) are treated as the
output of a noisy channel: every observed character may stand for itself, for
a letter that it resembles, for a repeat or for a mere separator.  A Viterbi
search over that lattice under a character trigram model of the corpus gives
the likeliest plain spelling.  Letters set apart by spaces lose their word
borders that way; the likeliest split into words of the labelled documents
brings them back.  The restored text is then scored by the marks
(words and word beginnings) that labelled toxic documents have in excess.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import fold_of, staged, strings, text_pieces
from spells.session import read_table

#: Letters that a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = " .-_*~'"
#: Log-probabilities of the channel.
KEEP, SWAP, DROP, STAY = math.log(0.9), math.log(0.3), math.log(0.5), math.log(1e-4)
#: Decoded words up to this length are remembered; longer ones are seldom met twice.
REMEMBERED_LENGTH = 40
#: What each letter of an unknown word costs when letters that were set apart are split into words.
UNKNOWN_LETTER = 2.5
#: Marks that a task counts before it hands them on.
MARKS_HELD = 500_000
PREFIXES = (4, 5)

#: Character classes of the trigram model: 0 word boundary, 1-26 letters without accents, 27 other letters, 28 the rest.
CLASSES = 29
_triples = [c * 3 for c in "abcdefghijklmnopqrstuvwxyzäöüßéèàçáíóúñ"]
_spaced = re.compile(r"(?<![^\s])[^\W_](?:[ .\-_*~][^\W_@$!|+]|[ .\-_*~][@$!|+]){2,}(?![^\s.,;:!?])")
_joined = re.compile(r"[^\W_](?:[.\-_*~]+[^\W_]){3,}")
_edges = "\"'.,;:!?()[]{}<>|*#%&$+-_=~/\\`«»“”„’"
_letter = re.compile(r"[^\W\d_]")
_swapped_start = re.compile(r"[@$!|+][^\W\d_]")
_repeat = re.compile(r"([^\W\d_])\1\1")


def char_class(char: str) -> int:
    """Class of a lower-case character in the trigram model."""
    if char.isspace():
        return 0
    base = unicodedata.normalize("NFD", char)[0]
    if "a" <= base <= "z":
        return ord(base) - 96
    return 27 if char.isalpha() else 28


def trigram_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of a character class after the two before it, counted over every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array([0] + [char_class(chr(i).lower()[0]) for i in range(1, 0x3000)], dtype=np.int64)
        seen = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for codes, _ in text_pieces(strings(batch.column(0)), 2):
                c = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 27)
                seen += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"gram": at, "n": seen[at]})

    counts = (documents.select(text).mapInArrow(count, "gram long, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    seen = np.full(CLASSES ** 3, 0.1)
    seen[counts["gram"].to_numpy(dtype=np.int64)] += counts["n"].to_numpy(dtype=np.float64)
    seen = seen.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(seen / seen.sum(axis=2, keepdims=True)).astype(np.float32)


def readings_of(observed: str) -> list[list[tuple[str, float]]]:
    """The lattice: for each run of one character, the letters it may stand for with their channel cost."""
    lattice = []
    for char, run in groupby(observed):
        n = len(list(run))
        letters = LOOKALIKES.get(char, "")
        if char.isalpha():
            options = [(char, KEEP), (char * 2, KEEP)] if n > 2 else [(char * n, KEEP)]
        elif char in SEPARATORS:
            options = [("", DROP), (" " if char == " " else char, STAY)]
        else:
            options = [(x * min(n, k), SWAP) for x in letters for k in ((1, 2) if n > 1 else (1,))] + [(char * n, STAY)]
        lattice.append(options)
    return lattice


def decode(observed: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word."""
    # each spelling is its last letters and the spelling before them, so long runs are not copied at every step
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in readings_of(observed):
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, so_far) in best.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = char_class(letter)
                    total += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in ahead or total > ahead[x, y][0]:
                    ahead[x, y] = (total, (letters, so_far))
        best = ahead
    (a, b), (_, spelling) = max(best.items(), key=lambda end: end[1][0] + float(model[end[0][0], end[0][1], 0]))
    parts = []
    while spelling:
        letters, spelling = spelling
        parts.append(letters)
    return "".join(reversed(parts))


def split_words(letters: str, vocabulary: dict[str, float], unknown: float, longest: int) -> list[str]:
    """The likeliest words of up to ``longest`` letters that ``letters`` are made of.

    ``vocabulary`` has log-probabilities; a word outside it has ``unknown``, less for every letter.
    """
    best, begins = [0.0], [0]
    for end in range(1, len(letters) + 1):
        score, begin = max((best[i] + vocabulary.get(letters[i:end], unknown - UNKNOWN_LETTER * (end - i)), i)
                           for i in range(max(0, end - longest), end))
        best.append(score)
        begins.append(begin)
    words, end = [], len(letters)
    while end:
        words.append(letters[begins[end]:end])
        end = begins[end]
    return words[::-1]


class Restorer:
    """Restores texts under one trigram model and vocabulary, remembering the words that it has decoded."""

    def __init__(self, model: np.ndarray, vocabulary: dict[str, float] | None = None):
        self.model, self.vocabulary = model, vocabulary or {}
        self.unknown, self.longest = min(self.vocabulary.values(), default=0.0), max(map(len, self.vocabulary), default=0)
        self.remembered = lru_cache(maxsize=200_000)(lambda word: decode(word, model))

    def run(self, spaced: str) -> str:
        """Words of a run of letters set apart, however long."""
        letters = decode(spaced, self.model)
        if not self.vocabulary:
            return letters
        return " ".join(word for part in letters.split()
                        for word in split_words(part, self.vocabulary, self.unknown, self.longest))

    def word(self, word: str) -> str:
        """Plain form of a lower-case word, without punctuation at its edges; several words if its letters were set apart."""
        core = word.strip(_edges)
        if _swapped_start.match(word):  # $tupid
            core = word.rstrip(_edges)
        if not _letter.search(core) or core.isalpha() and not _repeat.search(core):
            return core
        if _joined.fullmatch(core):  # s.t.u.p.i.d
            return self.run(core)
        return (self.remembered(core) if len(core) <= REMEMBERED_LENGTH else decode(core, self.model)).strip(_edges)

    def words(self, text: str) -> list[str]:
        """Lower-case words of the text in order; letters set apart by spaces are joined to words."""
        text = text.lower()
        words = text.split()
        if b"\1\1\1" in bytes([n if n < 256 else 255 for n in map(len, words)]):
            words = _spaced.sub(lambda m: self.run(m[0]), " ".join(words)).split()
        return words

    def distinct(self, text: str) -> set[str]:
        """The distinct words of the restored text."""
        words = set(self.words(text))
        odd = {w for w in words if not w.isalpha()}
        lower = text.lower()
        if any(three in lower for three in _triples):
            odd |= {w for w in words if _repeat.search(w)}
        return (words - odd).union(*(self.word(w).split() for w in odd))

    def text(self, text: str) -> str:
        """The restored text: lower case, one space between words."""
        return " ".join(map(self.word, self.words(text)))


def marks_of(words: set[str]) -> set[str]:
    """Marks that a text's words may match: the words themselves and their beginnings, which end in a dash."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in PREFIXES))


class ToxicityModel(NamedTuple):
    """Trigram log-probabilities, the log-odds that each mark adds, those without any mark, and log-probabilities of words."""

    trigrams: np.ndarray
    marks: dict[str, float]
    base: float
    vocabulary: dict[str, float]


def probabilities(texts: list[str], restorer: Restorer, marks: dict[str, float], base: float) -> np.ndarray:
    """Probability that each text is toxic: its marks add their log-odds, those of one word stem only the strongest."""
    by_length = [(n, {m[:-1]: w for m, w in marks.items() if m.endswith("-") and len(m) == n + 1}) for n in PREFIXES]
    whole = {m: w for m, w in marks.items() if not m.endswith("-")}
    total = np.full(len(texts), base)
    for i, text in enumerate(texts):
        words = restorer.distinct(text)
        stems: dict[str, float] = {}
        for found, odds in [(whole.keys() & words, whole)] + [({w[:n] for w in words} & p.keys(), p) for n, p in by_length]:
            for mark in found:
                stem = mark[:min(PREFIXES)]
                stems[stem] = max(stems.get(stem, 0.0), odds[mark])
        total[i] += sum(stems.values())
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, evidence: float = 25.0, ratio: float = 30.0,
          most_marks: int = 20_000, most_words: int = 100_000) -> ToxicityModel:
    """Fit the trigram model on ``documents`` and the marks on all of them that ``labels`` (doc_id, toxic) covers.

    A mark is kept when it is
    ``ratio`` times as common in toxic documents as in others and its
    likelihood-ratio statistic exceeds ``evidence``, so neither chance words of
    few documents nor words of a topic or language with more insults count.
    Labelled texts that are equal as a whole and in their label count once.
    Of the marks the ``most_marks`` with the best statistic are kept, and of the labelled texts' words the ``most_words``
    most frequent, so the model that every task holds is bounded.
    """
    trigrams = trigram_model(documents)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    sizes = dict(known.groupBy("toxic").count().toPandas().itertuples(index=False))
    # copies are told by their digests, so that each text is shuffled once at most
    texts = documents.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    first = texts.drop("text").join(known, "doc_id").groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id"))
    labelled = (texts.join(first.hint("merge"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest", "toxic"])
                .select("text", "toxic"))
    shared = documents.sparkSession.sparkContext.broadcast(trigrams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        seen = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            words = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_pydict({"mark": pa.array(words, pa.string()),
                                               "clean": pa.array([seen[0][w] for w in words], pa.int64()),
                                               "toxic": pa.array([seen[1][w] for w in words], pa.int64())})

        for batch in batches:
            for text, toxic in zip(strings(batch.column("text")), batch.column("toxic").to_pylist()):
                seen[toxic == 1].update(marks_of(restorer.distinct(text)) | {""})
                if len(seen[0]) + len(seen[1]) > MARKS_HELD:
                    yield counted()
                    seen = (Counter(), Counter())
        yield counted()

    every = staged(labelled.mapInArrow(count, "mark string, clean long, toxic long")
                   .groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity")
    common = (every.filter(F.col("mark").rlike(r"^\p{L}+$")).select("mark", (F.col("clean") + F.col("toxic")).alias("n"))
              .filter("n > 1").orderBy(F.desc("n"), "mark").limit(most_words).toPandas())
    vocabulary = dict(zip(common["mark"], np.log(common["n"] / max(common["n"].sum(), 1)).tolist()))
    counts = every.filter("toxic >= 5")
    totals = counts.filter("mark = ''").toPandas()
    if totals.empty or not totals["clean"][0]:
        return ToxicityModel(trigrams, {}, -3.0, vocabulary)
    n_clean, n_toxic = float(totals["clean"][0]), float(totals["toxic"][0])
    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / (share * n_toxic))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (share * n_clean))).otherwise(0.0))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    marks = (counts.filter(F.col("mark") != "").select("mark", odds.alias("odds"), gain.alias("gain"))
             .filter((F.col("gain") >= evidence) & (F.col("odds") > math.log(ratio)))
             .orderBy(F.desc("gain"), "mark").limit(most_marks).toPandas())
    return ToxicityModel(trigrams, dict(zip(marks["mark"], marks["odds"])),
                         math.log(sizes.get(1, 0) + 0.5) - math.log(sizes.get(0, 0) + 0.5) - 2.0, vocabulary)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1 for the whole text; a null or empty text gets the base rate."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trigrams, marks, base, vocabulary = shared.value
        restorer = Restorer(trigrams, vocabulary)
        for texts in batches:
            yield pd.Series(probabilities([t or "" for t in texts], restorer, marks, base))

    return documents.withColumn("toxicity", score(F.coalesce(F.col(text), F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the rest is marked as held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train(documents, labels.filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))
