"""Removal of passages that occur more than once anywhere in a collection.

Every window of ``PASSAGE`` bytes is assigned to an anchor, its smallest hashed
64-byte string, which equal windows share at the same distance.  Windows at one
anchor are judged together: when the text around them all occurs elsewhere, all
are repeated; when the part that they have in common occurs nowhere else, none
is.  Only groups with both kinds are cut into smaller ones and judged again,
down to single windows.  The work is a few rows per anchor instead of one per
byte, and the result is exact for every byte.

Passages can also be counted in words: every word is then replaced by a hash of
``WORD_BYTES`` bytes, so that ``PASSAGE`` bytes are always the same number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.shingles import _ODD, BLOCK, _byte_tables, _powers, mixed
from spells.llm.staging import discard, staged
from spells.session import read_table

PASSAGE = 400
#: Long enough that texts seldom share an anchor by chance, short enough that a passage has few anchors.
GRAM = 64
#: Windows judged together at one anchor, from all of them down to one.
WIDTHS = (PASSAGE - GRAM + 1, 49, 7, 1)
_PLACE_BITS = 28
#: What stands for a word when passages are counted in words: 50 of them fill a passage.
WORD_BYTES = 8
#: First UTF-8 byte from which characters (kana, Chinese and beyond) count as a word each, since no spaces part them.
UNSPACED = 0xE3

CELLS = "id long, at long, x int, low long, high long, c long, u long"


class Substrings:
    """Hashes of any substrings of one array of bytes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(len(codes) + 1)
        value = mixed((np.arange(256) + 1).astype(np.uint64) * np.uint64(_ODD))
        self.running = np.r_[np.uint64(0), np.cumsum(value[codes] * up[:len(codes)], dtype=np.uint64)]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.running[end] - self.running[start]) * self.down[start])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, from running minima to both sides of block edges."""
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    size = len(values) - width + 1
    return np.minimum(back[:size], ahead[width - 1:width - 1 + size])


def cells(hashes: Substrings, base: np.ndarray, size: np.ndarray, at: np.ndarray, x: np.ndarray, width: int):
    """For windows that start ``x`` to ``x + width - 1`` bytes before the anchor ``at``: their extent and two hashes.

    ``base`` is where each text starts in the hashed bytes and ``size`` its
    length.  ``c`` stands for the bytes that the windows share, ``u`` for all
    that they cover inside the text, both at this distance from the anchor.
    """
    last = np.minimum(x + width - 1, PASSAGE - GRAM)
    low, high = at - last, at - x + PASSAGE
    a, b = np.maximum(low, 0), np.minimum(high, size)
    place = x.astype(np.uint64) * np.uint64(512) + np.uint64(width)
    c = mixed(hashes(base + at - x, base + at - last + PASSAGE) + place)
    u = mixed(hashes(base + a, base + b) + ((a - low) * 1024 + (high - b)).astype(np.uint64) * np.uint64(_ODD)) ^ c
    return a, b, c.view(np.int64), u.view(np.int64)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All texts' anchors: the text's number, the place in it, and the extent and hashes of the anchor's windows."""
    codes = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    if len(codes) < PASSAGE:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    if len(codes) >> _PLACE_BITS:
        raise ValueError(f"a text of {max(sizes)} bytes is too long to look for passages in; split it first")
    hashes = Substrings(codes)
    start = np.arange(len(codes) - GRAM + 1)
    grams = hashes(start, start + GRAM)
    # the hash decides, then the leftmost place, which is the same one in equal windows
    keys = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | start.astype(np.uint64)
    least = sliding_least(keys, PASSAGE - GRAM + 1) & np.uint64((1 << _PLACE_BITS) - 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = np.arange(len(least)) + PASSAGE <= (base + sizes)[owner]
    at = np.unique(least[inside]).astype(np.int64)
    of = np.searchsorted(base + sizes, at, side="right")
    return of, at - base[of], *cells(hashes, base[of], sizes[of], at - base[of], np.zeros(len(at), np.int64), WIDTHS[0])


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BLOCK`` bytes together."""
    at = held = 0
    for i, text in enumerate(texts):
        if i > at and held + len(text) > BLOCK:
            yield at, i
            at, held = i, 0
        held += len(text)
    if len(texts) > at:
        yield at, len(texts)


def _binaries(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each text and the end of all, where each word starts in the texts set apart by a space, and its hash."""
    gap, _ = _byte_tables()
    codes = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)  # A-Z as a-z
    inside, opens = ~gap[codes], codes >= UNSPACED
    start = np.flatnonzero(inside & (opens | np.r_[True, ~inside[:-1]]))
    end = np.flatnonzero(inside[:-1] & (opens | ~inside)[1:]) + 1
    base = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.searchsorted(start, base), start, Substrings(codes)(start, end)


def judged_bytes(column: pa.Array, in_words: bool) -> list[bytes]:
    """The bytes in which passages are looked for: the texts themselves, or ``WORD_BYTES`` bytes of hash for each word."""
    texts = _binaries(column)
    if not in_words:
        return texts
    hashed = []
    for low, high in _blocks(texts):
        first, _, words = words_of(texts[low:high])
        hashed += [words[a:b].tobytes() for a, b in zip(first, first[1:])]
    return hashed


def first_cells(documents: DataFrame, in_words: bool) -> DataFrame:
    """One row per anchor of every (id, text) row, judged as a whole."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 1000):
                part = batch.slice(row, 1000)
                ids, texts = part.column(0).to_numpy(), judged_bytes(part.column(1), in_words)
                for start, end in _blocks(texts):
                    of, at, low, high, c, u = anchors(texts[start:end])
                    yield pa.RecordBatch.from_pydict({"id": ids[start:end][of], "at": at, "x": np.zeros(len(at), np.int32),
                                                      "low": low, "high": high, "c": c, "u": u})
    return documents.mapInArrow(read, CELLS)


def surroundings(documents: DataFrame, places: DataFrame, in_words: bool) -> DataFrame:
    """(id, at, before, size, around): the bytes of all windows at each place, and how many of them precede it."""
    wanted = places.select("id", "at").distinct().groupBy("id").agg(F.collect_list("at").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 200):
                part = batch.slice(row, 200)
                out = [(i, at, min(at, PASSAGE - GRAM), len(text), text[max(at - PASSAGE + GRAM, 0):at + PASSAGE])
                       for i, text, ats in zip(part.column(0).to_pylist(), judged_bytes(part.column(1), in_words), part.column(2).to_pylist())
                       for at in ats]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                    names=["id", "at", "before", "size", "around"])

    return documents.join(wanted, "id").select("id", "text", "places").mapInArrow(
        cut, "id long, at long, before int, size long, around binary")


def smaller_cells(around: DataFrame, parents: DataFrame, width: int, parent_width: int) -> DataFrame:
    """The cells of ``width`` windows within the parents (id, at, x, settled)."""
    lists = parents.groupBy("id", "at").agg(F.collect_list(F.struct("x", "settled")).alias("cells"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 2000):
                part = batch.slice(row, 2000)
                texts = _binaries(part.column("around"))
                starts = np.cumsum([0] + [len(t) for t in texts])[:-1]
                flat = [(i, x, cell["settled"]) for i, group in enumerate(part.column("cells").to_pylist()) for cell in group
                        for x in range(cell["x"], min(cell["x"] + parent_width, PASSAGE - GRAM + 1), width)]
                of, x = np.array([f[0] for f in flat]), np.array([f[1] for f in flat])
                settled = np.array([f[2] for f in flat])
                at, before, size = (part.column(c).to_numpy()[of].astype(np.int64) for c in ("at", "before", "size"))
                # only cells that hold a window of the text
                some = (at - x >= 0) & (at - np.minimum(x + width - 1, PASSAGE - GRAM) + PASSAGE <= size)
                of, x, settled, at, before, size = (v[some] for v in (of, x, settled, at, before, size))
                low, high, c, u = cells(Substrings(np.frombuffer(b"".join(texts), dtype=np.uint8)),
                                        starts[of] - (at - before), size, at, x, width)
                yield pa.RecordBatch.from_pydict({"id": part.column("id").to_numpy()[of], "at": at, "x": x.astype(np.int32),
                                                  "low": low, "high": high, "c": c, "u": u, "settled": settled})

    return around.join(lists, ["id", "at"]).mapInArrow(divide, CELLS + ", settled boolean")


def repeated_ranges(documents: DataFrame, in_words: bool = False) -> DataFrame:
    """(id, low, high): byte ranges of (id, text) rows that repeated passages cover; ranges may overlap.

    With ``in_words`` the ranges are those of the hashes that stand for the words.
    """
    level = staged(first_cells(documents, in_words).withColumn("settled", F.lit(False)), "passages")
    found, around = [], None
    for n, width in enumerate(WIDTHS):
        groups = staged(level.groupBy("c", "u").agg(F.count(F.lit(1)).alias("n"),
                                                    F.min(F.struct("id", "at", "x", "settled")).alias("one")), "passages")
        found.append(staged(level.filter("not settled").join(groups.filter("n > 1").select("c", "u"), ["c", "u"])
                            .select("id", "low", "high"), "passages"))
        if width == 1:
            discard(groups, level)
            break
        # cells that agree in their common bytes but not in all go on, one row for each text of theirs
        divided = groups.groupBy("c").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("c")
        parents = staged(groups.join(divided, "c").select(
            "one.id", "one.at", "one.x", (F.col("one.settled") | (F.col("n") > 1)).alias("settled")), "passages")
        discard(groups, level)
        if around is None:
            around = staged(surroundings(documents, parents, in_words), "passages")
        level = staged(smaller_cells(around, parents, WIDTHS[n + 1], width), "passages")
        discard(parents)
    if around is not None:
        discard(around)
    result = staged(reduce(DataFrame.union, found).distinct(), "passages")
    discard(*found)
    return result


def covered(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one each, in order."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in ranges or []):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", in_words: bool = False) -> DataFrame:
    """``key``, the ``kept`` bytes, n_bytes, n_removed and n_spans of every document.

    Removed is each byte inside a string of ``PASSAGE`` bytes that also starts
    anywhere else, in this document or another; so no copy of it stays.  With
    ``in_words`` it is each word inside a run of ``PASSAGE // WORD_BYTES`` words
    that also starts anywhere else, however it is spaced or capitalised, with
    the white space up to the next word.  A null text is empty.  ``key`` has to
    identify the documents.  A text of 256 MiB or more is an error.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    found = repeated_ranges(texts, in_words)
    ranges = staged(found.groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("ranges")), "passages")
    discard(found)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, whole, found in zip(batch.column(0).to_pylist(), _binaries(batch.column(1)), batch.column(2).to_pylist()):
                spans = covered(found)
                if in_words and spans:
                    starts = [*words_of([whole])[1].tolist(), len(whole)]
                    spans = [(starts[low // WORD_BYTES], starts[-(-high // WORD_BYTES)]) for low, high in spans]
                edges = [0, *(e for span in spans for e in span), len(whole)]
                kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((i, kept, len(whole), len(whole) - len(kept), len(spans)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == 1 else pa.int64()) for n, c in enumerate(zip(*rows))],
                    names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (texts.join(ranges, "id", "left").select("id", "text", "ranges")
            .mapInArrow(remove, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", key))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur twice are removed, as a checksum."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
