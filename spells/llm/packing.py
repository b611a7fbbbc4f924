"""Packing tokenised documents into training sequences with a certificate of how close to the fewest they are.

Each partition packs its pieces by best-fit decreasing and computes a lower
bound on its number of sequences from dual feasible functions.  A partition
that meets its bound is finished but for its emptiest sequence.  The others
give up the pieces of all their sequences with gaps.  What was given up is dealt
anew over fewer partitions and packed again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import staged, strings
from spells.session import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces that one task packs at a time, twice as many in every further round, and rounds of exchange after which sequences stay as they are.
PIECES_PER_GROUP = 50_000
ROUNDS = 4
#: Words remembered with their ids by each task.
REMEMBERED_WORDS = 1_000_000
_END = b"\x01"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Texts of these characters are split here; all others are left to the tokenizer's own splitting.
_plain = re.compile(r"[\t\n\r -~¡-ÿ]*")
_words = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿªµº]+|[0-9²³¹¼½¾]|[^\sa-zß-öø-ÿªµº0-9²³¹¼½¾]+")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes; what stands between spaces is encoded once and remembered.

    The vocabulary marks the ends of words, so words never share a token and a
    text's ids are those of its words one after the other.  Here a control
    character that plain texts lack stands for that mark, which lets a plain
    byte-pair encoder with the same ranks encode many words in one call.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        tokens = json.loads(vocabulary)["model"]["vocab"]
        self.ends = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        byte = byte_of_symbol()
        ranks = {bytes(map(byte.__getitem__, t.removesuffix("</w>"))) + _END * t.endswith("</w>"): i for t, i in tokens.items()}
        self.words = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def learn(self, chunks: list[str]) -> None:
        split = list(map(_words.findall, chunks))
        mark = _END.decode()
        ids = np.array(self.words.encode_ordinary((mark + " ").join(chain.from_iterable(split)) + mark), dtype="<u4")
        word_ends = np.r_[0, np.flatnonzero(self.ends[ids]) + 1] * 4
        cuts = word_ends[np.r_[0, np.cumsum([len(words) for words in split])]].tolist()
        self.known.update(zip(chunks, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [t.lower().split() if _plain.fullmatch(t) and "<|" not in t else None for t in texts]
        new = set().union(*filter(None, split)) - self.known.keys()
        if new:
            self.learn(list(new))
        for text, chunks in zip(texts, split):
            yield self.whole(text) if chunks is None else b"".join(map(self.known.__getitem__, chunks))


def byte_of_symbol() -> dict[str, int]:
    """Byte that each symbol of a byte-level vocabulary stands for: printable Latin-1 for itself, the rest from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


def token_pieces(documents: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids, with an end mark after them, cut into pieces of ``capacity``; a null text is empty.

    Returns the piece's place, length and checksum per row; ``start`` counts
    the ids of the document before it.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(strings(part.column(1)))):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc_id, n, start // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that ``lengths`` need, the best of two families of dual feasible functions.

    The first counts items above ``capacity - a`` as whole and drops those
    below ``a``; the second rounds lengths to multiples of ``capacity / k``.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    items, tokens = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    a = np.arange(0, capacity // 2 + 1)
    whole = items[-1] - items[capacity - a + 1]
    middle = tokens[capacity - a + 1] - tokens[a]
    best = int((whole - (-middle // capacity)).max())
    size = np.arange(capacity + 1, dtype=np.int64)
    for k in range(1, 21):
        scaled = size * (k + 1)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)  # in units of 1 / (k capacity)
        best = max(best, int(-(-(count * value).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the room left in every bin; each item goes where the least room remains."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            b = with_room[r].pop()
            if not with_room[r]:
                rooms ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = b, capacity - r
        room[b] = r - n
        if r > n:
            with_room[r - n].append(b)
            rooms |= 1 << (r - n)
    return bins, offsets, np.array(room)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = PIECES_PER_GROUP, rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` (doc_id, piece and length among their columns) with ``sequence_id`` and gapless ``offset``.

    Lengths run from 1 to ``capacity``.  The result has every row once; an
    empty table stays empty.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)
    schema += ", sequence_id long, offset long, settled boolean"
    left, done = pieces.select(names), []
    count = left.count()
    for turn in range(rounds):
        groups = max(1, -(-count // (group << turn)))
        last = groups == 1 or turn == rounds - 1

        def pack_group(key, rows):
            rows = rows.sort_values(["length", "doc_id", "piece"], ignore_index=True)
            lengths = rows["length"].to_numpy()
            bins, offsets, room = best_fit_decreasing(lengths, capacity)
            certified = len(room) == fewest_bins(lengths, capacity)
            settled = last | (room == 0) | (certified & (np.arange(len(room)) != room.argmax()))
            return rows[names].assign(sequence_id=(turn << 58) + (int(key[0]) << 28) + bins, offset=offsets,
                                      settled=settled[bins])

        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
        packed = staged(left.withColumn("_group", deal).groupBy("_group").applyInPandas(pack_group, schema), "packing")
        done.append(packed.filter("settled").drop("settled"))
        if last:
            break
        left = packed.filter("not settled").select(names)
        count = left.count()
        if not count:
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece with its place."""
    pieces = staged(token_pieces(read_table(spark, data_dir, "documents"), default_vocabulary()), "packing")
    return pack(pieces)
