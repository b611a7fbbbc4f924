"""Token ids of documents in files compressed by a grammar, from which any stretch can be read by itself.

A block of documents is encoded and its most frequent pairs of neighbouring ids
are replaced by new symbols, again and again (Re-Pair).  The file holds what is
left of the ids, the pair behind each symbol and how many ids it stands for, so a
reader finds an id's place by adding up lengths and expands only what it needs.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spells.llm.staging import strings
from spells.session import new_run_dir, read_table

END_OF_DOCUMENT = 2
#: Ids after which a block is closed; a document is never split.
BLOCK_IDS = 1 << 20
#: Passes over a block, pairs replaced in each, and how often a pair has to occur.
PASSES = 4
PAIRS_PER_PASS = 4096
LEAST_COUNT = 8
_SLOT_BITS = 18

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One row per block.  ``start`` counts the ids before it in its partition; ``first_symbols`` and ``n_ids`` have a
#: value per document; ``symbols``, ``pairs`` and ``lengths`` are little-endian unsigned 32-bit integers.
BLOCKS = ("partition int, block int, start long, vocabulary int, doc_ids array<long>, n_ids array<long>, "
          "first_symbols array<long>, symbols binary, pairs binary, lengths binary")


class Grammar(NamedTuple):
    """Symbols from ``vocabulary`` on stand for the pair of symbols in their row of ``pairs``, ``lengths`` ids in all."""

    vocabulary: int
    pairs: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        rule = symbols.astype(np.int64) - self.vocabulary
        if not len(self.lengths):
            return np.ones(len(symbols), dtype=np.int64)
        return np.where(rule >= 0, self.lengths[np.maximum(rule, 0)], 1)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        if not len(self.lengths):
            return symbols
        # the table of all symbols' ids: those below the vocabulary's size stand for themselves
        whole = np.arange(self.vocabulary, self.vocabulary + len(self.pairs))
        while (made := whole >= self.vocabulary).any():
            at = np.arange(len(whole)) + np.cumsum(made) - made
            longer = np.empty(len(whole) + int(made.sum()), dtype=np.int64)
            longer[at] = whole
            pair = self.pairs[whole[made] - self.vocabulary]
            longer[at[made]], longer[at[made] + 1] = pair[:, 0], pair[:, 1]
            whole = longer
        table = np.r_[np.arange(self.vocabulary), whole].astype(np.uint32)
        begins = np.r_[np.arange(self.vocabulary), self.vocabulary + np.cumsum(self.lengths) - self.lengths]
        sizes = self.sizes(symbols)
        ends = np.cumsum(sizes)
        return table[np.repeat(begins[symbols] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def compress(ids: np.ndarray, vocabulary: int, alone: int = END_OF_DOCUMENT, passes: int = PASSES) -> tuple[np.ndarray, Grammar]:
    """``ids`` with frequent pairs replaced, and the grammar that restores them; ``alone`` is never part of a pair.

    Pairs are counted in a table of slots, all of them in one pass; a slot
    stands for the pair seen last in it, and only that one is replaced.
    """
    symbols, pairs, lengths = ids.astype(np.uint32), np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    for _ in range(passes):
        if len(symbols) < 2:
            break
        left, right = symbols[:-1], symbols[1:]
        slot = ((left * np.uint32(2654435761) + right * np.uint32(2246822519)) >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)
        count = np.bincount(slot, minlength=1 << _SLOT_BITS)
        often = np.flatnonzero(count >= LEAST_COUNT)
        if len(often) > PAIRS_PER_PASS:
            often = often[np.argpartition(-count[often], PAIRS_PER_PASS)[:PAIRS_PER_PASS]]
        rule_of = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        rule_of[often] = np.arange(len(often))
        rule = rule_of[slot]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at]
        first, second = left[at], right[at]
        chosen = np.full((len(often), 2), alone, dtype=np.uint32)
        chosen[rule, 0], chosen[rule, 1] = first, second
        same = (first == chosen[rule, 0]) & (second == chosen[rule, 1]) & (first != alone) & (second != alone)
        at, rule = at[same], rule[same]
        if not len(at):
            break
        # of pairs that overlap every other one is taken, from the left
        nth = np.arange(len(at))
        nth -= np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, nth, 0))
        at, rule = at[nth % 2 == 0], rule[nth % 2 == 0]
        used = np.bincount(rule, minlength=len(chosen)) > 0
        rule, chosen = (np.cumsum(used) - 1)[rule], chosen[used]
        sizes = Grammar(vocabulary, pairs, lengths).sizes(chosen.ravel()).reshape(-1, 2).sum(axis=1)
        symbols[at] = vocabulary + len(pairs) + rule
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        pairs, lengths = np.vstack([pairs, chosen]), np.r_[lengths, sizes]
    return symbols, Grammar(vocabulary, pairs, lengths)


class Encoder:
    """Ids of texts as the tokenizers library gives them for the vocabulary.

    The same merges run faster in tiktoken, which is used for all texts but
    those that spell out one of the vocabulary's added tokens.
    """

    def __init__(self, vocabulary: str, ranks: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        merges = {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)


def write_token_files(documents: DataFrame, path: str, vocabulary_path: str, ranks_path: str, key: str = "doc_id",
                      text: str = "text", end: int = END_OF_DOCUMENT, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every document, each followed by ``end``, to new files at ``path`` in ascending order of ``key``.

    A null text is empty.  Rows without a key come first, and rows that share
    one stand by text.  Files are in order too: all of one come before all of the next.
    """
    with open(vocabulary_path, encoding="utf-8") as v, open(ranks_path, encoding="ascii") as r:
        shared = documents.sparkSession.sparkContext.broadcast((v.read(), r.read()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        size = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        partition, number, start = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        waiting = 0

        def block() -> pa.RecordBatch:
            counts = np.array([len(x) for x in held])
            symbols, grammar = compress(np.concatenate(held), max(size, end + 1), end)
            begins = np.r_[0, np.cumsum(grammar.sizes(symbols))]
            first = np.searchsorted(begins, np.r_[0, np.cumsum(counts)[:-1]])
            row = {"partition": partition, "block": number, "start": start, "vocabulary": grammar.vocabulary,
                   "doc_ids": keys, "n_ids": counts.tolist(), "first_symbols": first.tolist(),
                   "symbols": symbols.astype("<u4").tobytes(), "pairs": grammar.pairs.astype("<u4").tobytes(),
                   "lengths": grammar.lengths.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
                ids = encoder.encode(content)
                ids.append(end)
                keys.append(doc_id)
                held.append(np.array(ids, dtype=np.uint32))
                waiting += len(ids)
                if waiting >= block_ids:
                    yield block()
                    number, start, keys, held, waiting = number + 1, start + waiting, [], [], 0
        if held:
            yield block()

    longs = pa.list_(pa.int64())
    arrow = pa.schema([("partition", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("vocabulary", pa.int32()),
                       ("doc_ids", longs), ("n_ids", longs), ("first_symbols", longs),
                       ("symbols", pa.binary()), ("pairs", pa.binary()), ("lengths", pa.binary())])
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("content"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "content").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def grammar_of(block) -> Grammar:
    """The grammar of a row of the files."""
    return Grammar(int(block["vocabulary"]), np.frombuffer(block["pairs"], "<u4").reshape(-1, 2),
                   np.frombuffer(block["lengths"], "<u4").astype(np.int64))


def read_ids(block, document: int, start: int = 0, length: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of the block's n-th document, expanding only the symbols that hold them."""
    grammar, first = grammar_of(block), block["first_symbols"]
    last = first[document + 1] if document + 1 < len(first) else None
    symbols = np.frombuffer(block["symbols"], "<u4")[first[document]:last]
    end = int(block["n_ids"][document]) if length is None else min(start + length, int(block["n_ids"][document]))
    if start >= end:
        return np.zeros(0, dtype=np.uint32)
    begins = np.r_[0, np.cumsum(grammar.sizes(symbols))]
    a, b = np.searchsorted(begins, start, "right") - 1, np.searchsorted(begins, end, "left")
    return grammar.expand(symbols[a:b])[start - begins[a]:end - begins[a]]


def documents_in_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: its place among all ids, its number of ids and their checksum.

    Where each file starts follows from the sizes of those before it, one
    number per file.
    """
    files = spark.read.schema(BLOCKS).parquet(path)
    sizes = (files.groupBy("partition").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
             .orderBy("partition").toPandas())
    before = dict(zip(sizes["partition"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))

    def summarise(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in blocks:
            for block in rows.to_dict("records"):
                ids = grammar_of(block).expand(np.frombuffer(block["symbols"], "<u4")).astype("<u4", copy=False).data.cast("B")
                ends = np.cumsum(block["n_ids"])
                begins = ends - block["n_ids"]
                yield pd.DataFrame({
                    "doc_id": pd.array(block["doc_ids"], dtype="Int64"),
                    "start": before[block["partition"]] + block["start"] + begins, "n_tokens": block["n_ids"],
                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]})

    return files.mapInPandas(summarise, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back, one row per document."""
    folder = os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "byte_bpe_50k.json"),
                      os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return documents_in_files(spark, path)
