"""Token counts that follow edits without encoding whole documents again.

A document's pre-tokens are grouped into leaves that end where no pre-token can
reach across: before a single space between two letters.  The leaves' token
counts are summed up in a segment tree.  An edit touches the leaves around it;
only those are encoded again, and only the sums above them change.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spells.llm.staging import strings

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 128
_border = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


class Leaves(NamedTuple):
    """Characters per leaf, and the segment tree: leaf counts in the second half, the sums of two in the first."""

    chars: list[int]
    sums: list[int]


def borders(text: str) -> list[int]:
    """Leaf borders of a text, its start and end included."""
    cuts = [0]
    while found := _border.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [*cuts, len(text)]


def plant(text: str, count) -> Leaves:
    """The tree of a text; ``count`` gives the number of tokens of a string."""
    cuts = borders(text)
    counts = [count(text[a:b]) for a, b in zip(cuts, cuts[1:])]
    width = 1 << (len(counts) - 1).bit_length()
    sums = [0] * width + counts + [0] * (width - len(counts))
    for i in range(width - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return Leaves([b - a for a, b in zip(cuts, cuts[1:])], sums)


def edit(text: str, tree: Leaves, start: int, length: int, new: str, count) -> tuple[str, int]:
    """Replace ``length`` characters from ``start``; changes ``tree``, returns the text and the characters encoded.

    The region encoded again runs from the last leaf border whose two letters
    lie before the edit to the first whose letters lie after it.  Its tokens
    are booked on its first leaf, and the others are emptied.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    cuts = np.r_[0, np.cumsum(tree.chars)]
    left = max(int(np.searchsorted(cuts, start - 2, side="right")) - 1, 0)
    right = min(int(np.searchsorted(cuts, end + 1, side="left")), len(tree.chars))
    right = max(right, left + 1)
    before, after = int(cuts[left]), int(cuts[right])
    region = text[before:start] + new + text[end:after]
    width = len(tree.sums) // 2
    for leaf in range(left, right):
        tree.chars[leaf] = len(region) if leaf == left else 0
        tokens = count(region) if leaf == left else 0
        at, change = width + leaf, tokens - tree.sums[width + leaf]
        while change and at:
            tree.sums[at] += change
            at //= 2
    return text[:before] + region + text[after:], len(region)


def total(tree: Leaves) -> int:
    """Tokens of the whole text."""
    return tree.sums[1]


def _counter(ranks: dict[bytes, int]):
    import tiktoken
    encode = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text)) if text else 0


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def count_after_edits(documents: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                      edits: str = "edits") -> DataFrame:
    """Tokens of every document before and after its edits.

    ``edits`` is an array of (start, length, text) applied in order, each on the
    text that the one before left; null means none, and places outside the text
    are moved to its ends.  A null text is empty.  Returns ``key``, n_tokens,
    n_tokens_after, and of how many characters, of n_chars_after, the edits
    took an encoding.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_ranks(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(shared.value)
        for batch in batches:
            rows = []
            for now, changes in zip(strings(batch.column(1)), batch.column(2).to_pylist()):
                tree = plant(now, tokens)
                first, encoded = total(tree), 0
                for change in changes or []:
                    now, chars = edit(now, tree, change["start"] or 0, change["length"] or 0, change["text"] or "", tokens)
                    encoded += chars
                rows.append((first, total(tree), encoded, len(now)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *COUNTS])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text, F.col(edits)).mapInArrow(count, f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


COUNTS = ("n_tokens", "n_tokens_after", "n_chars_encoded", "n_chars_after")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
