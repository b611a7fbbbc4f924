"""Sets of five-word shingles as 64-bit hashes, computed with numpy over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15

_tables: dict[str, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_tables.get("up", ())) < size:
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"][:size], _tables["down"][:size]


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every byte: whether it parts words (space, tab to carriage return), and a random value, A-Z as a-z."""
    if "gap" not in _tables:
        byte = np.arange(256)
        _tables["gap"] = (byte == 32) | ((byte >= 9) & (byte <= 13))
        lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        _tables["value"] = mixed((lower + 1).astype(np.uint64) * np.uint64(_ODD))
    return _tables["gap"], _tables["value"]


def _block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    gap, value = _byte_tables()
    codes = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    limits = np.cumsum([len(t) + 1 for t in texts])
    up, down = _powers(len(codes) + 1)
    inside = ~gap[codes]
    edge = np.flatnonzero(np.diff(np.r_[False, inside].astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    running = np.r_[np.uint64(0), np.cumsum(value[codes] * up[:len(codes)], dtype=np.uint64)]
    words = mixed((running[ends] - running[starts]) * down[starts])
    first = np.searchsorted(starts, np.r_[0, limits])  # first word of each text
    counts = np.diff(first)
    # a text of fewer words is one shingle of all of them; padding with zeros keeps it apart from longer ones
    shingles = np.maximum(counts - WORDS + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(texts)), shingles)
    at = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = first[owner + 1]
    words = np.r_[words, np.zeros(WORDS, dtype=np.uint64)]
    total = np.zeros(len(owner), dtype=np.uint64)
    for j in range(WORDS):
        total = mixed(total + np.where(at + j < last, words[at + j], np.uint64(0)) + np.uint64(j + 1))
    return owner, total


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order; texts without words give empty arrays."""
    at = 0
    while at < len(texts):
        end, held = at + 1, len(texts[at])
        while end < len(texts) and held + len(texts[end]) < BLOCK:
            held += len(texts[end])
            end += 1
        owner, hashes = _block(texts[at:end])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(owner)]
        owner, hashes = owner[new], hashes[new]
        yield from np.split(hashes, np.searchsorted(owner, np.arange(1, end - at)))
        at = end
