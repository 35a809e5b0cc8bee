"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the controls tab to carriage
return, with A-Z lower-cased.  A text's shingles are its runs of five words; a
text of fewer words has one, its whole word sequence; a text without words none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
#: Characters of text hashed at once: each takes some 50 bytes meanwhile.
PORTION_CHARS = 1 << 19

_rng = np.random.default_rng(20240301)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _rng.integers(0, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end)."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    size = 1 << max(20, int(len(data)).bit_length())
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    total = np.cumsum(_BYTE[data] * _powers(_BASE, size)[: len(data)])
    words = mixed((total[ends - 1] - total[starts - 1]) * _powers(_BASE_INVERSE, size)[starts])
    begins = np.cumsum([1, *(len(x) + 1 for x in encoded)])
    return words, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, one text after another, and where each begins."""
    portion = np.cumsum([0, *(len(t or "") for t in texts)])[:-1] // PORTION_CHARS
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    sets = [own for first, end in zip(edges, edges[1:]) for own in _portion_sets(texts[first:end])]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), offsets


def _portion_sets(texts: list[str]) -> list[np.ndarray]:
    words, at = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        runs += padded[k : k + len(words)] * _PLACE[k]
    runs = mixed(runs)
    sets = []
    for first, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            own = np.sort(runs[first : end - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > first:
            whole = (words[first:end] * _PLACE[: end - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(whole + _PLACE[first - end :][:1]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
