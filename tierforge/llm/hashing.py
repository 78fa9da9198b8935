"""Hashes of words and shingles in whole texts, computed with NumPy a text at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np

from tierforge.llm.slices import word_slices

SLICE = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is usable as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


UP, DOWN = _powers(_BASE, SLICE), _powers(pow(_BASE, -1, 1 << 64), SLICE)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
BYTES = mix(np.arange(1, 257, dtype="u8"))
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]


def words_by_line(text: str | None, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word between white space, A to Z read as lower case if ``fold``, and the
    number of the line it stands in."""
    out, lines, before = [], [], 0
    for part in word_slices((text or "").encode("utf-8", "surrogatepass"), size=SLICE - 4096):
        b = np.frombuffer(part, "u1")
        # Only a very long word makes a slice longer than the tables.
        up, down = (UP, DOWN) if len(b) <= SLICE else (_powers(_BASE, len(b)), _powers(pow(_BASE, -1, 1 << 64), len(b)))
        gap = np.ones(len(b) + 2, "i1")
        gap[1:-1] = _SPACE[b]
        edge = np.diff(gap)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        total = np.zeros(len(b) + 1, "u8")
        np.cumsum((_FOLDED if fold else BYTES)[b] * up[:len(b)], out=total[1:])
        out.append(mix((total[ends] - total[starts]) * down[starts]))
        breaks = np.flatnonzero(b == 10)
        lines.append(np.searchsorted(breaks, starts) + before)
        before += len(breaks)
    return (np.concatenate(out), np.concatenate(lines)) if out else (np.empty(0, "u8"), np.empty(0, "i8"))


def word_hashes(text: str | None, fold: bool = True) -> np.ndarray:
    """The hashes of ``words_by_line`` alone."""
    return words_by_line(text, fold)[0]


def words_of_all(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words_by_line`` of several texts at once, their lines numbered on. The third array tells where the words of
    each text begin, and at its end the number of all words."""
    texts = [t or "" for t in texts]
    words, line = words_by_line("\n".join(texts))
    return words, line, np.searchsorted(line, np.cumsum([0, *(t.count("\n") + 1 for t in texts)]))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; for fewer words, one of all of them."""
    n = len(words)
    if n < width:
        return mix((words * UP[1:n + 1]).sum(keepdims=True, dtype="u8") + np.uint64(n)) if n else words
    out = np.zeros(n - width + 1, "u8")
    for k in range(width):
        out += words[k:n - width + 1 + k] * UP[k + 1]
    return mix(out + np.uint64(width))


def text_key(words: np.ndarray) -> int:
    """One number for all texts with the same words, given the hashes of their words or shingles in order."""
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)
