"""Hashes of words and of runs of words, computed for many texts at once in numpy.

Words are what lies between spaces, tabs and line breaks (bytes 0x09 to 0x0D and 0x20). A run's
hash is a polynomial over its words' 64-bit hashes, so all runs of a text cost one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed at once, which bounds the arrays in use.
SLICE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ODD, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MARK = _SPACE | np.isin(np.arange(256), [i for i in range(33, 127) if not chr(i).isalnum()])
_FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's base and of its inverse."""
    power = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
    return power(_ODD), power(_INVERSE)


def _totals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running totals of the polynomial, and the factors that move a run to its own start."""
    size = 1 << max(16, len(values).bit_length())
    powers, inverse = _powers(size)
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=totals[1:])
    return totals, inverse


def hash_words(texts: list[bytes], fold_case: bool, skip_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the bounds of each text's words among them.

    ``fold_case`` treats A to Z as a to z; ``skip_marks`` cuts words at ASCII punctuation as well.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    gap = np.concatenate([[True], (_MARK if skip_marks else _SPACE)[data], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    totals, inverse = _totals((_BYTE[_FOLDED] if fold_case else _BYTE)[data])
    texts_end = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix((totals[ends] - totals[starts]) * inverse[starts]), np.searchsorted(starts, texts_end)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    totals, inverse = _totals(words)
    return mix((totals[size:] - totals[:-size]) * inverse[: len(words) - size + 1] + np.uint64(size))


def slices(rows: Iterable[tuple[object, str | None]]) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and UTF-8 texts in groups of about SLICE_BYTES; a null text counts as empty."""
    keys, texts, size = [], [], 0
    for key, text in rows:
        keys.append(key)
        texts.append((text or "").encode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts
