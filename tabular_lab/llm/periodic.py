"""Stretches of words that repeat with a period, found in a grammar of the text.

A run is a stretch of at least MIN_WORDS words and three periods in which words one period apart are
equal, as long as it can be. Texts are compressed by Re-Pair: neighbouring symbols that occur together
often become a new symbol, again and again. A run lies inside the smallest symbol that covers it and
crosses the border between that symbol's two halves, so each symbol's border is searched once, however
often the symbol occurs, and what is found holds at all its places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabular_lab.llm.words import hash_runs, hash_words, mix, slices
from tabular_lab.llm.workers import prepare_workers

#: Words of the shortest run, and the periods that it has at least.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Any run consists of sequences of SEED words that the text has twice, and on one side of any border
#: inside it ANCHOR words return after a period. Both follow from the two limits above.
SEED = 8
ANCHOR = 4


def repeated_parts(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Where texts consist of sequences of SEED words that the same text has twice: start and end.

    ``bounds`` are the places in ``words`` where texts begin and end. No run reaches out of a part.
    """
    starts = np.arange(max(len(words) - SEED + 1, 0))
    text = np.searchsorted(bounds, starts, "right") - 1
    inside = starts + SEED <= bounds[np.minimum(text + 1, len(bounds) - 1)]
    keys = (hash_runs(words, SEED) ^ mix(text.astype(np.uint64) + np.uint64(1)))[inside]
    starts = starts[inside]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts[twice], 1)
    np.add.at(edges, starts[twice] + SEED, -1)
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    cuts = np.flatnonzero(covered[1:] != covered[:-1])
    # Parts of two neighbouring texts may touch.
    return [(a, b) for s, e in zip(cuts[::2].tolist(), cuts[1::2].tolist(), strict=True) for a, b in _split(s, e, bounds) if b - a >= MIN_WORDS]


def _split(start: int, end: int, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    inner = bounds[np.searchsorted(bounds, start, "right") : np.searchsorted(bounds, end, "left")]
    edges = [start, *inner.tolist(), end]
    return zip(edges[:-1], edges[1:], strict=True)


class Grammar:
    """Re-Pair over several parts at once, until each part is one symbol.

    ``left``, ``right`` and ``size`` describe the symbols (words have no halves: -1), ``at`` is a place
    where each occurs, and ``roots`` are the parts' symbols in order.

    Every round counts the pairs of neighbours and joins each pair that is more frequent than both
    pairs it shares a symbol with. Where a pair overlaps itself, every second one counts.
    """

    def __init__(self, parts: list[np.ndarray]):
        words = np.concatenate(parts)
        _, first, symbols = np.unique(words, return_index=True, return_inverse=True)
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        self.left, self.right = [np.full(len(first), -1)], [np.full(len(first), -1)]
        self.size, self.at = [np.ones(len(first), np.int64)], [first]
        count, places = len(first), np.arange(len(words))
        sizes = self.size[0]
        while len(symbols) > len(parts):
            joined = part[1:] == part[:-1]
            keys = symbols[:-1] * count + symbols[1:]
            _, kind, often = np.unique(keys, return_inverse=True, return_counts=True)
            # Higher goes first: the more frequent pair, then any fixed order of the pairs.
            rank = np.where(joined, (often[kind] << 32) + (mix(kind.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) + 1, 0)
            around = np.concatenate([[0], rank, [0]])
            # Equal ranks in a row are one pair over and over; count from where they begin.
            begins = np.concatenate([[True], rank[1:] != rank[:-1]])
            begin = np.maximum.accumulate(np.where(begins, np.arange(len(rank)), 0))
            odd = (np.arange(len(rank)) - begin) % 2 == 1
            take = (rank > 0) & (rank >= around[:-2]) & (rank >= around[2:]) & ~odd
            # The last of an odd-numbered row may touch a higher pair, which has taken the symbol.
            take[1:] &= ~take[:-1]
            at = np.flatnonzero(take)
            _, first, new = np.unique(keys[at], return_index=True, return_inverse=True)
            self.left.append(symbols[at[first]])
            self.right.append(symbols[at[first] + 1])
            self.size.append(sizes[self.left[-1]] + sizes[self.right[-1]])
            self.at.append(places[at[first]])
            sizes = np.concatenate([sizes, self.size[-1]])
            symbols = symbols.copy()
            symbols[at] = count + new
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, part, places = symbols[keep], part[keep], places[keep]
            count += len(first)
        self.left, self.right, self.at = map(np.concatenate, (self.left, self.right, self.at))
        self.size, self.roots = sizes, symbols


def runs_across(words: np.ndarray, border: int) -> list[tuple[int, int, int]]:
    """Start, end and period of all runs in ``words`` that go on across ``border``.

    Half of a run or more lies on one side of the border, where the words next to the border return
    after a period.
    """
    size = len(words)
    found: dict[tuple[int, int], int] = {}
    after, before = words[border : border + ANCHOR], words[max(border - ANCHOR, 0) : border]
    ahead = _places(words[border + 1 : border + 2 * (size - border) // 3 + ANCHOR], after) + 1
    left = words[max(border - 2 * border // 3 - ANCHOR, 0) : max(border - 1, 0)]
    behind = len(left) - ANCHOR + 1 - _places(left, before)[::-1]
    for periods, onward in ((ahead, True), (behind, False)):
        while len(periods):
            period, periods = int(periods[0]), periods[1:]
            start, end = _stretch(words, border if onward else border - period, period)
            if end - start < 2 * period:
                continue
            # Within this stretch, a multiple of the period gives the same stretch again.
            reach = (end - border if onward else border - start) - ANCHOR
            periods = periods[(periods % period != 0) | (periods > reach)]
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                found[start, end] = min(period, found.get((start, end), period))
    return [(start, end, period) for (start, end), period in found.items()]


def _places(words: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Where the ANCHOR words of ``sought`` stand in ``words``; nowhere if there are fewer."""
    if len(sought) < ANCHOR or len(words) < ANCHOR:
        return np.zeros(0, np.int64)
    hit = words[: len(words) - ANCHOR + 1] == sought[0]
    for i in range(1, ANCHOR):
        hit &= words[i : i + len(hit)] == sought[i]
    return np.flatnonzero(hit)


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the words around ``at`` that are equal to those a period on."""
    far, near = words[period:], words[: len(words) - period]
    return _first(far, near, at, -1), _first(far, near, at, 1) + period


def _first(far: np.ndarray, near: np.ndarray, at: int, step: int) -> int:
    """The end of the equal pairs from ``at`` on, or backwards their start. Looks at ever longer pieces."""
    piece = 32
    while 0 < at if step < 0 else at < len(near):
        low, high = (at, min(at + piece, len(near))) if step > 0 else (max(at - piece, 0), at)
        differ = np.flatnonzero(far[low:high] != near[low:high])
        if len(differ):
            return low + int(differ[0]) if step > 0 else low + int(differ[-1]) + 1
        at, piece = high if step > 0 else low, piece * 4
    return at


def find_runs(parts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, end and period of all runs of each part, ordered by start and period."""
    grammar = Grammar(parts)
    words = np.concatenate(parts)
    offsets = np.cumsum([0, *(len(p) for p in parts)])
    # Where each symbol occurs: from the parts' symbols down to their halves.
    places: dict[int, list[np.ndarray]] = {}
    for root, offset in zip(grammar.roots.tolist(), offsets[:-1], strict=True):
        places.setdefault(root, []).append(np.array([offset]))
    found: dict[tuple[int, int], set[tuple[int, int]]] = {}
    for symbol in range(len(grammar.size) - 1, -1, -1):
        size = int(grammar.size[symbol])
        if size < MIN_WORDS or symbol not in places:
            continue
        here = np.concatenate(places.pop(symbol))
        half, at = int(grammar.left[symbol]), int(grammar.at[symbol])
        border = int(grammar.size[half])
        places.setdefault(half, []).append(here)
        places.setdefault(int(grammar.right[symbol]), []).append(here + border)
        for start, end, period in runs_across(words[at : at + size], border):
            for place in here.tolist():
                part = int(np.searchsorted(offsets, place, "right")) - 1
                shift = place - int(offsets[part])
                found.setdefault((part, period), set()).add((start + shift, end + shift))
    result: list[list[list[int]]] = [[] for _ in parts]
    for (part, period), pieces in found.items():
        # A symbol may hold only a piece of a run; the whole one covers it. Two runs of one period
        # share fewer words than the period.
        last: list[int] | None = None
        for start, end in sorted(pieces, key=lambda p: (p[0], -p[1])):
            if last is not None and last[1] - start >= period:
                last[1] = max(last[1], end)
            else:
                last = [start, end, period]
                result[part].append(last)
    return [sorted(((s, e, p) for s, e, p in runs), key=lambda r: (r[0], r[2])) for runs in result]


def text_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """Start, end and period of the runs of each text, counted in words from 0."""
    words, bounds = hash_words(texts, fold_case=False)
    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    parts = repeated_parts(words, bounds)
    if parts:
        for (start, end), runs in zip(parts, find_runs([words[a:b] for a, b in parts]), strict=True):
            text = int(np.searchsorted(bounds, start, "right")) - 1
            shift = start - int(bounds[text])
            result[text] += [(s + shift, e + shift, p) for s, e, p in runs]
    return result


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The text's words, joined by spaces, with one period left of each run."""
    words = text.split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs:
            edges[start + period] += 1
            edges[end] -= 1
        words = [w for w, gone in zip(words, np.cumsum(edges)[:-1].tolist(), strict=True) if not gone]
    return b" ".join(words).decode()


def _describe(batches: Iterator[pa.RecordBatch], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, texts in slices(zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True)):
            found = text_runs(texts)
            runs = [[{"start": s, "length": e - s, "period": p} for s, e, p in runs] for runs in found]
            kept = [collapse(t, r) for t, r in zip(texts, found, strict=True)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(runs, kind), pa.array(kept, pa.string())], ["key", "runs", "collapsed"])


def periodic_runs(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Find the periodic runs of every text, and the text with one period left of each.

    Returns one row for each row: ``key``, ``runs`` (start, length and smallest period in words,
    ordered by start, then period) and ``collapsed`` (the kept words joined by one space). A null
    text counts as empty: no runs, and an empty ``collapsed``. Rows that share a key stay apart.
    """
    prepare_workers(rows.sparkSession)
    named = rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
    field = named.schema["key"].dataType
    kernel = partial(_describe, key_type=to_arrow_type(field))
    return named.mapInArrow(kernel, f"key {field.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
