"""Benchmark decontamination: find benchmark items inside documents, edits included.

Distances count edited words. The CGK embedding (Chakraborty, Goldenberg and Koucky) walks through
a text and repeats or passes each word by a random bit that the word and the step decide; texts at a
small edit distance then agree in most places. Windows as long as an item are embedded several
times, and where a few sampled places agree with an item's, the exact edit distance decides.
Short items have no room for edits: their whole word sequence is looked up by its hash.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.llm.words import hash_runs, hash_words, mix, slices
from tabular_lab.llm.workers import prepare_workers

#: Places compared in one sample, and samples taken of one embedding.
PLACES = 3
SAMPLES = 3
#: Items searched at once; a larger benchmark is searched in several passes.
BLOCK_ITEMS = 10_000
#: Windows that a task gathers before it embeds them together.
WAITING = 1_000
#: Size, in bits, of the table that tells in how long items two neighbouring words occur.
PAIR_BITS = 20


def _place(hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in a table of 2 ** PAIR_BITS."""
    return (hashes & np.uint64((1 << PAIR_BITS) - 1)).astype(np.int64)


def _pairs(words: np.ndarray) -> np.ndarray:
    """The place of each pair of neighbouring words in the table of pairs."""
    return _place(hash_runs(words, 2))


class Items:
    """Benchmark items of a block, ready to be looked up."""

    def __init__(self, rows: list[tuple[int, str | None]], edits: float, least_words: int, recall: float):
        words, bounds = hash_words([(text or "").lower().encode("utf-8", "replace") for _, text in rows], False, True)
        every = [(key, words[a:b]) for (key, _), a, b in zip(rows, bounds[:-1], bounds[1:], strict=True) if b > a]
        found = [(key, w) for key, w in every if len(w) >= least_words]
        short = [(key, w) for key, w in every if len(w) < least_words]
        self.keys = [key for key, _ in found + short]
        self.sizes = [len(w) for _, w in found + short]
        self.words = [w for _, w in found]
        self.edits = [int(len(w) * edits) for w in self.words]
        self.pairs = np.zeros(1 << PAIR_BITS, np.uint64)
        for own in self.words:
            self.pairs[_pairs(own)] |= np.uint64(1 << len(own) % 64)
        # At the largest distance about half of the places agree, so a sample meets with 2 ** -PLACES.
        samples = math.ceil(math.log(1 - recall) / math.log(1 - 0.5**PLACES))
        self.walks = -(-samples // SAMPLES)
        self.by_length: dict[int, list[int]] = {}
        for i, own in enumerate(self.words):
            self.by_length.setdefault(len(own), []).append(i)
        self.longest = max(self.by_length, default=0)
        codes = signatures(padded(self.words, self.longest), np.array(list(map(len, self.words)), np.int64), self.walks)
        order = np.argsort(codes, axis=0, kind="stable")
        self.codes, self.order = np.take_along_axis(codes, order, 0), order
        # The sorted hashes and the places of the short items of each length, and a table that clears most other runs.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.may_be_short = np.zeros(1 << PAIR_BITS, bool)
        for length in sorted({len(w) for _, w in short}):
            places = np.array([i for i, (_, w) in enumerate(short, len(found)) if len(w) == length])
            hashes = np.concatenate([hash_runs(w, length) for _, w in short if len(w) == length])
            order = np.argsort(hashes, kind="stable")
            self.short[length] = hashes[order], places[order]
            self.may_be_short[_place(hashes)] = True

    def candidates(self, windows: np.ndarray, lengths: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a window and an item of its length that agree in some sample."""
        pairs = set()
        for sample, own in enumerate(signatures(windows, lengths, self.walks).T):
            low, high = (np.searchsorted(self.codes[:, sample], own, side) for side in ("left", "right"))
            for row in np.flatnonzero(high > low).tolist():
                pairs.update((row, item) for item in self.order[low[row] : high[row], sample].tolist())
        return pairs


def padded(texts: list[np.ndarray], length: int) -> np.ndarray:
    """Texts as rows of one array, filled up with zeros."""
    out = np.zeros((len(texts), length), np.uint64)
    for row, text in zip(out, texts, strict=True):
        row[: len(text)] = text
    return out


def embed(texts: np.ndarray, walk: int) -> np.ndarray:
    """The first half of the CGK embedding of each row.

    The whole embedding has three places for each word; its second half is mostly the padding after
    the text's end, in which any two texts agree.
    """
    count, length = texts.shape
    ended = np.concatenate([texts, np.zeros((count, 1), np.uint64)], axis=1)
    rows, at = np.arange(count), np.zeros(count, np.int64)
    out = np.empty((3 * length // 2 + 1, count), np.uint64)
    for step in range(len(out)):
        out[step] = word = ended[rows, at]
        # Words are hashes, so one bit of a multiple that changes with the step is a fair coin.
        coin = (word * np.uint64((mix_int(walk * 1_000_003 + step) | 1))) >> np.uint64(63)
        at = np.minimum(at + coin.astype(np.int64), length)
    return out


def mix_int(value: int) -> int:
    return int(mix(np.array([value + 1], np.uint64))[0])


def signatures(texts: np.ndarray, lengths: np.ndarray, walks: int) -> np.ndarray:
    """A hash of the length and PLACES sampled places for each text and each of ``walks`` * SAMPLES samples."""
    found = []
    rows = np.arange(len(texts))
    for walk in range(walks):
        places = embed(texts, walk)
        for sample in np.random.default_rng(walk).random((SAMPLES, PLACES)):
            code = lengths.astype(np.uint64)
            for share in sample:
                code = mix(code + places[(share * 1.5 * lengths).astype(np.int64), rows])
            found.append(code)
    return np.stack(found, axis=1)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The smallest number of word edits between ``item`` and any part of ``text``, and where it ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        best = row + 1
        best[1:] = np.minimum(best[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def short_copies(items: Items, keys: list, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[object, int, int, int]]:
    """Key, item, 0 and end of the first whole copy of each short item in each text."""
    for length, (hashes, places) in items.short.items():
        runs = hash_runs(words, length)
        at = np.flatnonzero(items.may_be_short[_place(runs)])
        text_of = np.searchsorted(bounds, at, "right") - 1
        low, high = (np.searchsorted(hashes, runs[at], side) for side in ("left", "right"))
        known = np.flatnonzero((high > low) & (at + length <= bounds[text_of + 1]))
        _, first = np.unique(text_of[known] * len(hashes) + low[known], return_index=True)
        for i in known[first].tolist():
            end = int(at[i] - bounds[text_of[i]]) + length
            yield from ((keys[text_of[i]], item, 0, end) for item in places[low[i] : high[i]].tolist())


def windows(items: Items, keys: list, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[object, int, int, np.ndarray, int]]:
    """Windows of lower-case texts that an item may fill: key, length, place in the region, region, and the region's first word.

    The region is the window with as many words on either side as the item may have edits.
    """
    if not len(words) or not items.words:
        return
    lengths_of = np.append(items.pairs[_pairs(words)], np.uint64(0))
    known = np.flatnonzero(lengths_of)
    lengths_of = lengths_of[known]
    text_of = np.searchsorted(bounds, known, "right") - 1
    ends = bounds[text_of + 1]
    for length, members in items.by_length.items():
        edits = items.edits[members[0]]
        own = (lengths_of >> np.uint64(length % 64)) & np.uint64(1) == 1
        total = np.concatenate([[0], np.cumsum(own)])
        stops = np.searchsorted(known, np.minimum(known + length, ends))
        # An edit breaks two pairs of neighbours at most, so a window keeps the item's other pairs.
        for i in np.flatnonzero(own & (total[stops] - total[:-1] >= length - 1 - 2 * edits)).tolist():
            text, start = int(text_of[i]), int(known[i])
            first = max(int(bounds[text]), start - edits)
            # A copy, as a view would keep the words of all texts read with this one.
            region = words[first : min(int(ends[i]), start + length + edits)].copy()
            yield keys[text], length, start - first, region, first - int(bounds[text])


def search(items: Items, documents: Iterator[tuple[list, list[bytes]]]) -> Iterator[tuple[object, int, int, int]]:
    """Key, item, distance and end of each item found in a document, at its closest place."""
    waiting: list[tuple] = []
    best: dict[tuple[object, int], tuple[int, int]] = {}

    def settle() -> None:
        lengths = np.array([length for _, length, *_ in waiting], np.int64)
        rows = padded([region[at : at + length] for _, length, at, region, _ in waiting], items.longest)
        # Popular passages fill many equal windows, which one embedding serves.
        same = mix((rows * mix(np.arange(rows.shape[1], dtype=np.uint64) + np.uint64(1))).sum(axis=1) + lengths.astype(np.uint64))
        _, first, again = np.unique(same, return_index=True, return_inverse=True)
        found: dict[int, list[int]] = {}
        for row, item in sorted(items.candidates(rows[first], lengths[first])):
            found.setdefault(row, []).append(item)
        for row, (key, _, _, region, offset) in zip(again.tolist(), waiting, strict=True):
            for item in found.get(row, ()):
                known = best.get((key, item), (items.edits[item] + 1, 0))
                if known[0] > 0 and (match := edit_distance(items.words[item], region))[0] < known[0]:
                    best[key, item] = match[0], offset + match[1]

    for keys, texts in documents:
        words, bounds = hash_words(texts, False, True)
        yield from short_copies(items, keys, words, bounds)
        waiting += windows(items, keys, words, bounds)
        if len(waiting) >= WAITING:
            settle()
            waiting.clear()
            yield from ((*pair, *match) for pair, match in best.items())
            best.clear()
    if waiting:
        settle()
        yield from ((*pair, *match) for pair, match in best.items())


def find_leaks(
    documents: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str,
    edits: float = 0.2, least_words: int = 8, recall: float = 0.98,
) -> DataFrame:
    """One row for each document and benchmark item found in it: ``key``, ``item``, ``distance``, ``end``, ``words``.

    An item of n words is found where at most ``edits`` * n words are changed, added or missing;
    ``recall`` is the share found at that largest distance, and closer copies are found more surely.
    ``end`` counts the document's words up to the item's end, ``words`` the item's own. Case and
    punctuation don't count. Items of fewer than ``least_words`` words are found without edits only;
    as the shortest also occur by chance, callers decide by ``words`` what they tell. Null texts and
    items without a word hold nothing. The benchmark goes to all tasks, in blocks of BLOCK_ITEMS items.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    block: list[tuple[int, str | None]] = []
    source = benchmark.select(F.col(item).cast("long"), F.col(item_text)).toLocalIterator()
    for last, entry in _marked_last(source):
        if entry is not None:
            block.append(tuple(entry))
        if len(block) == BLOCK_ITEMS or last:
            part = _find(rows, Items(block, edits, least_words, recall))
            found = part if found is None else found.union(part)
            block = []
    return found


def _marked_last(rows: Iterator) -> Iterator[tuple[bool, object]]:
    """Each row with whether it is the last; (True, None) if there is none."""
    held = next(rows, None)
    for row in rows:
        yield False, held
        held = row
    yield True, held


def _find(rows: DataFrame, items: Items) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        lower = lambda text: (text.as_py() or "").lower()
        texts = (row for batch in batches for row in zip(batch.column(0).to_pylist(), map(lower, batch.column(1)), strict=True))
        found = ((key, items.keys[item], distance, end, items.sizes[item]) for key, item, distance, end in search(items, slices(texts)))
        for part in itertools.batched(found, 10_000):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["key", "item", "distance", "end", "words"])

    return rows.mapInArrow(scan, "key long, item long, distance long, end long, words long")
