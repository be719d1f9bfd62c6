"""Removal of passages that repeat across documents, by blocks that their content decides.

The corpus itself is the reference. Its texts are cut into blocks at places that the words alone
decide, so equal passages get equal blocks wherever they lie. Every document is factored against
the index of all blocks: a run of blocks that a document with a smaller key also has is a copied
factor, whatever its length. Only at the ends of factors, where a block is known in part, are single
windows of words looked up, and those settle where the duplicate span begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.llm.graph import hash_filter, may_hold, passes
from tabular_lab.llm.words import hash_runs, hash_words, mix, slices
from tabular_lab.llm.workers import prepare_workers
from tabular_lab.session import output_path

#: Words of the runs that decide where blocks lie.
ANCHOR = 8


def cut(words: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut a text's windows of ``size`` words into blocks of neighbours with the same smallest anchor.

    Returns all windows' hashes and, for each block, its first and last window, its anchor and a
    hash of all its words. A block has fewer windows than a window has words, so its first and last
    window and their distance tell all its words.
    """
    windows, anchors = hash_runs(words, size), hash_runs(words, ANCHOR)
    if not len(windows):
        return windows, *(np.zeros(0, np.int64),) * 2, *(windows,) * 2
    views = np.lib.stride_tricks.sliding_window_view(anchors, size - ANCHOR + 1)
    least = np.arange(len(windows)) + views.argmin(axis=1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(windows)]]) - 1
    content = mix(windows[first] ^ mix(windows[last] + (last - first).astype(np.uint64)))
    return windows, first, last, anchors[least[first]], content


def _owned(content: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    """A hash of each block together with the document that holds it."""
    return mix(content ^ mix(np.atleast_1d(np.asarray(key, np.int64)).view(np.uint64)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
    """The key and word hashes of each row (key, text)."""
    for batch in batches:
        for keys, texts in slices(zip(batch.column(0).to_pylist(), map(pa.StringScalar.as_py, batch.column(1)), strict=True)):
            words, bounds = hash_words(texts, fold_case=False)
            for key, start, end in zip(keys, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield key, words[start:end]


def _batches(rows: Iterator[tuple[int | None, list[np.ndarray]]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Batches of the documents' columns, each after its document's key."""
    keys, columns, size = [], [[] for _ in names], 0

    def batch() -> pa.RecordBatch:
        lengths = list(map(len, columns[0]))
        repeated = pa.array(keys, pa.int64()).take(pa.array(np.repeat(np.arange(len(keys)), lengths)))
        return pa.record_batch([repeated, *(pa.array(np.concatenate(c).view(np.int64)) for c in columns)], ["key", *names])

    for key, values in rows:
        keys.append(key)
        for column, value in zip(columns, values, strict=True):
            column.append(value)
        size += len(values[0])
        if size >= 20_000:
            yield batch()
            keys, columns, size = [], [[] for _ in names], 0
    if keys:
        yield batch()


def repeated_spans(documents: DataFrame, size: int) -> DataFrame:
    """``key`` and ``spans`` (first and last window) of every row of (key, text) with repeated words.

    Each window in a span is a run of ``size`` words that a document with a smaller key also has.
    """
    spark = documents.sparkSession
    names = ["first", "last", "anchor", "content"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int | None, list[np.ndarray]]]:
            for key, words in _texts(batches):
                _, first, last, anchor, content = cut(words, size)
                yield key, [first, last, anchor, content]

        return _batches(rows(), names)

    folder = output_path(spark, "blocks")
    documents.mapInArrow(index, "key long, " + ", ".join(f"{n} long" for n in names)).write.parquet(folder)
    parsed = spark.read.parquet(folder)

    # The index: each distinct block with the first document that has it.
    folder = output_path(spark, "block-index")
    seen = parsed.filter("key is not null").groupBy("content")
    # Equal blocks have equal anchors.
    seen.agg(F.min("key").alias("key"), F.max("key").alias("latest"), F.min("anchor").alias("anchor")).write.parquet(folder)
    known = spark.read.parquet(folder)
    copied = (
        parsed.join(known.filter("key < latest").select("content", F.col("key").alias("source")), "content")
        .filter("source < key")
        .select("key", "first", "last")
    )

    # Ends of factors: different blocks around one anchor, from more than one document.
    ends = known.groupBy("anchor").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("latest").alias("high"))
    near_ends = may_hold(hash_filter(ends.filter("n > 1 and low < high"), "anchor"), F.col("anchor"))

    @F.arrow_udf("long")
    def owned(content: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(_owned(content.to_numpy().view(np.uint64), key.to_numpy()).view(np.int64))

    open_blocks = spark.sparkContext.broadcast(hash_filter(known.filter(near_ends).select(owned("content", "key").alias("hash")), "hash"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int | None, list[np.ndarray]]]:
            for key, words in _texts(batches):
                windows, first, last, _, content = cut(words, size)
                chosen = np.repeat(passes(open_blocks.value, _owned(content, key)), last - first + 1)
                yield key, [np.flatnonzero(chosen), windows[chosen]]

        return _batches(rows(), ["first", "window"])

    folder = output_path(spark, "windows")
    documents.filter("key is not null").mapInArrow(look_up, "key long, first long, window long").write.parquet(folder)
    windows = spark.read.parquet(folder)
    sources = windows.groupBy("window").agg(F.min("key").alias("source"), F.max("key").alias("latest")).filter("source < latest")
    single = windows.join(sources.select("window", "source"), "window").filter("source < key").select("key", "first", F.col("first").alias("last"))
    return copied.union(single).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(documents: DataFrame, key: str, text: str, size: int = 50) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` of every document.

    A word goes if a run of ``size`` words around it also starts in a document with a smaller key;
    runs are judged on the texts as given. ``kept`` joins the other words by one space. Words are
    cut at spaces, tabs and line breaks. Null texts count as empty. Keys are whole numbers; rows
    that share one must be equal and are sources for other keys alone; rows without a key stay whole.
    """
    if size <= ANCHOR:
        raise ValueError(f"size must be over {ANCHOR}")
    prepare_workers(documents.sparkSession)
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    folder = output_path(documents.sparkSession, "spans")
    repeated_spans(texts, size).write.parquet(folder)
    spans = documents.sparkSession.read.parquet(folder)
    # Texts without spans are most of the corpus and need not move.
    has_spans = may_hold(hash_filter(spans.select(F.xxhash64("key").alias("hash")), "hash"), F.xxhash64("key"))
    marked = texts.withColumn("has_spans", has_spans)
    joined = marked.filter("has_spans").join(spans, "key", "left").select("key", "text", "spans")
    whole = marked.filter("not has_spans").select("key", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, counts, kept = [], [], []
            for value, found in zip(batch.column(1), batch.column(2), strict=True):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                counts.append(len(words))
                if found.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, found.values.field("first").to_numpy(), 1)
                    np.add.at(edges, found.values.field("last").to_numpy() + size, -1)
                    words = [word for word, gone in zip(words, np.cumsum(edges).tolist(), strict=False) if not gone]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, ["key", "n_words", "n_removed", "kept"])

    return joined.union(whole).mapInArrow(keep, "key long, n_words long, n_removed long, kept string")
