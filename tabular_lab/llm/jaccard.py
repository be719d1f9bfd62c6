"""Exact Jaccard join over sets of word n-grams, reported as connected components.

Sets are kept in one global order. Two sets that are similar enough share an n-gram of their
prefixes, so documents meet by the n-grams of their prefixes. N-grams that a sample of documents
shows to be frequent come last, which keeps common passages out of the prefixes. Two tests with no
misses (set sizes, and parity sketches whose distance never exceeds that of the sets) leave few
pairs. Those are settled exactly on a trie of ordered sets.

A large group of near copies never becomes all its pairs: each document is first compared with one
leader per n-gram, and after that only documents of different components are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_lab.llm.graph import components, only_with, without
from tabular_lab.llm.words import hash_runs, hash_words, slices
from tabular_lab.llm.workers import prepare_workers
from tabular_lab.session import output_path

#: Documents in the sample that tells frequent n-grams, and how many of these the order knows at most.
#: Both bear on speed alone: the join is exact in any order.
ORDER_ROWS = 10_000
ORDER_GRAMS = 300_000
#: Documents that meet in one task when the members of one n-gram are compared.
TILE = 1_000


def ngram_sets(documents: DataFrame, key: str, text: str, size: int = 5) -> DataFrame:
    """``key``, ``n``, ``grams`` and ``sketch`` of every document.

    Words are cut at spaces, tabs and line breaks and A to Z are lower-cased. ``grams`` holds the
    distinct n-grams' 64-bit hashes in ascending order; a text of fewer words is one n-gram, and a
    text without words, or null, has none.
    """
    prepare_workers(documents.sparkSession)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in slices(zip(batch.column(0).to_pylist(), map(lambda x: x.as_py(), batch.column(1)), strict=True)):
                words, bounds = hash_words(texts, fold_case=True)
                runs = hash_runs(words, size)
                found = []
                for start, end in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                    grams = runs[start : end - size + 1] if end - start >= size else hash_runs(words[start:end], end - start) if end > start else words[:0]
                    grams = np.sort(grams)
                    found.append(grams[np.concatenate([[True], grams[1:] != grams[:-1]])] if len(grams) else grams)
                columns = [
                    pa.array(keys, pa.int64()),
                    pa.array([len(g) for g in found], pa.int64()),
                    pa.array([g.tobytes() for g in found], pa.binary()),
                    pa.array([sketch(g) for g in found], pa.binary()),
                ]
                yield pa.record_batch(columns, ["key", "n", "grams", "sketch"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sets, "key long, n long, grams binary, sketch binary")


def sketch(grams: np.ndarray) -> bytes:
    """Parity of the number of n-grams in each of at least 2n places, a power of two from 2,048 up.

    An n-gram that two sets don't share changes one bit, so the sketches differ in no more bits
    than the sets in n-grams.
    """
    places = max(2_048, 1 << (2 * len(grams)).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1, bitorder="little").tobytes()


def least_overlap(a: int, b: int, percent: int) -> int:
    """The smallest overlap of sets of sizes a and b with 100 * overlap >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def may_link(a: int, sketch_a: bytes, b: int, sketch_b: bytes, percent: int) -> bool:
    """False only if sets with these sizes and sketches can't be similar enough."""
    least = least_overlap(a, b, percent)
    if least > min(a, b):
        return False
    x, y = int.from_bytes(sketch_a, "little"), int.from_bytes(sketch_b, "little")
    wide, narrow = 8 * max(len(sketch_a), len(sketch_b)), 8 * min(len(sketch_a), len(sketch_b))
    if len(sketch_a) < len(sketch_b):
        x, y = y, x
    while wide > narrow:
        wide //= 2
        x = x >> wide ^ x & (1 << wide) - 1
    return (x ^ y).bit_count() <= a + b - 2 * least


def similar(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Which of ``sets`` are similar enough to ``probe``; all hold ascending values.

    The sets form a trie: in lexicographic order, each shares a path with the one before, and the
    overlap with the probe along that path is counted once. A branch ends where the overlap so far
    and what remains can't reach the least overlap.
    """
    result = [False] * len(sets)
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    path, depth = sets[0][:0], 0
    hits = np.zeros(1, np.int64)
    for i in order:
        own = sets[i]
        least = least_overlap(len(probe), len(own), percent)
        common = min(depth, len(own))
        differs = np.flatnonzero(path[:common] != own[:common])
        depth = int(differs[0]) if len(differs) else common
        hits = hits[: depth + 1]
        while depth < len(own) and hits[-1] + len(own) - depth >= least:
            part = own[depth : depth + 256]
            at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
            hits = np.concatenate([hits, hits[-1] + np.cumsum(probe[at] == part)])
            depth += len(part)
        path = own
        result[i] = depth == len(own) and bool(hits[-1] >= least)
    return result


def link_documents(documents: DataFrame, key: str, text: str, size: int = 5, percent: int = 75) -> DataFrame:
    """``key``, ``n`` (its number of distinct n-grams) and ``component`` of every document.

    Documents link when the overlap of their sets is at least ``percent`` of the union; the
    component is the smallest key that links reach. Documents without words link with nothing.
    Keys are whole numbers; rows that share one are taken as linked, and a null key has no
    component.
    """
    spark = documents.sparkSession
    folder = output_path(spark, "ngram-sets")
    ngram_sets(documents, key, text, size).withColumn("digest", F.unhex(F.sha1("grams"))).write.parquet(folder)
    sets = spark.read.parquet(folder)
    # Equal sets form a class; its smallest key stands for it.
    classes = sets.filter("n > 0").groupBy("digest").agg(F.min("key").alias("class"))
    own = sets.select("key", "n", "digest").join(classes, "digest", "left")
    folder = output_path(spark, "copies")
    own.filter("key > class").select("key").write.parquet(folder)
    distinct = without(sets.filter("n > 0 and key is not null").select("key", "grams"), "key", spark.read.parquet(folder), "key")
    shared = _shared_grams(distinct, sets.count(), percent)
    first = _links(sets, shared.select(F.col("leader").alias("a"), F.col("key").alias("b")).distinct(), percent)
    known = components(first, "a", "b")
    second = _links(sets, _unsettled(sets, shared, known, percent), percent)
    whole = components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second), "a", "b")
    linked = own.join(whole, F.col("class") == F.col("node"), "left")
    return linked.select("key", "n", F.coalesce("component", "class", "key").alias("component"))


def _shared_grams(sets: DataFrame, count: int, percent: int) -> DataFrame:
    """``gram``, ``leader`` and ``key``: who shares an n-gram of the prefixes with the smallest key.

    Copies mostly have larger keys than their original, so they meet it as their leader.
    """
    spark = sets.sparkSession
    share = ORDER_ROWS / max(1, count)
    chosen = sets.filter(F.pmod(F.xxhash64(F.lit("order"), "key"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(1):
                yield pa.record_batch([pa.array(np.frombuffer(value.as_py(), np.int64))], ["gram"])

    counted = chosen.mapInArrow(grams, "gram long").groupBy("gram").count().filter("count > 2")
    frequent = counted.orderBy(F.desc("count"), "gram").limit(ORDER_GRAMS).collect()
    late = np.array([r[0] for r in frequent], np.int64).view(np.uint64)
    times = np.array([r[1] for r in frequent], np.int64)[np.argsort(late)]
    order = spark.sparkContext.broadcast((np.sort(late), times))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, times = order.value
        for batch in batches:
            found, lengths = [], []
            for value in batch.column(1):
                own = np.frombuffer(value.as_py(), np.uint64)
                if len(late):
                    at = np.minimum(np.searchsorted(late, own), len(late) - 1)
                    is_late = late[at] == own
                    last = own[is_late][np.argsort(times[at[is_late]], kind="stable")]
                    own = np.concatenate([own[~is_late], last])
                found.append(own[: len(own) - -(-percent * len(own) // 100) + 1].view(np.int64))
                lengths.append(len(found[-1]))
            repeat = np.repeat(np.arange(batch.num_rows), lengths)
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found)), batch.column(0).take(pa.array(repeat))], ["gram", "key"])

    met = sets.mapInArrow(prefixes, "gram long, key long").repartition("gram").sortWithinPartitions("gram", "key")

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_gram, leader = None, None
        for batch in batches:
            gram, key = (c.to_numpy() for c in batch.columns)
            if not len(gram):
                continue
            starts = np.concatenate([[gram[0] != last_gram], gram[1:] != gram[:-1]])
            where = np.maximum.accumulate(np.where(starts, np.arange(len(gram)), -1))
            lead = np.where(where >= 0, key[where], key[0] if leader is None else leader)
            follows = lead != key
            yield pa.record_batch([pa.array(x[follows]) for x in (gram, lead, key)], ["gram", "leader", "key"])
            last_gram, leader = gram[-1], lead[-1]

    folder = output_path(spark, "shared-grams")
    met.mapInArrow(leaders, "gram long, leader long, key long").write.parquet(folder)
    return spark.read.parquet(folder)


def _links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    spark = sets.sparkSession
    of = lambda side, *columns: sets.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, sketch_a: pa.Array, b: pa.Array, sketch_b: pa.Array) -> pa.Array:
        return pa.array([may_link(*(x.as_py() for x in row), percent) for row in zip(a, sketch_a, b, sketch_b, strict=True)], pa.bool_())

    near = pairs.join(of("a", "n", "sketch"), "a").join(of("b", "n", "sketch"), "b")
    folder = output_path(spark, "candidates")
    near.filter(possible("n_a", "sketch_a", "n_b", "sketch_b")).select("a", "b").write.parquet(folder)
    near = spark.read.parquet(folder)
    # The sets are large, so each side of the join leaves out those that it has in no pair.
    side = lambda name: only_with(sets.select("key", "grams"), "key", near, name).select(F.col("key").alias(name), F.col("grams").alias(f"grams_{name}"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            start = 0
            for end in range(1, len(a) + 1):
                if end == len(a) or a[end] != a[start]:
                    probe = np.frombuffer(batch.column(2)[start].as_py(), np.uint64)
                    others = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(3)[start:end]]
                    linked = [k for k, fits in zip(b[start:end], similar(probe, others, percent), strict=True) if fits]
                    yield pa.record_batch([pa.array([a[start]] * len(linked), pa.int64()), pa.array(linked, pa.int64())], ["a", "b"])
                    start = end

    both = near.join(side("b"), "b").join(side("a"), "a").select("a", "b", "grams_a", "grams_b")
    return both.sortWithinPartitions("a").mapInArrow(exact, "a long, b long")


def _unsettled(sets: DataFrame, shared: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs that share an n-gram, may link and lie in different components so far."""
    component = lambda side: known.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
    placed = shared.join(component("key"), "key", "left").join(component("leader"), "leader", "left")
    placed = placed.select("gram", "leader", "key", F.coalesce("key_component", "key").alias("of"), F.coalesce("leader_component", "leader").alias("leader_of"))
    # A passage gives many n-grams the same members; one of them is enough.
    groups = placed.groupBy("gram").agg(
        F.count("*").alias("others"),
        F.max((F.col("of") != F.col("leader_of")).cast("int")).alias("open"),
        F.min("leader").alias("first"),
        F.bit_xor(F.xxhash64("key")).alias("who"),
        F.bit_xor(F.xxhash64(F.lit("again"), "key")).alias("who_again"),
    )
    # Two members that differ from each other differ in one case at least from their leader.
    groups = groups.filter("open = 1 and others > 1").groupBy("first", "who", "who_again", "others").agg(F.min("gram").alias("gram"))
    open_groups = groups.select("gram", F.ceil((F.col("others") + 1) / TILE).cast("int").alias("tiles"))
    inside = placed.join(open_groups, "gram")
    members = inside.select("gram", "key", "of", "tiles").union(inside.select("gram", "leader", "leader_of", "tiles").distinct())
    members = members.withColumn("own", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
    tiled = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.join(sets.select("key", "n", "sketch"), "key").select(
        "gram", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "of", "n", "sketch"
    )

    def compare(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        rows.sort(key=lambda row: row[:2])
        for i, (n, key, of, own, apart, bits) in enumerate(rows):
            most = n * 100 / percent
            for n2, key2, of2, own2, _, bits2 in rows[i + 1 :]:
                if n2 > most:
                    break
                if of != of2 and (not apart or own != own2) and may_link(n, bits, n2, bits2, percent):
                    yield min(key, key2), max(key, key2)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, tile in itertools.groupby(rows, key=lambda row: row[:3]):
            if found := set(compare([(n, key, of, own, low != high, bits) for _, low, high, own, key, of, n, bits in tile])):
                yield pa.record_batch([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])

    place = ["gram", "low", "high"]
    return tiled.repartition(*place).sortWithinPartitions(*place).mapInArrow(tiles, "a long, b long").distinct()
