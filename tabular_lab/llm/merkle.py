"""A manifest of hash trees over a table's rows, and the versions that changed rows would give it.

Every row is a leaf. The leaves of a group, in the order of their keys, are hashed sixteen at a time
until one node is left, and the groups' nodes likewise give one root for the table. The tree is
persistent: a changed leaf makes a new version that holds new nodes on the leaf's way to the root
alone and shares all others. Trees are cut into aligned blocks of 4,096 nodes. A task works on whole
blocks; the blocks' top nodes are the nodes of the next table, and so on to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_lab.llm.workers import prepare_workers
from tabular_lab.session import output_path

#: Nodes that are hashed together.
RUN = 16
#: Levels of a block, and the nodes on its lowest one.
LEVELS = 3
BLOCK = RUN**LEVELS
#: The two halves of each run on the way up from a node: what stands left and right of the way.
WAY = "array<struct<before: binary, after: binary>>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def node(text: bytes) -> bytes:
    """The hash of nodes written one after another, as hexadecimal digits."""
    return hashlib.sha256(text).hexdigest().encode()


def block_levels(nodes: list[bytes], alone: bool) -> list[list[bytes]]:
    """All levels of a block from its lowest up to its top node.

    A block that is its whole tree (``alone``) ends where one node is left; any other one has LEVELS
    further levels, so that its top stands beside those of full blocks.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        levels.append([node(b"".join(levels[-1][i : i + RUN])) for i in range(0, len(levels[-1]), RUN)])
    return levels


def way_up(levels: list[list[bytes]], place: int) -> list[dict[str, bytes]]:
    """What stands beside the way from a node to the top of its block, level by level."""
    way = []
    for level in levels[:-1]:
        run = place - place % RUN
        way.append({"before": b"".join(level[run:place]), "after": b"".join(level[place + 1 : run + RUN])})
        place //= RUN
    return way


def copy_path(changed: bytes, way: list[dict[str, bytes]]) -> list[bytes]:
    """The nodes that a version has for itself: the changed one and those above it up to the root."""
    copied = [changed]
    for step in way:
        copied.append(node(step["before"] + copied[-1] + step["after"]))
    return copied


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with ``at``, their number in ``order``; equal rows take any order among themselves.

    Rows are sorted over all tasks and written once. Only the number of rows of each partition is
    joined back, one row a partition.
    """
    spark, out = rows.sparkSession, output_path(rows.sparkSession, name)
    ascending = [F.asc_nulls_first(c) for c in order]
    laid = rows.repartitionByRange(*ascending).sortWithinPartitions(*ascending)
    laid.withColumn("__at", F.monotonically_increasing_id()).write.parquet(out)
    laid = spark.read.parquet(out).withColumn("__part", F.shiftright("__at", 33))
    sizes = sorted(laid.groupBy("__part").count().collect())
    before = [(part, sum(n for _, n in sizes[:i])) for i, (part, _) in enumerate(sizes)]
    starts = spark.createDataFrame(before, "__part long, __start long")
    at = F.col("__start") + F.col("__at") - F.shiftleft("__part", 33)
    return laid.join(F.broadcast(starts), "__part").withColumn("at", at).drop("__part", "__at", "__start")


def _climb(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees block by block, from ``nodes`` (tree, at, item) to one node for each tree.

    Returns the written blocks of each step, lowest first, and ``tree`` with its top ``hash``.
    """
    spark = nodes.sparkSession

    @F.arrow_udf("binary")
    def top(hashes: pa.Array, block: pa.Array) -> pa.Array:
        rows = zip(hashes.to_pylist(), block.to_pylist(), strict=True)
        return pa.array([block_levels(row, b == 0 and len(row) < BLOCK)[-1][0] for row, b in rows], pa.binary())

    steps = []
    while True:
        at = F.floor(F.col("at") / BLOCK).alias("block")
        packed = nodes.groupBy("tree", at).agg(F.sort_array(F.collect_list(F.struct("at", "item.*"))).alias("items"))
        out = output_path(spark, name)
        packed.withColumn("top", top(F.col("items.hash"), F.col("block"))).write.parquet(out)
        steps.append(spark.read.parquet(out))
        if steps[-1].filter("block > 0").isEmpty():
            return steps, steps[-1].select("tree", F.col("top").alias("hash"))
        nodes = steps[-1].select("tree", F.col("block").alias("at"), F.struct(F.col("top").alias("hash")).alias("item"))


def _descend(steps: list[DataFrame], ways: DataFrame) -> DataFrame:
    """The way to the root from each node on the lowest level of ``steps``: ``tree``, ``at``, ``way``.

    ``ways`` holds the way from the top of each tree of the last step.
    """

    @F.arrow_udf(f"array<{WAY}>")
    def inside(hashes: pa.Array, block: pa.Array) -> pa.Array:
        rows = []
        for row, b in zip(hashes.to_pylist(), block.to_pylist(), strict=True):
            levels = block_levels(row, b == 0 and len(row) < BLOCK)
            rows.append([way_up(levels, i) for i in range(len(row))])
        return pa.array(rows, pa.list_(pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))))

    ways = ways.select("tree", F.lit(0).cast("long").alias("at"), "way")
    for step in reversed(steps):
        above = ways.withColumnRenamed("at", "block")
        found = step.join(above, ["tree", "block"]).select("tree", "way", F.col("items.at").alias("at"), inside(F.col("items.hash"), F.col("block")).alias("inside"))
        each = found.select("tree", "way", F.explode(F.arrays_zip("at", "inside")).alias("one"))
        ways = each.select("tree", "one.at", F.concat("one.inside", "way").alias("way"))
    return ways


def prove_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of each leaf of the blocks, and the copied nodes of those that changed."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            items = row["items"].flatten()
            hashes, changes = items.field("hash").to_pylist(), items.field("changed").to_pylist()
            levels = block_levels(hashes, row["block"][0].as_py() == 0 and len(hashes) < BLOCK)
            above = row["way"][0].as_py()
            subroot = row["subroot"][0].as_py()
            proofs, copies = [], []
            for start in range(0, len(hashes), RUN):
                run = b"".join(hashes[start : start + RUN])
                shared = way_up(levels, start)[1:] + above
                beside = b"".join(part for step in shared for part in (step["before"], step["after"]))
                for place in range(start, min(start + RUN, len(hashes))):
                    left = (place - start) * 64
                    own = [{"before": run[:left], "after": run[left + 64 :]}] if len(levels) > 1 else []
                    proofs.append(node(b"".join((run[:left], run[left + 64 :], beside))))
                    copies.append(None if changes[place] is None else copy_path(changes[place], own + shared))
            text = lambda values: pa.array(values, pa.binary()).cast(pa.string())
            copied = pa.array(copies, pa.list_(pa.binary())).cast(pa.list_(pa.string()))
            subroots = text([subroot] * len(hashes))
            yield pa.RecordBatch.from_arrays([items.field("key"), text(hashes), subroots, text(proofs), copied], ["key", "leaf", "subroot", "proof", "copied"])


def build_manifest(rows: DataFrame, key: str, group: str, leaf: Column, changed: Column) -> DataFrame:
    """Hash all rows into one tree and give every changed row its own version of the tree.

    ``leaf`` is a row's hash (see row_hash), ``changed`` the hash it has since, or null where it is
    the same. Groups stand in ascending order, the null group first, and so do the keys of a group;
    rows that share a key are ordered by their hash. Returns for each row:

    - ``key``, ``leaf``, ``subroot`` (its group's top node) and ``root``
    - ``proof``: the hash of all nodes beside its way to the root, from the lowest run up
    - ``copied``: the nodes of its own version, from the changed leaf to the new root; null where
      nothing changed, as such a row belongs to the version that all share

    An empty table gives no rows.
    """
    prepare_workers(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.cast("binary").alias("hash"), changed.cast("binary").alias("changed"))
    placed = _numbered(leaves, ["group", "key", "hash", "changed"], "leaves")
    # A group's number is that of its first row, so the numbers keep the order of the groups.
    first = placed.groupBy("group").agg(F.min("at").alias("tree")).withColumnRenamed("group", "of")
    placed = placed.join(first, F.col("group").eqNullSafe(F.col("of")))
    leaf_blocks, subroots = _climb(placed.select("tree", (F.col("at") - F.col("tree")).alias("at"), F.struct("hash", "key", "changed").alias("item")), "blocks")

    ranked = _numbered(subroots, ["tree"], "subroots")
    upper_blocks, top = _climb(ranked.select(F.lit(0).cast("long").alias("tree"), "at", F.struct("hash").alias("item")), "upper-blocks")
    upper = _descend(upper_blocks, top.select("tree", F.array().cast(WAY).alias("way"))).select("at", "way")
    groups = ranked.join(upper, "at").select("tree", "way", F.col("hash").alias("subroot"))

    above = _descend(leaf_blocks[1:], groups.select("tree", "way")).withColumnRenamed("at", "block")
    blocks = leaf_blocks[0].join(above, ["tree", "block"]).join(groups.select("tree", "subroot"), "tree")
    item = leaves.schema["key"].dataType.simpleString()
    found = blocks.select("block", "items", "way", "subroot").mapInArrow(prove_blocks, f"key {item}, leaf string, subroot string, proof string, copied array<string>")
    root = top.first()
    return found.withColumn("root", F.lit(None if root is None else bytes(root["hash"]).decode()).cast("string"))
