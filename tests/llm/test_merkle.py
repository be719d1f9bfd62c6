"""The hash tree over more than one block, and over odd rows, against one built level by level."""

import hashlib

from pyspark.sql import functions as F

from tabular_lab.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_versions_over_several_blocks(spark):
    size, changed = 4_096 + 17, {0, 4_095, 4_096, 4_112}
    rows = spark.range(size).select("id", F.lit("one").alias("of"), F.col("id").alias("hash"))
    rows = rows.union(spark.createDataFrame([(7, None, 0), (7, None, 0), (None, "two", None)], "id long, of string, hash long"))
    new = F.when(F.col("id").isin(*changed) & (F.col("of") == "one"), merkle.row_hash(F.lit("changed")))
    found = merkle.build_manifest(rows, "id", "of", merkle.row_hash("id", "of", "hash"), new).collect()
    assert len(found) == size + 3
    one = [digest(f"{len(str(i))}:{i}3:one{len(str(i))}:{i}") for i in range(size)]
    same, two = digest("1:7-1:0"), digest("-3:two-")
    root = top([top([same, same]), top(one), two])
    assert {r.root for r in found} == {root} and {r.subroot for r in found} == {top([same, same]), top(one), two}
    copied = {r.key: r.copied for r in found if r.copied}
    assert copied.keys() == changed
    for key, path in copied.items():
        version = [digest("7:changed") if i == key else leaf for i, leaf in enumerate(one)]
        assert path[0] == version[key] and path[-1] == top([top([same, same]), top(version), two]) and len(path) == 6


def test_no_rows(spark):
    rows = spark.range(0).withColumn("of", F.lit("a"))
    assert merkle.build_manifest(rows, "id", "of", merkle.row_hash("id"), F.lit(None)).count() == 0
