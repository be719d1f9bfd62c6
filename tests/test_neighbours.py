"""The search for nearest rows keeps few rows in memory and loses none of equal distance."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabular_lab.operators.blocks import block_pairs, pack_points
from tabular_lab.operators.neighbors import Nearest, knn_join, widened
from tabular_lab.session import BATCH


def test_blocks_give_the_nearest_of_all():
    """Whole numbers, so that many distances are equal; ids descend, so that later rows win."""
    rng = np.random.default_rng(0)
    x, refs, ids = rng.integers(0, 3, (700, 4)).astype(float), rng.integers(0, 3, (900, 4)).astype(float), np.arange(900)[::-1]
    nearest = Nearest(x, 5)
    for start in range(0, 900, 250):
        part = refs[start : start + 250]
        nearest.meet(part, widened(part), ids[start : start + 250], start)
    far = np.round(np.sqrt(((x[:, None] - refs) ** 2).sum(2)), 9)
    assert nearest.ref_id.tolist() == [ids[np.lexsort((ids, row))[:5]].tolist() for row in far]


def test_a_search_takes_little_memory():
    """All differences of 2,048 queries and 8,192 rows in 30 columns would take 4 GB."""
    rng = np.random.default_rng(0)
    nearest, refs = Nearest(rng.normal(size=(2_048, 30)), 5), rng.normal(size=(8_192, 30))
    tracemalloc.start()
    nearest.meet(refs, widened(refs), np.arange(8_192), 0)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 200e6


def test_fewer_rows_than_asked_for(spark):
    rows = spark.range(7).select("id", (F.col("id") % 2).alias("part"), F.array(F.col("id").cast("double")).alias("vec"))
    found = knn_join(rows, rows, 5, by=["part"]).groupBy("part", "id").agg(F.count("*").alias("n"), F.min("distance").alias("least"))
    assert sorted((r.part, r.n, r.least) for r in found.collect()) == [(0, 4, 0.0)] * 4 + [(1, 3, 0.0)] * 3


def test_workers_receive_few_pairs_of_blocks_at_once(spark):
    """A pair of blocks with 30 columns takes a megabyte, and 144 pairs meet here."""
    spark.conf.unset(BATCH)
    rows = spark.range(0, 24_576, 1, 12).select("id", F.array_repeat(F.col("id").cast("double"), 30).alias("vec"))
    blocks = pack_points(rows)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["bytes", "pairs"])

    most, pairs = block_pairs(blocks, blocks).mapInArrow(sizes, "bytes long, pairs long").agg(F.max("bytes"), F.sum("pairs")).first()
    assert pairs >= 144 and most < 10e6
