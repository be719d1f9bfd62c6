"""Chats, web archives and vectors over small made-up rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabular_lab.llm import ann, chat, jobs, warc


def test_chats_read_back_as_written(spark):
    # Made-up turns, some written to look like the template's own strings.
    hostile = r"\### Assistant: </turn> ok \\ <\/turn> #### x: y </turn" "\n</turn>\n"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, None, None), (2, 0, None, None), (3, 1, "assistant", "b"), (3, 0, "user", "a"), (4, 0, "a: b", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(rows, "conv_id", "turn", "role", "text")
    found = {
        r.conversation: r
        for r in chats.select("conversation", "valid", chat.parse_turns(chat.formatted("segments")).alias("turns"), chat.learned("segments").alias("learned")).collect()
    }
    assert [tuple(t) for t in found[1].turns] == [("user", hostile), ("assistant", hostile)] and found[1].learned == hostile
    assert [tuple(t) for t in found[2].turns] == [("", "")] * 2 and not found[2].valid
    assert [tuple(t) for t in found[3].turns] == [("user", "a"), ("assistant", "b")] and found[3].valid
    assert [tuple(t) for t in found[4].turns] == [("a: b", "")]
    assert jobs.chat_digests(rows.limit(0)).count() == 0


def test_archives(spark, tmp_path):
    html = {5: "same", 2: "same", 9: "same", 1: None, 3: "", 4: "long \r\n\r\n" * 9_000, 7: "é"}
    pages = spark.createDataFrame([(k, f"http://x/{k}\r\nX: é" if k != 7 else None, v) for k, v in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, "page_id", "url", "html", str(tmp_path / "a"))
    found = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {k: r.refers_to for k, r in found.items() if r.type == "revisit"} == {5: "2", 9: "2", 3: "1"}
    assert all(r.problem is None and r.payload_digest == warc.digest((html[k] or "").encode()) for k, r in found.items())
    assert all(bytes(r.payload).decode() == (html[k] or "") for k, r in found.items() if r.type == "response")
    warc.write_archives(pages.limit(0), "page_id", "url", "html", str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_archives_are_reported():
    records = [warc.to_record(str(i), None, b"page %d" % i, None) for i in range(3)]
    whole = warc.to_archive([records[0], records[1].replace(b"page 1", b"pale 1"), records[2][:-6]])
    assert [r["problem"] is None for r in warc.read_archive(whole)] == [True, False, False]
    assert [r["problem"] is None for r in warc.read_archive(whole[:-3])] == [True, False, False]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(4_000, 8)).astype(np.float32)
    values[1_000:2_000] = values[0]
    odd = [None, [], [0.0] * 8, [None, *[1.0] * 7], [float("nan"), *[1.0] * 7], [float("inf"), *[1.0] * 7]]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in ann.search(table, "vec_id", "embedding", F.col("vec_id") % 100 == 0).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append(r.key)
    scores = values.astype(float) @ values.T.astype(float)
    hits = 0
    for query in range(0, 4_000, 100):
        own = np.round(scores[query], 9)
        own[query] = -np.inf
        hits += len({*np.lexsort((np.arange(4_000), -own))[:20].tolist()} & {*found[query]})
    assert len(found) == 40 and hits / 800 >= 0.9
    assert ann.search(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_partitions_reach_their_recall():
    centres = np.random.default_rng(1).normal(size=(40, 16))
    vectors = np.repeat(centres, 60, axis=0) + np.random.default_rng(2).normal(size=(2_400, 16)) * 0.3
    model = ann.learn(vectors, 12, 0.95)
    sizes = np.bincount(model.ranked(vectors, 1)[:, 0], minlength=12)
    assert model.visits < 12 and sizes.max() < 3 * sizes.mean()


def test_queries_visit_parts_until_they_hold_enough_rows():
    model = ann.Partitions(np.diag([3.0, 2.0, 1.0, 0.5]), np.zeros(4), 1)
    visited = lambda sizes: [parts.tolist() for parts in model.visited(np.ones((1, 4)), np.array(sizes), 21)]
    assert visited([21, 9, 9, 9]) == [[0]] and visited([20, 0, 1, 9]) == [[0, 1, 2]] and visited([1, 1, 1, 1]) == [[0, 1, 2, 3]]


def test_search_of_many_parts_reaches_its_recall(spark, monkeypatch):
    """Ten parts of clustered vectors; queries visit few of them and find nine tenths of what a full search finds."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 12))
    vectors = centres[rng.integers(0, 40, 30_000)] + rng.normal(0, 0.3, (30_000, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": pa.array(np.arange(30_000)), "embedding": pa.array(list(vectors))})).repartition(6)
    seen = []
    learned = ann._learn_in_task
    monkeypatch.setattr(ann, "_learn_in_task", lambda *asked: seen.append(learned(*asked)) or seen[0])
    found: dict[int, list[int]] = {}
    for r in ann.search(table, "vec_id", "embedding", F.col("vec_id") % 300 == 0).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append(r.key)
    assert len(seen[0].bias) == 10 and seen[0].visits <= 5
    scores = vectors[::300] @ vectors.T
    scores[np.arange(100), np.arange(0, 30_000, 300)] = -np.inf
    exact = np.argsort(-scores, axis=1)[:, :20]
    assert all(len(keys) == 20 for keys in found.values()) and len(found) == 100
    assert np.mean([len(set(found[300 * i]) & set(row.tolist())) for i, row in enumerate(exact)]) >= 18
