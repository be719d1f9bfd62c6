"""Operators on whole texts against brute-force versions over small made-up rows."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabular_lab.llm import graph, jaccard, language, leaks, pii, substrings
from tabular_lab.llm.words import hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, a very long text, short and empty ones."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: rng.choices(words, k=n)
    base, passage = text(120), text(60)
    made = [None, "", " \n\x0b", "one", "one", "One two three", text(5), base, base, passage, text(20_000)]
    for edits in range(1, 40):
        changed = list(base)
        for _ in range(edits % 12):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        made += [changed, text(30) + passage[: 40 + edits % 20] + text(30), ["x"] * (edits + 40)]
    return [(i, t if t is None or isinstance(t, str) else " ".join(t), None) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(5)


def test_jaccard_components(documents, rows):
    sets = {}
    for key, text, _ in rows:
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {key: key for key in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {key: low if value == high else value for key, value in component.items()}
    found = {r.key: (r.n, r.component) for r in jaccard.link_documents(documents, "doc_id", "text").collect()}
    assert found == {key: (len(sets[key]), component[key]) for key in sets}
    assert max(collections.Counter(component.values()).values()) > 10


def test_trie_agrees_with_plain_intersections():
    rng = np.random.default_rng(1)
    base = np.sort(rng.choice(5_000, 600, replace=False)).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[: rng.integers(1, 600)], rng.integers(0, 5_000, rng.integers(0, 300)).astype(np.uint64)])) for _ in range(60)]
    want = [100 * len(np.intersect1d(base, s)) >= 75 * len(np.union1d(base, s)) for s in sets]
    assert jaccard.similar(base, sets, 75) == want and any(want) and not all(want)
    for own, linked in zip(sets, want, strict=True):
        assert jaccard.may_link(len(base), jaccard.sketch(base), len(own), jaccard.sketch(own), 75) or not linked


def test_repeated_passages(documents, rows):
    size, first, want = 50, {}, {}
    for key, text, _ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i : i + size]), key) < key:
                gone.update(range(i, i + size))
        want[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.key: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(documents, "doc_id", "text", size).collect()}
    assert found == want


def test_leaks_are_found_with_edits(spark, rows):
    rng = random.Random(5)
    noise = [w for _, text, _ in rows[10:12] for w in text.split()]
    items = [(i, " ".join(rng.choices(noise, k=rng.randint(12, 60)))) for i in range(60)] + [(60, None), (61, "two words")]
    texts = []
    for key, item in items[:60]:
        words = item.split()
        for _ in range(len(words) // 8):
            words[rng.randrange(len(words))] = "changed"
        texts.append((key, " ".join(["made", "up", *words, "end"]).upper() if key % 2 else f"so, {item}!"))
    texts += [(100, None), (101, ""), (102, "two words " * 40), (103, " ".join(rng.choices(noise, k=3_000)))]
    documents = spark.createDataFrame(texts, "key long, text string")
    benchmark = spark.createDataFrame(items, "item long, text string")
    found = leaks.find_leaks(documents, "key", "text", benchmark, "item", "text").collect()
    assert [(r.key, r.distance, r.end, r.words) for r in found if r.item == 61] == [(102, 0, 2, 2)]
    found = [r for r in found if r.item != 61]
    assert all(r.key == r.item for r in found)
    assert {r.key for r in found if r.distance == 0} >= {k for k, _ in items[:60] if k % 2 == 0}
    assert len(found) >= 58
    assert leaks.find_leaks(documents, "key", "text", benchmark.limit(0), "item", "text").count() == 0
    assert leaks.find_leaks(documents.limit(0), "key", "text", benchmark, "item", "text").count() == 0


def test_language_on_rows_kept_apart(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(documents.filter(~held_out), "text", "lang", "doc_id")
    found = documents.filter(held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", language.predict(F.col("text"), model).alias("p"))
    assert found.select(F.avg((F.col("lang") == F.col("p.language")).cast("int"))).head()[0] > 0.97
    blank = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string").select(language.predict(F.col("text"), model).alias("p"))
    assert {tuple(r.p) for r in blank.collect()} == {("und", 0.0, False)}
    assert language.fit(documents.limit(0), "text", "lang", "doc_id").languages == ["und"]


# Made up for the test: none of these values belongs to anyone.
PERSONAL = [
    "a@b.c.d+x@y.org @z.com q@w", "x" * 3_000 + "@h.io", "ip 1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (415) 555-0100 or +12 34", "é 💡 +44 20 7946 0958", None, "", "1" * 5_000, "1." * 3_000,
]


def test_rules_match_their_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in filter(None, PERSONAL):
        found = pii.by_rule(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        valid = lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))
        assert [s[1:] for s in found if s[0] == "ip"] == [m.span() for m in ip.finditer(text) if valid(m)]
    kinds = collections.Counter(kind for text in filter(None, PERSONAL) for kind, *_ in pii.by_rule(text))
    assert (kinds["card"], kinds["phone"]) == (1, 2)


def test_trees_pick_personal_values_and_redaction_hides_them(spark):
    selector = pii.train_selector()
    made = pii.examples(1_000, seed=77)
    share = lambda personal: np.mean([bool(selector.select(text, [])) for text, answer in made if answer == personal])
    assert share(True) > 0.9 and share(False) < 0.02
    texts = spark.createDataFrame([(t,) for t in [*PERSONAL, 'token = "1beb58b8af68854f0e01b4ad40cdbb6a" end']], "text string")
    spans = texts.withColumn("found", pii.find_personal(F.col("text"), selector))
    redacted = [r[0] for r in spans.select(pii.redact(F.col("text"), selector)).collect()]
    assert redacted[-1] == 'token = "[SECRET]" end' and redacted[5] == "é 💡 [PHONE]" and redacted[6] is None


def test_long_secrets_are_redacted_to_their_end(spark):
    selector = pii.train_selector()
    # Made up for the test: random letters in the form of a signed web token and of a long key.
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-", k=n))
    secrets = [".".join(map(letters, (36, 240, 43))), letters(700), "".join(rng.choices("0123456789abcdef", k=512))]
    texts = spark.createDataFrame([(f"so token={secret} end",) for secret in secrets], "text string")
    found = texts.withColumn("found", pii.find_personal(F.col("text"), selector))
    assert {r[0] for r in found.select(pii.redact(F.col("text"), selector)).collect()} == {"so token=[SECRET] end"}


def test_account_and_phone_numbers_of_several_countries():
    selector = pii.train_selector()
    # Examples from public format descriptions and made-up numbers: none belongs to anyone.
    accounts = [
        "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32",
        "FR1420041010050500013M02606", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "BE68 5390 0754 7034",
    ]
    phones = ["01 23 45 67 89", "01.23.45.67.89", "0123456789", "030 12345678", "(030) 12345678", "0171/1234567", "089 / 123456", "612 34 56 78", "020 7946 0958"]
    for kind, cue, values in (("identity", "IBAN", accounts), ("contact", "call me at", phones)):
        for value in values:
            text = f"so {cue} {value} EUR"
            assert [(k, text[a:b]) for k, a, b in selector.select(text, [])] == [(kind, value)]
    assert not any(selector.select(f"on {date} we met", []) for date in ("01.02.2024", "05-11-2023 10:20", "2024-01-15"))


def test_short_benchmark_items_are_found_as_whole_copies(spark):
    items = [(1, "Who wrote the Odyssey?"), (2, "who wrote the odyssey"), (3, "Homer"), (4, "name three noble gases"), (5, "?!"), (6, "the Odyssey in the")]
    texts = [(1, "So: who wrote the Odyssey? Homer, says Homer."), (2, "Name three gases"), (3, "who wrote"), (4, "the Odyssey"), (5, "In the"), (6, "NAME THREE NOBLE GASES")]
    documents = spark.createDataFrame(texts, "key long, text string").coalesce(1)
    found = leaks.find_leaks(documents, "key", "text", spark.createDataFrame(items, "item long, text string"), "item", "text")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 5, 4), (1, 2, 0, 5, 4), (1, 3, 0, 6, 1), (6, 4, 0, 4, 4)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, first), (1, first), (2, first + " more"), (None, first), (None, second), (None, second), (3, third), (3, fourth), (4, fourth)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (None, second), (3, third), (3, fourth)], key=str)


def test_rows_without_dropped_keys(spark, monkeypatch):
    """Both ways to drop keys keep rows without a key."""
    rows = spark.createDataFrame([(k, str(k)) for k in (1, 2, 2, 3, None)], "k long, v string")
    dropped = spark.createDataFrame([(2,), (2,), (None,), (9,)], "gone long")
    for limit in (10, 0):
        monkeypatch.setattr(graph, "BROADCAST_KEYS", limit)
        assert {r.v for r in graph.without(rows, "k", dropped, "gone").collect()} == {"1", "3", "None"}


def test_waiting_windows_keep_only_their_own_words():
    """A window waits for others, which mustn't keep all texts read so far in memory."""
    text = "a made up question of some twelve words that no real benchmark asks"
    words, bounds = hash_words([f"before {text} after".encode()], False, True)
    found = list(leaks.windows(leaks.Items([(1, text)], 0.2, 8, 0.98), ["doc"], words, bounds))
    assert found and all(region.base is None for _, _, _, region, _ in found)
