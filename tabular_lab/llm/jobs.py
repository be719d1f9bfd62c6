"""Whole-table jobs over documents, conversations, pages and embeddings.

Each job reads Parquet tables from ``folder``, applies one operator to every row and returns one
row per document, conversation, page or query. Texts, ids and spans are reported as digests, so
two runs, or a run and another program, can be compared without moving the texts.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm import ann, chat, jaccard, language, leaks, merkle, periodic, pieces, pii, quality, substrings, token_files, warc
from tabular_lab.session import output_path
from tabular_lab.sources.tables import read_table


def tokenizer_file(name: str) -> Path:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the training text back, and report digests of both.

    ``turns_sha256`` covers role, newline, text, newline of each parsed turn; ``loss_sha256`` the
    learned text.
    """
    chats = chat.format_chats(turns, "conv_id", "turn", "role", "text")
    chats = chats.select("*", chat.formatted("segments").alias("formatted"), chat.learned("segments").alias("learned"))
    back = chats.withColumn("turns", chat.parse_turns("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 32k piece model and decode the ids again."""
    return piece_digests(read_table(spark, folder, "documents"))


def piece_digests(documents: DataFrame) -> DataFrame:
    """doc_id, number of ids, and digests of the packed ids and of the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    both = pieces.encode_and_decode(F.coalesce("text", F.lit("")), model)
    return documents.select("doc_id", both.alias("both")).select("doc_id", "both.*").select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to addressable files and report what they hold."""
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    out = output_path(spark, "token-ids")
    encoder = partial(token_files.token_encoder, tokenizer, end_id=1)
    token_files.write_token_files(read_table(spark, folder, "documents"), "doc_id", "text", encoder, out)
    return token_files.read_token_files(spark, out).select(
        F.col("key").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read them back and report each record."""
    pages = read_table(spark, folder, "pages")
    out = output_path(spark, "warc")
    warc.write_archives(pages, "page_id", "url", "html", out)
    key = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, out).select(
        F.col("record_id").cast(key).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast(key).alias("refers_to"),
        "problem",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language by a model learned from three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(documents.filter(~held_out), "text", "lang", "doc_id")
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    linked = jaccard.link_documents(read_table(spark, folder, "documents"), "doc_id", "text")
    return linked.select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take passages of 50 words and more that an earlier document has out of every document."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"), "doc_id", "text", 50)
    return kept.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find every benchmark item in every document, with up to a fifth of its words edited."""
    benchmark = read_table(spark, folder, "benchmark")
    found = leaks.find_leaks(read_table(spark, folder, "documents"), "doc_id", "text", benchmark, "item_id", "text")
    return found.select(F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "distance", "end")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts and digest of the rules' spans, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", pii.find_personal(F.col("text"), pii.train_selector()).alias("found")).select("doc_id", "found.*")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    order = F.array(*map(F.lit, (*pii.RULES, *pii.SELECTED)))
    by_start = F.transform(
        F.array_sort(F.transform(F.concat("rule", "selected"), lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["kind"], s["end"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]),
    )
    count = lambda kind: F.size(F.filter("rule", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.RULES), F.sha2(listed(F.col("rule")).cast("binary"), 256).alias("base_sha256"), listed(by_start).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    found = ann.search(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def manifest_check(documents: DataFrame) -> DataFrame:
    """Seal all documents in one hash tree and tell which received texts no longer fit it.

    ``documents`` has the columns of the documents table and ``received``, each text as it arrived.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(~F.col("received").eqNullSafe(F.col("text")), merkle.row_hash(*fields, "received"))
    sealed = merkle.build_manifest(documents, "doc_id", "source", merkle.row_hash(*fields, "text"), changed)
    folded = F.when(F.col("copied").isNull(), F.col("root")).otherwise(F.element_at("copied", -1))
    return sealed.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified")
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by trees learned from the labels of four fifths of the documents."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    forest = quality.fit(documents, "doc_id", "text", labels.filter(~held_out), "doc_id", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def periodic_digests(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the one with most periods, and digests.

    ``runs_sha256`` covers a line of start, length and period for each run, ``collapsed_sha256`` the
    text with one period left of each run.
    """
    found = periodic.periodic_runs(documents, "doc_id", "text")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("by"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", F.array_min(ranked)).select(
        F.col("key").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
