"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes (spark, docs, folder), works on all documents that the one before kept, and returns
a DataFrame that is written and read again for the next. All but the last return the columns of
``documents``. Texts of null count as empty, except that a document without a letter has no language
and goes in the first stage. Further columns of ``docs`` are passed on by all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm import jaccard, language, leaks, pieces, pii
from tabular_lab.llm.graph import without
from tabular_lab.llm.jobs import tokenizer_file
from tabular_lab.session import output_path
from tabular_lab.sources.tables import read_table

#: Words of the shortest benchmark item whose copy tells that a document holds the benchmark.
TELLING_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the model, trained on the labelled ones, can't tell."""
    model = language.fit(docs, "text", "lang", "doc_id")
    return docs.filter(language.predict(F.col("text"), model)["accepted"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where rows share an id or have none, each row gets a key of its own, in the order of the ids.
    """
    out, key, rows = output_path(spark, "near-duplicates"), "doc_id", docs
    if not docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        keyed, key = output_path(spark, "row-keys"), "__row"
        ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        ordered.withColumn(key, F.monotonically_increasing_id()).write.parquet(keyed)
        rows = spark.read.parquet(keyed)
    jaccard.link_documents(rows, key, "text").filter("component < key").select("key").write.parquet(out)
    return without(rows, key, spark.read.parquet(out), "key").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with up to a fifth of its words edited.

    Copies of items of fewer than TELLING_WORDS words don't count, as any text may hold such a phrase.
    """
    out = output_path(spark, "leaks")
    benchmark = read_table(spark, folder, "benchmark")
    leaks.find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text").filter(F.col("words") >= TELLING_WORDS).select("key").write.parquet(out)
    return without(docs, "doc_id", spark.read.parquet(out), "key")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew."""
    redacted = docs.withColumn("text", pii.redact(F.col("text"), pii.train_selector()))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives the text again.

    Returns doc_id, lang, source, n_tokens, ids (little-endian unsigned 32-bit) and round_trip.
    """
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    decoded = texts.withColumn("both", pieces.encode_and_decode(F.col("text"), model)).select("*", "both.*")
    return decoded.select("doc_id", "lang", "source", F.expr("length(ids) div 4").alias("n_tokens"), "ids", (F.col("decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; every stage's result is written as Parquet."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = output_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
