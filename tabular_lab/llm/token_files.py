"""Token ids in files of directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first chunk of every token,
level 1 the second chunk of those tokens that have one, and so on. A bitmap beside each level says
which tokens go on, and a directory of running counts over every 512 bits finds a token's place on
the next level. So any token, and any document, is read without decoding what lies before it.

A file holds whole documents in ascending key order:

    magic, number of documents, number of tokens, first key (big-endian, 8 bytes each)
    keys (int64), which keys are null (uint8), first token of each document and the end (int64)
    for each level: number of chunks (int64), chunks, bitmap, directory (int64)
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_lab.llm.files import read_files, write_files
from tabular_lab.llm.tables import RecentTable
from tabular_lab.llm.workers import prepare_workers

MAGIC = b"DACTOKEN"
HEADER = struct.Struct(">8sqqq")
BLOCK = 512
#: Tokens after which a task starts its next file, at the end of a document.
FILE_TOKENS = 4_000_000

#: Entries of each generation of a worker's table of words.
WORDS = 250_000

#: Letters that normal form C leaves as they are, then marks that start no contraction.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
_ACCENTED = [*"ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"]


class TokenTable(RecentTable):
    """Packed ids of each word met lately, for a byte-level tokenizer that drops white space and case.

    Such a tokenizer never merges letters with the marks after them either, so a plain word and
    its marks are looked up apart and a word's forms share an entry.
    """

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__(WORDS)
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(letter): to_bytes(letter)[0][0] for letter in _ACCENTED}

    def compute(self, word: str) -> bytes:
        parts = _PLAIN_WORD.fullmatch(word)
        if parts is None:
            return pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        letters, marks = parts.groups()
        core = letters.lower()
        if core != word:
            return self[core] + self[marks] if marks else self[core]
        # Lower-case letters need no further preparation, so the model alone does.
        return pack([token.id for token in self.model.tokenize(word if word.isascii() else word.translate(self.letters))])


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def token_table(tokenizer_json: str) -> TokenTable:
    """The table of a tokenizer; a worker keeps it for its next task."""
    from tokenizers import Tokenizer

    return TokenTable(Tokenizer.from_str(tokenizer_json))


def token_encoder(tokenizer_json: str, end_id: int | None = None, by_word: bool = True) -> Callable[[str], bytes]:
    """A function that gives a text's packed ids, without the tokenizer's own special tokens, then ``end_id``.

    ``tokenizer_json`` is the content of the tokenizer's file. ``by_word`` looks words up in a
    table; it suits byte-level tokenizers that lower-case, drop white space and split marks from
    letters, and must be off for others. An empty text gives ``end_id`` alone.
    """
    table = token_table(tokenizer_json)
    end = pack([] if end_id is None else [end_id])

    def encode(text: str) -> bytes:
        if by_word:
            return b"".join((*map(table.__getitem__, text.replace("\n", " ").split(" ")), end))
        return pack(table.tokenizer.encode(text, add_special_tokens=False).ids) + end

    return encode


def to_codes(keys: list[int | None], documents: list[bytes]) -> bytes:
    """The content of one file with these documents' packed ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    bounds = np.cumsum([0, *(len(d) // 4 for d in documents)], dtype="<i8")
    known = [k if k is not None else -(2**63) for k in keys]
    parts = [
        HEADER.pack(MAGIC, len(keys), len(ids), known[0] if known else 0),
        np.array(known, "<i8").tobytes(),
        np.array([k is None for k in keys], np.uint8).tobytes(),
        bounds.tobytes(),
    ]
    while True:
        rest = ids >> 8
        more = rest > 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<i8") if len(more) else np.zeros(0, "<i8")
        directory = np.concatenate([np.zeros(1, "<i8"), np.cumsum(blocks, dtype="<i8")])
        parts += [struct.pack("<q", len(ids)), ids.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), directory.tobytes()]
        if not more.any():
            return b"".join(parts)
        ids = rest[more]


class TokenFile:
    """Random access to the tokens of one file's content."""

    def __init__(self, content: bytes):
        magic, n, self.n_tokens, _ = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a file of directly addressable token codes")
        at = HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(content, kind, count, at)
            at += values.nbytes
            return values

        keys, null = take("<i8", n), take("u1", n)
        self.keys = [None if gone else key for key, gone in zip(keys.tolist(), null.tolist(), strict=True)]
        self.bounds = take("<i8", n + 1)
        self.levels = []
        while True:
            (count,) = take("<i8", 1).tolist()
            level = take("u1", count), take("u1", -(-count // 8)), take("<i8", -(-count // BLOCK) + 1)
            self.levels.append(level)
            if level[2][-1] == 0:
                break

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids from position ``start`` up to ``stop``."""
        out = np.zeros(stop - start, "<u4")
        where = np.arange(stop - start)
        for shift, (chunks, bitmap, directory) in enumerate(self.levels):
            out[where] |= chunks[start:stop].astype("<u4") << (8 * shift)
            block = start // BLOCK
            first = block * BLOCK
            more = np.unpackbits(bitmap[first // 8 : -(-stop // 8)], bitorder="little")[: stop - first].astype(bool)
            start, more = int(directory[block]) + int(more[: start - first].sum()), more[start - first :]
            where = where[more]
            stop = start + len(where)
            if start == stop:
                break
        return out

    def token(self, position: int) -> int:
        return int(self.tokens(position, position + 1)[0])


def write_token_files(documents: DataFrame, key: str, text: str, encoder: Callable[[], Callable[[str], bytes]], folder: str) -> None:
    """Write the ids of all documents to files in ``folder``, in ascending order of ``key``.

    Each task calls ``encoder`` once for the function that turns a text into packed ids. A null text
    counts as empty; null keys come first; equal keys stay apart, ordered by their texts' hashes.
    Texts are put in order before they are encoded, as the sort reads its input twice.
    """
    prepare_workers(documents.sparkSession)
    ordered = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # Spark samples the columns of a range on the driver, so whole texts are kept out of it.
    place = F.col("key"), F.xxhash64("text")
    ordered = ordered.repartitionByRange(*place).sortWithinPartitions(*place)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        keys, ids, size = [], [], 0

        def content() -> pa.RecordBatch:
            return pa.record_batch([pa.array([to_codes(keys, ids)], pa.binary())], ["content"])

        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(k)
                ids.append(encode(value.as_py()))
                size += len(ids[-1]) // 4
                if size >= FILE_TOKENS:
                    yield content()
                    keys, ids, size = [], [], 0
        if keys:
            yield content()

    write_files(ordered.mapInArrow(cut, "content binary"), "content", folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: key, start (tokens of all documents before it) and packed ids."""
    prepare_workers(spark)
    files = read_files(spark, folder)
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, -10).cast("long")
    # One row for each file, so the running total runs over metadata alone.
    starts = files.select("path", number(17).alias("n"), number(25).alias("first")).select(
        "path", (F.sum("n").over(Window.orderBy("first", "path")) - F.col("n")).alias("before")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(content.as_py())
                bounds = file.bounds.tolist()
                for at in range(0, len(file.keys), 1000):
                    keys, starts = file.keys[at : at + 1000], bounds[at : at + 1001]
                    ids = [file.tokens(a, b).tobytes() for a, b in zip(starts, starts[1:], strict=False)]
                    columns = [pa.array([path] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(starts[: len(keys)], pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.record_batch(columns, ["path", "key", "start", "ids"])

    rows = files.select("path", "content").mapInArrow(documents, "path string, key long, start long, ids binary")
    return rows.join(F.broadcast(starts), "path").select("key", (F.col("start") + F.col("before")).alias("start"), "ids")
