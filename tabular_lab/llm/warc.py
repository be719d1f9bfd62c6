"""Web archives: WARC records in Zstandard files with a shared dictionary.

A file starts with a skippable frame that holds the dictionary. Every record follows in a frame of
its own, so records can be decoded one by one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.files import read_files, write_files
from tabular_lab.llm.workers import prepare_workers

#: Magic number of the skippable frame with the dictionary, and the range of all skippable frames.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = 0xFD2FB528
#: Bytes of records after which a task starts its next file.
FILE_BYTES = 48_000_000
#: The dictionary's size, and how many bytes of a file's first records it is trained on.
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1_000_000

ROWS = "record_id string, type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"
_NAMES = [column.split()[0] for column in ROWS.split(", ")]
_STATUS = b"HTTP/1.1 200 OK\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(key: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record. A revisit keeps the page's HTTP header, with its length, but no payload."""
    block = _STATUS + b"Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``problem`` says what is wrong with it, or is null."""
    row = dict.fromkeys(_NAMES)
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    row |= {"type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    for name, header in (("record_id", "warc-record-id"), ("refers_to", "warc-refers-to")):
        if found := re.fullmatch("<urn:page:(.*)>", fields.get(header, "")):
            row[name] = found[1]
    if not gap or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        return row | {"problem": "no WARC header"}
    if not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        return row | {"problem": "a required header is missing"}
    length = fields["content-length"]
    if not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "the length differs from Content-Length"}
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length: *([0-9]+)\r?$", http)
    if not gap or not size:
        return row | {"problem": "no HTTP header"}
    row |= {"payload_bytes": int(size[1]), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
    if row["type"] == "response":
        row["payload"] = payload
        if len(payload) != int(size[1]) or digest(payload) != row["payload_digest"]:
            return row | {"problem": "the payload differs from its length or digest"}
    return row


def frames(content: bytes) -> Iterator[tuple[int, int, int]]:
    """Magic number, start and end of each Zstandard or skippable frame.

    A frame that is cut off, or that has an unknown magic number, is the last one and has end -1.
    """
    at = 0
    while at < len(content):
        if at + 8 > len(content):
            yield 0, at, -1
            return
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE:
            end = at + 8 + size
        elif magic == ZSTD_MAGIC:
            end = at + zstandard.frame_header_size(content[at : at + 18])
            last = False
            while not last and end + 3 <= len(content):
                block = int.from_bytes(content[end : end + 3], "little")
                last, kind = bool(block & 1), block >> 1 & 3
                end += 3 + (1 if kind == 1 else block >> 3)
            end = end + 4 * (content[at + 4] >> 2 & 1) if last else len(content) + 1
        else:
            end = len(content) + 1
        if end > len(content):
            yield magic, at, -1
            return
        yield magic, at, end
        at = end


def read_archive(content: bytes) -> Iterator[dict]:
    """The records of one file, decoded frame by frame with the dictionary from its first frame."""
    decoder = zstandard.ZstdDecompressor()
    for magic, start, end in frames(content):
        if end < 0:
            yield dict.fromkeys(_NAMES) | {"problem": "the file is cut off or damaged"}
        elif magic == DICTIONARY_FRAME and start == 0:
            data = content[8:end]
            if data[:4] == struct.pack("<I", ZSTD_MAGIC):
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
        elif magic == ZSTD_MAGIC:
            try:
                record = decoder.decompressobj().decompress(content[start:end])
            except zstandard.ZstdError:
                yield dict.fromkeys(_NAMES) | {"problem": "a frame can't be decoded"}
                continue
            yield parse_record(record)


def to_archive(records: list[bytes]) -> bytes:
    """The content of one file: the dictionary's frame, then a frame for each record.

    The dictionary is trained on the first SAMPLE_BYTES of the records. Where they are too few to
    train on, it is the start of the first record.
    """
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        dictionary = sample[0][:DICTIONARY_BYTES]
    encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    first = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    return b"".join([first, *map(encoder.compress, records)])


def write_archives(pages: DataFrame, key: str, url: str, html: str, folder: str, least_bytes: int = 0) -> None:
    """Write every page as a WARC record to files in ``folder``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    key becomes a response and the others revisit it; shorter payloads are always responses. A
    null page counts as empty. Rows that share a key and payload are all responses.
    """
    prepare_workers(pages.sparkSession)
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    records = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    records = records.withColumn("hash", F.sha1("payload"))
    firsts = (
        records.filter(F.length("payload") >= least_bytes)
        .groupBy("hash")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("hash", "first")
    )
    refers_to = F.when(F.col("first") < F.col("key"), F.col("first").cast("string"))
    joined = records.join(firsts, "hash", "left").select(F.col("key").cast("string"), "url", "payload", refers_to)

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                records.append(to_record(*(x.as_py() for x in row)))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield pa.record_batch([pa.array([to_archive(records)], pa.binary())], ["content"])
                    records, size = [], 0
        if records:
            yield pa.record_batch([pa.array([to_archive(records)], pa.binary())], ["content"])

    write_files(joined.mapInArrow(archives, "content binary"), "content", folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in ``folder``, with ROWS as columns.

    ``payload`` is null for revisits; their size and digest are those of the full payload.
    ``problem`` is null for records that pass all checks.
    """
    prepare_workers(spark)
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (c.split() for c in ROWS.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in read_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, folder).select("content").mapInArrow(records, ROWS)
