"""Tokenizer operators against the tokenizers' own libraries, and the file format's round trip."""

import hashlib
import os
import zlib
from functools import partial

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_lab.llm import jobs, pieces, token_files

TEXTS = [None, "", " ", "a  b ", " ▁ x▁ y", "One two, two.\nthree\r\n\tfour", "naïve Straße ΟΔΟΣ <|endoftext|>'s don't", "x" * 50_000, "é́ \x00 1234", "word " * 3_000, " ".join(f"{chr(i)}a,{chr(i)}B {chr(i)}C?" for i in range(0xA0, 0x180))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "kept out", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start long")


def test_pieces_match_the_library(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in jobs.piece_digests(documents).collect():
        ids = model.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(model.decode(ids).encode())), row.doc_id


def test_pieces_alone_match_both_steps_at_once(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    alone = documents.select("doc_id", "text", pieces.encode_pieces(F.col("text"), model).alias("packed"))
    alone = alone.select("*", pieces.decode_pieces(F.col("packed"), model).alias("back"), pieces.encode_and_decode(F.col("text"), model).alias("both"))
    for row in alone.collect():
        assert (row.packed, row.back) == tuple(row.both), row.doc_id
        assert (row.packed is None) == (row.text is None)


def test_marked_words_join_to_the_text():
    for text in filter(None, TEXTS):
        assert "".join(pieces.MARK + word for word in pieces.marked_words(text)) == pieces.MARK + text.replace(" ", pieces.MARK)


def test_token_files_hold_the_library_ids(spark, documents, tmp_path):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(name)
    with open(name, encoding="utf-8") as file:
        content = file.read()
    encoder = partial(token_files.token_encoder, content, end_id=1)
    token_files.write_token_files(documents, "doc_id", "text", encoder, str(tmp_path / "ids"))
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("key").collect():
        ids = [*tokenizer.encode(TEXTS[row.key] or "", add_special_tokens=False).ids, 1]
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes())), row.key
        start += len(ids)


def test_any_token_is_read_alone():
    ids = np.random.default_rng(3).integers(0, 1 << 20, 3_000) >> np.random.default_rng(4).integers(0, 20, 3_000)
    parts = [ids[:7], ids[7:7], ids[7:]]
    file = token_files.TokenFile(token_files.to_codes([None, 4, 9], [p.astype("<u4").tobytes() for p in parts]))
    assert file.keys == [None, 4, 9] and file.bounds.tolist() == [0, 7, 7, 3_000]
    assert [file.token(i) for i in range(0, 3_000, 37)] == ids[::37].tolist()
    assert file.tokens(500, 1_600).tolist() == ids[500:1_600].tolist()
    assert token_files.TokenFile(token_files.to_codes([], [])).keys == []


def test_empty_table(spark, documents, tmp_path):
    none = documents.limit(0)
    assert jobs.piece_digests(none).count() == 0
    token_files.write_token_files(none, "doc_id", "text", lambda: str.encode, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
