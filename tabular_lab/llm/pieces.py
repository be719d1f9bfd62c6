"""SentencePiece encoding and decoding through tables of distinct marked words.

The model writes a space as the marker U+2581. Where no piece of the model holds a marker after
another character, no merge crosses the start of a marked word. Each distinct marked word is then
segmented once per task, and the ids of a text are the joined ids of its words in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.tables import RecentTable
from tabular_lab.llm.workers import prepare_workers

MARK = "▁"
_MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def marked_words(text: str) -> list[str]:
    """The marked words of a text in order, each without its first marker.

    Extra spaces belong to the word after them, or at the end of a text stand alone.
    """
    if not text:
        return []
    if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class PieceTable(RecentTable):
    """Packed ids of each marked word met lately."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model

    def compute(self, word: str) -> bytes:
        # The model itself puts a marker before any text that isn't empty.
        ids = self.model.encode(word) if word else [self.model.piece_to_id(MARK)]
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def piece_table(model_file: bytes) -> PieceTable:
    """The table of a model; a worker keeps it for its next task."""
    return PieceTable(sentencepiece.SentencePieceProcessor(model_proto=model_file))


def words_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether a text's ids are the joined ids of its marked words.

    That needs a model that keeps all spaces, marks the start of a text, knows the marker as a
    piece and has no piece with a marker after another character.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
        return False
    probe = model.encode(" a  b ", out_type=str)
    return "".join(probe) == f"{MARK}{MARK}a{MARK}{MARK}b{MARK}" and model.piece_to_id(MARK) != model.unk_id()


def piece_encoder(model_file: bytes) -> Callable[[str], bytes]:
    """A function that gives a text's ids with begin and end ids, packed as little-endian unsigned 32-bit integers.

    A model whose pieces may cross markers encodes each text as a whole.
    """
    table = piece_table(model_file)
    model = table.model
    begin, end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
    if words_are_separate(model):
        return lambda text: b"".join((begin, *map(table.__getitem__, marked_words(text)), end))
    return lambda text: begin + np.array(model.encode(text), "<u4").tobytes() + end


def piece_decoder(model_file: bytes) -> Callable[[bytes], str]:
    """A function that gives the text of packed ids; begin and end ids leave no trace."""
    model = piece_table(model_file).model
    return lambda packed: model.decode(np.frombuffer(packed, "<u4").tolist())


def encode_pieces(text: Column, model_file: bytes) -> Column:
    """The packed ids of each text, as piece_encoder() gives them; a null text gives null.

    ``model_file`` is the content of the model file, so workers need no access to it.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = piece_encoder(model_file)
        for texts in batches:
            yield pa.array((None if text is None else ids(text) for text in (t.as_py() for t in texts)), pa.binary())

    return encode(text)


def decode_pieces(ids: Column, model_file: bytes) -> Column:
    """The text of each list of packed ids; null gives null."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = piece_decoder(model_file)
        for lists in batches:
            yield pa.array((None if packed is None else text(packed) for packed in (p.as_py() for p in lists)), pa.string())

    return decode(ids)


def encode_and_decode(text: Column, model_file: bytes) -> Column:
    """``ids`` and ``decoded``: what encode_pieces() gives, and the text that decode_pieces() makes of it.

    Both steps share a worker, its model and one pass over the texts. A null text gives null in both.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("struct<ids:binary, decoded:string>")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = piece_encoder(model_file), piece_decoder(model_file)
        for texts in batches:
            ids = [None if text is None else encode(text) for text in (t.as_py() for t in texts)]
            decoded = (None if packed is None else decode(packed) for packed in ids)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return convert(text)
