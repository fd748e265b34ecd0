"""SentencePiece ids of whole texts and back, by a table of each prefix's last piece.

Byte-pair merging gives every prefix of a text exactly one last piece, and a
row of pieces is the text's encoding if each two neighbours, merged on their
own, stay the same two.  So the table is filled from left to right: of the
pieces that an automaton finds to end at a position, one is compatible with the
last piece of the prefix before it.  Following the table from the end gives the
pieces, in time that grows with the text's length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logtally.llm.common import documents, text_slices

SPACE = "▁"  # how pieces write a space
LETTER = r"[^\W\d_]"


class PieceTable(dict):
    """Maps a stretch of text that no piece crosses to its ids as little-endian unsigned 32-bit integers.

    Holds at most ``most`` stretches and starts over when full.
    """

    def __init__(self, path: str, most: int = 800_000):
        super().__init__()
        self.model, self.most = SentencePieceProcessor(model_file=path), most
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)
        pieces = {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size()) if not special(i)}
        self.ids = {piece: array("I", [i]).tobytes() for piece, i in pieces.items()}
        self.scores = {piece: self.model.get_score(i) for piece, i in pieces.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in pieces.keys() | set("".join(pieces)):
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Where spaces only begin pieces, none reaches from one word into the next, nor into signs that no piece has after a letter.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        ends = set("\n,.;:!?") - {b for piece in pieces for a, b in zip(piece, piece[1:]) if re.match(LETTER, a)}
        apart = f"{SPACE}*{LETTER}+(?=[{''.join(sorted(ends))}{SPACE}])"
        self.stretches = re.compile("(?s).+" if crossing else f"{apart}|{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.stay_two = lru_cache(1 << 18)(lambda a, b: self.merged(a + b) == [x for x in (a, b) if x])
        longest = sorted(pieces, key=len)[-200:]
        if any(self.text_ids(text) != array("I", self.model.encode(text)).tobytes() for text in [*longest, " ".join(longest), "\x00\U0010ffff"]):
            raise ValueError(f"{path} is not a byte-pair model with byte fallback")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair again and again; ties go to the left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def last_pieces(self, text: str) -> list[str]:
        """The last piece of each prefix; a character that no piece holds stands for itself."""
        last, found = ["", *text], -1
        for at, piece in self.automaton.iter(text):
            if at > found and self.stay_two(last[at + 1 - len(piece)], piece):
                last[at + 1], found = piece, at
        return last

    def __missing__(self, text: str) -> bytes:
        last, at, out = self.last_pieces(text), len(text), []
        while at:
            out.append(self.ids.get(last[at]) or array("I", [self.bytes[b] for b in last[at].encode()]).tobytes())
            at -= len(last[at])
        ids = b"".join(reversed(out))
        if len(text) < 100:
            if len(self) >= self.most:
                self.clear()
            self[text] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """A text's ids without begin and end."""
        return b"".join(map(self.__getitem__, self.stretches.findall(self.model.normalize(text))))


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """The table of a model file, kept by a worker process over its tasks."""
    return PieceTable(path)


def encoded_texts(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``, with the model's begin and end ids around each text.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``decode`` adds
    ``decoded``, the text that the ids spell.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_path)
        begin, end = (array("I", [i]).tobytes() for i in (table.model.bos_id(), table.model.eos_id()))
        for part in text_slices(batches, "text"):
            ids = [begin + table.text_ids(text or "") + end for text in part.column("text").to_pylist()]
            columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([table.model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", decoded string" * decode
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def model_file(folder: str | None = None) -> str:
    """The piece model's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids each document has, and checksums of its ids and of the text they decode to."""
    encoded = encoded_texts(documents(spark, tables_dir), model_file(), decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
