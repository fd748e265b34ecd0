"""Piece ids against the sentencepiece library's own."""

import random
from array import array

from logtally.llm.piece_encoding import PieceTable, encoded_texts, model_file

ODD = ["", " ", "  two  spaces ", "\t\n\r\n", "▁x▁ y", "\x00", "ａ①", "é é", "﻿a", "😀👩‍💻", "的中文字", "<s> </s> <unk> <0x41>", "a" * 5000, " " * 3000, "ab" * 3000]


def test_ids_equal_the_library(spark):
    table, rng = PieceTable(model_file(), most=50), random.Random(4)
    letters = ["ab \t\n▁.,0123éß的😀\x00", "the ing tion ", "aeiou nrst", "=-*#_/. \n"]
    texts = ODD + ["".join(rng.choices(rng.choice(letters), k=rng.randrange(60))) for _ in range(4000)]
    wrong = [t for t in texts if table.text_ids(t) != array("I", table.model.encode(t)).tobytes()]
    assert wrong == []

    docs = spark.createDataFrame([(i, t, b"clash") for i, t in enumerate([*ODD, None, ODD[2]])], "doc_id long, text string, ids binary")
    for row in encoded_texts(docs, model_file(), decode=True).collect():
        ids = table.model.encode([*ODD, "", ODD[2]][row.doc_id], add_bos=True, add_eos=True)
        assert (list(array("I", bytes(row.ids))), row.decoded) == (ids, table.model.decode(ids))
    assert encoded_texts(docs.limit(0), model_file()).count() == 0
