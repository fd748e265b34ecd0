"""Source mixing and sequence packing against plain recomputations on small rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtally.llm import mixing, packing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, length string"


def docs(spark, rows):
    """Documents with two extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in rows], DOCS)


def expected_targets(sizes, weights=(5, 2, 1)):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, target = sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weight.items() if s not in target}
        rest = total - sum(target.values())
        over = [s for s in left if rest * left[s] / sum(left.values()) > 3 * sizes[s]]
        if not over:
            return target | {s: rest * w / sum(left.values()) for s, w in left.items()}
        target |= {s: 3 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    made = [(i, " ".join(["w"] * int(n)), f"s{i % 4}" if i % 3 else "hot") for i, n in enumerate(rng.integers(1, 60, 900))]
    return [*made, (900, None, "s1"), (901, "", None), (902, " \t\n ", "s2"), (903, "one two", None), (904, "w " * 5000, "hot"), (905, None, "mute")]


def test_mix_meets_targets(spark, rows):
    sized = docs(spark, rows).drop("size").withColumn("size", mixing.word_count(mixing.F.col("text")))
    got = mixing.with_copies(sized, sized).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
    want = expected_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for s, target in want.items():
        assert abs(taken[s] - target) <= 3 * longest[s]
    again = mixing.with_copies(sized.repartition(7), sized).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_mixed_documents_repeat_rows(spark, rows):
    table = docs(spark, rows)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and mixed.where("size = 'x'").count() == mixed.count()
    sized = table.drop("size").withColumn("size", mixing.word_count(mixing.F.col("text")))
    assert mixed.count() == mixing.with_copies(sized, sized).agg({"copies": "sum"}).first()[0]


def test_ranks_are_whole_under_ties(spark):
    table = spark.createDataFrame([(i % 3 or None, i % 5, i) for i in range(500)], "k long, o long, i long")
    got = mixing.ordered_rank(table, ["k"], ["o"], ["i"], "rank", salts=4).collect()
    for k in (None, 1, 2):
        group = sorted((r["rank"], r.o) for r in got if r.k == k)
        assert [r for r, _ in group] == list(range(1, len(group) + 1)) and [o for _, o in group] == sorted(o for _, o in group)


def test_empty_tables(spark):
    none = docs(spark, [])
    assert mixing.mixed_documents(none).count() == 0
    assert packing.packed_documents(none, packing.tokenizer_file()).count() == 0


def test_packing_places_every_id_once(spark):
    rng = np.random.default_rng(2)
    words = ["the", "Über", "don't", "naïve,", "x1y2", "☃", "É", "<|endoftext|>", "ΣΑΣ"]
    texts = [" ".join(rng.choice(words, int(n))) for n in rng.integers(1, 400, 300)] + [None, "", "  \n", "long " * 9000, "a" * 5000]
    table = docs(spark, [(i, t, "s") for i, t in enumerate(texts)])
    path = packing.tokenizer_file(os.environ["TOKENIZER_DIR"])
    got = packing.packed_documents(table, path, window=256).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r.length for r in got)
    assert len(by_sequence) * 256 - total <= 0.02 * total


def test_plan_uses_every_piece():
    counts = np.zeros(65, dtype=np.int64)
    counts[[64, 63, 40, 24, 12, 1]] = [5, 3, 1000, 10, 999, 2]
    used = np.zeros(65, dtype=np.int64)
    for way, n in packing.window_plan(counts, 64):
        assert sum(way) <= 64
        for length in way:
            used[length] += n
    assert (used == counts).all()


def test_places_need_no_python_workers(spark, capsys):
    pieces = spark.range(50).selectExpr("id as doc_id", "0L as start", "id % 7 + 1 as length")
    packed = packing.pack_pieces(pieces, 8)
    packed.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert packed.count() == 50 and packing.pack_pieces(pieces.limit(0), 8).count() == 0
