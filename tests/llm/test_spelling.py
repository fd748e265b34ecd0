"""Spelling groups against comparing every two words."""

import random
from collections import Counter
from itertools import product

import numpy as np

from logtally.llm.spelling import reduced_codes, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    forms, found = {}, {}
    for w in counts:
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[w]:
            forms[w] = best
        found[w] = len(others)
    root = lambda w: root(forms[w]) if w in forms else w
    return {(w, forms.get(w), root(w), counts[w], found[w], counts.get(forms.get(w))) for w in counts}


def test_equals_comparing_every_two_words(spark):
    rng, counts = random.Random(6), Counter()
    for _ in range(12):
        word = "".join(rng.choices("abéi", k=rng.choice([6, 7, 9])))
        for n in (1000, 150, 25, 5, 5, 4):
            counts[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", "ii"]) + word[at + rng.randrange(2) :]
    counts |= Counter({"Éfghijk": 40, "éfghijk": 8, "aaaaaa": 30, "aaaaaaa": 6, "x" * 3000: 5, "x" * 3001: 25, "short": 90})
    rows = [(i, f"{w.upper() if w.isascii() and i % 2 else w}, " * n) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([*rows, (1, None), (2, ""), (3, "12 345")], "word long, text string")
    want = expected({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert {tuple(r) for r in spelling_variants(docs).collect()} == want
    assert {tuple(r) for r in spelling_variants(docs, symbols=2).collect()} == want
    assert spelling_variants(docs.limit(0)).count() == 0


def test_one_of_two_neighbours_lists_the_other():
    words = ["".join(w) for n in (3, 4) for w in product("abc", repeat=n)]
    own, lists = {}, {}
    for n in (3, 4):
        same = [w for w in words if len(w) == n]
        codes, near_codes = reduced_codes(np.array([[ord(c) for c in w] for w in same]), 3)
        own |= dict(zip(same, codes))
        lists |= {w: set(row) for w, row in zip(same, near_codes)}
    for a in words:
        for b in words:
            assert (own[b] in lists[a] or own[a] in lists[b]) == (a == b or near(a, b))
