"""Near-duplicate groups against comparing every pair."""

import random

from logtally.llm import components, near_duplicates as nd


def expected(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in ids}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for size in (3, 9, 12, 30, 31, 60, 150, 400):
        base = " ".join(f"w{rng.randrange(5000)}" for _ in range(size))
        texts += [base, base.upper()] + [edited(rng, base, rng.randint(0, max(1, size // 12))) for _ in range(45)]
        texts += [base + " tail" * k for k in range(1, 4)]
    texts += [None, "", " \n", "one", "One", "two words", "é É"]
    ids = rng.sample(range(10**9), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, part string")
    for words, percent in ((3, 90), (5, 80)):
        assert set(map(tuple, nd.similar_documents(docs, words, percent).collect())) == expected(rows, words, percent)
    firsts = nd.first_of_class(nd.classes(docs, 3))
    whole = {tuple(r) for r in components.components(nd.similar_links(docs, firsts, 3, 90)).collect()}
    assert whole == {tuple(r) for r in components.components(nd.similar_links(docs, firsts, 3, 90, few=2, block=7)).collect()}


def test_long_sets_are_stored_in_short_rows(spark):
    texts = {1: " ".join(f"w{i}" for i in range(1000)), 2: "one two", 3: " ".join(f"v{i}" for i in range(nd.SLICE + 2))}
    sets = nd.sliced_sets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3)
    rows = sets.collect()
    assert sorted((r.doc_id, len(r.shingles)) for r in rows) == sorted([(1, nd.SLICE)] * 7 + [(1, 998 - 7 * nd.SLICE), (2, 1), (3, nd.SLICE)])
    assert sorted((r.doc_id, r.n) for r in nd.sketches(sets).collect()) == [(1, 998), (2, 1), (3, nd.SLICE)]
    whole = {r.doc_id: r.shingles for r in nd.whole_sets(sets, spark.createDataFrame([(1,), (1,), (2,)], "doc_id long")).collect()}
    assert {i: (len(s), len(set(s))) for i, s in whole.items()} == {1: (998, 998), 2: (1, 1)}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, text), (5, text + " x"), (9, "other words"), (9, "other words"), (11, None), (12, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in nd.without_near_duplicates(docs).collect()) == [3, 9, 11, 12]
    assert nd.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {tuple(r) for r in components.components(links).collect()}
    assert got == {(i, 0) for i in range(201)} | {(500, 400), (400, 400)}
