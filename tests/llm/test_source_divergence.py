"""Source divergence against sums over all terms in plain integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from logtally.llm.source_divergence import UNIT, priced_tables, source_divergence


def expected(rows, min_docs, most):
    counts, held, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        share = lambda c: {w: 1 + UNIT * (c[w] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for w in kept}
        whole = share(sum(groups.values(), Counter()))
        shares = {s: share(c) for s, c in groups.items()}
        for s, mine in shares.items():
            pairs = [(-sum(abs(mine[w] - other[w]) for w in kept), o) for o, other in shares.items() if o != s]
            terms = [(whole[w] - mine[w], w) for w in kept if groups[s][w] and mine[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_equals_sums_over_all_terms(spark):
    rng = random.Random(8)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] + ["É", "é", "的", "Ab", "aB"]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["xx", "xx", "yy", None]), rng.choice(["hot", "hot", "b", "c", "É", "", None])
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(80))) + " 12-_x", lang, source))
    rows += [(900, None, "xx", "silent"), (901, "", "zz", "alone"), (902, "rare words", "zz", "other"), *rows[:5]]
    docs = spark.createDataFrame(rows, "term long, text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(docs, min_docs=8, most_terms=20).collect()} == expected(rows, 8, 20)
    assert source_divergence(docs.limit(0)).count() == 0


def test_blocks_of_levels_do_not_change_the_result():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 30, (200, 7)) * rng.integers(0, 2, (200, 7)) * 10**9
    totals = [int(t) for t in counts.sum(axis=0)]
    shares = np.array([[1 + UNIT * (int(c) + 5) // (t + 1000) for c, t in zip(row, totals)] for row in counts])
    want = np.abs(shares[:, :, None] - shares[:, None, :]).sum(axis=0)
    assert (priced_tables(counts, totals, 200) == want).all() and (priced_tables(counts, totals, 200, widest=40) == want).all()
