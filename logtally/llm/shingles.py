"""Hashes of words and of word shingles for batches of texts, in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and where each text's words begin and end.

    Words are separated by ASCII white space; ``lower`` folds A-Z. A null text has none.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    codes = coded.indices.to_numpy()
    hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.zeros(0, np.uint64)
    real = np.fromiter((w != "" for w in known), bool, len(known))[codes] if len(known) else np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(real)])
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    return hashes[codes[real]], ends[bounds]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` hashes in a row, by their first position."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, np.uint64(length))
    for k in range(length):
        out = mixed(out * _ODD + hashes[k : k + n])
    return out


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``words`` words is one shingle, one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    every = runs(hashes, words)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        whole = every[a : b - words + 1] if b - a >= words else runs(hashes[a:b], b - a) if b > a else every[:0]
        out.append(np.unique(whole))
    return out
