"""Token ids of whole texts, looked up word by word.

The tokenizer drops white space and never joins two words, so a text's ids
are the ids of its words in a row.  Corpora repeat their words, and looking
one up is much cheaper than encoding it again.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Printable ASCII and Latin letters, in which every character is in composed form.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte: itself where visible, else the next one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Maps a lower-case word to its ids as little-endian unsigned 32-bit integers.

    Holds at most ``most`` words and starts over when full.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 500_000):
        super().__init__()
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if _PLAIN.fullmatch(word) and len(word) < 200:
            ids = array("I")
            for part in _PARTS.findall(word.lower()):
                shown = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
                ids.extend([t.id for t in self.model.tokenize(shown)])
            packed = ids.tobytes()
        else:
            packed = self.encoded(word)
        self[word] = packed
        return packed

    def encoded(self, text: str) -> bytes:
        """A text's ids by the tokenizer itself."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def text_ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as :meth:`encoded` gives them; a null text has none."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        known = [self[w] for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        pool = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        which = coded.indices.to_numpy()
        each = sizes[which]
        ends = np.concatenate([[0], np.cumsum(each)])
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], each) + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        out = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(pc.match_substring(pc.fill_null(texts, ""), "<|").to_numpy(zero_copy_only=False)):
            out[i] = self.encoded(texts[int(i)].as_py())  # may spell a special token, whose case counts
        return out


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The word table of a tokenizer file, kept by a worker process over its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(Tokenizer.from_file(path))
