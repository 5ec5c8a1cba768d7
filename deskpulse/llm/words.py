"""Words, shingles and their hashes for whole Arrow arrays of texts.

A word is a run of characters other than the six ASCII white-space
characters.  Words become numbers once per distinct word of a slice, so
long corpora cost array operations rather than Python string work.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The same word as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts end to end: those of text ``i`` are ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray  # index of each word in ``vocabulary``
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task and run."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        if not len(distinct):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """The words of each text; null texts have none."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    per_text = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    starts = before[np.concatenate([[0], np.cumsum(per_text)])]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, starts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values get unrelated ones."""
    x = values ^ (values >> np.uint64(32))
    x = x * _MIX
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, by the place of its first word."""
    n = len(hashes) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    for i in range(width):
        total = mix(total) + hashes[i : i + max(n, 0)]
    return mix(total)
