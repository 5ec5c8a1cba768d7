"""Exact token counts of every prefix of every text.

A byte-level BPE encoding has one last token at each place of a piece: the
token that ends there and may stand beside the last token of what comes
before it.  Two tokens may stand side by side when encoding their joined
bytes gives them back.  So one pass from left to right finds the number of
tokens of every prefix, and storing those numbers answers how many tokens a
truncated text has, or how much of a text fits a budget, without encoding
again.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.batches import with_text_columns
from deskpulse.llm.pieces import Memory, cut, gather

# Pairs of tokens whose fit a worker remembers; it starts over beyond that.
REMEMBERED_PAIRS = 1_000_000


def _byte_signs() -> dict[str, int]:
    """The printable signs that stand for bytes in byte-level tokenizer files."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Counter:
    """Prefix counts under the vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        signs = _byte_signs()
        special = [t["content"] for t in model["added_tokens"]]
        self.special = special
        raw = {t: bytes(map(signs.__getitem__, t)) for t in model["model"]["vocab"] if t not in special}
        self.ids = {b: model["model"]["vocab"][t] for t, b in raw.items()}
        self.bytes = {i: b for b, i in self.ids.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.merges = {
            (self.ids[raw[a]], self.ids[raw[b]]): (order, self.ids[raw[a] + raw[b]])
            for order, (a, b) in enumerate(merges)
        }
        # Ends of tokens: past a run of bytes that ends none, no longer token can end here.
        self.ends = {b[i:] for b in self.ids for i in range(len(b))}
        self._fits: dict[tuple[int, int], bool] = {}
        self._memory = Memory(self._make, np.int32)

    def encode(self, data: bytes) -> list[int]:
        """Token ids of a few bytes: merge the first pair of lowest order until none is left."""
        parts = [self.ids[data[i : i + 1]] for i in range(len(data))]
        while len(parts) > 1:
            best = min((self.merges[p] + (i,) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges), default=None)
            if best is None:
                break
            parts[best[2] : best[2] + 2] = [best[1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: start a piece) in an encoding."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) > REMEMBERED_PAIRS:
                self._fits.clear()
            tokens = [right] if left < 0 else [left, right]
            known = self._fits[left, right] = self.encode(b"".join(map(self.bytes.__getitem__, tokens))) == tokens
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Number of tokens of the first 1, 2, ... bytes of a piece."""
        last, counts = [-1], [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = self.ids.get(piece[start:end])
                if token is not None and self.fits(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
                if token is None and piece[start:end] not in self.ends:
                    raise ValueError(f"no encoding of {piece[:end]!r}")
        return counts[1:]

    def _make(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = [self.piece_counts(p) for p in pieces]
        return np.array([c for p in counts for c in p], np.int32), np.fromiter(map(len, pieces), np.int64, len(pieces))

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Prefix counts by character, from 0 for none, of texts without special strings; and their bounds."""
        pieces = cut(texts)
        data, bounds = pieces.data, pieces.bounds
        counts, _ = self._memory(data, bounds)
        totals = np.append(0, np.cumsum(counts[bounds[1:] - 1], dtype=np.int64))
        per_text = np.diff(pieces.starts)
        base = totals[:-1] - np.repeat(totals[pieces.starts[:-1]], per_text)
        counts = counts + np.repeat(base, np.diff(bounds))
        # Cut short, an ending such as 're is an apostrophe and a letter, two pieces.
        low = bounds[:-1][np.diff(bounds) == 3]
        ending = (data[low] == ord("'")) & (data[low + 1] >= ord("a"))
        counts[low[ending] + 1] = np.repeat(base, np.diff(bounds))[low[ending]] + 2
        # Cut short after it, white space before a word is one piece.
        k, ends = pieces.blanks, pieces.blank_ends
        if len(k):
            runs, run_bounds = gather(data, bounds[k], ends - bounds[k])
            whole, _ = self._memory(runs, run_bounds)
            counts[ends - 1] = whole[run_bounds[1:] - 1] + base[k]
        last_byte = np.append((data[1:] & 0xC0) != 0x80, True)[: len(data)]
        chars = np.append(0, np.cumsum(last_byte))[bounds[pieces.starts]]
        return np.insert(counts[last_byte], chars[:-1], 0), chars + np.arange(len(chars))

    def _marked(self, text: str) -> np.ndarray:
        """Prefix counts of a text that holds special strings, each one token when complete."""
        out = np.zeros(1, np.int64)
        while True:
            found = [(at, -len(s), s) for s in self.special if (at := text.find(s)) >= 0]
            if not found:
                return np.concatenate([out, out[-1] + self._plain(pa.array([text]))[0][1:]])
            at, _, special = min(found)
            # Until its last character comes, a special string is ordinary text.
            counts = self._plain(pa.array([text[: at + len(special) - 1]]))[0]
            out = np.concatenate([out, out[-1] + counts[1:], [out[-1] + counts[at] + 1]])
            text = text[at + len(special) :]

    def count(self, texts: pa.Array) -> pa.Array:
        """For each text a list of token counts, by number of characters from 0 on."""
        texts = pc.fill_null(texts, "")
        values, bounds = self._plain(texts)
        marked = np.zeros(len(texts), bool)
        for special in self.special:
            marked |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(marked).tolist():
            values[bounds[i] : bounds[i + 1]] = self._marked(texts[i].as_py())
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


_loaded: dict[str, Counter] = {}


def _counter(spec: Broadcast) -> Counter:
    if spec.value not in _loaded:
        _loaded[spec.value] = Counter(spec.value)
    return _loaded[spec.value]


def prefix_tokens(docs: DataFrame, tokenizer: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds ``prefix_tokens``: element ``n + 1`` is the token count of the first ``n`` characters.

    ``tokenizer`` is the path on the driver of a byte-level BPE file of the
    ``tokenizers`` library; its contents, about two megabytes, go to the
    workers by broadcast.  Counts are those of encoding the truncated text
    without tokens for begin and end; a special string in a text is one
    token, as that library has it.  Null and empty texts give ``[0]``.
    ``carry`` names the columns to keep (default all); a column named
    ``prefix_tokens`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))]
    return with_text_columns(docs, text, fields, lambda texts: [_counter(spec).count(texts)], carry)


def total_tokens(prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_of_first(characters: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the text truncated to ``characters`` characters."""
    return F.element_at(prefix_tokens, F.least(F.size(prefix_tokens), F.lit(characters + 1))).cast("long")


def characters_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """The most characters from the start of the text that take no more than ``budget`` tokens."""
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    return F.size(prefix_tokens) - F.array_position(fits, True)
