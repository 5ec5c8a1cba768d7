"""Byte-level BPE: encode texts to token ids and decode them again.

The vocabulary is a rank file: one line per token, its bytes in base64 and
its rank, which is also its id.  A text is cut into pieces; within a piece
the adjacent pair of lowest rank merges first, the leftmost on a tie, until
no pair has a rank.  A segment tree over the byte positions of a piece holds
the rank of the pair that starts there: its root is the next merge, and a
merge changes three leaves, so a piece of n bytes takes O(n log n) steps.
Pieces of like length are merged side by side, one merge of each per step.

Token ids are kept packed, four little-endian bytes each, the form in which
training jobs map token files into memory.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from deskpulse.llm.batches import with_text_columns
from deskpulse.llm.pieces import Memory, binary_array, cut, gather

_NO_PAIR = np.int64(1 << 62)
_PLACE = np.int64(0xFFFFFFFF)


class Vocabulary:
    """Tokens of a rank file, with every way to make one token of two others."""

    def __init__(self, data: bytes):
        self.ids = {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())}
        pairs = {}
        for token, rank in self.ids.items():
            for middle in range(1, len(token)):
                left, right = self.ids.get(token[:middle]), self.ids.get(token[middle:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._ranks = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        by_id = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            by_id[rank] = token
        self._data = np.frombuffer(b"".join(by_id), np.uint8)
        self._sizes = np.fromiter(map(len, by_id), np.int64, len(by_id))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._memory = Memory(self.merge, np.uint32)

    def _leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Tree leaves of pairs: rank, then place, so that the least is the leftmost of lowest rank."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where((self._pairs[at] == wanted) & (right >= 0), self._ranks[at] << 32 | places, _NO_PAIR)

    def _merge_alike(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of up to ``size`` bytes, a power of two, end to end, and their number per piece."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        live = np.arange(size + 1) < lengths[:, None]
        ids = np.full((n, size + 1), -1, np.int64)  # id of the part that starts at each byte; -1 past the end
        ids[live] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((n, 2 * size), _NO_PAIR)
        tree[:, size:] = self._leaves(ids[:, :-1], ids[:, 1:], np.arange(size))
        level = size
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(n, level, 2).min(2)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (n, 1))  # start of the next part
        before = np.tile(np.arange(-1, size), (n, 1))

        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            merged, i = root >> 32, root & _PLACE
            gone = after[rows, i]
            right = after[rows, gone]
            left = before[rows, i]
            ids[rows, i] = merged
            live[rows, gone] = False
            after[rows, i] = right
            before[rows, right] = i
            tree[rows, size + gone] = _NO_PAIR
            tree[rows, size + i] = self._leaves(merged, ids[rows, right], i)
            inner = left >= 0
            on, to = rows[inner], left[inner]
            tree[on, size + to] = self._leaves(ids[on, to], merged[inner], to)
            at = np.concatenate([rows, rows, on])
            nodes = np.concatenate([gone, i, to]) + size
            for _ in range(size.bit_length() - 1):
                nodes >>= 1
                tree[at, nodes] = np.minimum(tree[at, 2 * nodes], tree[at, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != _NO_PAIR]
        return ids[live], live.sum(1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and their number per piece."""
        known = np.array([self.ids.get(p, -1) for p in pieces], np.int64)
        sizes = np.ones(len(pieces), np.int64)
        runs, places = [known[known >= 0]], [np.flatnonzero(known >= 0)]
        alike: dict[int, list[int]] = {}
        for k in np.flatnonzero(known < 0).tolist():
            alike.setdefault(1 << (len(pieces[k]) - 1).bit_length(), []).append(k)
        for size, group in alike.items():
            step = max(1, (1 << 18) // size)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                ids, counts = self._merge_alike([pieces[k] for k in part], size)
                sizes[part] = counts
                runs.append(ids)
                places.append(np.array(part))
        order = np.concatenate(places)
        back = np.argsort(order)
        starts = np.cumsum(sizes[order]) - sizes[order]
        return gather(np.concatenate(runs), starts[back], sizes)[0], sizes

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Packed ids and their number for each text."""
        pieces = cut(texts)
        ids, bounds = self._memory(pieces.data, pieces.bounds)
        ends = bounds[pieces.starts]
        return [binary_array(ids.astype("<u4"), 4 * ends), pa.array(np.diff(ends))]

    def decode(self, packed: pa.Array) -> list[pa.Array]:
        """The bytes that packed ids stand for."""
        values = [v or b"" for v in packed.to_pylist()]
        ids = np.frombuffer(b"".join(values), "<u4").astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))]) // 4
        data, bounds = gather(self._data, self._starts[ids], self._sizes[ids])
        return [binary_array(data, bounds[starts])]


_loaded: dict[bytes, Vocabulary] = {}


def _vocabulary(data: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast rank file, built once per worker."""
    if data.value not in _loaded:
        _loaded[data.value] = Vocabulary(data.value)
    return _loaded[data.value]


def _broadcast(frame: DataFrame, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds ``token_ids`` (packed, binary) and ``n_tokens`` (long) of the whole text.

    ``ranks`` is the path of a rank file on the driver; its contents, about a
    megabyte, go to the workers by broadcast.  Null and empty texts have no
    tokens.  Special tokens are never made: their strings are ordinary text.
    ``carry`` names the columns to keep (default all); columns named like the
    new ones are replaced.
    """
    data = _broadcast(docs, ranks)
    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    return with_text_columns(docs, text, fields, lambda texts: _vocabulary(data).encode(texts), carry)


def decode(tokens: DataFrame, ranks: str, token_ids: str = "token_ids", carry: list[str] | None = None) -> DataFrame:
    """Adds ``decoded`` (binary), the bytes that packed token ids stand for; null ids give none."""
    data = _broadcast(tokens, ranks)
    fields = [T.StructField("decoded", T.BinaryType())]
    return with_text_columns(
        tokens, token_ids, fields, lambda packed: _vocabulary(data).decode(packed), carry, kind="binary"
    )
