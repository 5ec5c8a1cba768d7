"""Cutting texts into pieces for byte-level tokenizers, and encoding each distinct piece once.

Byte-level BPE vocabularies merge bytes only within pieces: letters, digits
or other signs with the space before them, runs of white space, and English
endings such as ``'re``.  As a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

``cut`` finds the same pieces for a whole slice of texts with array
operations on the classes of characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Distinct pieces whose encoding a worker remembers, and their bytes; it starts over beyond that.
REMEMBERED, REMEMBERED_BYTES = 1_000_000, 64 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        every = "".join(map(chr, range(low, high)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
            for run in regex.finditer(pattern, every):
                table[low + run.start() : low + run.end()] = kind
    return table


@dataclass
class Pieces:
    """Pieces of several texts end to end."""

    data: np.ndarray  # UTF-8 bytes of all texts
    bounds: np.ndarray  # bytes at which pieces start, and the end
    starts: np.ndarray  # pieces at which texts start, and the end
    blanks: np.ndarray  # white-space pieces with one more white-space character after them
    blank_ends: np.ndarray  # bytes at which that character ends


def cut(texts: pa.Array) -> Pieces:
    """The pieces of each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    lead = (data & 0xC0) != 0x80
    byte_of = np.append(np.flatnonzero(lead), len(data))
    n = len(byte_of) - 1
    text_starts = np.searchsorted(byte_of, offsets)
    # Two more characters, so that looking ahead needs no special case.
    points = np.append(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), [0, 0])
    kinds = _classes()[points]
    opens = np.zeros(n + 3, bool)
    opens[text_starts] = True
    opens[n:] = True

    start = opens.copy()
    start[1 : n + 1] |= kinds[1 : n + 1] != kinds[:n]
    # The last white space before a word is a piece of its own, or belongs to the word if it is a space.
    last = np.flatnonzero((kinds[:n] == _SPACE) & (kinds[1 : n + 1] != _SPACE) & ~opens[1 : n + 1])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    # English endings, where a piece starts with their apostrophe.
    quote = np.flatnonzero((points[:n] == ord("'")) & start[:n])
    one, two = points[quote + 1], points[quote + 2]
    e, l, r, v = map(ord, "elrv")
    short = quote[np.isin(one, list(map(ord, "stmd"))) & ~opens[quote + 1]]
    long = ((one == r) | (one == v)) & (two == e) | (one == l) & (two == l)
    long = quote[long & ~opens[quote + 1] & ~opens[quote + 2]]
    start[np.concatenate([short, long]) + 1] = False
    start[short + 2] = True
    start[long + 3] = True

    firsts = np.append(np.flatnonzero(start[:n]), n)
    more = (kinds[firsts[1:] - 1] == _SPACE) & (kinds[firsts[1:]] == _SPACE) & ~opens[firsts[1:]]
    blanks = np.flatnonzero(more)
    return Pieces(
        data, byte_of[firsts], np.searchsorted(firsts, text_starts), blanks, byte_of[firsts[blanks + 1] + 1]
    )


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]`` end to end, and the bounds of each run there."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


class Memory:
    """Numbers that stand for pieces, made once for each distinct piece.

    ``make`` turns distinct pieces into their numbers end to end and how many
    each has.
    """

    def __init__(self, make: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype):
        self.make = make
        self.dtype = dtype
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.bytes = 0
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.values = np.zeros(0, self.dtype)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of ``data`` end to end, and the bounds of each piece's numbers."""
        if len(self.known) > REMEMBERED or self.bytes > REMEMBERED_BYTES:
            self._forget()
        coded = binary_array(data, bounds).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [piece for piece in distinct if piece not in self.known]:
            values, sizes = self.make(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.bytes += sum(map(len, new))
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.values = np.concatenate([self.values, values.astype(self.dtype)])
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        which = place[coded.indices.to_numpy(zero_copy_only=False)]
        return gather(self.values, self.starts[which], self.sizes[which])


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binary values cut from the bytes of ``data`` at the byte offsets ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
