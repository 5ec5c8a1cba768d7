"""Countable properties of whole texts and of their lines, for quality rules.

Counts over characters come from one pass over the bytes of a slice of
texts: running sums of byte classes, read off at the bounds of texts or
lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskpulse.llm.words import Words, split_words


def _table(signs: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(signs))


_SPACE = _table(b" \t\n\x0b\x0c\r")
_CLASSES = {
    "symbols": _table(b"#*$%&|<>"),
    "bars": _table(b"|"),
    "upper": _table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _table(b"abcdefghijklmnopqrstuvwxyz"),
    "marks": _table(b".,;:!?"),
}


@dataclass
class Spans:
    """Counts for spans of bytes: whole texts or single lines."""

    words: np.ndarray
    symbols: np.ndarray
    bars: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    marks: np.ndarray
    shouts: np.ndarray  # exclamation marks after another one


@dataclass
class Stats:
    """Counts of each text, and the same for its lines."""

    texts: Spans
    lines: Spans
    line_values: pa.Array  # all lines end to end
    line_starts: np.ndarray  # the lines of text i are those from line_starts[i] to line_starts[i + 1]
    repeated_line: np.ndarray  # line with a word that equals an earlier line of its text
    ended_line: np.ndarray  # last sign of the line closes a sentence
    words: Words
    word_chars: np.ndarray
    repeat_words: np.ndarray  # words inside runs of three that occur again in the text
    distinct_words: np.ndarray


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """One number for each distinct combination of values."""
    number = columns[0]
    for column in columns[1:]:
        number = number * (int(column.max(initial=0)) + 1) + column
        number = np.unique(number, return_inverse=True)[1]
    return number


def _owners(starts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def _repeat_words(words: Words) -> np.ndarray:
    codes, owner = words.codes.astype(np.int64), _owners(words.starts)
    if len(codes) < 3:
        return np.zeros(len(words.starts) - 1, np.int64)
    run = _numbered(codes[:-2], codes[1:-1], codes[2:], owner[:-2])
    inside = owner[:-2] == owner[2:]
    again = inside & (np.bincount(run, inside)[run] > 1)
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[i : len(codes) - 2 + i] |= again
    return _sums(covered, words.starts)


def text_stats(texts: pa.Array) -> Stats:
    """Counts of every text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    lines = pc.split_pattern(texts, "\n")
    values = lines.flatten()
    line_starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False))]).astype(np.int64)
    owner = _owners(line_starts)

    # The lines lie end to end, without the line breaks between them.
    sizes = pc.binary_length(values).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = np.frombuffer(values.buffers()[1], np.int32)[values.offset] if len(values) else 0
    raw = values.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[first : first + bounds[-1]] if raw else np.zeros(0, np.uint8)

    space = _SPACE[data]
    opens = np.ones(len(data), bool)
    opens[1:] = space[:-1]
    opens[bounds[:-1][sizes > 0]] = True
    bang = data == ord("!")
    shout = bang.copy()
    shout[1:] &= bang[:-1]
    shout[bounds[:-1][sizes > 0]] = False
    flags = {"words": opens & ~space, "shouts": shout} | {name: table[data] for name, table in _CLASSES.items()}
    by_line = {name: _sums(flag, bounds) for name, flag in flags.items()}
    by_text = {name: _sums(counts, line_starts) for name, counts in by_line.items()}

    filled = by_line["words"] > 0
    same = _numbered(values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), owner)
    repeated = np.ones(len(values), bool)
    repeated[np.unique(same, return_index=True)[1]] = False
    ended = pc.match_substring_regex(values, r"[.!?…:;][\"'”’»)\]]*\s*$").to_numpy(zero_copy_only=False)

    words = split_words(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    pairs = _numbered(words.codes.astype(np.int64), _owners(words.starts))
    new_word = np.zeros(len(pairs), bool)
    new_word[np.unique(pairs, return_index=True)[1]] = True
    return Stats(
        Spans(**by_text),
        Spans(**by_line),
        values,
        line_starts,
        repeated & filled,
        ended,
        words,
        _sums(chars[words.codes], words.starts),
        _repeat_words(words),
        _sums(new_word, words.starts),
    )
