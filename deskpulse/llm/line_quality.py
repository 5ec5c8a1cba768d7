"""Cleaning texts line by line, and rejecting those that lose too much.

Each line is judged by itself: a line without a sentence, a menu, a line
made of signs or capitals, site boilerplate and a line said before are
removed.  A document whose lost lines held most of its words goes as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from deskpulse.llm.batches import with_text_columns
from deskpulse.llm.text_stats import Stats, text_stats

# Phrases of site furniture; they condemn a line of up to BOILERPLATE_WORDS words.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use of cookies",
    "enable javascript", "sign up for our newsletter", "subscribe to our", "click here", "read more", "share this",
    "log in to", "skip to content", "back to top", "lorem ipsum",
)
BOILERPLATE_WORDS = 40

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIELDS = [
    *[T.StructField(name, T.LongType()) for name in COUNTS],
    T.StructField("clean_text", T.StringType()),
    T.StructField("kept_share", T.DoubleType()),
]


def failed_lines(stats: Stats) -> np.ndarray:
    """Which lines break a rule; empty lines break none."""
    lines = stats.lines
    words = lines.words
    no_sentence = ~stats.ended_line & ((words < 8) | (lines.marks * 100 < words))
    menu = (lines.bars >= 2) & (lines.bars * 8 > words)
    signs = lines.symbols * 4 > words
    capitals = (words >= 4) & (lines.upper * 2 > lines.upper + lines.lower) & (lines.upper >= 12)
    shouting = lines.shouts * 5 > words
    phrases = pc.match_substring_regex(stats.line_values, "|".join(BOILERPLATE), ignore_case=True)
    boilerplate = phrases.to_numpy(zero_copy_only=False) & (words <= BOILERPLATE_WORDS)
    return (words > 0) & (no_sentence | menu | signs | capitals | shouting | boilerplate | stats.repeated_line)


def _clean(texts: pa.Array) -> list[pa.Array]:
    stats = text_stats(texts)
    good = ~failed_lines(stats)
    starts = stats.line_starts
    before = np.concatenate([[0], np.cumsum(good)])
    lines = stats.line_values.filter(pa.array(good))
    kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(before[starts], pa.int32()), lines), "\n")
    kept_words = np.concatenate([[0], np.cumsum(stats.lines.words * good)])
    n_words = stats.texts.words
    share = np.diff(kept_words[starts]) / np.maximum(n_words, 1)
    repeated = np.concatenate([[0], np.cumsum(stats.repeated_line)])
    counts = [n_words, stats.word_chars, stats.texts.symbols, np.diff(repeated[starts]), stats.repeat_words]
    return [*[pa.array(c.astype(np.int64)) for c in counts], kept, pa.array(share)]


def clean_lines(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds counts of the whole text, the text without its failed lines, and the share of words kept.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, signs
    out of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that repeat an
    earlier line; ``n_repeat_words``, words in runs of three words that occur
    at least twice; ``clean_text``; ``kept_share``, 0 for a text without
    words.  Null counts as empty.  ``carry`` names the columns to keep
    (default all); columns named like the new ones are replaced.
    """
    return with_text_columns(docs, text, FIELDS, _clean, carry)
