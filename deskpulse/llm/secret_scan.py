"""Finding secrets in texts, and masking them.

An Aho-Corasick automaton passes once over a slice of texts for the words
that credentials come with; regular expressions run only from those places.
Kinds with a checksum inside (GitHub and npm tokens end in the CRC-32 of
what precedes it) count only if it holds, so look-alikes are left alone.
Long hexadecimal runs have no such word and are found by their length.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.batches import with_text_columns

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

# Per kind: words to look for, the expression that must match from there, and the least length of its last group.
_ASSIGN = rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RULES = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"), re.compile(_ASSIGN), 6),
    "access": (("akia",), re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 36),
    "npm": (("npm_",), re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 36),
}
_CHECKED = ("github", "npm")
_HEX_LENGTH = 24
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, _, _) in _RULES.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: bytes) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of what precedes them."""
    value = 0
    for digit in body[-6:]:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(body[:-6])


def _find(data: bytes) -> list[tuple[int, int, int]]:
    """Start, kind number and end of all spans, in bytes."""
    spans = []
    done = dict.fromkeys(_RULES, 0)
    # ASCII letters in lower case, one character per byte, so that places agree.
    hits = _automaton().iter(data.lower().decode("latin-1"))
    for start, kind in sorted((last - size + 1, kind) for last, (kind, size) in hits):
        _, expression, least = _RULES[kind]
        match = expression.match(data, start) if start >= done[kind] else None
        if match:
            done[kind] = match.end()
            if len(match[1]) >= least and (kind not in _CHECKED or checksum_holds(match[1])):
                spans.append((start, KINDS.index(kind), match.end()))
    marks = np.diff(_IS_HEX[np.frombuffer(data, np.uint8)].astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(marks == 1), np.flatnonzero(marks == -1)
    long = ends - starts >= _HEX_LENGTH
    spans += [(s, KINDS.index("hex"), e) for s, e in zip(starts[long].tolist(), ends[long].tolist())]
    return sorted(spans)


def find_secrets(texts: pa.Array) -> pa.Array:
    """For each text the kinds and places of its secrets."""
    parts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]
    data = b"\n".join(parts)  # no kind of secret holds a line break
    firsts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    spans = np.array(_find(data), np.int64).reshape(-1, 3)
    characters = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    owner = np.searchsorted(firsts, spans[:, 0], side="right") - 1
    before = characters[firsts[owner]]
    kinds = pa.array(KINDS).take(pa.array(spans[:, 1]))
    values = pa.StructArray.from_arrays(
        [kinds, pa.array(characters[spans[:, 0]] - before), pa.array(characters[spans[:, 2]] - before)],
        names=["kind", "start", "end"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(parts) + 1)), pa.int32()), values)


def scan(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds ``secrets``: kind, start and end (in characters, end exclusive) of each secret, by start and kind.

    Kinds: ``assign``, a value of 6 or more characters given to a password,
    secret, token or API key, from the word on; ``access``, an AWS access key
    id; ``hex``, 24 or more hexadecimal digits; ``github`` and ``npm``,
    tokens whose checksum holds.  Spans of one kind never overlap; those of
    different kinds may.  Null and empty texts have none.  ``carry`` names
    the columns to keep (default all); a column named ``secrets`` is replaced.
    """
    fields = [T.StructField("secrets", SPANS)]
    return with_text_columns(docs, text, fields, lambda texts: [find_secrets(texts)], carry)


def masked(text: str = "text", secrets: str = "secrets", mask: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    whole = F.col(text)

    def step(done: Column, span: Column) -> Column:
        gap = whole.substr(done["at"] + 1, span["start"] - done["at"])
        put = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(put.alias("out"), F.greatest(done["at"], span["end"].cast("int")).alias("at"))

    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["out"], whole.substr(done["at"] + 1, F.length(whole)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, begin, step, rest)).otherwise(whole)
