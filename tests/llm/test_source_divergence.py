"""Distances between sources against whole-number arithmetic on plain counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from deskpulse.llm import source_divergence
from deskpulse.llm.source_divergence import Quadtree, divergence, row_distances

SCHEMA = "doc_id long, lang string, source string, text string, rank string"


def expected(rows, min_docs, prior=5, top=50):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        everything = sum(groups.values(), Counter())
        shares = lambda c: {
            t: 1 + 10**9 * (c[t] + prior) // (sum(c[k] for k in kept) + prior * len(kept)) for t in kept
        }
        q, p = shares(everything), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("blocks", [(32, 512), (2, 4)])
def test_equals_plain_counts(frame, monkeypatch, blocks):
    monkeypatch.setattr(source_divergence, "ROWS", blocks[0])
    monkeypatch.setattr(source_divergence, "COLUMNS", blocks[1])
    rng = random.Random(4)
    words = ["The", "the", "Été", "été", "x1y", "日本", "a_b", "don't", "end.", "\x85"] + [f"w{c}" for c in "abcdefgh"]
    rows = []
    for i in range(300):
        source = rng.randrange(7)
        text = " ".join(rng.choices(words[source:], k=rng.randrange(12)))
        rows.append((i, rng.choice(["de", "en", None]), f"s{source}" if source else None, text or None, ""))
    # A language without kept terms, and a source without text.
    rows += [(900, "fr", "s1", "rare", ""), (901, "fr", "s2", None, ""), (902, "de", "silent", None, "")]
    got = divergence(frame(rows, SCHEMA), min_docs=20, top=5).collect()
    assert set(map(tuple, got)) == expected(rows, 20, top=5)
    assert len(got) == len(set(got))


def test_no_documents(frame):
    assert divergence(frame([], SCHEMA)).collect() == []


def test_tree_walk_equals_dense_rows():
    rng = np.random.default_rng(3)
    dense = rng.integers(1, 99, (9, 30)) * (rng.random((9, 30)) < 0.2)
    rows, columns = np.nonzero(dense)
    empty = rng.integers(1, 9, 9)
    apart, seen = row_distances(Quadtree(rows, columns, dense[rows, columns], 5), empty)
    filled = np.where(dense > 0, dense, empty[:, None])
    for i in range(9):
        for j in range(i + 1, 9):
            either = (dense[i] > 0) | (dense[j] > 0)
            assert apart[i, j] == np.abs(filled[i] - filled[j])[either].sum()
            assert seen[i, j] == either.sum()
