"""Near-duplicates, passages, vectors, components and mixing against brute force."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from deskpulse.llm import lattice_dedup, mixing, near_dedup
from deskpulse.llm.components import components

DOCS = "doc_id long, text string, source string, size string"


def least_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_paths_and_stars(frame):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 90)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components(frame(links, "a long, b long")).collect()))
    assert found == least_reachable({n for link in links if link[0] != link[1] for n in link}, links)
    assert components(frame([], "a long, b long")).count() == 0


def _texts():
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    base = [word() for _ in range(120)]
    texts = [" ".join(base)] * 3 + [" ".join(base).upper()]
    for _ in range(60):  # near copies, some near enough only to each other
        copy = list(base)
        for _ in range(rnd.randint(1, 8)):
            copy[rnd.randrange(len(copy))] = word()
        texts.append("  ".join(copy))
    texts += [" ".join(word() for _ in range(rnd.randint(5, 200))) for _ in range(40)]
    return texts + ["one two", "one two", "one", "", "", None, None, " \n "]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 7])
def test_near_duplicates_equal_brute_force(frame, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # small blocks split the large group
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if near(sets[i], sets[j])]
    group = least_reachable(range(len(sets)), links)
    found = near_dedup.near_duplicates(frame([(i, t, "s", "") for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_of_nothing(frame):
    assert near_dedup.near_duplicates(frame([], DOCS)).count() == 0


def _invented_words(rnd, n):
    return ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(2)
    spots = rng.normal(size=(300, 8)) * 2
    points = lattice_dedup.nearest_points(spots)
    own = ((spots - points) ** 2).sum(1)
    for root in lattice_dedup._roots():
        assert (own <= ((spots - points - root) ** 2).sum(1) + 1e-9).all()
    whole = np.isclose(points % 1, 0).all(1) | np.isclose(points % 1, 0.5).all(1)
    assert whole.all() and np.isclose(points.sum(1) % 2, 0).all()


@pytest.mark.parametrize("block", [lattice_dedup.BLOCK, 5])
def test_near_vectors_equal_brute_force(frame, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    center = rng.normal(size=64)
    rows = [center + rng.normal(size=64) * 0.13 for _ in range(40)] + [center * 2] * 3 + list(rng.normal(size=(40, 64)))
    rows = [(i, v.tolist(), 1 + i % 2) for i, v in enumerate(rows)]
    odd = [None, [0.0] * 64, [math.nan] + [1.0] * 63, [None] + [1.0] * 63, [math.inf] * 64, []]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, center.tolist(), None), (201, center.tolist(), None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 100}
    links = [(a, b) for a, b in combinations(unit, 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    group = least_reachable([r[0] for r in rows], links)
    want = [(i, sum(i in link for link in links), group[i], group[i] == i) for i, _, _ in rows]
    found = lattice_dedup.near_vectors(frame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found)) == want


def test_near_vectors_of_several_lengths(frame):
    rng = np.random.default_rng(5)
    rows, want = [], []
    for size in (64, 768, 1536):
        for center in rng.normal(size=(60, size)):
            first = len(rows)
            for _ in range(2):
                rows.append((len(rows), (center + rng.normal(size=size) * 0.05).tolist(), 1))
                want.append((len(want), 1, first, len(want) == first))
    found = lattice_dedup.near_vectors(frame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found)) == want


@pytest.mark.parametrize("size", [64, 768, 1536])
def test_cells_stay_small_however_long_the_vectors(size):
    vectors = np.random.default_rng(6).normal(size=(2000, size))
    keys = lattice_dedup.cells(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    assert np.unique(keys, return_counts=True)[1].max() < 20


def test_mix_meets_targets(frame):
    rnd = random.Random(10)
    rows = [(i, " ".join("w" * rnd.randint(0, 30)), rnd.choice(["a", "b", "é", None]), "x") for i in range(400)]
    rows += [(900, None, "a", "x"), (901, "", "empty", "x")]
    docs = frame(rows, DOCS)
    mixed = {r["doc_id"]: r for r in mixing.mix(docs, weights=[3, 1, 2], share=1.5, most=2.0).collect()}
    sizes, taken, target = {}, {}, {}
    for i, text, source, _ in rows:
        assert mixed[i]["size"] == len((text or "").split()) and mixed[i]["taken"] <= 2 * mixed[i]["size"]
        sizes[source] = sizes.get(source, 0) + mixed[i]["size"]
        taken[source] = taken.get(source, 0) + mixed[i]["taken"]
        target[source] = mixed[i]["target"]
    weights = dict(zip(["a", "b", "empty", "é", None], [3, 1, 2, 3, 1]))
    left, free, want = 1.5 * sum(sizes.values()), set(weights), {}
    while free:
        rate = left / sum(weights[s] for s in free)
        full = {s for s in free if 2 * sizes[s] <= rate * weights[s]}
        want |= {s: 2 * sizes[s] if full else rate * weights[s] for s in full or free}
        left -= sum(want[s] for s in full)
        free = free - full if full else set()
    for source in weights:
        assert target[source] == pytest.approx(want[source]) and abs(taken[source] - want[source]) <= 1
    again = {r["doc_id"]: r for r in mixing.mix(docs.repartition(5), weights=[3, 1, 2], share=1.5).collect()}
    assert again == mixed


def test_mixed_documents_hold_the_words_taken(frame):
    docs = frame([(1, "a b c", "s", "x"), (2, "d  e", "s", "y"), (3, "f", "s", "z")], DOCS)
    taken = frame([(1, 3, 7), (2, 2, 1), (3, 1, 0)], "doc_id long, size long, taken long")
    rows = mixing.mixed_documents(docs, taken).collect()
    assert sorted(map(tuple, rows)) == [(1, "a", "s", "x"), (1, "a b c", "s", "x"), (1, "a b c", "s", "x"), (2, "d", "s", "y")]
    assert mixing.mix(docs.limit(0), weights=[1]).count() == 0


def test_stages_keep_rows_apart_without_unique_ids(spark, frame):
    rnd = random.Random(13)
    texts = [" ".join(_invented_words(rnd, 20)) for _ in range(12)]
    ids = [None, None, None, 5, 5, 5, 6, 7, 8, 9, 10, 11]
    docs = frame([*zip(ids, texts, ["s"] * 12, ["x"] * 12), (5, texts[7], "s", "copy"), (None, texts[0], "s", "copy")], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in left.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_sources(spark, left, "").collect()
    assert sum(len(r["text"].split()) for r in mixed) == 1.5 * 12 * 20
    assert {r["text"] for r in mixed} >= set(texts)
