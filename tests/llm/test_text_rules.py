"""Secret scan, line cleaning, quality and language against plain versions and known answers."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm import language_id, line_quality, secret_scan, text_stats, weak_quality
from deskpulse.llm.batches import with_text_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, secrets string, quality string"
SENTENCES = "The shop opens at nine and closes at six. We sell bread, milk and fruit to all our neighbours.\n"


def plain_secrets(text):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]{24,}", text)])


def test_secrets_equal_plain_expressions():
    # Made-up credentials, whole and broken.
    parts = ["password", "TOKEN", "api_key", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", *"=: \"'é\nſK", "toKen", "x"]
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(5000)]
    for text, spans in zip(texts, secret_scan.find_secrets(pa.array(texts)).to_pylist()):
        assert [(s["start"], secret_scan.KINDS.index(s["kind"]), s["end"]) for s in spans] == plain_secrets(text)


def test_checksum_decides_and_secrets_are_masked(frame):
    body, value, digits = "A" * 30, zlib.crc32(b"A" * 30), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[digit] + digits
    # Made-up tokens: the first has a valid checksum, the second has not.
    good, bad = f"ghp_{body}{digits}", f"ghp_{body}000000"
    docs = frame([(1, f"é {good} then {bad}.", "", ""), (2, None, "", ""), (3, "token=abcdef0123456789abcdef0123", "", "")], DOCS)
    masked = secret_scan.scan(docs).select("doc_id", secret_scan.masked()).collect()
    assert dict(map(tuple, masked)) == {1: f"é [secret] then {bad}.", 2: None, 3: "[secret]"}


def test_line_counts_equal_plain_counts():
    rnd = random.Random(4)
    texts = [None, ""] + ["".join(rnd.choices(["a", "b", "é", "\n", " ", "#|", "\x0b", "\r\n"], k=rnd.randint(0, 30))) for _ in range(3000)]
    columns = [c.to_pylist() for c in line_quality._clean(pa.array(texts))[:5]]
    for text, *counts in zip(texts, *columns):
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
        repeated = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        assert counts == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_bad_lines_go_and_good_ones_stay(frame):
    bad = ["Home | Shop | About | Contact", "BUY NOW!! BEST PRICE!! CALL TODAY!!", "Click here to read more.", "menu"]
    docs = frame([(1, SENTENCES + "\n".join(bad), "", ""), (2, None, "", ""), (3, "\n".join(bad), "", "")], DOCS)
    rows = {r["doc_id"]: r for r in line_quality.clean_lines(docs).collect()}
    assert rows[1]["clean_text"] == SENTENCES.strip()
    assert (rows[2]["clean_text"], rows[2]["kept_share"], rows[3]["kept_share"]) == ("", 0.0, 0.0)


def _corpus(rnd, n):
    names = "river stone garden window letter morning teacher summer yellow silver market winter people little".split()
    good = [" ".join(rnd.choices(names, k=12)).capitalize() + "." for _ in range(n)]
    good = ["\n".join(rnd.choices(good, k=1) + [s]) for s in good]
    return good, [" ".join(w + "###" for w in s.split()) for s in good[: n // 8]] + [s.upper().replace(" ", "!! ") for s in good[: n // 8]]


def test_quality_without_labels(frame):
    good, bad = _corpus(random.Random(6), 400)
    rows = [(i, t, "", "mine") for i, t in enumerate(good + bad)] + [(9998, None, "", ""), (9999, "", "", "")]
    docs = frame(rows, DOCS)
    scorer = weak_quality.fit(docs)
    scored = {r["doc_id"]: r["quality"] for r in weak_quality.classify(docs, scorer, carry=["doc_id"]).collect()}
    assert np.mean([scored[i] > 0.5 for i in range(len(good))]) > 0.98
    assert np.mean([scored[len(good) + i] < 0.5 for i in range(len(bad))]) > 0.95
    assert scored[9998] == scored[9999] == 0
    empty = docs.limit(0)
    assert weak_quality.classify(empty, weak_quality.fit(empty)).count() == 0


def test_quality_learns_from_distinct_whole_texts(frame, monkeypatch):
    """Made-up texts: one has a thousand copies, and one turns bad after its first 20,000 characters."""
    good, bad = _corpus(random.Random(7), 60)
    late = " ".join(good * 10)[:20_000] + " " + " ".join(bad * 40)
    texts = sorted(set(good + bad + [late]))
    seen = []
    learn = weak_quality.fit_scorer
    monkeypatch.setattr(weak_quality, "fit_scorer", lambda *a: seen.append(a) or learn(*a))
    weak_quality.fit(frame([(i, t, "", "") for i, t in enumerate(texts + good[:1] * 1000)], DOCS), sample_rows=len(texts))
    rows, dims, values, probabilities = seen[0]
    assert len(probabilities) == len(texts)
    _, want, parts = weak_quality.hashed_features(pa.array([late]))
    want = np.bincount(want, parts, weak_quality.DIMENSIONS)
    found = [np.bincount(dims[rows == i], values[rows == i], weak_quality.DIMENSIONS) for i in range(len(texts))]
    assert min(np.abs(f - want).max() for f in found) < 1e-9


def test_texts_count_alone_and_in_company_alike():
    texts = ["", "a", "ok", "abc", "Sure!", "!We sell bread.", "four", None, "Yes!\n!No", "é", "!"]

    def features(batch):
        rows, dims, values = weak_quality.hashed_features(pa.array(batch, pa.string()))
        return [sorted(zip(dims[rows == i].tolist(), values[rows == i].tolist())) for i in range(len(batch))]

    def shouts(batch):
        stats = text_stats.text_stats(pa.array(batch, pa.string()))
        return stats.texts.shouts.tolist()

    assert features(texts) == [features([t])[0] for t in texts]
    assert shouts(texts) == [shouts([t])[0] for t in texts] == [0] * len(texts)


def test_vote_estimates_recover_labellers():
    rng = np.random.default_rng(1)
    good = rng.random(20000) < 0.8
    fires = np.array([0.6, 0.5, 0.4, 0.7])
    votes = np.where(rng.random((20000, 4)) < np.where(good[:, None], 0.005, fires), weak_quality.BAD, weak_quality.GOOD)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = weak_quality.fit_labellers(patterns, counts.astype(float))[which.ravel()] > 0.5
    assert (found == good).mean() > 0.95


def test_language_of_held_out_texts(frame):
    words = {"en": "the and house water with people".split(), "fr": "le où maison être garçon été".split()}
    rnd = random.Random(7)
    rows = [(i, " ".join(rnd.choices(words[lang], k=30)), lang, "") for i in range(400) for lang in words]
    docs = frame(rows, "doc_id long, text string, lang string, score string")
    network = language_id.fit(docs.where("doc_id < 300"))
    tested = language_id.identify(docs.where("doc_id >= 300"), network)
    assert tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = frame([(1, None, "en", ""), (2, "12 34", None, ""), (3, "", "en", "")], docs.schema)
    assert {tuple(r) for r in language_id.identify(odd, network).select("lang_pred", "score").collect()} == {("und", 0.0)}
    untrained = language_id.identify(docs, language_id.fit(docs.limit(0)))
    assert untrained.select("lang_pred").distinct().collect()[0][0] == "und"


def test_language_sample_counts_copies_once(frame, monkeypatch):
    """Made-up texts, one of them with five hundred copies."""
    seen = []
    monkeypatch.setattr(language_id.Network, "train", lambda self, data, truth, epochs: seen.append(truth))
    rows = [(i, f"the house {'abcdefgh'[i % 8] * (i + 32)}", "en", "") for i in range(40)] + [(i, "one text that a great many others copy", "en", "") for i in range(500)]
    rows += [(i, f"la maison {'abcdefgh'[i % 8] * (i + 32)}", "fr", "") for i in range(40)]
    language_id.fit(frame(rows, "doc_id long, text string, lang string, score string"), rows=100)
    assert np.bincount(seen[0]).tolist() == [41, 40]


def test_texts_come_in_slices_of_the_size_asked_for(frame):
    def taken(texts):
        return [pa.array([pc.sum(pc.binary_length(texts)).as_py()] * len(texts))]

    docs = frame([(i, "x" * (500 if i == 7 else 30), "", "") for i in range(40)], DOCS).coalesce(1)
    rows = with_text_columns(docs, "text", [T.StructField("taken", T.LongType())], taken, ["doc_id"], limit=100).collect()
    assert len(rows) == 40
    assert all(r["taken"] == 500 if r["doc_id"] == 7 else r["taken"] <= 100 for r in rows)
