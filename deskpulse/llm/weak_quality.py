"""A text quality classifier trained without labels.

Several simple labellers vote good, bad or nothing on every document.  They
overlap and err, each in its own way.  Expectation-maximisation over the
counts of vote patterns in the whole corpus estimates how often each labeller
votes what on good and on bad documents, and so how likely a document with
given votes is good.  These posteriors train a linear scorer on hashed
features of the text, which then judges every document, also where the
labellers are silent or disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.batches import byte_lengths, with_text_columns
from deskpulse.llm.text_stats import Stats, text_stats
from deskpulse.llm.words import WORD, mix

BAD, SILENT, GOOD = 0, 1, 2
DIMENSIONS = 1 << 16
# Bytes of text looked at together: each takes some seventy bytes of memory while features are made.
TEXT_BYTES = 1 << 20

# Labellers: a measure of the text, the value up to which it votes good, and the value from which it votes bad.
LABELLERS = {
    "symbols": (lambda s: s.texts.symbols / _words(s), 0.05, 0.3),
    "capitals": (lambda s: s.texts.upper / np.maximum(s.texts.upper + s.texts.lower, 1), 0.25, 0.5),
    "shouts": (lambda s: s.texts.shouts / _words(s), 0.02, 0.2),
    "bars": (lambda s: s.texts.bars / _words(s), 0.02, 0.15),
    "repeats": (lambda s: s.repeat_words / _words(s), 0.3, 0.75),
    "sameness": (lambda s: 1 - s.distinct_words / _words(s) ** 0.9, 0.6, 0.85),
    "letters": (lambda s: 1 - _letters(s) / np.maximum(s.word_chars, 1), 0.15, 0.25),
    "sentences": (lambda s: 1 - np.minimum(1, 40 * s.texts.marks / _words(s)), 0.5, 0.9),
    "word_length": (lambda s: np.abs(s.word_chars / _words(s) - 6), 3.0, 6.0),
}


def _words(stats: Stats) -> np.ndarray:
    return np.maximum(stats.texts.words, 1)


def _letters(stats: Stats) -> np.ndarray:
    """Characters in words but for the signs that faulty texts are full of."""
    return stats.word_chars - stats.texts.symbols - stats.texts.marks


def _measures(stats: Stats) -> np.ndarray:
    return np.stack([measure(stats) for measure, _, _ in LABELLERS.values()], axis=1).astype(np.float64)


def votes(stats: Stats) -> np.ndarray:
    """A vote per text and labeller; texts of fewer than five words get none."""
    measured = _measures(stats)
    good = np.array([g for _, g, _ in LABELLERS.values()])
    bad = np.array([b for _, _, b in LABELLERS.values()])
    cast = np.where(measured <= good, GOOD, np.where(measured >= bad, BAD, SILENT))
    return np.where(stats.texts.words[:, None] >= 5, cast, SILENT)


def _patterns(texts: pa.Array) -> list[pa.Array]:
    return [pa.array(votes(text_stats(texts)) @ 3 ** np.arange(len(LABELLERS)))]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a document is good, for each pattern of votes.

    ``patterns`` has a row of votes per pattern and ``counts`` its documents.
    Faults are of many kinds and most labellers know one, so the first guess
    trusts a single vote against a document; the estimates then tell which
    labellers deserve it.
    """
    cast = (patterns[:, :, None] == np.arange(3)).astype(float)
    good = np.where((patterns == BAD).any(1), 0.05, np.where((patterns == GOOD).any(1), 0.95, 0.5))
    for _ in range(steps):
        sides = []
        for share in (good, 1 - good):
            weight = share * counts
            rates = (np.einsum("p,plv->lv", weight, cast) + 1) / (weight.sum() + 3)
            sides.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", cast, np.log(rates)))
        update = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
        done = np.abs(update - good).max() < 1e-9
        good = update
        if done:
            break
    silent = (patterns == SILENT).all(1)
    return np.where(silent, np.average(good, weights=np.where(silent, 1e-9, counts)), good)


# Bytes as the scorer sees them: letters by case, digits alike, white space alike, other signs themselves.
_SHAPES = np.arange(256, dtype=np.uint64)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[9:14] = 32


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text: text number, dimension and value.

    Features are the shares of each run of four byte shapes, and each
    labeller's measure by steps of a tenth of its range.
    """
    stats = text_stats(texts)
    sizes = byte_lengths(texts)
    data = _SHAPES[np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)]
    # Bytes from each one to the end of its text; runs stop there.
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    run = data.copy()
    for i in range(1, 4):
        at = np.flatnonzero(left > i)
        run[at] += data[at + i] << np.uint64(8 * i)
    bad = np.array([b for _, _, b in LABELLERS.values()])
    steps = np.clip(_measures(stats) * 10 / bad, 0, 20).astype(np.uint64)
    names = steps + np.arange(len(LABELLERS), dtype=np.uint64) * np.uint64(32) + np.uint64(1 << 40)
    every = np.arange(len(texts))
    rows = np.concatenate([np.repeat(every, sizes), np.repeat(every, len(LABELLERS))])
    dims = (mix(np.concatenate([run, names.ravel()])) % np.uint64(DIMENSIONS)).astype(np.int64)
    return rows, dims, np.concatenate([np.repeat(8 / np.maximum(sizes, 1), sizes), np.ones(names.size)])


def _training_rows(texts: pa.Array) -> list[pa.Array]:
    """Vote pattern of each text, and its distinct features with their values."""
    rows, dims, parts = hashed_features(texts)
    distinct, which = np.unique(rows * DIMENSIONS + dims, return_inverse=True)
    rows, dims = np.divmod(distinct, DIMENSIONS)
    starts = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (dims.astype(np.int32), np.bincount(which, parts))]
    return [*_patterns(texts), *lists]


def fit_scorer(rows: np.ndarray, dims: np.ndarray, values: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights, the bias last, of a logistic scorer that gives texts their probabilities ``good``.

    ``rows``, ``dims`` and ``values`` are the texts' features, each once.
    """
    weights, mean, spread = (np.zeros(DIMENSIONS + 1) for _ in range(3))
    # Both sides weigh the same, however rare bad texts are.
    balance = np.where(good > 0.5, 0.5 / max((good > 0.5).mean(), 1e-9), 0.5 / max((good <= 0.5).mean(), 1e-9))
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[dims] * values, minlength=len(good)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-scores)) - good) / len(good)
        slope = np.append(np.bincount(dims, error[rows] * values, minlength=DIMENSIONS), error.sum()) + 1e-5 * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def _has_word(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, WORD), False).to_numpy(zero_copy_only=False)


@dataclass
class Scorer:
    """A fitted scorer; ``accuracy`` is how often each labeller agrees with the posterior when it votes."""

    weights: np.ndarray
    accuracy: dict[str, float]

    def score(self, texts: pa.Array) -> list[pa.Array]:
        rows, dims, values = hashed_features(texts)
        total = np.bincount(rows, self.weights[dims] * values, minlength=len(texts)) + self.weights[-1]
        return [pa.array(np.where(_has_word(texts), 1 / (1 + np.exp(-np.clip(total, -500, 500))), 0.0))]


def fit(docs: DataFrame, text: str = "text", sample_rows: int = 4000) -> Scorer:
    """Fits labellers on the votes of all documents and the scorer on a sample of them.

    Vote patterns are counted over the whole corpus; there are at most
    ``3 ** len(LABELLERS)``.  The scorer learns from the ``sample_rows``
    distinct texts of lowest hash, each whole; only their features reach the driver.
    Without any document every text scores one half.
    """
    pattern = [T.StructField("pattern", T.LongType())]
    rows = with_text_columns(docs, text, pattern, _patterns, [], limit=TEXT_BYTES).groupBy("pattern").count().toPandas()
    rows = rows.sort_values("pattern")
    codes = rows["pattern"].to_numpy(np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    counts = rows["count"].to_numpy(float)
    if not len(codes):
        return Scorer(np.zeros(DIMENSIONS + 1), {})
    good = fit_labellers(patterns, counts)
    agree = np.where(patterns == GOOD, good[:, None], 1 - good[:, None]) * (patterns != SILENT) * counts[:, None]
    voted = ((patterns != SILENT) * counts[:, None]).sum(0)
    accuracy = dict(zip(LABELLERS, (agree.sum(0) / np.maximum(voted, 1)).tolist()))

    sample = docs.select(docs[text].cast("string").alias("text")).where("text is not null")
    sample = sample.select(F.xxhash64("text").alias("place"), "text")
    highest = sample.select("place").distinct().orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    if highest is None:
        return Scorer(np.zeros(DIMENSIONS + 1), accuracy)
    sample = sample.where(F.col("place") <= highest).groupBy("place").agg(F.min("text").alias("text"))
    features = [T.StructField("dims", T.ArrayType(T.IntegerType())), T.StructField("parts", T.ArrayType(T.DoubleType()))]
    sample = with_text_columns(sample, "text", [*pattern, *features], _training_rows, ["place"], limit=TEXT_BYTES).toArrow().sort_by("place")
    dims, parts = sample["dims"].combine_chunks(), sample["parts"].combine_chunks()
    texts = np.repeat(np.arange(len(sample)), pc.list_value_length(dims).to_numpy())
    at = np.searchsorted(codes, sample["pattern"].to_numpy())
    return Scorer(fit_scorer(texts, dims.flatten().to_numpy(), parts.flatten().to_numpy(), good[at]), accuracy)


def classify(docs: DataFrame, scorer: Scorer, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds ``quality``, the probability that the text is good, from its whole text.

    A text without words, null included, has quality 0.  ``carry`` names the
    columns to keep (default all); a column named ``quality`` is replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(scorer)
    fields = [T.StructField("quality", T.DoubleType())]
    return with_text_columns(docs, text, fields, lambda texts: weights.value.score(texts), carry, limit=TEXT_BYTES)
