"""Language identification with a small convolutional network over bytes.

A text is lower-cased, its digits and ASCII signs become spaces, and its
UTF-8 bytes are cut into windows of fixed length.  In each window filters of
several widths slide over embedded bytes, the strongest answer of each filter
is kept, and a softmax layer turns those into language probabilities.  The
probabilities of a text are the means over all its windows.

The network is trained with numpy on a bounded sample of labelled texts and
applied to windows in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.batches import with_text_columns

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
BATCH = 1024  # windows at a time

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows of all texts, the text of each, and how many bytes of text each holds."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    firsts = (np.cumsum(counts) - counts) * WINDOW
    out = np.full(counts.sum() * WINDOW, ord(" "), np.uint8)
    out[np.arange(len(data)) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)] = _FOLD[data]
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return out.reshape(-1, WINDOW), owner, np.minimum(sizes[owner] - number * WINDOW, WINDOW)


@dataclass
class Network:
    """Weights of the network, and the language of each output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(languages: list[str], seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
        weights = {"embed": rng.normal(0, 1, (256, EMBEDDING)).astype(np.float32)}
        for width in WIDTHS:
            weights[f"filter{width}"] = normal(width * EMBEDDING, FILTERS)
            weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
        weights["out"] = normal(len(WIDTHS) * FILTERS, len(languages))
        weights["out_bias"] = np.zeros(len(languages), np.float32)
        return Network(languages, weights)

    def _forward(self, batch: np.ndarray):
        """Probabilities, pooled answers, and per width the place of the strongest answer."""
        w = self.weights
        flat = w["embed"][batch].reshape(len(batch), -1)
        pooled, places = [], []
        for width in WIDTHS:
            runs = np.lib.stride_tricks.sliding_window_view(flat, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            answers = runs.reshape(-1, width * EMBEDDING) @ w[f"filter{width}"]
            answers = answers.reshape(len(batch), -1, FILTERS)
            places.append(answers)
            pooled.append(answers.max(1) + w[f"bias{width}"])
        pooled = np.maximum(np.concatenate(pooled, axis=1), 0)
        scores = pooled @ w["out"] + w["out_bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True), pooled, places

    def _slopes(self, batch: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy; only the strongest answers carry any."""
        w = self.weights
        probabilities, pooled, places = self._forward(batch)
        error = probabilities
        error[np.arange(len(batch)), truth] -= 1
        error /= len(batch)
        slopes = {"out": pooled.T @ error, "out_bias": error.sum(0), "embed": np.zeros_like(w["embed"])}
        back = (error @ w["out"].T) * (pooled > 0)
        for k, width in enumerate(WIDTHS):
            mine = back[:, k * FILTERS : (k + 1) * FILTERS]
            at = places[k].argmax(1)[:, :, None] + np.arange(width)
            seen = batch[np.arange(len(batch))[:, None, None], at]
            runs = w["embed"][seen].reshape(len(batch), FILTERS, -1)
            slopes[f"filter{width}"] = np.einsum("bfe,bf->ef", runs, mine)
            slopes[f"bias{width}"] = mine.sum(0)
            to_embed = np.einsum("ef,bf->bfe", w[f"filter{width}"], mine).reshape(-1, EMBEDDING)
            np.add.at(slopes["embed"], seen.ravel(), to_embed)
        return slopes

    def train(self, data: np.ndarray, truth: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        size = 128
        total, step = epochs * -(-len(data) // size), 0
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for start in range(0, len(data), size):
                step += 1
                chosen = order[start : start + size]
                for name, slope in self._slopes(data[chosen], truth[chosen]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    spread[name] += 0.001 * (slope**2 - spread[name])
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-7)
                    self.weights[name] -= (rate * (1 - (step - 1) / total) * move).astype(np.float32)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Language and its probability for each text."""
        if not self.languages:
            return [pa.array(["und"] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        data, owner, held = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(data), BATCH):
            part = slice(start, start + BATCH)
            np.add.at(total, owner[part], self._forward(data[part])[0] * held[part, None])
        total /= np.maximum(total.sum(1, keepdims=True), 1e-12)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = total.argmax(1)
        names = pa.array([*self.languages, "und"]).take(pa.array(np.where(letters, best, len(self.languages))))
        return [names, pa.array(np.where(letters, np.minimum(total[np.arange(len(texts)), best], 1), 0.0))]


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = 4000, epochs: int = 4) -> Network:
    """Trains on at most ``rows`` labelled texts, shared evenly among the languages.

    Copies of a text count once.  Texts are chosen by hash, and of each a stretch of up to 512 characters
    from a place chosen by hash.  Rows without text or language are left out;
    without any, every prediction is ``und``.
    """
    texts = labelled.select(labelled[text].cast("string").alias("text"), labelled[language].alias("language"))
    texts = texts.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.xxhash64("text")
    counts = texts.select("language", place).distinct().groupBy("language").count().orderBy(F.desc("count"), "language").limit(rows).collect()
    if not counts:
        return Network([], {})
    languages = sorted(r["language"] for r in counts)
    each = rows / len(languages)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["language"], min(1.0, each / r["count"]))])
    chance = F.pmod(place, F.lit(1_000_003)) / F.lit(1_000_003.0)
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - 511, F.lit(1))) + 1
    chosen = texts.where(chance < share[F.col("language")]).select(
        place.alias("place"), "language", F.col("text").substr(begin.cast("int"), F.lit(512)).alias("text")
    )
    sample = chosen.distinct().orderBy("place", "text", "language").limit(rows).toArrow()
    network = Network.new(languages)
    data, owner, held = windows(sample["text"].combine_chunks())
    truth = np.searchsorted(languages, sample["language"].to_numpy())[owner]
    full = held >= WINDOW // 4
    full = full if full.any() else held > 0
    network.train(data[full], truth[full], epochs)
    return network


def identify(docs: DataFrame, network: Network, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, the language of the whole text, and ``score``, its probability.

    Null texts and texts without a letter are ``und`` with score 0.
    ``carry`` names the columns to keep (default all); columns named like the
    new ones are replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(network)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, text, fields, lambda texts: weights.value.predict(texts), carry)
