"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads windows of bytes in both directions and labels every byte
position. A document's probabilities are the mean over all its positions, so
whole texts count, however long. The model is small (8 units a direction), is
trained here by backpropagation through time on a bounded sample, and travels
to the tasks inside their closure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 64
UNITS = 8
LETTER = regex.compile(r"\p{L}")
#: Windows that pass through the network together.
BATCH = 4096
#: Training documents of each language, however many languages there are.
LEAST_SAMPLE = 20


@dataclass
class Network:
    """Gates in the order update, reset, candidate; the first axis is the direction."""

    by_byte: np.ndarray  # (2, 3 * UNITS, 256)
    recurrent: np.ndarray  # (2, 3 * UNITS, UNITS)
    output: np.ndarray  # (2, classes, UNITS)
    bias: np.ndarray  # (classes, 1)

    @classmethod
    def new(cls, classes: int, rng: np.random.Generator) -> Network:
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            draw(2, 3 * UNITS, 256, scale=0.3),
            draw(2, 3 * UNITS, UNITS, scale=0.3),
            draw(2, classes, UNITS, scale=0.3),
            np.zeros((classes, 1), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.by_byte, self.recurrent, self.output, self.bias]


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid made of straight lines."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _step(net: Network, side: int, data: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One byte of every window: new state, gates, candidate and the recurrent part of the candidate."""
    inputs = net.by_byte[side].take(data, axis=1)
    carried = net.recurrent[side] @ state
    inputs[: 2 * UNITS] += carried[: 2 * UNITS]
    gates = _gate(inputs[: 2 * UNITS])
    own = carried[2 * UNITS :]
    candidate = np.tanh(inputs[2 * UNITS :] + gates[UNITS:] * own)
    return state + gates[:UNITS] * (candidate - state), gates, candidate, own


def position_probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """(WINDOW, classes, windows) probabilities for bytes given as (WINDOW, windows)."""
    scores = np.repeat(net.bias[None], len(windows), 0) + np.zeros((1, 1, windows.shape[1]), np.float32)
    for side in range(2):
        state = np.zeros((UNITS, windows.shape[1]), np.float32)
        for t in range(len(windows)) if side == 0 else reversed(range(len(windows))):
            state = _step(net, side, windows[t], state)[0]
            scores[t] += net.output[side] @ state
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(net: Network, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time of the weighted cross-entropy at every position."""
    length, count = windows.shape
    states, kept = [], []
    for side in range(2):
        state, steps = np.zeros((UNITS, count), np.float32), {}
        for t in range(length) if side == 0 else reversed(range(length)):
            before = state
            state, gates, candidate, own = _step(net, side, windows[t], before)
            steps[t] = (before, state, gates, candidate, own)
        states.append(np.stack([steps[t][1] for t in range(length)]))
        kept.append(steps)
    error = np.einsum("dcu,dtuw->tcw", net.output, np.stack(states)) + net.bias
    error = np.exp(error - error.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[:, labels, np.arange(count)] -= 1
    error *= weights / length
    grads = [np.zeros_like(p) for p in net.parameters()]
    grads[3] += error.sum(axis=(0, 2))[:, None]
    for side in range(2):
        grads[2][side] = np.einsum("tcw,tuw->cu", error, states[side])
        flow = np.zeros((UNITS, count), np.float32)
        inner = np.empty((length, 3 * UNITS, count), np.float32)
        for t in reversed(range(length)) if side == 0 else range(length):
            before, _, gates, candidate, own = kept[side][t]
            flow += net.output[side].T @ error[t]
            update, reset = gates[:UNITS], gates[UNITS:]
            d_candidate = flow * update * (1 - candidate**2)
            d_gates = np.concatenate([flow * (candidate - before), d_candidate * own])
            d_gates *= 0.25 * ((gates > 0) & (gates < 1))
            inner[t] = np.concatenate([d_gates, d_candidate])
            through = np.concatenate([d_gates, d_candidate * reset])
            grads[1][side] += through @ before.T
            flow = flow * (1 - update) + net.recurrent[side].T @ through
        flat = windows.ravel()
        for row in range(3 * UNITS):
            grads[0][side, row] = np.bincount(flat, inner[:, row].ravel(), 256)
    return grads


def train(texts: list[bytes], labels: list[int], classes: int, steps: int = 400, seed: int = 7) -> Network:
    """Fit the network by Adam on windows drawn from ``texts``; every class weighs the same."""
    rng = np.random.default_rng(seed)
    net = Network.new(classes, rng)
    label = np.array(labels)
    per_class = [np.flatnonzero(label == c) for c in range(classes)]
    means = [[np.zeros_like(p), np.zeros_like(p)] for p in net.parameters()]
    each = max(1, 256 // classes)
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, each) for r in per_class])
        windows = np.zeros((len(rows), WINDOW), np.uint8)
        for i, row in enumerate(rows):
            text = texts[row]
            start = int(rng.integers(0, max(1, len(text) - WINDOW // 2)))
            part = text[start : start + WINDOW]
            windows[i, : len(part)] = np.frombuffer(part, np.uint8)
        grads = _gradients(net, np.ascontiguousarray(windows.T), label[rows], np.float32(1 / len(rows)))
        rate = 0.02 * (1 - step / (steps + 1))
        for p, g, (m, v) in zip(net.parameters(), grads, means):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """(texts, classes): the mean over all byte positions of each non-empty text."""
    lengths = np.array([len(t) for t in texts])
    counts = -(-lengths // WINDOW)
    first = np.cumsum([0, *counts[:-1]])
    data = np.zeros(counts.sum() * WINDOW, np.uint8)
    for text, start in zip(texts, first * WINDOW):
        data[start : start + len(text)] = np.frombuffer(text, np.uint8)
    windows = data.reshape(-1, WINDOW)
    used = np.full(len(windows), WINDOW)
    used[first + counts - 1] = lengths - (counts - 1) * WINDOW
    sums = np.empty((len(windows), len(net.bias)))
    for start in range(0, len(windows), BATCH):
        part = slice(start, start + BATCH)
        found = position_probabilities(net, np.ascontiguousarray(windows[part].T))
        short = np.flatnonzero(used[part] < WINDOW)
        for i in short:
            found[used[start + i] :, :, i] = 0
        sums[part] = found.sum(axis=0).T
    return np.add.reduceat(sums, first, axis=0) / lengths[:, None]


@dataclass
class LanguageModel:
    languages: list[str]
    network: Network | None


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows: int = 2000) -> LanguageModel:
    """Train on about ``rows`` labelled documents, as many of each language, chosen by a hash of ``key`` and text.

    The sample is bounded because the model is tiny; only a crop of up to 2,048
    characters of each sampled text reaches the driver. Every language has at
    least one document in it, and about ``LEAST_SAMPLE`` if there are so many.
    Rows without text or language are not used.
    """
    usable = docs.filter(F.col(lang).isNotNull() & (F.length(text) > 0))
    ticket = F.xxhash64(F.lit(1), key, text)
    counts = usable.groupBy(F.col(lang).alias("_lang")).agg(F.count("*").alias("_n"), F.min(ticket).alias("_least"))
    each = F.greatest(F.lit(rows) / F.count("*").over(Window.partitionBy(F.lit(0))), F.lit(LEAST_SAMPLE))
    shares = counts.select("_lang", "_least", F.greatest(F.floor(F.col("_n") / each), F.lit(1)).alias("_every"))
    room = F.greatest(F.length(text) - 2048, F.lit(0)) + 1
    crop = F.substring(F.col(text), F.pmod(F.xxhash64(key), room).cast("int") + 1, F.lit(2048))
    drawn = usable.join(F.broadcast(shares), F.col(lang) == F.col("_lang"))
    drawn = drawn.filter((F.pmod(ticket, F.col("_every")) == 0) | (ticket == F.col("_least")))
    # Equal rows share a ticket and count once, so that they can't swell the sample.
    sample = drawn.select(ticket.alias("k"), crop.alias("t"), F.col(lang).alias("l")).distinct().drop("k").toPandas()
    languages = sorted(sample["l"].unique())
    if not languages:
        return LanguageModel([], None)
    order = sample.sort_values(["l", "t"])
    return LanguageModel(languages, train([t.encode() for t in order["t"]], [languages.index(x) for x in order["l"]], len(languages)))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``.

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if the model saw no language. Repeated rows stay, an empty table stays
    empty, and input columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model.network else []
            # Long texts pass in small groups, so memory stays bounded.
            group, size = [], 0
            for i in known:
                group.append(i)
                size += len(texts.iat[i])
                if size >= 1 << 20 or i == known[-1]:
                    found = document_probabilities(model.network, [texts.iat[j].encode("utf-8", "surrogatepass") for j in group])
                    best = found.argmax(axis=1)
                    names[group] = [model.languages[b] for b in best]
                    scores[group] = np.minimum(found[np.arange(len(group)), best], 1.0)
                    group, size = [], 0
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.drop("lang_pred", "score").withColumn("_found", predicted(F.col(text)))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Train on four fifths of the documents and predict the language of all."""
    docs = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = fit_languages(docs.filter("NOT held_out"))
    return predict_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")
