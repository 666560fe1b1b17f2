"""Language identification with a small convolutional network over raw bytes.

Filters of several widths slide over embedded bytes, each keeps its highest
response in a fixed-length window, and a softmax turns these into language
probabilities. A document's probabilities are the mean over all windows of its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """A trained network: ``embedding`` (256 x dims), ``filters`` (width * dims x filters), and the output layer."""

    languages: list[str]
    window: int
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses at every position of byte ``windows``: (windows, positions, filters)."""
        dims = self.embedding.shape[1]
        width = len(self.filters) // dims
        embedded = self.embedding[windows].reshape(len(windows), -1)
        frames = np.lib.stride_tricks.sliding_window_view(embedded, width * dims, axis=1)[:, ::dims]
        return (frames.reshape(-1, width * dims) @ self.filters).reshape(len(windows), -1, len(self.bias))

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def byte_windows(text: bytes, window: int) -> np.ndarray:
    """All bytes of a text as rows of ``window`` bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // window))
    return np.frombuffer(text.ljust(rows * window, b"\0"), np.uint8).reshape(rows, window)


def train(texts: list[str], languages: list[str], window: int = 256, widths: tuple[int, ...] = (2, 3, 4),
          filters_per_width: int = 10, dims: int = 6, epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on the first window of each text."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    width, count = max(widths), filters_per_width * len(widths)
    # A narrow filter is a wide one whose last positions stay zero, so all widths share one product.
    mask = np.repeat(np.array([[j < w for w in widths for _ in range(filters_per_width)] for j in range(width)]), dims, 0)
    net = ByteNetwork(names, window, rng.normal(0, 0.5, (256, dims)).astype("f4"),
                      (rng.normal(0, 0.3, (width * dims, count)) * mask).astype("f4"), np.zeros(count, "f4"),
                      rng.normal(0, 0.3, (count, len(names))).astype("f4"), np.zeros(len(names), "f4"))
    net.embedding[0] = 0  # the filler
    x = np.concatenate([byte_windows(t.encode()[:window], window) for t in texts])
    y = np.array([names.index(name) for name in languages])
    weights = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at:at + 64]
            response = net.responses(x[rows])
            best = response.argmax(1)  # only the highest response of a filter gets a gradient
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0]
            hidden = np.maximum(pooled + net.bias, 0)
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (hidden > 0)
            seen = x[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(width)]
            frames = net.embedding[seen].reshape(len(rows), count, -1)
            by_byte = np.zeros_like(net.embedding)
            np.add.at(by_byte, seen, (back[:, :, None] * net.filters.T).reshape(*seen.shape, dims))
            by_byte[0] = 0
            gradients = [by_byte, np.einsum("nf,nfk->kf", back, frames) * mask, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for weight, gradient, (mean, square) in zip(weights, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, per_language: int = 2000, window: int = 256) -> ByteNetwork | None:
    """Train on about ``per_language`` documents of each language in ``doc_id, text, lang``.

    The sample, drawn by a hash of ``doc_id``, is all that reaches the driver: one
    stretch of ``window`` characters per document. Rows without text or language are
    ignored; without any labelled row there is no network (``None``).
    """
    usable = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    rate = F.create_map(*[F.lit(v) for lang, n in sorted(counts.items()) for v in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - window, F.lit(0)) + 1) + 1
    sample = (usable.where(draw < rate[F.col("lang")])
              .select("lang", F.substring(F.col("text"), start.cast("int"), F.lit(window)).alias("text")).toPandas())
    sample = sample.sort_values(["lang", "text"])
    return train(list(sample["text"]), list(sample["lang"]), window) if len(sample) else None


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """A struct ``lang_pred, score`` for a text column, from all windows of each text.

    ``score`` is the mean probability of the predicted language. A text that is null
    or has no letter, or any text without a network, is ``und`` with score 0.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        pending: list[np.ndarray] = []
        owners: list[tuple[int, int]] = []
        sums = np.zeros((len(texts), len(network.languages) if network else 1))

        def flush():
            if pending:
                windows = np.concatenate(pending)
                pooled = np.concatenate([network.responses(windows[i:i + 64]).max(1) for i in range(0, len(windows), 64)])
                starts = np.cumsum([0] + [n for _, n in owners[:-1]])
                sums[[row for row, _ in owners]] += np.add.reduceat(network.probabilities(pooled), starts)
                pending.clear()
                owners.clear()

        parts = np.zeros(len(texts))
        for row, value in enumerate(texts):
            if value is None or network is None:
                continue
            windows = byte_windows(value.encode(), network.window)
            parts[row] = len(windows)
            for at in range(0, len(windows), 4096):
                pending.append(windows[at:at + 4096])
                owners.append((row, len(pending[-1])))
                if at or sum(n for _, n in owners) >= 4096:
                    flush()
        flush()
        for row in np.nonzero(parts)[0]:
            best = int(sums[row].argmax())
            labels[row], scores[row] = network.languages[best], min(1.0, sums[row, best] / parts[row])
        return pd.DataFrame({"lang_pred": labels, "score": scores})

    # Marked so that a filter on the result doesn't make Spark predict twice.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))
