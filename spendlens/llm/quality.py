"""Text quality as a logistic regression over hashed word n-grams.

Words are runs of letters or digits and runs of punctuation, so marks glued to
words are words of their own. Words and pairs of neighbours are hashed into a
fixed number of weights, trained by follow-the-regularised-leader updates;
a score is the sparse dot product of a text's features with the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendlens.llm.labelled import collect, training_texts
from spendlens.llm.texts import SPACE, column_bytes, mix, prefix_hashes, runs, slices, span_hashes

WEIGHTS = 1 << 18

#: 0 white space, 1 letters, digits and all non-ASCII bytes, 2 punctuation.
_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[SPACE] = 0

_REPEATED = np.uint64(0x2545F4914F6CDD1D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature indices of every text, one text after the other, and
    the n + 1 offsets of the texts in them."""
    data, offsets = column_bytes(texts)
    starts, ends, first = runs(data, offsets, _KIND)
    word = span_hashes(prefix_hashes(data), starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    # A word that repeats its neighbour counts as one event, whatever the word.
    pair = np.where(word[1:] == word[:-1], _REPEATED, mix(word[:-1] * np.uint64(3) + word[1:]))
    together = text[1:] == text[:-1]
    index = np.concatenate([word, pair[together]]) % np.uint64(WEIGHTS)
    keys = np.unique(np.concatenate([text, text[1:][together]]) * WEIGHTS + index.astype(np.int64))
    return keys % WEIGHTS, np.searchsorted(keys, np.arange(len(texts) + 1) * WEIGHTS)


def train(texts: pa.Array, labels: np.ndarray, passes: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights, the last one being the intercept. Each class weighs half.
    Without rows of both classes all weights are 0, which scores 0.5."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    if len(set(labels.tolist())) == 2:
        index, offsets = features(texts)
        share = np.bincount(labels, minlength=2) / len(labels)
        order = np.random.default_rng(7)
        for _ in range(passes):
            for k in order.permutation(len(labels)):
                i = np.append(index[offsets[k] : offsets[k + 1]], WEIGHTS)
                value = 1 / np.sqrt(len(i))
                w = weights(i)
                p = 1 / (1 + np.exp(-np.clip(w.sum() * value, -30, 30)))
                gradient = (p - labels[k]) * value * 0.5 / share[labels[k]]
                z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha * w
                n[i] += gradient**2
    return weights(np.arange(WEIGHTS + 1)).astype(np.float32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the
    intercept's."""
    index, offsets = features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[index], dtype=np.float64)])
    total = sums[offsets[1:]] - sums[offsets[:-1]] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total / np.sqrt(np.diff(offsets) + 1), -30, 30)))


def quality_scores(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", max_training_rows: int = 4000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every
    document, null and empty texts included.

    The model is trained on at most ``max_training_rows`` rows of ``labels``
    for which ``usable`` holds; nothing but texts enters a score.
    """
    sample = collect(training_texts(documents, labels, label, usable, max_training_rows))
    weights = train(sample["text"].combine_chunks(), sample["label"].to_numpy())

    def score(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text"), weights))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
