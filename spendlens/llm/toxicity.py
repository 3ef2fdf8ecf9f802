"""Toxicity as a support vector machine over a gapped subsequence kernel.

The kernel compares two words by the three-character subsequences they share,
each weighing less the further its characters lie apart. A spelling with
inserted, dropped or replaced characters therefore stays close to the word
meant. The machine is linear in Nystroem features, the kernel values against a
fixed set of landmark words. Because every kernel value is a sum over
subsequences, the trained machine folds into one weight per subsequence, and
scoring a word needs no landmark.

Labels are given per text. Words that stand in labelled texts far more often
than chance allows are the positive examples, words of the other texts the
negative ones. A text is as toxic as its most toxic words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendlens.llm.labelled import collect, training_texts
from spendlens.llm.texts import extended, slices

DECAY = 0.6
WIDEST = 5
LONGEST = 24
LANDMARKS = 384
REMEMBERED_WORDS = 500_000

#: Digits and signs read as the letters they often stand for; other marks are dropped.
_READ = bytes.maketrans(b"013457", b"oieast")
_DROPPED = bytes(c for c in range(33, 127) if not (chr(c).isalnum()))
#: Three or more single letters in a row, read as one word.
_SPACED = re.compile(rb"(?<!\S)[a-z](?:\s[a-z]){3,}(?!\S)")

#: Bytes as 6-bit codes: 1 the edge of a word, 2-27 a to z, 28-63 all others.
_CODES = np.array([0 if c == 0 else c - 95 if 97 <= c <= 122 else 1 if c == 94 else 28 + c % 36 for c in range(256)], np.int64)


def text_words(text: str | None) -> set[bytes]:
    """Distinct lower-case words of a text, freed of marks inside them."""
    data = (text or "").lower().encode().translate(_READ, _DROPPED)
    found = set(data.split())
    found.update(m[0].replace(b" ", b"").replace(b"\n", b"") for m in _SPACED.finditer(data))
    return found


def _pieces(word: bytes) -> list[bytes]:
    """Overlapping pieces that cover a word of any length."""
    word = b"^" + word + b"^"
    return [word[i : i + LONGEST] for i in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)]


def subsequences(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Key and weight of each three-character subsequence, a row per piece;
    the rows have unit length under the kernel."""
    codes = _CODES[np.array(pieces, dtype=f"S{LONGEST}").view(np.uint8).reshape(len(pieces), LONGEST)]
    keys, weights = [], []
    for second in range(1, WIDEST):
        for third in range(second + 1, WIDEST + 1):
            a, b, c = codes[:, :-third], codes[:, second : LONGEST - third + second], codes[:, third:]
            keys.append((a << 12) | (b << 6) | c)
            weights.append(np.where(c > 0, DECAY ** (third - 2), 0.0))
    keys, weights = np.concatenate(keys, axis=1), np.concatenate(weights, axis=1)
    order = np.argsort(keys, axis=1)
    keys, weights = np.take_along_axis(keys, order, 1), np.take_along_axis(weights, order, 1)
    # Equal subsequences of a piece add up before they are squared.
    flat = weights.ravel()
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    starts = np.flatnonzero(new.ravel())
    sums = np.add.reduceat(flat, starts) if len(starts) else flat
    norm = np.sqrt(np.bincount(starts // keys.shape[1], sums**2, len(pieces)))
    return keys, weights / np.maximum(norm, 1e-9)[:, None]


def kernel(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Kernel values between two lists of pieces."""
    out = np.empty((len(left), len(right)))
    table = np.zeros(1 << 18)
    keys, weights = subsequences(left)
    for j, (k, w) in enumerate(zip(*subsequences(right), strict=True)):
        np.add.at(table, k, w)
        out[:, j] = (table[keys] * weights).sum(axis=1)
        table[k] = 0
    return out


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows
    inside the margin; the last feature is the intercept."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        inside = y * (x @ w) < 1
        rows = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + rows.T @ x[inside], rows.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class ToxicWords:
    """Scores words, and texts by their words."""

    def __init__(self, weights: np.ndarray, intercept: float, calibration: np.ndarray):
        self.weights, self.intercept, self.calibration = weights.astype(np.float32), intercept, calibration
        self.known: dict[bytes, float] = {}

    def word_scores(self, found: list[bytes]) -> np.ndarray:
        pieces = [_pieces(w) for w in found]
        keys, weights = subsequences([p for x in pieces for p in x])
        values = (self.weights[keys] * weights).sum(axis=1) + self.intercept
        return np.maximum.reduceat(values, np.cumsum([0, *map(len, pieces[:-1])]))

    def learn(self, found: set[bytes]) -> None:
        new = [w for w in found if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, list(found)
        for i in range(0, len(new), 5000):
            part = new[i : i + 5000]
            self.known.update(zip(part, self.word_scores(part).tolist(), strict=True))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """For each text its highest word score and its second highest."""
        out = np.full((len(texts), 2), -2.0)
        for k, text in enumerate(texts):
            found = text_words(text)
            if found:
                self.learn(found)
                best = sorted(map(self.known.__getitem__, found))[-2:]
                out[k, 0], out[k, 1] = best[-1], best[0] if len(best) > 1 else -2.0
        return np.clip(out, -2, 2)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = self.evidence(texts)
        return 1 / (1 + np.exp(-(x @ self.calibration[:2] + self.calibration[2])))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the evidence, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3) * 0.1, x.T @ (y - p) - 0.1 * w)
    return w


def train(texts: list[str | None], labels: np.ndarray, negatives: int = 6000, rounds: int = 3) -> ToxicWords:
    """Without labelled texts of both kinds, or without a telling word, every
    score is the share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    flat = ToxicWords(np.zeros(1 << 18), 0.0, np.array([0, 0, np.log(share / (1 - share))]))
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        seen[label].update(text_words(text))
    # How unlikely is it that a word stands in toxic texts that often by chance?
    surprise = {w: n * np.log(n / (n + seen[0][w]) / share) for w, n in seen[1].items() if n > 1 and seen[0][w] * 20 <= n}
    positive = sorted(w for w, s in surprise.items() if s > 7)
    if not positive or len(set(labels.tolist())) < 2:
        return flat
    rank = sorted(seen[0], key=lambda w: (-seen[0][w], w))
    step = max(1, len(rank) // (negatives // 2))
    negative = sorted({*rank[: negatives // 2], *rank[::step]})
    chosen = np.random.default_rng(5)
    # Landmarks: the most telling positive words, and words drawn from both kinds.
    telling = sorted(positive, key=lambda w: (-surprise[w], w))[: LANDMARKS // 4]
    drawn = [x[i] for x in (positive, negative) for i in chosen.choice(len(x), min(len(x), LANDMARKS * 3 // 8), replace=False)]
    landmarks = [_pieces(w)[0] for w in sorted({*telling, *drawn})]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    kept = values > 1e-6
    root = vectors[:, kept] / np.sqrt(values[kept])
    keys, weights = subsequences(landmarks)
    features = {w: f for w, f in zip(positive, kernel([_pieces(w)[0] for w in positive], landmarks) @ root, strict=True)}
    for _ in range(rounds):
        new = [w for w in negative if w not in features]
        features.update(zip(new, kernel([_pieces(w)[0] for w in new], landmarks) @ root, strict=True))
        x = np.c_[np.array([features[w] for w in positive + negative]), np.ones(len(positive) + len(negative))]
        y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
        cost = np.r_[np.minimum([surprise[w] for w in positive], 50) / 5, np.ones(len(negative))] * 10
        w = _svm(x, y, cost)
        folded = np.zeros(1 << 18)
        np.add.at(folded, keys, weights * (root @ w[:-1])[:, None])
        model = ToxicWords(folded, float(w[-1]), np.zeros(3))
        # Words of clean texts that still look toxic join the negative examples.
        model.learn(seen[0].keys())
        wrong = sorted((u for u in rank if model.known[u] > -0.8), key=lambda u: (-model.known[u], u))[: negatives // 2]
        negative = sorted({*negative, *wrong} - {*positive})
    model.calibration = _calibrate(model.evidence(texts), labels)
    model.known = {}
    return model


def toxicity_scores(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", max_training_rows: int = 6000) -> DataFrame:
    """All columns of ``documents`` and ``score`` (0 to 1, higher: label 1
    likelier) for every document, null and empty texts included.

    The machine is trained on at most ``max_training_rows`` rows of ``labels``
    for which ``usable`` holds; nothing but texts enters a score.
    """
    sample = collect(training_texts(documents, labels, label, usable, max_training_rows))
    model = train(sample["text"].to_pylist(), sample["label"].to_numpy())

    def score(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text").to_pylist()))], [*batch.schema.names, "score"])

    kept = documents.drop("score")
    return kept.mapInArrow(score, extended(kept.schema, score="double"))
