"""Documents that contain passages of a benchmark, also with changed words.

Spaced seeds are hashes over a few positions of a window of words; a fixed mask
says which positions count and which may hold anything. Seeds that a document
shares with the benchmark point to places where the two may run in parallel;
there the words are compared one by one. The two masks below find every passage
of 13 words in which at most two are changed, whichever they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import SPACE, column_bytes, mix, prefix_hashes, runs, slices, span_hashes

MASKS = ((0, 1, 4, 6, 7, 8), (0, 1, 2, 4, 5, 6))
SHORTEST = 13
CHANGED = 2
#: Words of the benchmark that are compared in one pass over the documents.
BLOCK_WORDS = 2_000_000

#: Pairs of equal seeds that are laid out at a time.
PAIRS = 1_000_000

#: 1 for letters, digits and non-ASCII bytes; punctuation does not count.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LETTERS[SPACE] = 0


def _folded(text: bytes | None) -> bytes | None:
    """The text without regard to case, in any script. Bytes that are not UTF-8
    stay as they are."""
    if text is None or text.isascii():
        return text and text.lower()
    return text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    folded = pa.array([_folded(t) for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_binary())
    data, offsets = column_bytes(folded.cast(pa.large_string(), safe=False))
    starts, ends, first = runs(data, offsets, _LETTERS)
    return span_hashes(prefix_hashes(data), starts, ends), first


def _seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes and their word positions, for windows within one text."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, np.uint64)
    for offset in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    within = np.flatnonzero(text[:n] == text[mask[-1] :]) if n else np.zeros(0, np.int64)
    return mix(total[within]), within


class Benchmark:
    """Seeds of a block of benchmark items."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids = ids
        self.words, self.first = _word_hashes(texts)
        self.seeds = []
        for mask in MASKS:
            hashes, at = _seeds(self.words, self.first, mask)
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((mask, hashes[order], at[order]))
        lengths = np.diff(self.first)
        self.short = [(k, self.words[self.first[k] : self.first[k + 1]]) for k in np.flatnonzero((lengths > 0) & (lengths < SHORTEST))]

    def overlaps(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word, words, equal words) of every overlap of
        each text and item on each parallel."""
        words, first = _word_hashes(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        reach = len(words) + len(self.words) + 1
        parallels = np.zeros(0, np.int64)
        for mask, hashes, at in self.seeds:
            found, place = _seeds(words, first, mask)
            low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
            hit = np.flatnonzero(high > low)
            count = (high - low)[hit]
            total = np.cumsum(count)
            # A word that is repeated in both meets itself everywhere: pairs are laid out
            # piece by piece, and only the distinct parallels stay.
            for piece in np.split(np.arange(len(hit)), np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))) if len(hit) else []:
                n = count[piece]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                here, there = np.repeat(place[hit[piece]], n), at[np.repeat(low[hit[piece]], n) + within]
                item = np.searchsorted(self.first, there, side="right") - 1
                keys = (text[here] * len(self.ids) + item) * reach + (here - there + len(self.words))
                parallels = np.union1d(parallels, keys)
        # One comparison for each text, item and parallel.
        where, shifts = np.divmod(parallels, reach)
        parallels = np.stack([*np.divmod(where, max(1, len(self.ids))), shifts - len(self.words)])
        out = []
        for t, i, shift in parallels.T.tolist():
            start = max(first[t], self.first[i] + shift)
            end = min(first[t + 1], self.first[i + 1] + shift)
            equal = words[start:end] == self.words[start - shift : end - shift]
            for a, b in _stretches(equal):
                out.append((t, i, int(start + a - first[t]), b - a, int(equal[a:b].sum())))
        for i, item_words in self.short:
            n = len(item_words)
            same = np.ones(max(0, len(words) - n + 1), bool)
            for k, w in enumerate(item_words):
                same &= words[k : k + len(same)] == w
            for p in np.flatnonzero(same).tolist():
                if text[p] == text[p + n - 1]:
                    out.append((int(text[p]), int(i), int(p - first[text[p]]), n, n))
        return out


def _stretches(equal: np.ndarray) -> list[tuple[int, int]]:
    """The longest stretches whose every window of 13 words has at most two
    changed ones, without changed words at their ends. Where changed words lie
    close but not side by side, two stretches may share the words between."""
    if len(equal) < SHORTEST:
        return []
    sums = np.concatenate([[0], np.cumsum(equal)])
    good = np.concatenate([[False], sums[SHORTEST:] - sums[:-SHORTEST] >= SHORTEST - CHANGED, [False]])
    edges = np.flatnonzero(good[1:] != good[:-1])
    out = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + SHORTEST - 1).tolist(), strict=True):
        inside = np.flatnonzero(equal[start:end])
        out.append((start + int(inside[0]), start + int(inside[-1]) + 1))
    return out


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``n_equal`` of
    every passage that a document shares with a benchmark item.

    A passage has at least 13 words, of which no more than two in any 13 in a
    row differ; an item of fewer words must stand in the document unchanged.
    Case, in any script, and punctuation do not count. Null and empty texts share
    nothing. The benchmark is compared in blocks of bounded size, each in a
    pass over the documents, so it may have any size.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (4 * BLOCK_WORDS)
    schema = documents.select("doc_id").schema
    id_type, item_type = schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def passes(k: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        known = Benchmark(block["item_id"].to_pylist(), pa.array(block["text"].to_pylist(), pa.string()))

        def find(batches):
            for whole in batches:
                for batch in slices(whole, "text"):
                    found = known.overlaps(batch.column("text"))
                    columns = list(zip(*found, strict=True)) or [[]] * 5
                    ids = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
                    names = pa.array([known.ids[i] for i in columns[1]], block.schema.field("item_id").type)
                    yield pa.RecordBatch.from_arrays([ids, names, *(pa.array(c, pa.int64()) for c in columns[2:])], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, item_id {item_type}, first_word long, n_words long, n_equal long")

    result = passes(0)
    for k in range(1, blocks):
        result = result.unionByName(passes(k))
    return result
