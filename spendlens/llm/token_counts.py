"""Exact token counts at every prefix of a text, without encoding it again.

A byte-level BPE tokenizer never joins bytes across the space that starts a
new word, so a text falls apart into chunks whose token counts add up. The
running sum over the chunks is the token count of every prefix that ends
before a chunk; a prefix ending inside a chunk adds the count of that piece
alone. Distinct chunks are encoded once by the tokenizer's own library and
remembered, which makes one pass over the corpus cheap and leaves truncation
and budget questions to a binary search.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import slices

REMEMBERED_CHUNKS = 400_000
LONGEST_REMEMBERED = 64


class PrefixCounts:
    """Token counts at the prefixes of one text."""

    def __init__(self, counter: TokenCounter, text: str):
        self.counter, self.chunks = counter, counter.chunks(text)
        self.ends = list(accumulate(map(len, self.chunks), initial=0))
        self.tokens = list(accumulate(counter.chunk_counts(self.chunks), initial=0))

    def at(self, length: int) -> int:
        """Tokens of the first ``length`` characters."""
        k = bisect_right(self.ends, length) - 1
        if k == len(self.chunks):
            return self.tokens[-1]
        # White space at the end of a prefix may join differently than before a word.
        start = max(0, k - 1)
        piece = "".join(self.chunks[start : k + 1])[: length - self.ends[start]]
        return self.tokens[start] + self.counter.encode_count(piece)

    def longest_prefix(self, budget: int) -> int:
        """Characters of the longest prefix, cut before a chunk, of at most
        ``budget`` tokens: where to truncate."""
        return self.ends[bisect_right(self.tokens, budget) - 1]


class TokenCounter:
    """Counts tokens of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if '"ByteLevel"' not in Path(path).read_text(encoding="utf-8"):
            raise ValueError(f"{path} is no byte-level tokenizer")
        special = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        barred = "".join(re.escape(c) for c in special)
        # A chunk starts at a space before a visible character that starts no special token.
        self.cut = re.compile(rf" (?=[^\s\x00-\x1f\x7f-\xa0{barred}])")
        self.known: dict[str, int] = {}

    def encode_count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def chunks(self, text: str) -> list[str]:
        first, *rest = self.cut.split(text)
        return [first, *(" " + x for x in rest)] if first else [" " + x for x in rest]

    def chunk_counts(self, chunks: list[str]) -> list[int]:
        known = self.known
        counts = list(map(known.get, chunks))
        if None in counts:
            new = list({c for c, n in zip(chunks, counts, strict=True) if n is None})
            found = dict(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            counts = [found[c] if n is None else n for c, n in zip(chunks, counts, strict=True)]
            if len(known) > REMEMBERED_CHUNKS:
                known.clear()
            known.update((c, n) for c, n in found.items() if len(c) <= LONGEST_REMEMBERED)
        return counts

    def prefix_counts(self, text: str | None) -> PrefixCounts:
        return PrefixCounts(self, text or "")


@lru_cache(maxsize=2)
def _counter(name: str) -> TokenCounter:
    return TokenCounter(SparkFiles.get(name))


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024, budgets: tuple[int, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` of
    the whole text, ``over_limit`` (more than ``limit`` tokens) and
    ``cut_at``, for each of ``budgets`` the characters that fit it.

    ``tokenizer`` is the path of a byte-level BPE file, sent to the executors.
    Null texts count as empty; special token strings inside a text count as
    the library counts them by default.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = Path(tokenizer).name

    def count(batches):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        counter = _counter(name)
        for whole in batches:
            for batch in slices(whole, "text"):
                totals, cuts = [], []
                for text in batch.column("text").to_pylist():
                    counts = counter.prefix_counts(text)
                    totals.append(counts.tokens[-1])
                    cuts.append([counts.longest_prefix(b) for b in budgets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(cuts, pa.list_(pa.int64()))],
                    ["doc_id", "n_bytes", "n_tokens", "cut_at"],
                )

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long, cut_at array<long>")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
