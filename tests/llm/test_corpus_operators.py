"""Corpus operators against plain re-computations on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import decontamination, pages, quality, toxicity
from spendlens.llm.lines import keep_lines, repeated_line_bitmaps
from spendlens.llm.mixing import mix_sources
from spendlens.llm.neighbours import nearest_codes
from spendlens.llm.passages import remove_repeated_passages
from spendlens.llm.similarity import similar_groups
from spendlens.llm.token_counts import TokenCounter, token_counts
from spendlens.session import storage_root

SCHEMA = "doc_id long, text string, source string"
ODD = [(900, None, None), (901, "", "a"), (902, "ab" * 300, "a"), (903, " \n\t\n", "b"), (None, "no id here at all", "b"), (7, "one more text under a known id", "a")]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies and shared passages."""
    chance = random.Random(3)
    vocabulary = ["".join(chance.choice("abcdeé") for _ in range(chance.randint(1, 8))) for _ in range(200)]
    text = lambda n: " ".join(chance.choice(vocabulary) for _ in range(n))
    shared, out = [text(60) for _ in range(4)], []
    for i in range(120):
        words = (chance.choice(shared) + "\n" + text(chance.randint(0, 6))).split(" ")
        if i % 3:
            words[chance.randrange(len(words))] = "changed"
        out.append((i, " ".join(words) + "\n" + (text(40) if i % 4 == 0 else ""), f"s{i % 5}"))
    return out + ODD + [out[5]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")).repartition(5)


def without_repeats(rows, length):
    """What stays of (id, text) rows if every string of ``length`` bytes is looked up."""
    seen, kept = Counter(), Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[p : p + length] for p in range(len(data) - length + 1))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if seen[data[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept[i, bytes(b for b, g in zip(data, gone, strict=True) if not g)] += 1
    return kept


def test_repeated_passages(documents, rows):
    found = remove_repeated_passages(documents, 100).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == without_repeats([r[:2] for r in rows], 100)


def test_repeated_passages_take_one_python_worker_per_task(documents):
    """No stage runs one Python function on the output of another."""
    plan = remove_repeated_passages(documents, 100)._jdf.queryExecution().executedPlan().toString()
    above, functions = [], 0
    for line in plan.splitlines():
        name = re.search(r"[A-Z]\w+", line)
        above = [node for node in above if node[0] < name.start()]
        stage = [kind for _, kind in above]
        if name[0] == "MapInArrow":
            functions += 1
            last = max((k for k, kind in enumerate(stage) if kind == "Exchange"), default=0)
            assert "MapInArrow" not in stage[last:], plan
        above.append((name.start(), name[0]))
    assert functions


def test_passage_in_very_many_places(spark):
    """One made-up passage stands in most documents and spans many ranges of suffixes."""
    chance = random.Random(8)
    text = lambda n: " ".join("".join(chance.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = text(40)
    rows = [(k, text(10) + (passage + text(10) if k % 4 else "")) for k in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == without_repeats(rows, 100)


def test_repeated_lines(documents, rows):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    first: dict = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), float("inf")), float("inf") if i is None else i)
    keep = lambda i, line: len(key(line)) < 10 or first[key(line)] == (float("inf") if i is None else i)
    expected = Counter((i, None if text is None else "\n".join(x for x in text.split("\n") if keep(i, x))) for i, text, _ in rows)
    assert Counter((r.doc_id, r.text) for r in keep_lines(documents, repeated_line_bitmaps(documents)).collect()) == expected


def test_similar_groups(documents, rows):
    sets = []
    for i, text, _ in rows:
        words = (text or "").split()
        sets.append((i, {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    group = {i: i for i, _ in sets}
    links = [(i, j) for i, a in sets for j, b in sets if a and i is not None and j is not None and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in range(len(sets)):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    expected = Counter((i, len(s), group[i]) for i, s in sets)
    assert Counter(map(tuple, similar_groups(documents).collect())) == expected


def test_similar_groups_store_little(spark):
    """Made-up near copies, compared in small batches: every pair is found, and
    what the search stores stays near the size of the texts."""
    chance = random.Random(3)
    rows = []
    for k in range(0, 600, 2):
        words = ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(600)]
        rows += [(k, " ".join(words)), (k + 1, " ".join([*words[:-1], "changed"]))]
    size = lambda: sum(f.stat().st_size for f in Path(storage_root(spark)).rglob("*") if f.is_file())
    before = size()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.doc_id, r.component_id) for r in found) == [(k, k - k % 2) for k in range(600)]
    stored = (size() - before) / sum(len(text) for _, text in rows)
    assert stored < 1.6, stored


def test_mix(documents, rows):
    found = mix_sources(documents).collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 2 * r.size and r.size * r.copies == r.taken for r in found)
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2 * max(r.size for r in mine)
    again = mix_sources(documents.repartition(3)).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))


def test_token_counts_at_prefixes(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, chance = TokenCounter(path), random.Random(1)
    parts = [" ", "  ", "\n", "a", "b1", "<|endoftext|>", " <|", "é", "'s", "!", "\r\n", "\u0085", "\x1f"]
    for _ in range(2000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 9)))
        at = chance.randint(0, len(text))
        assert counter.prefix_counts(text).at(at) == counter.encode_count(text[:at])
    expected = Counter((i, counter.encode_count(text or "")) for i, text, _ in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts(documents, path).collect()) == expected


def test_nearest_codes(spark):
    chance = np.random.default_rng(2)
    codes = chance.integers(-(1 << 62), 1 << 62, 300)
    codes[100:200] = codes[0]
    codes[200:250] = codes[1] ^ (1 << chance.integers(0, 60, 50))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id long, code long")
    found = nearest_codes(table, table.where("id % 50 = 0"), 5).collect()
    for query in range(0, 300, 50):
        distance = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).astype(int)
        expected = sorted((int(d), i) for i, d in enumerate(distance) if i != query)[:5]
        assert [(r.distance, r.neighbour_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == expected


def test_benchmark_overlaps_with_changed_words():
    words = [f"w{k}" for k in range(40)]
    known = decontamination.Benchmark([1, 2], pa.array([" ".join(words), "a short item"]))
    for i in range(13):
        for j in range(i):
            part = words[9:22]
            part[i] = part[j] = "other"
            found = known.overlaps(pa.array(["x y z " + " ".join(part), "x y", None]))
            assert len(found) == 1 and found[0][:2] == (0, 0)
    assert known.overlaps(pa.array(["This is A short item.", " ".join(words[:12])])) == [(0, 1, 2, 3, 3)]


def test_benchmark_overlaps_in_capitals():
    text = "El niño pequeño comió piñón después, también bebió café; así creció más. Straße, λόγος, ёлка"
    known = decontamination.Benchmark([1], pa.array([text]))
    n = len(text.split())
    assert known.overlaps(pa.array([text.upper(), text])) == [(0, 0, 0, n, n), (1, 0, 0, n, n)]
    broken = pa.array([b"\xff " + text.upper().encode()]).cast(pa.string(), safe=False)  # not UTF-8, made up for the test
    assert known.overlaps(broken) == [(0, 0, 1, n, n)]


def test_benchmark_overlaps_on_both_sides_of_changed_words():
    words = [f"w{k}" for k in range(40)]
    known = decontamination.Benchmark([1], pa.array([" ".join(words)]))
    words[15:20] = ["other"] * 5
    assert known.overlaps(pa.array(["x " + " ".join(words)])) == [(0, 0, 1, 15, 15), (0, 0, 21, 20, 20)]


def test_toxicity_tolerates_inserted_characters():
    chance = random.Random(4)
    clean = [" ".join(chance.choice(["the", "river", "runs", "over", "stones", "slowly", "today"]) for _ in range(12)) for _ in range(300)]
    texts = clean + [t + " blockhead numbskull" for t in clean[:60]]  # insults made up for the test
    model = toxicity.train(texts, np.r_[np.zeros(300, int), np.ones(60, int)])
    scores = model.scores(["you bloc.khead numb-skull", "the river runs", "", None])
    assert scores[0] > 0.5 > scores[1:].max()


def test_quality_of_both_kinds():
    texts = [f"a calm sentence about topic {k} and more" for k in range(80)] + [f"buy ### {k} *** now !!" for k in range(80)]
    weights = quality.train(pa.array(texts), np.r_[np.ones(80, int), np.zeros(80, int)])
    scores = quality.scores(pa.array(["another calm sentence and more", "now ### *** !!", "", None]), weights)
    assert scores[0] > 0.5 > scores[1] and np.isfinite(scores).all()


def test_page_text():
    page = '<nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>News</h1><p>A &amp; B  went\n<b>ho</b>me.<p>Then they slept well.</article><footer>Imprint</footer>'
    model = pages.train([page] * 30)
    assert pages.extract([page, None, ""], model) == ["News A & B went home. Then they slept well.", "", ""]


def test_page_furniture_by_attributes():
    plain = [
        'div class="overflow-hidden"', 'div title="the hidden valley"', 'div hidden="false"', 'div aria-hidden="false"',
        'h2 id="search"', 'h2 id="the-search-for-a-cure"', 'section id="the-search-for-a-cure"', 'section aria-label="The search for a cure"',
    ]
    furniture = [
        "div hidden", 'div class="x" hidden=""', 'div aria-hidden="true"', 'div style="display: none"',
        'div id="site-footer"', 'div id="cookie-consent-banner-wrapper"', 'div class="site-header__main-wrapper"', 'h2 class="comments"',
    ]
    for start in plain + furniture:
        nodes, _ = pages.parse(f"<{start}><p>Some text.</p></{start.split()[0]}>")
        assert bool(nodes[1].names & pages.FURNITURE_WORDS) == (start in furniture), start


def test_page_text_in_clipped_boxes():
    part = "<nav><a href='/'>Home</a></nav><article><h1>News</h1>{}<p>They went home.</p>{}</article><div hidden>Log in first</div>"
    model = pages.train([part.format("", "")] * 30)
    page = part.format('<div class="overflow-hidden"><h2 id="the-search-for-a-cure">The search</h2><p>It took years.</p>', "</div>")
    assert pages.extract([page], model) == ["News The search It took years. They went home."]


FRAME = '<header class="top"><a href="/">Home</a></header><nav><a href="/a">More</a></nav><article><h1>News</h1><p>They went home.</p>{}</article><div class="ad"><button>Buy</button></div><footer>Imprint</footer>'


@pytest.mark.parametrize(
    "inside, text",
    [
        ('<svg class="icon"/><p>After an icon.</p>', "After an icon."),
        ("<svg><title>x</title></svg><p>After a drawing.</p>", "After a drawing."),
        ("<svg><p>After an unclosed one.</p>", "After an unclosed one."),
        ('<header class="entry-header"><h2>A title</h2></header><p>Its text.</p>', "A title Its text."),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold; press <button>Go</button> now.</p>", "Let x=2 hold; press Go now."),
        ('<p class=a">A stray quote.</p><p title="a > b">A quoted bracket.</p>', "A stray quote. A quoted bracket."),
        ("<p>1 < 2 <!-- not > this --> holds.</p>", "1 < 2 holds."),
    ],
)
def test_article_text_is_whole(inside, text):
    model = pages.train([FRAME.format("<p>It was late.</p>")] * 30)
    assert pages.extract([FRAME.format(inside)], model) == ["News They went home. " + text]


@pytest.mark.parametrize("piece", ['<a href="x>text ', "<p class='x>a ", "<a ", "<svg>x", '<p "> x', "<!-- x ", "<p a=\"b> <p c='d> x "])
def test_unclosed_markup_takes_linear_time(piece):
    start = time.monotonic()
    pages.parse(piece * (1_000_000 // len(piece)) + '">')
    assert time.monotonic() - start < 20


def test_page_table(spark):
    """Odd rows and extra columns; the training pages are chosen from the table."""
    rows = [(i, f"http://a.b/{i}", FRAME.format("<p>More.</p>"), 1) for i in range(40)] + [(40, None, None, 1), (None, "u", "", 1), (41, "u", "<p>" + "long text " * 100_000, 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r.page_id: r for r in pages.extract_main_text(table, 20).collect()}
    assert len(found) == len(rows) and found[3].text == "News They went home. More." and found[3].n_chars == 26
    assert found[40].text == found[None].text == ""
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_overlaps_equal_brute_force(monkeypatch):
    """Every parallel of every text and item, also where few words repeat a lot."""
    chance = random.Random(6)
    draw = lambda n, m: " ".join(str(chance.randrange(m)) for _ in range(n))
    items = [draw(40, 50), "0 " * 60, draw(30, 2), draw(5, 9), ""]
    texts = [draw(20, 50) + " " + items[0].replace(" 7", " x") + draw(20, 50), "0 " * 200, draw(80, 2), "", None, draw(50, 9)]
    expected = set()
    for t, text in enumerate(texts):
        words = (text or "").split()
        for i, item in enumerate(items):
            other = item.split()
            if 0 < len(other) < decontamination.SHORTEST:
                expected |= {(t, i, p, len(other), len(other)) for p in range(len(words) - len(other) + 1) if words[p : p + len(other)] == other}
                continue
            for shift in range(-len(other), len(words)):
                start, end = max(0, shift), min(len(words), shift + len(other))
                equal = np.array([words[k] == other[k - shift] for k in range(start, end)], bool)
                expected |= {(t, i, start + a, b - a, int(equal[a:b].sum())) for a, b in decontamination._stretches(equal)}
    for pairs in (50, 1_000_000):
        monkeypatch.setattr(decontamination, "PAIRS", pairs)
        assert set(decontamination.Benchmark(list(range(len(items))), pa.array(items)).overlaps(pa.array(texts))) == expected
