"""Stages of the corpus pipeline on rows without ids or with shared ones."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def _text(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def _kept(rows) -> list[tuple]:
    return sorted(map(tuple, rows.collect()), key=repr)


def test_near_copies_are_judged_by_their_own_text(spark):
    a, b, c, d = (_text(name) for name in "abcd")
    kept = [(1, a), (None, b), (None, c), (2, d), (None, None), (None, "")]
    copies = [(None, a + " more"), (3, a + " again"), (2, a + " still")]
    docs = spark.createDataFrame(kept + copies, SCHEMA)
    assert _kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted(kept, key=repr)
    pair = spark.createDataFrame([(None, a), (None, a + " more"), (None, b)], SCHEMA)
    left = _kept(corpus_pipeline.drop_near_copies(spark, pair, ""))
    assert len(left) == 2 and (None, b) in left


def test_leaks_are_judged_by_their_own_text(spark, tmp_path):
    item = _text("q", 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [(None, _text("a")), (None, None), (1, _text("b")), (2, _text("c"))]
    docs = spark.createDataFrame([*kept, (None, "see " + item), (2, item), (3, item)], SCHEMA)
    assert _kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted(kept, key=repr)


LABELS = "doc_id long, quality int, toxic int"
CORPUS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, copies string"


def test_stages_keep_columns_that_share_their_names(spark, tmp_path):
    """Made-up documents whose columns are named like the operators' own."""
    shared = "a line that stands in many documents"
    rows = [(i, f"{_text(f'w{i}x')}\n{shared}", "en", "ab"[i % 2], 1, f"s{i}", f"l{i}", "c") for i in range(30)]
    rows += [(50, None, "en", None, None, "s50", "l50", "c"), (51, "", None, "a", 0, "s51", "l51", "c"), (None, shared, "en", "a", 1, "none", "none", "c"), (52, shared, "en", "a", 1, "s52", "l52", "c")]
    docs = spark.createDataFrame(rows, CORPUS)
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(30)], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and all(r.score == f"s{r.doc_id}" for r in clean.collect() if r.doc_id is not None)
    kept = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept.keys() == set(range(30)) | {50, 51}
    assert kept[0].text.endswith(shared) and not kept[1].text.endswith(shared)
    assert all(r.n_lines == f"l{i}" and r.n_chars == (None if r.text is None else len(r.text)) for i, r in kept.items())


def test_mix_carries_the_documents(spark):
    rows = [(i, _text(f"w{i}x", 5 + i % 7), "en", "abc"[i % 3], 1, "s", "l", "c") for i in range(200)] + [(500, None, "en", "a", 1, "s", "l", "c")]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], CORPUS)
    found = corpus_pipeline.mix(spark, docs, "").collect()
    texts = {r[0]: r[1] for r in rows}
    assert len({r.doc_id for r in found}) == len(found)
    assert all(r.text == texts[r.doc_id] and r.taken % max(1, len((r.text or "").split())) == 0 for r in found)
    total = sum(len(r[1].split()) for r in rows if r[1]) + 2 * len(rows[0][1].split())
    assert abs(sum(r.taken for r in found) - 1.5 * total) < 0.05 * total


def test_stages_on_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], CORPUS)
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
