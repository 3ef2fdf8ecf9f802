"""The filter audit against a plain recount on small made-up documents."""

from __future__ import annotations

import random
import re
import tempfile
from itertools import permutations

import pytest

from spendlens.llm.filter_audit import audit_filters, failure_counts, stream_documents

LABELS = "doc_id long, quality int, toxic int"
DOCUMENTS = "text string, doc_id long, lang string, score double"


def failures(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }.items() if fails}


def expected(rows, labels):
    first = {}
    for text, i, _, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    documents = [(lang or "", failures(text or "") | ({"E"} if first[text or ""] < i else set()), labels.get(i, (None, None))) for text, i, lang, _ in rows]
    out = {}
    for part in {part for part, _, _ in documents}:
        mine = [(failed, label) for p, failed, label in documents if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_by[name] += len(gone)
                failing = sum(name in failed for failed, _ in mine)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(failed == {name} for failed, _ in mine),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in nine files; later files hold smaller ids."""
    chance = random.Random(5)
    vocabulary = ["word", "Word", "#tag", "é", "QUOTE", "50%"] + [f"w{i}" for i in range(400)]
    texts = [" ".join(chance.choices(vocabulary[chance.randint(0, 6):], k=chance.choice([0, 3, 150, 199, 200, 260, 900]))) for _ in range(60)]
    texts += [None, "", " \n\t", "a " * 300, "A" * 5000, "x" * 200_000]
    rows = [(chance.choice(texts), 300 - i, chance.choice(["en", "de", "", None]), 0.5) for i in range(300)]
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 300, 2)}
    path = tempfile.mkdtemp() + "/documents.parquet"
    for k in range(9):
        spark.createDataFrame(rows[k::9] if k < 5 else rows[k::9][::-1], DOCUMENTS).coalesce(1).write.mode("append").parquet(path)
    return path, rows, labels


@pytest.mark.parametrize("batches", [1, 4])
def test_audit_equals_recount(spark, corpus, batches):
    path, rows, labels = corpus
    table = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, 1, 1), (2, None, None)], LABELS)
    found = audit_filters(spark, path, table, batches).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found} == expected(rows, labels)


def test_files_that_arrive_later_continue_the_counts(spark, corpus):
    path, folder = tempfile.mkdtemp(), tempfile.mkdtemp()
    labels = spark.createDataFrame([], LABELS)
    add = lambda *rows: spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.mode("append").parquet(f"{path}/d.parquet")
    count = lambda: {(r.part, r.failed): r.documents for r in failure_counts(stream_documents(spark, f"{path}/d.parquet"), labels, folder).collect()}
    add(("same", 5, "en", None), ("same", 7, "de", None))
    assert count() == {("en", "A"): 1, ("de", "AE"): 1}
    add(("same", 3, "fr", None), ("same", None, "en", None))
    assert count() == {("fr", "A"): 1, ("en", "AE"): 2, ("de", "AE"): 1}
    assert count() == {("fr", "A"): 1, ("en", "AE"): 2, ("de", "AE"): 1}


def test_empty_table_has_no_parts(spark):
    path = tempfile.mkdtemp() + "/documents.parquet"
    spark.createDataFrame([], DOCUMENTS).write.parquet(path)
    assert audit_filters(spark, path, spark.createDataFrame([], LABELS)).count() == 0
