"""Lexical search, periodic runs and the licence scan against brute-force versions."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from lumen.llm import lexical, licenses, runs

DOCS = "doc_id long, text string, source string, _row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    made = [" ".join(f"t{i}" for i in rng.geometric(0.05, rng.integers(1, 80))) for _ in range(60)]
    return [*made, made[3], made[3] + " t1 T1,t1", None, "", " \n\t ", "é É café_T2 T3", "!!! ...",
            "t1 " * 20_000, "t9", "T9", "İt1 t2-t3 \x0b\x1c t4"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "s", 1) for i, text in enumerate(texts)] + [(7, texts[7], "s", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def best_documents(docs, query, top):
    """Scores every document in full."""
    counts = [(i, Counter(TERM.findall(lowered(text)))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    total, filled = sum(sizes), sum(n > 0 for n in sizes)
    held = Counter(term for _, c in counts for term in c)
    scored = []
    for (doc_id, count), n in zip(counts, sizes, strict=True):
        m = 75 + 25 * n * filled // total
        score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                    * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m))
                    for t in TERM.findall(lowered(query)) if t in count)
        if score > 0:
            scored.append((-score, doc_id))
    return [(i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:top])]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_POSTINGS": 5, "_CELLS": 40, "GROUP_QUERIES": 2,
                                         "BROADCAST_ROWS": 0, "_SLICE_BYTES": 300}])
def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    asked = [(0, "t1 t2 T3 t3"), (1, texts[3]), (2, "t9"), (3, "nowhere"), (4, None), (5, "é café"),
             (2, "t9"), (6, "t40 t41 t42 t43")]
    got = {}
    for r in lexical.search(docs, spark.createDataFrame(asked, "item_id long, text string"), 5).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = {i: found for i, text in asked if (found := best_documents(rows, text, 5))}
    assert {i: sorted(x) for i, x in got.items()} == want


def test_search_of_nothing(spark, docs, none):
    queries = spark.createDataFrame([(1, "t1")], "item_id long, text string")
    assert lexical.search(none, queries).count() == 0
    assert lexical.search(docs, queries.limit(0)).count() == 0


def repeated_stretches(words, least=6, times=4):
    """Compares the words for every period."""
    best = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least, times * period):
                best.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((s, n, p) for (s, n), p in best.items())


def test_runs_equal_comparing_every_period(spark, none):
    rng = np.random.default_rng(8)
    texts = [None, "", " \n ", "a a a a a a", "a b a b a b a b", "A a A a a a a a a", "é é\té é\x0bé é"]
    for _ in range(150):
        words = [f"w{i}" for i in rng.integers(0, 3, rng.integers(1, 60))]
        period, place = rng.integers(1, 7), rng.integers(0, len(words))
        texts.append(" ".join(words + words[place:place + period] * int(rng.integers(0, 6)) + words[:4]))
    texts.append(" ".join(["x y z"] * 9000 + ["x"]))
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in runs.run_report(docs).collect()}
    found = {r.doc_id: r for r in runs.collapse_runs(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        words = WORD.findall(text or "")
        want = repeated_stretches(words)
        assert [tuple(r) for r in found[i].runs] == sorted(want, key=lambda r: (r[0], r[2]))
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        top = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2])) if want else (None, None, None)
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(want), *top)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(want, key=lambda r: (r[0], r[2])))
        assert got[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    last = found[len(texts) - 1]
    assert ([tuple(r) for r in last.runs], last.collapsed) == ([(0, 27001, 3)], "x y z")
    assert runs.run_report(none).count() == 0


def test_licenses_equal_a_search_word_by_word(spark, docs, none):
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose"
    made = [
        "Some text. Licensed under the Apache License, Version 2.0. More text.",
        "MIT\nLicense, then cc-BY and MIT license", "summit license", "apache licenses", "cc by",
        "Licensed under CC BY-NC 4.0.", f"{notice} with or without any fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all the copies.", notice]
    rows = docs.collect() + [(1000 + i, t, "s", 1) for i, t in enumerate(made)] + [(1000, made[0], "s", 1)]
    got = licenses.license_report(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, *_ in rows:
        words = TERM.findall(lowered(text))
        hits = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                if words[i:i + len(phrase.split())] == phrase.split()]
        r = by_id[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None,
            ",".join(sorted({label for _, label in hits})))
    assert [by_id[1000 + i].labels for i in range(8)] == [
        "apache,apache-2.0", "cc-by,mit", "", "", "cc-by", "cc-by,cc-by-nc-4.0", "isc", ""]
    assert by_id[1006].score > 0.9 and by_id[1004].score == 0.5 and by_id[1007].score == 0
    assert licenses.license_report(none).count() == 0


def test_postings_are_gathered_only_after_they_are_dealt_by_block(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TASK_POSTINGS", 2)
    docs = spark.createDataFrame([(1, "a b a"), (2, "a b"), (2, "a b"), (3, None)], "doc_id long, text string")
    index = lexical.stratified_index(lexical.term_counts(docs), 3, 7)
    above, below = index._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(m#")
    assert "collect_list" in above and "collect_list" not in below and ", 4), REPARTITION_BY_NUM" in below
    assert sorted((r.term, r.tf, sorted(d.doc_id for d in r.docs)) for r in index.collect()) == [
        ("a", 1, [2, 2]), ("a", 2, [1]), ("b", 1, [1]), ("b", 1, [2, 2])]
