"""Periodic runs against a plain search over every period."""

import random

import numpy as np

from deedflow.llm.periods import collapse_repeats, periodic_runs, run_report


def plain_runs(words):
    """Every maximal stretch of at least six words and four periods, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(rng.choice([0, 1, 2, 6])):
            n, kinds = rng.choice([0, 1, 5, 6, 9, 40, 150]), rng.choice([1, 2, 3, 40])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.6:
                a, p = rng.randrange(n), 1 + rng.randrange(1 + n // 4)
                words = [words[i if i < a else a + (i - a) % p] for i in range(n)]
            texts.append(words)
        got = periodic_runs([np.array(t, np.int64) for t in texts])
        assert [list(map(tuple, r.tolist())) for r in got] == [plain_runs(t) for t in texts]


def test_long_run_of_one_word_and_of_many():
    assert periodic_runs([np.zeros(20_000, np.int64)])[0].tolist() == [[0, 20_000, 1]]
    assert periodic_runs([np.arange(50_000) % 5_001])[0].tolist() == [[0, 50_000, 5_001]]


def test_collapsed_texts(spark):
    rows = [(1, "a b a b a b a b c", "x"), (2, None, "x"), (3, "", "x"), (4, "é\té é\né é  é ", "x"), (None, "é é é é é é", "x"),
            (1, "a b a b a b a b c", "x")]
    found = collapse_repeats(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = sorted(((r.doc_id or 0), [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    assert got == [(0, [(0, 6, 1)], "é"), (1, [(0, 8, 2)], "a b c"), (1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""),
                   (4, [], "é é é é é é ")]
    report = {r.doc_id: r for r in run_report(found).collect()}
    assert report[1][1:6] == (1, 0, 8, 2, 4000) and report[2][1:6] == (0, None, None, None, None)
    assert collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
