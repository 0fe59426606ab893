"""Removal of repeated passages against a byte-by-byte version."""

import random
import tracemalloc

import numpy as np
import pytest

from deedflow.llm.substrings import _Rule, _Runs, remove_repeats


def expected(rows, threshold):
    """Straight from the definition: windows of every document in order of id."""
    texts = [(i if i is not None else 2**63 - 1, (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in texts:
        for p in range(len(b) - threshold + 1):
            w = b[p:p + threshold]
            least[w] = min(least.get(w, i), i)
    out = []
    for i, b in texts:
        gone = set()
        for p in range(len(b) - threshold + 1):
            if least[b[p:p + threshold]] < i:
                gone.update(range(p, p + threshold))
        spans = sum(p - 1 not in gone for p in gone)
        out.append((bytes(c for p, c in enumerate(b) if p not in gone), len(b), len(gone), spans))
    return sorted(out)


def made_up_rows():
    """Invented texts: passages shared in full and in part, copies, overlaps, accents, odd values."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passage = [" ".join(word() for _ in range(30)) for _ in range(5)]
    rows = [(7, None), (8, ""), (9, "short"), (None, passage[0]), (None, passage[0] + "x")]
    for i in range(10, 90):
        parts = [" ".join(word() for _ in range(rng.randint(0, 25)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passage)
            a = rng.randint(0, 40)
            parts += [p[a:rng.randint(a, len(p))], word()]
        rows.append((i, " ".join(parts)))
    rows += [(100 + k, rows[20][1]) for k in range(4)] + [(120, "ab" * 200), (121, "ab" * 90), rows[15], rows[15]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("threshold,block", [(50, 4 << 20), (50, 700), (12, 2000)])
def test_matches_definition(spark, threshold, block):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeats(docs, threshold=threshold, block_bytes=block).collect()
    assert sorted((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == expected(rows, threshold)


def test_carries_columns_and_keeps_characters_whole(spark):
    text = "".join(chr(0xC0 + i) for i in range(60))
    docs = spark.createDataFrame(
        [(1, "a" + text[:25] + "ÿ", "p", 5), (2, "b" + text, "q", 6)], "doc_id long, text string, block string, n_bytes int")
    got = {r.doc_id: r for r in remove_repeats(docs, whole_characters=True, threshold=51).collect()}
    assert got[1].block == "p" and got[2].block == "q" and got[1].n_bytes == 53
    assert bytes(got[2].kept).decode() == "b" + text[25:]


def test_many_texts_around_one_passage_stay_apart():
    """Invented hashes: runs that share their first digit, each with a text of its own."""
    n = 400_000
    windows, at = np.random.default_rng(4).integers(0, 2**64, n, np.uint64), np.arange(n)
    runs = _Runs(0, windows, at, at, np.full(n, 7, np.uint64), at, 1)
    assert len(runs.entries().distinct) == n


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []


def test_a_section_needs_little_more_memory_than_its_hashes():
    data = np.random.default_rng(1).integers(97, 105, 4 << 20).astype(np.uint8)
    tracemalloc.start()
    try:
        for _ in _Rule("doc_id", 50, 12).sections(data, np.array([len(data)]), np.array([1])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 35 * len(data)
    finally:
        tracemalloc.stop()
