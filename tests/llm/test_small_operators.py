"""Duplicate, line and packing operators against brute force on small invented rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from deedflow.llm.exact import exact_duplicates
from deedflow.llm.lines import drop_repeated_lines
from deedflow.llm.packing import VOCABULARY, ids_checksum, pack_documents, plan_patterns
from deedflow.llm.simhash import fingerprint, near_duplicates

DOCS = "doc_id long, text string, size int, open string"


def test_exact_duplicates(spark):
    rows = [(5, "a  b\n", 1, "x"), (2, "a b ", 1, "x"), (9, "a b", 1, "x"), (1, None, None, None), (4, "", 1, "x"),
            (7, "x" * 400 + "1", 1, "x"), (8, "x" * 400 + "2", 1, "x"), (6, "x" * 400 + "2", 1, "x"), (3, "q ", 0, "")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {5: (2, 2, False), 2: (2, 2, True), 9: (9, 1, True), 1: (1, 2, True), 4: (1, 2, False),
                   7: (7, 1, True), 8: (6, 2, False), 6: (6, 2, True), 3: (3, 1, True)}
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b"), (3, "a  b"), (None, "c"), (None, "c\n"), (None, "c "), (4, "d"), (4, "d")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in got if r.group_size == 2 and r.keep_id) == [
        (0, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (4, 4, 2, True)]
    assert sorted((r.group_size, r.kept) for r in got if not r.keep_id) == [(1, True), (2, True), (2, True)]


def test_fingerprint_matches_definition():
    for text in ["The  CAT sat\non the mat", "one", "two words", "É a b c " * 300]:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert fingerprint(text) % 2**64 == bits
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdef") for _ in range(4)) for _ in range(300)]
    base = [[rng.choice(words) for _ in range(200)] for _ in range(12)]
    rows = [(1000, None), (1001, " "), (1002, "x"), (1003, "x")]
    for i in range(240):  # invented near copies: chains of small edits
        b = base[i % 12]
        b[rng.randrange(200)] = rng.choice(words)
        rows.append((i, " ".join(b)))
    prints = {i: fingerprint(t) % 2**64 for i, t in rows}
    root = {i: i for i in prints}
    for _ in range(len(root)):
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == root:
            break
        root = new
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == root and 12 < len(set(root.values())) < 240
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd", 1, ""), (2, "x\na\nb\nc\nd\ny", 1, ""), (3, "a\nb", 1, ""), (4, None, None, None),
            (5, "\n".join("r" * 8), 1, ""), (6, "a\nb\nc\nd", 1, "")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 6, 4), 3: ("a\nb", 2, 0), 4: ("", 1, 0),
                   5: ("r\nr\nr", 8, 5), 6: ("", 4, 4)}
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_lines_with_missing_and_shared_ids(spark):
    rows = [(None, "a\nb\nc\nq", 1, ""), (1, "a\nb\nc", 1, ""), (2, "x\na\nb\nc", 1, ""), (2, "k\nl\nm\nn", 1, "")]
    got = {(r.doc_id, r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(None, "q", 3), (1, "a\nb\nc", 0), (2, "x", 3), (2, "k\nl\nm\nn", 0)}


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    counts = {int(k): int(v) for k, v in zip(rng.choice(np.arange(1, 2049), 400, replace=False), rng.integers(1, 300, 400))}
    used, sequences = dict.fromkeys(counts, 0), 0
    for times, lengths in plan_patterns(counts):
        assert sum(lengths) <= 2048 and times > 0
        sequences += times
        for x in lengths:
            used[x] += times
    least = -(-sum(k * v for k, v in counts.items()) // 2048)
    assert used == counts and sequences <= 1.03 * max(least, sum(v for k, v in counts.items() if k > 1024))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = ["", None, "Hello  world, it's  \n\n fine. <|endoftext|> é ü 12 345", "one two three. " * 900, "x" * 50, " a\u0085 b\x1c c"]
    rows = [(i, t, 0, "") for i, t in enumerate(texts * 3)] + [(2, texts[2], 0, "")]
    got = pack_documents(spark.createDataFrame(rows, DOCS), path, capacity=256).collect()
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        mine = sorted({(r.piece, r.start, r.length, tuple(r.ids)) for r in got if r.doc_id == i})
        assert [m[0] for m in mine] == list(range(-(-len(ids) // 256))) and sum(m[2] for m in mine) == len(ids)
        assert all(tuple(ids[s:s + n].tolist()) == t for _, s, n, t in mine)
        assert all(n == 256 for _, _, n, _ in mine[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (o2 == o + n and s2 == s) or (s2 > s and o2 == 0)
    assert all(o + n <= 256 for _, o, n in places)
    assert pack_documents(spark.createDataFrame([], DOCS), path).count() == 0


def test_checksum_of_ids(spark):
    got = spark.createDataFrame([([1, 70000],), ([0],)], "ids array<int>").select(ids_checksum("ids")).collect()
    assert [r[0] for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ([1, 70000], [0])]
