"""Alignment of two tokenizers against a plain walk over the tokens of every text."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deedflow.llm.alignment import PIECES, VOCABULARY, Aligner, align_texts, aligned_documents, join_documents, score_links
from deedflow.llm.bytepairs import byte_pairs

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, VOCABULARY), os.path.join(FOLDER, PIECES)
TEXTS = ["The house, the garden.", "The house, the garden.", None, "", " ", "a", "Grüße  an\tdie 山 🙂\n\n", "▁ is a sign", "x" * 3000,
         "<|endoftext|> <s> </s>", "it's 2024-03-01 " * 50, "\x00\x01   ﻿"]


@pytest.fixture(scope="module")
def plain():
    """Per text the ids of both sides, the groups and the links."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    spelled, out = byte_pairs(FILES[0]).spelled, []
    for text in TEXTS:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        tokens = [spelled[i] for i in a]
        if text and not b"".join(tokens) == b"".join(pieces) == (" " + text).encode():
            a = b = tokens = pieces = []
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] for side in (tokens, pieces)]
        groups, links, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [side.index(end) + 1 for side in ends]
            links.append((a[to[0] - 1], b[to[1] - 1]))
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), at, to)))
            at = to
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def test_documents(spark, tmp_path, plain):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, piece), n in counts.items():
        best[piece] = max(n, best.get(piece, 0))
    got = {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, str(tmp_path)).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[i] == (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
    assert len(got) == len(TEXTS) and got[7][0] == 0


def test_batches_do_not_change_texts(plain):
    both = Aligner(*FILES)
    together = both.align(TEXTS)[3]
    assert together == [both.align([t])[3][0] for t in TEXTS] == [groups for _, _, groups, _ in plain]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert join_documents(docs, score_links(align_texts(docs, *FILES), FILES[1])).count() == 0


def test_fast_encoder_gives_the_ids_of_the_file():
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    for text in [*filter(None, TEXTS), " " * 100_000, "ab" * 50_000, "\n \n  \t x", "don't I'LL we've"]:
        assert byte_pairs(FILES[0]).encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizer_files_are_refused():
    with pytest.raises(ValueError):
        byte_pairs(os.path.join(FOLDER, "word_bpe_49k.json"))
