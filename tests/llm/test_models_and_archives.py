"""Archives, piece encoding, language, licence and fingerprint operators on small invented rows."""

import gzip
import os
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.llm.imatch import build_lexicon, likeness, with_fingerprint
from deedflow.llm.language import fit_language_model, predict_languages
from deedflow.llm.licences import find_licences
from deedflow.llm.pieces import MODEL, PieceTransducer, encode_pieces
from deedflow.llm.warc import read_archive, write_archive


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/ü\n", long, "x"), (2, None, long, "x"), (3, "http://b", "short", "x"), (4, "http://c", "short", None),
            (5, "http://d", None, "x"), (6, "http://e", long, "x"), (7, "http://f", "a\r\n\r\nb", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    index = write_archive(pages, str(tmp_path), file_bytes=300)
    got = {r.page_id: r for r in read_archive(index, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.refers_to} == {1: ("revisit", 6), 2: ("revisit", 6)}
    assert all(r.payload_bytes == len((rows[i - 1][2] or "").encode()) for i, r in got.items()) and len(got) == 7
    assert all(bytes(r.payload).decode() == (rows[i - 1][2] or "") for i, r in got.items() if r.record_type == "response")
    assert read_archive(index.filter("page_id = 3"), str(tmp_path)).count() == 1
    assert read_archive(index.limit(0), str(tmp_path)).count() == 0


def test_archive_headers_missing_ids_and_tasks(spark, tmp_path):
    rows = [(None, "http://a", "y" * 1500), (3, "http://b", "y" * 1500), (None, None, None), (None, "http://c", "z" * 1500), (-2, "http://d", "w")]
    index = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    read = read_archive(index, str(tmp_path), task_bytes=200)
    assert read.rdd.getNumPartitions() > 2
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in read.collect()) == [
        (-2, "response", 0, 1), (0, "response", 0, 0), (0, "response", 0, 1500), (0, "revisit", 3, 1500), (3, "response", 0, 1500)]
    needed = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    for row in index.collect():
        with open(row.file, "rb") as file:
            file.seek(row.offset)
            head = gzip.decompress(file.read(row.length)).partition(b"\r\n\r\n")[0].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in head[1:])
        assert head[0] == "WARC/1.1" and needed <= set(fields)
        datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")


def test_shortest_path_matches_unigram_encoder(tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from sentencepiece import SentencePieceProcessor

    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    kinds = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    scored = ["▁", "a", "b", "c", "ab", "abc", "▁a", "▁ab", "bc", "ca", "▁ca", "cab", "▁▁"]
    for piece, score, kind in kinds + [(p, -1.0 - 0.37 * (i * 7 % 11), 1) for i, p in enumerate(scored)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    theirs, mine = SentencePieceProcessor(model_file=str(path)), PieceTransducer(str(path))
    for text in ["abcab cab  abc", "a é b", " cabca", "abcabcabcab bcabc", ""]:
        assert mine.encode(text).tolist() == theirs.encode(text)
        assert mine.decode(mine.encode(text)) == text


def test_merge_model_gives_the_ids_of_its_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    theirs, mine = SentencePieceProcessor(model_file=path), PieceTransducer(path)
    rng = random.Random(3)
    parts = ["   ", "\t", "\n", "é", "the", "ing", "zz", "山", "😀", "▁", "Qu", "123", "//", "\x00", "<s>", "<0x41>", "http://", "ation"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert mine.encode(text).tolist() == theirs.encode(text), text


def test_models_that_change_texts_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 2, True
    model.normalizer_spec.precompiled_charsmap = b"rules"
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        PieceTransducer(str(tmp_path / "other.model"))


def test_piece_rows(spark):
    docs = spark.createDataFrame([(1, "Hello  wörld\n世 \U0001f600", 1), (2, None, 1), (2, "", 1)], "doc_id long, text string, ids int")
    got = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).collect()
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in got) and [r.n_tokens for r in got][1:] == [0, 0]


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(2)
    make = {"aa": ["the", "and", "with", "house"], "bb": ["der", "und", "für", "zwölf"]}
    rows = [(i, " ".join(rng.choice(make[k], 30)), k, 0.5) for i in range(120) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = fit_language_model(docs.filter("doc_id < 80"))
    got = predict_languages(docs.filter("doc_id >= 80"), model).collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert model.predict([None, "", "12 !?", "½ ² Ⅷ"]) == [("und", 0.0)] * 4


def test_licences_and_fingerprints(spark):
    plain = [(i, f"plain words number {i}\nmore text of no interest {i * 7}", "x") for i in range(60)]
    rows = plain + [(100, "x\nReleased under the MIT License.", "x"), (101, "Licensed under the Zebra Garden License.", "x"), (102, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = {r.doc_id: r.family for r in find_licences(docs).collect()}
    assert got == {100: "MIT", 101: "unknown"}

    around = " ".join(f"plain words number {i}" for i in range(100))
    texts = {1: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             2: "Redistribution and use in source and binary forms, with or without modification, are permitted",
             3: "SPDX-License-Identifier: MIT", 4: f"{around} Released under the MIT License. {around}"}
    docs = spark.createDataFrame(plain + [(100 + i, t, "x") for i, t in texts.items()], "doc_id long, text string, family string")
    got = sorted((r.doc_id, r.family) for r in find_licences(docs).collect())
    assert got == [(101, "MIT"), (102, "BSD"), (103, "MIT"), (104, "MIT")]

    rows = plain + [(200, plain[0][1], "x"), (201, None, "x"), (202, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    prints = with_fingerprint(docs, build_lexicon(docs, lowest=0.0, highest=1.0))
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert len(found) == 63 and found[200] == found[0] != found[1] and found[201] == found[202]
    pair = spark.createDataFrame([(found[0], found[1])], "a string, b string")
    near = pair.select(likeness(F.col("a"), F.col("b"))).first()[0]
    assert 0 <= near < 1
