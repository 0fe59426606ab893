"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None, "a", 10), (2, "12 !?", None, "a", 5), (3, None, None, "a", None), (4, "é", None, "a", 1)]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(r.doc_id for r in got.collect()) == [1, 4] and got.columns == list(corpus_pipeline.COLUMNS)


def test_missing_language_is_predicted(spark):
    words = {"aa": "the house and the garden with trees ", "bb": "für zwölf größere Bücher übrig "}
    rows = [(i, words[k] * 4, None if i < 4 else k, k, 0) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert len(got) == 80 and all(r.lang == r.source for r in got)


def test_documents_with_shared_or_missing_ids_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in "abcde"]
    rows = [(i, t, "en", s, len(t)) for i, t, s in zip([1, 1, None, None, 2], texts, "pqrst")]
    docs = spark.createDataFrame(rows + rows[1:3] + [(3, texts[2], "en", "u", len(texts[2]))], DOCUMENTS)
    for stage in (corpus_pipeline.new_lines, corpus_pipeline.one_of_each):
        docs = stage(spark, docs, "")
    got = {(r.doc_id, r.text, r.source) for r in docs.collect()}
    assert got == {(3 if s == "r" else i, t, "u" if s == "r" else s) for i, t, _, s, _ in rows} and docs.count() == 5
