"""Stages of the corpus pipeline on rows whose ids are repeated or missing, made up for the tests."""

import random

import pytest

import corpus_pipeline
from skyledger.llm.packing import cut_into_pieces


def sentence(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def test_one_row_of_each_class_survives(spark, scratch):
    twice, first, second, nameless, item = map(sentence, range(5))
    rows = [(1, twice), (1, twice), (2, first), (2, second), (None, nameless), (None, item), (2, item + " end")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_each(spark, docs, scratch)
    assert once.count() == 5
    cut = corpus_pipeline.cut_repeated_passages(spark, once, scratch)
    assert cut.count() == 5
    left = corpus_pipeline.drop_contaminated(spark, cut, scratch)
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {
        (1, twice), (2, first), (2, second), (None, nameless)}


def test_pieces_keep_large_and_missing_ids(spark, monkeypatch):
    class Letters:
        def encode_ordinary(self, text):
            return list(text.encode())

    monkeypatch.setattr("skyledger.llm.packing.load_encoding", lambda path: Letters())
    docs = spark.createDataFrame([(2 ** 60 + 1, "abc"), (None, "de")], "doc_id long, text string").coalesce(1)
    got = {(r["doc_id"], r["length"]) for r in cut_into_pieces(docs, "").collect()}
    assert got == {(2 ** 60 + 1, 4), (None, 3)}


class Letters:
    """Stands in for the token encoding: one id per byte."""

    def encode_ordinary(self, text):
        return list(text.encode())


def write_tables(spark, folder, texts, labels):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), 9.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, sentence(99))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return docs


@pytest.mark.parametrize("labels", [[], [(0, 1, 1), (1, 1, 1)], [(0, 1, 0), (1, 1, None)]])
def test_all_documents_pass_without_labels_of_both_kinds(spark, scratch, monkeypatch, labels):
    monkeypatch.setattr("skyledger.llm.packing.load_encoding", lambda path: Letters())
    monkeypatch.setattr(corpus_pipeline, "ranks_file", lambda: "")
    docs = write_tables(spark, scratch, [sentence(i) for i in range(4)], labels)
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).collect() == docs.collect()
    if not labels:
        packed = corpus_pipeline.run(spark, scratch).groupBy("doc_id").sum("length").collect()
        assert {tuple(r) for r in packed} == {(i, len(sentence(i)) + 1) for i in range(4)}


def test_toxic_documents_go(spark, scratch):
    """The word "gnarf" is made up and stands for an insult."""
    clean, toxic = [sentence(i, 20) for i in range(60)], [sentence(i, 9) + " gnarf " + sentence(-i, 9) for i in range(60, 120)]
    docs = write_tables(spark, scratch, clean + toxic, [(i, 1, int(i >= 60)) for i in range(0, 120) if i % 6])
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert len(left & set(range(60))) >= 57 and len(left - set(range(60))) <= 3
