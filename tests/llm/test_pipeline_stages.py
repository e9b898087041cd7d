"""Filtering stages of the corpus pipeline on made-up documents, with repeated ids, nulls and odd characters."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], COLUMNS)


def texts(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=repr)


def test_one_document_of_each_group_stays(spark):
    one, other = prose(1, 200), prose(2, 150)
    rows = [(7, one), (3, one), (3, one), (9, one.upper()), (5, other), (7, prose(3, 90)), (8, None), (11, ""), (None, one)]
    got = texts(corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), ""))
    # Row 7 leads a group with one of its texts, so both stay; 9 only repeats 3; 8 and 11 are both empty.
    assert got == sorted([r for r in rows if r[0] not in (9, 11)], key=repr)


def test_repeated_passages_leave_whole_characters(spark):
    shared = "é" + prose(4, 40) + "漢"
    first, second = f"start \ufffd {shared}", f"\ufffdkeep \ufdd0b this\ufdd0 {shared[1:]} end\ufffd"
    rows = [(1, first), (2, second), (3, shared), (4, None), (5, ""), (6, "\ufffd alone")]
    stage = corpus_pipeline.drop_repeats(spark, documents(spark, rows), "")
    assert stage.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    got = dict(texts(stage))
    assert got[1] == first and got[6] == "\ufffd alone" and 3 not in got
    assert got[2] == "\ufffdkeep \ufdd0b this\ufdd0  end\ufffd"
    assert all(r.n_chars == len(r.text or "") for r in stage.where("text is not null").collect())


@pytest.mark.parametrize("text, left", [
    (b"a\xe6\xbc b".decode("latin-1"), "a b"), ("x\ufffdy", "x\ufffdy"), ("\ufdd0a\ufffd\ufdd0b", "\ufdd0a\ufffd\ufdd0b")])
def test_remains_of_characters_go(spark, text, left):
    raw = text.encode("latin-1") if "\xe6" in text else text.encode()
    row = spark.createDataFrame([(bytearray(raw),)], "raw binary").select(
        corpus_pipeline.whole_characters(F.col("raw").cast("string")).alias("text")).first()
    assert row.text == left


def test_toxic_documents_go(spark, tmp_path):
    # Made-up labels: documents with an invented insult are marked.
    rows = [(i, prose(i, 40) + (" you vile grobnak " * 3 if i % 4 == 0 else "")) for i in range(400)]
    docs = documents(spark, [*rows, (1, rows[1][1]), (500, None), (501, "")])
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = texts(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)))
    assert got == sorted([r for r in rows if r[0] % 4] + [rows[1], (500, None), (501, "")], key=repr)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeats])
def test_empty_tables_stay_empty(spark, stage):
    assert stage(spark, documents(spark, [(1, "a")]).limit(0), "").collect() == []
