"""Every stage of the corpus pipeline on small made-up documents with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, _repeated int, key int, id int, row int"


@pytest.fixture
def source(spark, scratch):
    """A source folder whose benchmark has one item."""
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


draw = random.Random(11)
COMMON = "the of and to in is that it was for on are with as".split()
PASSAGE = " ".join(f"word{k}" for k in range(15))
prose = lambda: " ".join(draw.choices(COMMON, k=60))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), 1, 2, 3, 4, 5) for i, t in rows], SCHEMA)


def test_stages(spark, source):
    """The password is made up for the test."""
    rows = [(k, prose()) for k in range(12)]
    rows += [(12, rows[3][1]), (13, f"{rows[4][1]} more"), (14, f"{prose()} {PASSAGE}"), (15, f"{prose()} password=abcdefghijkl99"), (16, None), (17, ""), (18, "12 34"), (5, rows[5][1])]
    docs = documents(spark, rows)
    expected = [{*range(16)}, {*range(12), 14, 15}, {*range(12), 15}, {*range(12), 15}]
    for (_, stage), left in zip(corpus_pipeline.STAGES, expected):
        columns = docs.columns
        docs = stage(spark, docs, source)
        assert docs.columns == columns
        found = docs.collect()
        assert {r.doc_id for r in found} == left and {r._row for r in found} == {1} and {r._repeated for r in found} == {2}
        docs = spark.createDataFrame(found, SCHEMA)
    text = {r.doc_id: r.text for r in found}
    assert text[15].endswith("[SECRET]") and text[0] == rows[0][1] and len(found) == 13
    assert {r.doc_id for r in corpus_pipeline.sequences(spark, docs, source).collect()} == expected[-1]


def test_stages_without_documents(spark, source):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), source).collect() == []
