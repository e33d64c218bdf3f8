"""The corpus pipeline's filtering stages on rows with missing and repeated ids."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def say(start, n=80):
    return " ".join(f"word{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, say(1000, 12)), (2, "rare pair")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark, tables):
    one, two, three, four = (say(i * 1000) for i in range(4))
    rows = [(5, one), (3, one), (3, one), (5, two), (None, three), (None, three), (None, one), (None, four), (9, None), (8, "")]
    got = kept(corpus_pipeline.keep_one_of_near_copies(spark, frame(spark, rows), tables))
    assert got == sorted([(3, one), (5, two), (None, three), (None, four), (8, "")], key=str)


def test_only_rows_with_passages_go(spark, tables):
    leak = f"{say(0)} {say(1000, 12)} {say(50)}"
    rows = [(1, leak), (1, say(0)), (None, leak), (None, say(2000)), (2, "A rare pair!"), (3, "rare words, no pair"), (4, None)]
    got = kept(corpus_pipeline.drop_benchmark_passages(spark, frame(spark, rows), tables))
    assert got == sorted([(1, say(0)), (None, say(2000)), (3, "rare words, no pair"), (4, None)], key=str)


def test_all_stages_run_on_few_and_no_documents(spark, tables, tmp_path):
    rows = [(i, say(i * 100)) for i in range(40)] + [(50, None), (51, "")]
    for name, docs in (("some", frame(spark, rows)), ("none", frame(spark, []))):
        folder = tmp_path / name
        for table in ("benchmark", "labels"):
            spark.read.parquet(f"{tables}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        docs.write.parquet(f"{folder}/documents.parquet")
        out = corpus_pipeline.run(spark, str(folder))
        assert set(SCHEMA.replace(",", "").split()[::2]) <= set(out.columns)
        assert (out.count() > 0) == (name == "some")
