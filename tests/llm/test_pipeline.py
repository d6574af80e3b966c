import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_drop_copies_junk_and_leaks(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*(c for c in docs.columns if c != "text"), "ids", "lossless"]
    assert out.filter("not lossless").count() == 0
    left = docs.join(out.select("doc_id"), "doc_id")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 0")
    assert left.select("text").distinct().count() == left.count() < docs.count()
    assert left.join(good, "doc_id").count() < 0.3 * docs.join(good, "doc_id").count()


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_each_text, corpus_pipeline.keep_one_of_each_group])
def test_rows_without_an_id_of_their_own_are_told_apart(spark, scratch, stage):
    a, b, c = ("alpha beta gamma delta epsilon zeta", "one two three four five six", "ten eleven twelve thirteen fourteen")
    rows = [(1, a, 7), (5, a, 8), (5, b, 9), (None, c, 1), (None, c, 2), (3, c, 3), (3, c, 3), (9, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    docs.write.parquet(f"{scratch}/docs")
    out = stage(spark, spark.read.parquet(f"{scratch}/docs"), None)
    assert out.columns == docs.columns
    left = out.collect()
    assert sorted(r.text or "" for r in left) == sorted(["", a, b, c])
    assert [r.doc_id for r in left if r.text == a] == [1]


def test_leaks_without_an_id_go_and_other_rows_of_their_id_stay(spark, scratch):
    item = "Which river runs through the old town of the northern valley? The Silver Brook"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    prose = "a plain report about trade and weather in spring " * 5
    docs = spark.createDataFrame([(None, f"{prose} {item}"), (None, prose), (2, f"{prose} {item}"), (2, prose)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/docs")
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, prose), (2, prose)]
