"""Every pipeline stage takes effect, and all but the last keep the columns of documents."""

import pytest

import corpus_pipeline


def test_stages(spark, documents, words, tmp_path):
    item = words(30, 77)
    folder = str(tmp_path)
    docs = documents([words(200, 1), words(200, 1), words(200, 2) + " " + item, "short", None,
                      words(200, 3) + " ann@mail.example.org"]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = [{0, 1, 2, 5}, {0, 2, 5}, {0, 5}, {0, 5}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, kept):
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.collect()} == expected
    assert not docs.where("text like '%ann@mail%'").count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 5}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:4]])
def test_repeated_rows_and_missing_ids(spark, words, tmp_path, stage):
    folder, text = str(tmp_path), words(100, 5)
    spark.createDataFrame([(0, "other words of an item here")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(1, text, None, None, None)] * 2 + [(None, text, "en", "s", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = sorted((r.doc_id or 0 for r in stage(spark, docs, folder).collect()))
    assert found == ([0, 1] if stage is corpus_pipeline.drop_near_copies else [0, 1, 1])


def test_different_texts_under_one_id_stay(spark, words):
    docs = spark.createDataFrame([(1, words(50, 1)), (1, words(50, 2)), (1, words(50, 2))], "doc_id long, text string")
    assert {r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {words(50, 1), words(50, 2)}
