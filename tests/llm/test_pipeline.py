"""The stages from documents to token ids."""

import os

import corpus_pipeline


def test_stages_drop_mask_and_encode(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf0001)
    assert 0 < out.count() < docs.count()
    assert set(docs.columns) < set(out.columns)
    assert out.where("decoded_text != encode(text, 'utf-8')").count() == 0
    assert out.where("text rlike '@mail[0-9]'").count() == 0


def test_texts_that_share_pairs_of_words_but_no_longer_runs_stay(spark):
    words = [f"word{i}" for i in range(80)]
    edited = [w if i % 20 != 10 else f"other{i}" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join([*words, "end"]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 2}
