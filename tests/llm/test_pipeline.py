"""The corpus pipeline on a small folder."""

import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert kept.count() > 0.6 * docs.count()
    stage = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert stage.schema == docs.schema


def test_blank_documents_and_none(spark, sf0001):
    odd = spark.createDataFrame([(1, None, "en", None, None), (2, "", None, "a", 0), (3, "kept text", "en", "a", 9)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    for docs, want in ((odd, {1, 2, 3}), (odd.limit(0), set())):
        for _, stage in corpus_pipeline.STAGES[:3]:
            assert {r.doc_id for r in stage(spark, docs, sf0001).collect()} == want
