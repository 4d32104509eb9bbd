"""The corpus pipeline end to end on the small tables, and stage by stage."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert 0.6 * docs.count() < kept.count() <= docs.count(), name


def test_run_encodes_what_the_stages_keep(spark, sf0001):
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == ["doc_id", "tokens"]
    assert done.select("doc_id").distinct().count() == done.count() > 0
