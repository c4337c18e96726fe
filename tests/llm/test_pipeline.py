"""The corpus pipeline on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_only_remove_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0.5 * left < docs.count() <= left
        left = docs.count()


def test_run_packs_what_is_left(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
    ids = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id")
    assert packed.join(ids, "doc_id", "left_anti").count() == 0
