"""All stages over the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = stage(spark, docs, root).checkpoint()
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before
    assert corpus_pipeline.run(spark, root).count() == packed.count()
