import os

import corpus_pipeline


def test_stages_keep_columns_and_only_remove_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert set(kept.collect()) <= set(docs.collect())
    assert corpus_pipeline.run(spark, folder).count() > 0
