"""How the stages from documents to packed sequences hand texts to Python."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_get_few_texts_at_a_time(spark):
    def sizes(spark, docs, folder):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"id": [b.num_rows]}) for b in batches), "id long")

    key, docs = corpus_pipeline.BATCH_ROWS, spark.range(0, 2000, 1, 1)
    stage = corpus_pipeline.in_small_batches(sizes)
    try:
        assert [r["id"] for r in stage(spark, docs, "").collect()] == [500] * 4
        spark.conf.set(key, "1000")
        assert [r["id"] for r in stage(spark, docs, "").collect()] == [1000] * 2
    finally:
        spark.conf.unset(key)
    assert all(hasattr(stage, "__wrapped__") for _, stage in corpus_pipeline.STAGES)
