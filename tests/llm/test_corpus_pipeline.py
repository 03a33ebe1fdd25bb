"""The steps of the corpus pipeline, on made-up input."""

from __future__ import annotations

import corpus_pipeline


def test_encoded_documents_keep_the_order_of_the_mixture(spark, tmp_path):
    rows = [(k, f"s{k % 3}", "some words " * (k * 7 % 900)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.order_by_mixture(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/mixed")
    read = spark.read.parquet(f"{tmp_path}/mixed")
    assert len(read.inputFiles()) >= 15 and [r.doc_id for r in read.collect()] != order
    encoded = corpus_pipeline.encode_texts(spark, read, "")
    assert [r.doc_id for r in encoded.orderBy("turn", "place").collect()] == order
