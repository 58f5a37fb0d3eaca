"""The corpus pipeline from documents to token files."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_hand_on_whole_documents(spark, data_root, tables, scratch):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {tables}")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(scratch, name)
        stage(spark, docs, folder).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        counts.append(docs.count())
        if name != "token files":
            assert docs.columns == columns
            assert docs.subtract(before).isEmpty()
    kept, unique, clean, mixed, encoded = counts[1:]
    assert counts[0] >= kept >= unique >= clean > 0 and encoded == mixed > 0
    ends = docs.selectExpr("start + n_tokens as upto").agg({"upto": "max"}).first()[0]
    assert ends == docs.agg({"n_tokens": "sum"}).first()[0]
