"""Each stage's decisions show in what the next one gets."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_one_of_equal_rows_stays(spark):
    text, other = "one two three four five six seven", "quite another text of more than five words"
    rows = [(1, text), (1, text), (2, other), (2, other), (None, "null ids with the same few words"), (None, "null ids with the same few words"), (3, text)]
    rows += [(4, ""), (4, ""), (5, None), (5, None), (None, " ")]
    left = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, text), (2, other), rows[4], *rows[7:]], key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_take_effect(spark, sf0001, tables):
    data_dir = os.path.join(os.path.dirname(sf0001), tables)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no folder {tables}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(pipeline.STAGES):
        docs = pipeline.materialize(spark, stage(spark, docs, data_dir), f"test_{i}")
        counts.append(docs.count())
        if i < 4:
            assert docs.columns == columns
        if i == 3:
            assert docs.where(F.col("text").rlike(r"[a-z]@[a-z0-9]+\.[a-z]")).count() == 0
            documents = docs.select("doc_id").distinct().count()
    assert counts[1] < counts[0] and counts[3] <= counts[2] <= counts[1] and counts[4] == counts[3]
    assert counts[1] > 0.7 * counts[0] and docs.select("doc_id").distinct().count() == documents
