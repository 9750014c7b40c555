"""Every stage of the corpus pipeline keeps the documents' columns, whatever they are called."""

import os

import pytest

import corpus_pipeline

# Names that the operators use for what they add.
CLASHING = ["score", "known", "lang_pred", "n_words", "n_hit", "spans", "items", "size", "source_size", "target", "copies", "words", "group", "key"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_columns_with_clashing_names_come_through(spark, data_dir, name, stage):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").filter("doc_id < 60").selectExpr("*", *[f"doc_id * 2 as `{c}`" for c in CLASHING])
    got = stage(spark, docs, base)
    assert got.columns == docs.columns
    rows = got.select("doc_id", *CLASHING).collect()
    assert rows and all(value == r.doc_id * 2 for r in rows for value in tuple(r)[1:])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_tables_and_rows_without_values(spark, data_dir, name, stage):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    assert stage(spark, docs.limit(0), base).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", None, 0), (1, " ", None, "a", 1)], docs.schema)
    assert stage(spark, odd.unionAll(docs.filter("doc_id < 5")), base).columns[:5] == docs.columns
