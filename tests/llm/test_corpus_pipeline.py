"""Stages of the corpus pipeline on repeated rows, shared ids and missing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.builders import documents, words

ITEM = words(70, 30)
COPY, CLEAN, OTHER = words(71, 60), words(72, 60), words(73, 60)


def kept(stage, spark, rows, data_dir=""):
    docs = documents(spark, rows)
    out = stage(spark, docs, data_dir)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_duplicates])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(5, COPY), (5, COPY), (3, COPY), (5, CLEAN), (None, COPY), (None, OTHER), (None, OTHER)]
    assert kept(stage, spark, rows) == sorted([(3, COPY), (5, CLEAN), (None, OTHER)], key=str)


def test_only_rows_with_an_item_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    held = f"{CLEAN} {ITEM} {OTHER}"
    rows = [(1, held), (1, CLEAN), (None, held), (None, OTHER), (2, COPY), (2, COPY)]
    got = kept(corpus_pipeline.drop_contaminated, spark, rows, str(tmp_path))
    assert got == sorted([(1, CLEAN), (None, OTHER), (2, COPY), (2, COPY)], key=str)
