"""Test each stage of the corpus pipeline on a synthetic corpus with injected defects."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from storelens.sources.scratch import write_scratch_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_multiset, table

CLEAN_DOC_IDS = range(100, 160)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write clean, junk, duplicate and edge-case rows with columns that clash with stage output."""
    rows = [
        (doc_id, prose(doc_id), ["a", "b", None][doc_id % 3])
        for doc_id in CLEAN_DOC_IDS
    ]
    rows += [(doc_id, junk(doc_id), "a") for doc_id in range(200, 230)]
    rows += [
        (doc_id, prose(100).replace("\n", " \n"), "b") for doc_id in (300, 301, None)
    ]
    docs = table(DOCUMENTS_SCHEMA, rows=rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", expr("bigint(len(text))")
    )
    labels = [*((i, 1) for i in CLEAN_DOC_IDS[:40]), *((i, 0) for i in range(200, 215))]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    conflicting_df = add_conflicting_columns(
        docs, "kept", "score", "fingerprint", "size", "taken", "epoch"
    )
    conflicting_df.write.parquet(f"{corpus_dir}/documents")
    table("doc_id long, quality int", rows=labels).write.parquet(f"{corpus_dir}/labels")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark, corpus):
    """Return the input DataFrame followed by the output of each stage, in order."""
    stage_dfs = [spark.read.parquet(f"{corpus}/documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(write_scratch_table(stage(spark, stage_dfs[-1], corpus), name))
    return stage_dfs


def ids(docs):
    return sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())


def test_filters_drop_junk_then_duplicates_and_keep_clean_documents(tables):
    assert ids(tables[1]) == ids(tables[2]) == [0, 6, 6, *CLEAN_DOC_IDS, 300, 301]
    assert ids(tables[3]) == [6, *CLEAN_DOC_IDS]


def test_classifier_stage_drops_junk_in_isolation(spark, corpus, tables):
    docs = tables[0].filter("doc_id BETWEEN 100 AND 299")
    assert ids(corpus_pipeline.apply_quality_classifier(spark, docs, corpus)) == [
        *CLEAN_DOC_IDS
    ]


def test_all_stages_except_last_preserve_columns(tables):
    assert all(docs.dtypes == tables[0].dtypes for docs in tables[:-1])
    rows = tables[4].collect()
    assert_conflicting_columns_preserved(rows)
    assert all(row.size == "size" and row.n_chars == len(row.text) for row in rows)


def test_mix_reaches_target_size_and_is_fully_encoded(tables):
    before, after = (
        sum(len(row.text.split()) for row in docs.collect()) for docs in tables[3:5]
    )
    assert after == pytest.approx(1.5 * before, abs=1.5)
    assert ids(tables[5]) == ids(tables[4]) and set(
        collect_multiset(tables[5], "round_trip")
    ) == {(True,)}


def test_pipeline_handles_empty_corpus(spark, tables, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.isEmpty() and result.dtypes == tables[5].dtypes
