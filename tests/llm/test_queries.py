"""Test the corpus queries on a full corpus against reference SQL and ground-truth labels."""

from __future__ import annotations

import re

import pytest

from storelens.llm import queries, statements
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    get_physical_plan,
)


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
    return df


def test_licence_findings_match_licence_lines_exactly(spark, chain):
    markers = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "General Public License",
        "CC-BY-NC": "CC BY-NC",
        "all-rights-reserved": "All rights reserved",
    }
    docs = connect_duckdb(chain).sql("SELECT doc_id, text FROM documents").fetchall()
    expected = {
        id_: sorted(name for name in markers if markers[name] in text)
        for id_, text in docs
    }
    result = assert_no_python_udfs(queries.licence_findings(spark, chain))
    assert dict(result.select("doc_id", "licences").collect()) == expected


def test_source_mix_meets_every_target(spark, chain):
    result = assert_no_python_udfs(queries.source_mix(spark, chain))
    sizes = result.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes, chain, statements.SOURCE_SIZES_SQL)
    mix = result.toPandas()
    sources = mix.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (sources.taken - sources.target).abs().max() <= 0.5
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (mix.taken <= 2 * mix["size"]).all()


def test_quality_rules_match_sql_counts_and_agree_with_labels(spark, chain):
    result = assert_no_python_udfs(queries.quality_verdicts(spark, chain))
    assert_matches_sql(
        result.drop("kept", "log_ratio"), chain, statements.TEXT_COUNTS_SQL
    )
    labelled = result.join(spark.read.parquet(f"{chain}/labels.parquet"), "doc_id")
    confusion = collect_multiset(labelled.where("NOT base_failed"), "quality kept")
    assert confusion[1, False] == 0 and confusion[0, True] <= 0.1 * confusion[0, False]


def test_nearest_vectors_match_sql(spark, chain):
    result = queries.nearest_vectors(spark, chain)
    assert_matches_sql(result, chain, statements.HIGHEST_INNER_PRODUCTS_SQL)


def test_url_rules_match_sql(spark, chain):
    result = assert_no_python_udfs(queries.url_verdicts(spark, chain))
    matches = result.select("page_id", "host", "path", "rule")
    assert_matches_sql(matches, chain, statements.URL_RULE_MATCHES_SQL)


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(spark, chain):
    result = queries.language_model_scores(spark, chain).cache()
    assert_matches_sql(
        result.drop("score", "perplexity"), chain, statements.UNIGRAM_SCORES_SQL
    )
    held_out = result.where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_classifier_accuracy_on_held_out_labels(spark, chain):
    labels = spark.read.parquet(f"{chain}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, chain).join(labels, "doc_id").where("held_out")
    )
    rows = held_out.toPandas()
    assert len(rows) > 50 and (rows.predicted == rows.quality).mean() > 0.98
