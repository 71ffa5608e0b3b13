"""Test source mixing against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, spark_partition_id

from storelens.llm import mixing, recipe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows, collect_multiset, table

SOURCES_SCHEMA = "source string, source_size long"


def test_round_robin_weights_follow_code_point_order_with_nulls_last():
    names = ["B", "a", "é", "\uffff", "😀", None]
    sources = table(SOURCES_SCHEMA, rows=[(name, 1) for name in reversed(names)])
    weighted = mixing.with_round_robin_weights(sources, (3, 1, 2))
    assert_rows(weighted, "source weight", zip(names, cycle((3, 1, 2))))


@pytest.mark.parametrize(
    ("volume", "targets"), [(1.5, [20, 400, 1080, 0, 0]), (9, [20, 400, 1480, 0, 0])]
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(volume, targets):
    rows = [("a", 10, 3), ("b", 200, 1), (None, 740, 2), ("d", 0, 3), ("e", 50, None)]
    result = mixing.compute_source_targets(
        table(f"{SOURCES_SCHEMA}, weight double", rows=rows), volume, 2
    )
    assert_rows(result, "source target", zip((row[0] for row in rows), targets))


def test_each_source_meets_its_exact_budget_regardless_of_partitioning():
    rng = random.Random(1)
    budgets = {"hot": 1000.4, "small": 2345.5, None: 7}
    rows = [
        (doc_id, "w " * rng.randrange(30), rng.choice([*budgets, "hot"]))
        for doc_id in range(300)
    ]
    sized = mixing.with_sizes(
        table(DOCUMENTS_SCHEMA, rows=[*rows, (300, "w", "unwanted")])
    )
    ordered = sized.orderBy("draw").collect()
    expected = Counter(dict.fromkeys(range(301), 0))
    targets = []
    for source, target in budgets.items():
        source_rows, remaining = [row for row in ordered if row.source == source], int(
            target + 0.5
        )
        targets.append((source, sum(row.size for row in source_rows), target))
        for row in cycle(source_rows):
            expected[row.doc_id] += min(row.size, remaining)
            if (remaining := remaining - row.size) <= 0:
                break
    targets = table(f"{SOURCES_SCHEMA}, target double", rows=targets)
    for df in (sized, sized.repartition(7)):
        assert_rows(
            mixing.mix_to_targets(df, targets), "doc_id taken", expected.items()
        )


@pytest.mark.parametrize(
    "key", ["id", "if(id % 8 = 0, id, 1)"], ids=["source", "repeated row"]
)
def test_hot_source_or_duplicated_row_is_distributed_across_partitions(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    docs = session.range(0, 8000, 1, 32).selectExpr(
        f"{key} AS doc_id", "'a b' text", "'x' source"
    )
    targets = session.sql(
        "SELECT 'x' AS source, 16000L AS source_size, 9001D AS target"
    )
    mixed = mixing.mix_to_targets(mixing.with_sizes(docs), targets)
    rows = mixed.select(spark_partition_id(), "taken").collect()
    assert Counter(taken for _, taken in rows) == {2: 4500, 1: 1, 0: 3499}
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 4000


def test_materialise_mix_repeats_documents_and_truncates_at_word_boundary():
    rows = [(1, " a\t😀\n c ", 3, 5), (2, "d e", 2, 2), (3, "f", 1, 0), (4, None, 0, 0)]
    planned = table("doc_id long, text string, size long, taken long", rows=rows)
    mix = mixing.materialise_mix(planned)
    assert_rows(
        mix,
        "doc_id epoch text",
        [(1, 0, " a\t😀\n c "), (1, 1, " a\t😀"), (2, 0, "d e")],
    )


def test_mixing_handles_edge_cases_and_empty_input():
    sized = mixing.with_sizes(make_edge_case_documents("taken", "before"))
    targets = mixing.compute_source_sizes(sized).withColumn(
        "target", col("source_size") * 0.75
    )
    mixed = mixing.mix_to_targets(sized, targets)
    rows = mixed.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.taken <= row.size for row in rows
    )
    assert collect_multiset(mixed.filter("doc_id = 6"), "taken") == {
        (120,): 1,
        (60,): 1,
    }
    assert_conflicting_columns_preserved(rows)
    assert recipe.plan_source_mix(make_documents([]), ["source"]).isEmpty()
