"""Tests that skew-safe operators match their native Spark equivalents and distribute hot keys."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    rank,
    spark_partition_id,
)

from storelens.operators import joins, kpi, quality, sizing
from storelens.operators.calendar import filter_to_period
from storelens.operators.distinct import (
    build_bitmaps,
    count_distinct_by,
    find_words_with_duplicates,
    aggregate_by_each_key,
)
from storelens.operators.ranking import (
    first_per_key,
    mark_first,
    rank_within,
    with_cumulative_weight,
)
from storelens.operators.sampling import sample_cap
from storelens.operators.totals import join_store_attributes
from storelens.queries import snapshot
from storelens.queries.listing import all_queries
from tests.support import (
    assert_rows,
    collect_multiset,
    counting_rows,
    list_parquet_files,
    get_physical_plan,
    table,
)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return an eight-file dataset in which keys 1 and null each hold about a third of the rows."""
    rng = random.Random(3)
    values = [None, 0, 0, 0, -(2**63), 2**63 - 1, -64, -1, 63, 64, *range(1000, 1030)]
    rows = [
        (rng.choice([1, None, rng.randrange(60)]), rng.choice(values))
        for _ in range(6000)
    ]
    path = str(tmp_path_factory.mktemp("skewed") / "rows")
    table("key long, value long", rows=rows).repartition(8).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def fixed_shuffles(no_broadcasts, spark):
    """Return a session without broadcast joins or AQE partition coalescing, to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    for setting in (
        "spark.sql.autoBroadcastJoinThreshold",
        sizing.BROADCAST_LIMIT_SETTING,
    ):
        session.conf.set(setting, no_broadcasts.conf.get(setting))
    return session


def mark_first_by_key(df, order, eligible=True):
    return mark_first(
        df, ["key"], order, lit(eligible), sizing.build_hot_key_predicate(df, ["key"])
    )


def count_rows_per_partition(df):
    return Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(skewed, monkeypatch, how):
    lookup_df = table(
        "key int, name string", rows=[(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert "_salt" not in get_physical_plan(
        joins.lookup_join(skewed, lookup_df, "key", how)
    )
    monkeypatch.setattr(sizing, "DEFAULT_BROADCAST_LIMIT", 0)
    salted_df = joins.lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(fixed_shuffles):
    fact_df = fixed_shuffles.range(0, 32_000, 1, 32).selectExpr(
        "if(id < 31000, 1, id) AS key"
    )
    partition_sizes = count_rows_per_partition(
        joins.lookup_join(fact_df, fixed_shuffles.range(40_000).toDF("key"), "key")
    )
    assert partition_sizes.total() == 32_000 and max(partition_sizes.values()) < 16_000


def test_mark_first_distributes_hot_key_duplicates_across_partitions(fixed_shuffles):
    fact_df = fixed_shuffles.range(0, 32_000, 1, 32).selectExpr(
        "if(id < 31000, 1, id) AS key"
    )
    marked_df = mark_first_by_key(fact_df, [asc("key")])
    assert max(count_rows_per_partition(marked_df).values()) < 16_000
    assert marked_df.filter("is_first").count() == 1001


def test_mark_first_shuffles_once_without_hot_keys(spark):
    pairs_df = spark.range(0, 8000, 1, 4).selectExpr("id div 2 AS key", "id")
    marked_df = mark_first_by_key(pairs_df, [desc("id")])
    assert get_physical_plan(marked_df).count("Exchange") == 1
    assert collect_multiset(marked_df.selectExpr("is_first", "id % 2")) == {
        (True, 1): 4000,
        (False, 0): 4000,
    }


def test_results_are_deterministic_under_task_retries(skewed, monkeypatch):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise RuntimeError("lost on purpose")

    monkeypatch.setattr(sizing, "DEFAULT_BROADCAST_LIMIT", 0)
    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    for operator in (
        lambda df: joins.lookup_join(df, table("key long", rows=[(1,)]), "key"),
        lambda df: mark_first_by_key(df, [desc("value")]),
        lambda df: sample_cap(df, 500),
    ):
        assert collect_multiset(operator(flaky_df)) == collect_multiset(
            operator(skewed)
        )


def test_broadcast_decision_uses_in_memory_size_not_file_size(spark, tmp_path):
    wide_df = spark.range(20_000).selectExpr(
        "id AS store_id", "repeat('x', 2000) AS store_name"
    )
    wide_df.write.parquet(f"{tmp_path}/stores")
    assert sum(file.stat().st_size for file in list_parquet_files(tmp_path)) < 2**20
    stores_df = spark.read.parquet(f"{tmp_path}/stores")
    fact_df = spark.range(2**21).toDF("store_id")
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(fact_df, stores_df, "store_id")
    )
    assert "Broadcast" not in get_physical_plan(
        join_store_attributes(fact_df, stores_df, "store_name")
    )
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(fact_df, stores_df.select("store_id"), "store_id")
    )


@pytest.mark.parametrize(
    "name",
    [
        "shrinkage_by_cause",
        "product_loss_rate",
        "sales_density",
        "alert_cause_drilldown",
    ],
)
def test_report_writes_no_checkpoint_files(spark, awkward, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.rglob("part-*"))
    all_queries()[name](spark, awkward).collect()
    assert set(checkpoint_dir.rglob("part-*")) <= before


def test_rank_within_scans_source_once(spark, skewed, tmp_path):
    totals_df = skewed.groupBy("key", "value").count()
    with counting_rows(spark, tmp_path) as counts:
        rank_within(totals_df, ["key"], "count", "place").collect()
    assert counts["read"] == 6000


@pytest.mark.parametrize("kind", ["long", "string"])
def test_bitmap_distinct_counts_are_exact(skewed, kind):
    df = skewed.withColumn("value", col("value").cast(kind))
    expected_df = df.groupBy("key").agg(count_distinct("value"), F.count("*"))
    assert collect_multiset(
        count_distinct_by(df, ["key"], "value", "values", lines=lit(1))
    ) == collect_multiset(expected_df)


def test_bitmaps_pack_64_sequential_ids_per_row(spark):
    assert build_bitmaps(spark.range(6400), [], "id").count() == 100


def test_aggregate_by_each_key_matches_native_distinct_counts(skewed):
    totals_df = aggregate_by_each_key(skewed, ["key", "value"], lines=lit(1))
    expected_df = skewed.agg(
        count_distinct("key"), count_distinct("value"), F.count("*")
    )
    assert collect_multiset(
        totals_df.agg(F.count("key"), F.count("value"), F.sum("lines"))
    ) == collect_multiset(expected_df)


def test_duplicate_detection_has_no_false_negatives():
    rng = random.Random(4)
    counts = {
        value: rng.choices(range(5), [9, 200, 4, 1, 1])[0]
        for value in range(-2000, 2000)
    }
    df = table("id long", rows=[*zip(Counter(counts).elements()), (None,), (None,)])
    candidates = {
        word * 64 + bit
        for word, bits in find_words_with_duplicates(df, "id").collect()
        for bit in range(64)
        if bits >> bit & 1
    }
    assert {value for value, count in counts.items() if count > 1} <= candidates
    assert len(candidates) < len(counts) * 0.6
    pairs_df = table("id long", rows=zip([0, 1, 1, 2, 63, 63, 64]))
    assert_rows(find_words_with_duplicates(pairs_df, "id"), "", [(0, 2 - 2**63)])


def test_one_eligible_row_per_key_is_marked_first(skewed):
    eligible = col("value").eqNullSafe(0) | (col("value") > 1010)
    order = [desc("value")]
    marked_df = mark_first_by_key(skewed, order, eligible.eqNullSafe(True))
    assert collect_multiset(marked_df.drop("is_first")) == collect_multiset(skewed)
    first_rows_df = first_per_key(skewed.filter(eligible), ["key"], order)
    assert "Partial" in get_physical_plan(first_rows_df)
    expected_df = skewed.filter(eligible).groupBy("key").agg(F.max("value"))
    assert (
        collect_multiset(marked_df.filter("is_first").drop("is_first"))
        == collect_multiset(first_rows_df)
        == collect_multiset(expected_df)
    )


def test_rank_within_matches_window_rank(skewed):
    expected_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert collect_multiset(
        rank_within(skewed, ["key"], "value", "place")
    ) == collect_multiset(skewed.select("*", expected_rank))


def test_rank_within_distributes_tied_rows_across_partitions(fixed_shuffles):
    fixed_shuffles.conf.set("spark.sql.files.minPartitionNum", 32)
    df = fixed_shuffles.range(0, 32_000, 1, 32).selectExpr(
        "1 key", "greatest(id, 31000) value"
    )
    partition_sizes = count_rows_per_partition(
        rank_within(df, ["key"], "value", "place")
    )
    assert partition_sizes.total() == 32_000 and max(partition_sizes.values()) < 16_000


def test_cumulative_weight_matches_window_sums(skewed):
    df = skewed.filter("value BETWEEN -100 AND 2000")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(desc("value")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    expected_cols = (
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.sum("value").over(key_window),
    )
    assert collect_multiset(
        with_cumulative_weight(df, ["key"], "value", col("value"))
    ) == collect_multiset(df.select("*", *expected_cols))


@pytest.mark.parametrize(
    ("report", "scans"),
    [(quality.dq_orphans, 1), (quality.dq_summary, 1), (quality.blocking_rules, 2)],
)
def test_dq_checks_share_transaction_scans(spark, chain, report, scans):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    assert (
        get_physical_plan(report(snapshot.star(session, chain))).count(
            "/fact_transactions"
        )
        == scans
    )


def test_period_filter_skips_files_outside_period(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.range(0, 4000, 1, 4).toDF("date_id").write.parquet(f"{tmp_path}/facts")
    dates_df = session.range(1100, 1200).toDF("date_id")
    filtered_df = filter_to_period(session.read.parquet(f"{tmp_path}/facts"), dates_df)
    assert len(filtered_df.collect()) == 100
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1000


def test_labour_cost_pct_prunes_columns_and_shuffles_once(spark, chain):
    plan = get_physical_plan(kpi.labour_cost_pct(snapshot.star(spark, chain)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "transaction_id" not in plan and "hourly_rate" not in plan
