"""Cluster stores into peer groups by the mix of categories they sell.

Runs k-means on sparse (store, category, share) rows, so there is no limit on the number of stores
or categories. Multiple k-means++ restarts run in parallel, with the restart number as a grouping
key. MLlib's k-means is not used because its initialisation depends on input partitioning, and peer
groups must not change when files are compacted. To stay deterministic, this implementation uses
hash-based sampling and integer sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_and,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    log,
    rint,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from storelens.functions.money import zero_if_null
from storelens.operators.joins import lookup_join
from storelens.operators.totals import join_store_attributes
from storelens.schema import Star
from storelens.sources.scratch import checkpoint_rows, iteration
from storelens.sources.tables import create_empty_df

STARTS, FINAL_STARTS = 64, 4
# Fixed-point scale factors for summing shares and squared distances as integers.
_SHARE_SCALE, _SQUARE_SCALE = 2.0**50, 2.0**60


def store_peer_groups(
    star: Star, num_clusters: int = 4, starts: int = STARTS
) -> DataFrame:
    """Return the peer group and distance to its centroid for each store with sales.

    Each iteration of Lloyd's algorithm processes all stores, then prunes the worse half of the
    restarts. It stops when the best restart converges. Groups are numbered in order of their
    smallest store id.
    """
    profiles = checkpoint_rows(_build_store_profiles(star))
    if profiles.isEmpty():
        schema = "store_id bigint, line_count bigint, peer_group int, distance double"
        return create_empty_df(profiles.sparkSession, schema)

    with iteration() as checkpoint:
        assignments = _init_assignments(profiles, starts)
        for cluster_id in range(num_clusters):
            assignments = checkpoint(
                _with_nearest_centroid(
                    _seed_cluster(assignments, cluster_id), profiles, num_clusters
                )
            )
        while True:
            reassigned_df = assignments.withColumn("group", col("nearest"))
            assignments = checkpoint(
                _with_nearest_centroid(reassigned_df, profiles, num_clusters)
            )
            ranking = _rank_restarts(assignments)
            if ranking[0].settled:
                return _assign_peer_group_ids(
                    checkpoint_rows(
                        assignments.filter(col("start") == ranking[0].start)
                    )
                )
            top_restarts = ranking[: max(len(ranking) // 2, FINAL_STARTS)]
            assignments = assignments.filter(
                col("start").isin([row.start for row in top_restarts])
            )


def _build_store_profiles(star: Star) -> DataFrame:
    """Compute each store's line count and each category's share of those lines."""
    product_categories = star.dim_product.select("product_id", "category").dropna()
    lines = lookup_join(star.fact_transactions, product_categories, "product_id")
    category_counts = lines.groupBy("store_id", "category").count()
    store_totals = category_counts.groupBy("store_id").agg(
        F.sum("count").alias("line_count")
    )
    joined_df = category_counts.join(
        join_store_attributes(store_totals, star.dim_store), "store_id"
    )
    return joined_df.selectExpr(
        "store_id", "line_count", "category", "count / line_count AS share"
    )


def _init_assignments(profiles: DataFrame, starts: int) -> DataFrame:
    """Create one unassigned row per store and restart, all with the same initial distance."""
    stores = profiles.select("store_id", "line_count").distinct()
    return stores.selectExpr(
        "*",
        f"explode(sequence(1, {starts})) AS start",
        "int(NULL) AS group",
        "1L AS gap",
    )


def _seed_cluster(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Sample one seed store per restart, weighted by squared distance to the nearest centroid.

    No store is sampled once every profile matches an existing seed.
    """
    random_bits = shiftrightunsigned(xxhash64("store_id", "start", lit(cluster_id)), 12)
    priority = col("gap") / -log((random_bits + 0.5) / 2**52)
    seed_store_id = F.max(struct(priority, "store_id"))["store_id"].alias("founder")
    seeds = assignments.filter("gap > 0").groupBy("start").agg(seed_store_id)
    assigned_cluster = when(expr("store_id = founder"), cluster_id).otherwise(
        col("group")
    )
    return _join_on_restart(assignments, seeds).withColumn("group", assigned_cluster)


def _join_on_restart(df: DataFrame, per_restart_df: DataFrame) -> DataFrame:
    """Left join a table with one row per restart, which is small enough to broadcast."""
    return df.join(broadcast(per_restart_df), "start", "left")


def _rank_restarts(assignments: DataFrame) -> list[Row]:
    """Rank restarts by most non-empty clusters, then lowest inertia (sum of squared distances)."""
    restart_metrics = assignments.groupBy("start").agg(
        size(collect_set("group")).alias("groups"),
        F.sum(col("gap").cast("decimal(28,0)")).alias("scatter"),
        bool_and(expr("nearest = group")).alias("settled"),
    )
    return sorted(
        restart_metrics.collect(), key=lambda row: (-row.groups, row.scatter, row.start)
    )


def _with_nearest_centroid(
    assignments: DataFrame, profiles: DataFrame, num_clusters: int
) -> DataFrame:
    """Add the ``nearest`` cluster and squared distance (``gap``). Ties keep the current cluster."""
    cluster_ids = range(num_clusters)
    keys = ["store_id", "line_count", "start", "group"]
    features = assignments.select(keys).join(profiles.drop("line_count"), "store_id")

    def sum_by_cluster(value: Column) -> Column:
        return array(*(F.sum(when(col("group") == i, value)) for i in cluster_ids))

    cluster_sizes = assignments.groupBy("start").agg(
        sum_by_cluster(lit(1)).alias("sizes")
    )
    scaled_share = rint(col("share") * _SHARE_SCALE).cast("long").cast("decimal(28,0)")
    means = (
        expr(f"double(sums[{i}]) / sizes[{i}] / {_SHARE_SCALE} AS m{i}")
        for i in cluster_ids
    )
    by_category = features.filter("group IS NOT NULL").groupBy("start", "category")
    share_sums = _join_on_restart(
        by_category.agg(sum_by_cluster(scaled_share).alias("sums")), cluster_sizes
    )
    centroids = checkpoint_rows(share_sums.select("start", "category", *means))

    # A store's missing categories contribute the centroid's squared norm minus the present terms.
    squared_norms = centroids.groupBy("start").agg(
        array(*(F.sum(_scaled_square(col(f"m{i}"))) for i in cluster_ids)).alias(
            "norms"
        )
    )
    corrections = (
        F.sum(
            _scaled_square(col("share") - zero_if_null(f"m{i}"))
            - _scaled_square(zero_if_null(f"m{i}"))
        )
        for i in cluster_ids
    )
    squared_distances = zip_with(
        "own", "norms", lambda correction, norm: correction + norm
    )
    argmin = (array_position("gaps", col("gap")) - 1).cast("int")
    nearest = when(expr("gaps[group] = gap"), col("group")).otherwise(argmin)
    by_store = lookup_join(features, centroids, ["start", "category"], "left").groupBy(
        keys
    )
    return (
        _join_on_restart(by_store.agg(array(*corrections).alias("own")), squared_norms)
        .withColumn("gaps", squared_distances)
        .withColumn("gap", array_min("gaps"))
        .select(*keys, "gap", nearest.alias("nearest"))
    )


def _scaled_square(value: Column) -> Column:
    return rint(value * value * _SQUARE_SCALE).cast("long")


def _assign_peer_group_ids(assignments: DataFrame) -> DataFrame:
    min_store_ids = (
        assignments.groupBy("group").agg(F.min("store_id").alias("first")).collect()
    )
    cluster_order = lit(
        [row.group for row in sorted(min_store_ids, key=lambda row: row.first)]
    )
    return assignments.select(
        "store_id",
        "line_count",
        array_position(cluster_order, col("group")).cast("int").alias("peer_group"),
        sqrt(col("gap") / _SQUARE_SCALE).alias("distance"),
    )
