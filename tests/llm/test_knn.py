"""Test the kNN join against a brute-force reference implementation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storelens.llm import knn
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, data, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def clustered(rng):
    centres = rng.integers(-900, 900, (6, 5))
    return centres[rng.integers(6, size=600)] + rng.integers(9, size=(600, 5))


@pytest.mark.parametrize(
    "draw",
    [
        clustered,
        lambda rng: rng.integers(-1, 2, (600, 3)),
        lambda rng: rng.integers(-50, 50, (600, 16)) * rng.integers(1, 30, (600, 1)),
    ],
    ids=["clustered", "ties and zeros", "uneven lengths"],
)
def test_top_k_matches_brute_force(draw):
    rows = list(enumerate(draw(np.random.default_rng(3)).tolist()))
    rows += [
        (600 + i, rows[0][1]) for i in range(300)
    ]  # A third of the rows share one vector.
    queries = table(VECTORS_SCHEMA, rows=rows[::5])
    data = table(VECTORS_SCHEMA, rows=rows)
    assert_rows(
        knn.top_k(queries, data, 5, tile_rows=50),
        "",
        brute_force_knn(rows[::5], rows, 5),
    )


def test_pivot_partitioning_limits_row_replication():
    rng = np.random.default_rng(4)
    points = 9000 * np.eye(4, dtype=int)[rng.integers(4, size=800)] + rng.integers(
        9, size=(800, 4)
    )
    data = table(VECTORS_SCHEMA, rows=enumerate(points.tolist()))
    grouped_queries, replicas = knn.partition_by_pivots(data, data, 5)
    assert (
        replicas.count()
        < 0.3 * 800 * grouped_queries.select("group").distinct().count()
    )


def test_quantisation_floors_components_and_maps_invalid_values_to_null():
    vectors = [[-0.001, 0.5, math.nan, -math.inf, 1e30, None], None]
    rows = (
        table("x array<float>", rows=zip(vectors))
        .select(knn.quantise_vector("x"))
        .collect()
    )
    assert [row[0] for row in rows] == [[-1, 128, None, None, None, None], None]


def test_top_k_handles_edge_cases_and_empty_input():
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30 - 1]),
        (3, [2**30 - 1]),
        (-4, []),
    ]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1]), (7, [2**40, 0])]
    df = add_conflicting_columns(
        table(VECTORS_SCHEMA, rows=valid_rows + invalid_rows),
        "cell",
        "row",
        "id",
        "score",
    )
    assert_rows(knn.top_k(df, df, 9), "", brute_force_knn(valid_rows, valid_rows, 9))
    assert knn.top_k(table(VECTORS_SCHEMA), df, 3).isEmpty()
    assert knn.top_k(df, table(VECTORS_SCHEMA), 3).isEmpty()
