"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from storelens.llm import simhash
from storelens.llm.components import find_connected_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, collect_multiset, table


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    for text in [
        *(text for _, text, _ in EDGE_CASE_ROWS),
        "a B",
        "a b c d",
        "a a a a a b",
    ]:
        assert simhash.simhash(
            (text or "").encode()
        ) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_all_pairs(max_distance):
    rng = random.Random(1)
    bits = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 15))]
    values = {
        centre ^ sum(rng.sample(bits, rng.randrange(5))) for centre in [0, -77] * 100
    }
    expected = {
        pair
        for pair in combinations(sorted(values), 2)
        if distance(*pair) <= max_distance
    }
    df = table("fingerprint long", rows=zip([*values] * 2))
    assert (
        set(
            collect_multiset(
                simhash.find_near_duplicate_pairs(df, max_distance, bucket_limit=8)
            )
        )
        == expected
    )


def test_path_and_star_graphs_each_form_one_component():
    path_nodes = random.Random(2).sample(range(-10, 20), 30)
    edges = [
        *map(sorted, pairwise(path_nodes)),
        *((leaf, 500) for leaf in range(100, 400)),
    ]
    expected = [
        *((node, -10) for node in range(-9, 20)),
        *((n, 100) for n in range(101, 400)),
    ]
    components = find_connected_components(table("low long, high long", rows=edges))
    assert_rows(components, "", [*expected, (500, 100)])


def test_groups_are_transitive_and_use_smallest_key_as_id():
    rows = [(9, 0), (9, 0), (None, 0b11), (5, 0b1111), (1, 0b1111111), (None, -1)]
    groups = simhash.with_near_duplicate_groups(
        table("doc_id long, fingerprint long", rows=rows)
    )
    expected = [
        (9, 5, 4),
        (9, 5, 4),
        (None, 5, 4),
        (5, 5, 4),
        (1, 1, 1),
        (None, None, 1),
    ]
    assert_rows(groups, "doc_id component_id group_size", expected)


def test_deduplication_keeps_one_unmodified_row_per_group():
    long_text = prose(7, 30_000)
    duplicates = [
        (20, f"{long_text} and a few words", "a"),
        (21, " ONE\n", "a"),
        (None, "one", "a"),
    ]
    docs = add_conflicting_columns(
        table(DOCUMENTS_SCHEMA, rows=[*duplicates, *EDGE_CASE_ROWS]),
        "fingerprint",
        "place",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert (
        deduplicated_df.columns == docs.columns and rows[0].fingerprint == "fingerprint"
    )
    assert sorted(row.doc_id or 0 for row in rows) == [0, 1, 4, 6, 7, 8]
    assert_conflicting_columns_preserved(rows)


def test_deduplication_handles_empty_input():
    assert simhash.drop_near_duplicates(make_documents([])).isEmpty()
