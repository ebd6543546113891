"""Tests SimHash fingerprints, near-duplicate edges and connected components against reference implementations."""

import itertools
import random

import pytest
import xxhash

from swipewatch.llm import jobs, simhash
from swipewatch.llm.components import connected_components
from tests.llm import support
from tests.llm.support import (
    random_text,
    make_corpus,
    read_sample_rows,
    table,
    sort_for_comparison,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def pairs_within_hamming_distance(values, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(documents) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    distinct = {value for _, value in fingerprints}
    roots = reference_connected_components(
        distinct, pairs_within_hamming_distance(distinct, 3)
    )

    def get_component_id(value: int) -> int | None:
        return min(
            (
                other_id
                for other_id, other_value in fingerprints
                if roots[other_value] == roots[value] and other_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]


def edge_case_documents() -> list[tuple]:
    rng = random.Random(8)
    original = random_text(rng, 900)
    near_duplicates = [f"{original} {random_text(rng, 12)}" for _ in range(20)]
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one",
        "Émile a",
        "émile a",
        "a\xa0b c",
        "a b c d",
        random_text(rng, 70_000),
    ]
    texts += [original.upper().replace(" ", "\r\n"), *[original] * 20, *near_duplicates]
    return [
        *enumerate(texts),
        (3, "One"),
        (3, "another text under one id"),
        (None, original),
        (None, "alone here"),
    ]


def test_edge_case_groups_match_all_pairs_comparison(cramped):
    actual = simhash.group_near_duplicates(
        with_clashing_columns(make_corpus(cramped, edge_case_documents()))
    ).collect()
    assert sort_for_comparison(actual) == sort_for_comparison(
        expected_groups(edge_case_documents())
    )
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 1


def test_job_groups_sample_documents(spark, small_dir):
    expected = expected_groups(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sort_for_comparison(
        jobs.near_copy_groups(spark, small_dir).collect()
    ) == sort_for_comparison(expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A b  c"),
        (2, "A b  c"),
        (None, "a b c"),
        (None, "x y"),
        (9, None),
        (7, ""),
    ]
    actual = simhash.drop_near_duplicates(
        with_clashing_columns(make_corpus(spark, rows))
    ).collect()
    assert sort_for_comparison(row[:2] for row in actual) == sort_for_comparison(
        [(2, "A b  c"), (None, "x y"), (7, "")]
    )
    assert support.preserves_colliding_columns(actual)


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "max_distance, block_size", [(3, 1024), (3, 8), (1, 8), (7, 50)]
)
def test_spanning_edges_preserve_components_for_any_bit_positions_and_block_size(
    spark, max_distance, block_size
):
    rng, values = random.Random(9), set()
    for distance in (max_distance, max_distance + 1):
        for positions in itertools.combinations(range(8), distance):
            base = rng.getrandbits(64)
            values |= {
                base,
                base
                ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
            }
    cluster_base = rng.getrandbits(64)
    values |= {
        cluster_base ^ sum(1 << bit for bit in rng.sample(range(24), rng.randrange(7)))
        for _ in range(150)
    }
    values = {value - 2**63 for value in values}

    fingerprints = table(spark, [(value,) for value in values], fingerprint="int64")
    edges = simhash.find_spanning_edges(
        fingerprints, max_distance, block_size
    ).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, pairs_within_hamming_distance(values, max_distance)
    )


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(10).sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(100, 300)],
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    actual = connected_components(table(spark, edges, a="int64", b="int64")).collect()
    roots = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert sort_for_comparison(actual) == sort_for_comparison(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
