import random
from itertools import product

import numpy as np
import pytest

from citeloom.llm import queries, simhash
from citeloom.operators.components import connected_components
from citeloom.workspace import Scratch
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    make_documents_df,
    write_tables,
)
from tests.support import assert_same_rows


def test_groups_match_brute_force_on_edge_cases(spark, tmp_path):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    groups_df = queries.simhash_groups(spark, write_tables(tmp_path, documents))
    assert_same_rows(groups_df, list(brute_force.simhash_groups(documents)))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = [*EDGE_CASE_DOCUMENTS, *NULL_AND_DUPLICATE_ID_ROWS]
    representatives = {
        row[:2] for row in brute_force.simhash_groups(documents) if row[0] == row[2]
    }
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, documents, clashing=True)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        [
            (row.doc_id, f"{brute_force.simhash(row.text):016x}")
            for row in deduplicated_df.collect()
        ],
        list(representatives),
    )


@pytest.mark.parametrize(
    ("distance", "crowd", "parts"), [(2, 10_000, 3), (2, 4, 2), (3, 4, None)]
)
def test_fingerprint_edges_connect_dense_clusters_and_chains(
    spark, distance, crowd, parts
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        values.append(
            rng.choice([values[0], values[-1], rng.choice(values)]) ^ flip_mask
        )
    values = {value - 2**63 for value in values}
    with Scratch(spark, "test") as scratch:
        fingerprints_df = scratch.store(
            spark.createDataFrame([(value,) for value in values], "fingerprint long")
        )
        components_df = connected_components(
            simhash.find_fingerprint_edges(
                fingerprints_df, scratch, distance, crowd, parts
            ),
            scratch,
        )
        groups = brute_force.hamming_components(values, distance)
        assert_same_rows(
            components_df,
            [
                (value, min(group))
                for value, group in groups.items()
                if value != min(group)
            ],
        )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 5, 200)) ** 3, axis=1
    )
    thresholds = simhash.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and thresholds.min() == -1
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query, query_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(3), allocation, query].sum() for allocation in valid_allocations
        )
        assert costs[range(3), query_thresholds + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, [30, 63]] = bits[:, [2]]
    groups = simhash.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({2, 30, 63} <= set(group) for group in groups)


def test_larger_corpora_use_fewer_bit_partitions():
    assert [simhash.partition_count(count, 2) for count in (10**6, 10**10)] == [3, 2]


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
