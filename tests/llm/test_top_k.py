import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, run_sql
from wickline.llm import queries, top_k
from wickline.llm.top_k import (
    QueryBatch,
    SortedLists,
    search_block,
    top_k_inner_products,
)


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


@pytest.mark.parametrize("largest", [1, 200, 10**6, 10**9])
def test_search_block_matches_brute_force(largest):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (300, 6))
    top_indices, _ = search_block(vectors[:40], vectors, 5)
    expected = np.argsort(-(vectors[:40] @ vectors.T), axis=1, kind="stable")[:, :5]
    assert (np.sort(top_indices) == np.sort(expected)).all()


def test_search_terminates_early_when_top_k_is_well_separated():
    vectors = np.random.default_rng(1).integers(0, 10, (1600, 8))
    vectors[[7, 70, 700]] = 100
    top_indices, depths = search_block(np.ones((1, 8), int), vectors, 3)
    assert sorted(top_indices[0]) == [7, 70, 700] and depths[0] == 100


def test_candidates_are_pruned_during_list_scan():
    vectors = np.random.default_rng(1).normal(0, 50, (4000, 8)).round()
    lists = SortedLists(vectors)
    batch = QueryBatch(
        np.arange(8), np.maximum(np.hstack([vectors, -vectors]), 0), lists, 5
    )
    candidate_counts = [len(batch.candidates)]
    for _, gains, slack in lists.read():
        if len(batch.queries):
            batch.advance(gains, slack)
            candidate_counts.append(len(batch.candidates))
    assert (
        candidate_counts == sorted(candidate_counts, reverse=True)
        and candidate_counts[-1] == 0
    )
    assert len(set(candidate_counts)) > 3 and candidate_counts[-2] < 100


def test_only_large_magnitude_vector_uses_object_dtype(monkeypatch):
    slow_path_pair_counts = []

    def search_block_spy(queries, vectors, k):
        if top_k._select_exact_dtype(queries, vectors) is object:
            slow_path_pair_counts.append(len(queries) * len(vectors))
        return search_block(queries, vectors, k)

    monkeypatch.setattr(top_k, "search_block", search_block_spy)
    values = np.random.default_rng(1).integers(1, 99, (2000, 4))
    values[1999, 0] = 10**16
    vectors_table = pa.table({"id": np.arange(2000), "vector": values.tolist()})
    result = top_k._search_tile(5, True, vectors_table[:40], vectors_table)
    assert (
        slow_path_pair_counts == [40] and result["vec_id"].to_pylist().count(1999) == 40
    )


def test_merged_tiles_match_exact_ranking(spark):
    values = np.random.default_rng(2).integers(-2, 3, (90, 4))
    values[::3] = values[0]
    vectors_df = make_vectors_df(spark, list(enumerate(values.astype(float).tolist())))
    expected = []
    for query_id, scores in enumerate((values @ values.T).tolist()):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        sorted(
            top_k_inner_products(
                vectors_df, vectors_df, scale=1, block_rows=40
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [1.0]),
        (3, []),
    ]
    valid_rows += [(8, [1e12]), (9, [1e30, 0.0])]
    invalid_vectors = [None, [1.0, None], [float("nan"), 0.0], [float("-inf"), 0.0]]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "score", "rank"], lit("mine"))
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df
    )
    expected = [(9, 2**63 - 1), (8, 65536 * 10**12), (2, 65536), (1, 32512), (3, 0)]
    assert sorted(result_df.collect()) == [
        (0, rank, *row) for rank, row in enumerate(expected, 1)
    ]


def test_handles_empty_inputs(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert top_k_inner_products(non_empty_df, empty_df).collect() == []
    assert top_k_inner_products(empty_df, non_empty_df).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.NEAREST_VECTORS_SQL, sample_dir)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
