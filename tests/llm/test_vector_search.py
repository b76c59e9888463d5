from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import run_sql
from tests.support import assert_rows_equal, assert_tables_equal
from wordtide.llm import queries, queries_sql
from wordtide.llm.segment_search import UNFILLED, VectorBlock, search, prune_candidates
from wordtide.llm.vector_search import quantise, top_inner_products


def brute_force_top_k(query_id, query, rows, k):
    scores = [
        (sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [
        (vec_id, score)
        for score, vec_id in sorted(scores, key=lambda row: (-row[0], row[1]))[:k]
    ]


@pytest.mark.parametrize(
    ("largest", "width"), [(1, 3), (40, 64), (10**5, 37), (10**9, 5)]
)
def test_block_search_matches_brute_force(largest, width):
    rng = np.random.default_rng(largest)
    block = VectorBlock(
        rng.permutation(400), rng.integers(-largest, largest + 1, (400, width))
    )
    query_block = VectorBlock(block.ids[:30], block.vectors[:30])
    rows = list(zip(block.ids.tolist(), block.vectors.tolist()))
    for query, indices, scores in zip(rows, *search(query_block, block, 7)):
        assert list(
            zip(block.ids[indices[indices != UNFILLED]], scores)
        ) == brute_force_top_k(*query, rows, 7)


def test_bounds_tighten_with_resolution_and_prune_smooth_vectors():
    random_walks = np.cumsum(
        np.random.default_rng(0).integers(-5, 6, (1000, 64)), axis=1
    )
    block = VectorBlock(np.arange(1000), random_walks)
    exact_scores = random_walks @ random_walks.T
    bounds = [
        *(statistics @ statistics.T for statistics in block.statistics),
        exact_scores,
    ]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    candidates, _ = prune_candidates(
        block, block, np.arange(1000), np.arange(1000), np.sort(exact_scores)[:, -10]
    )
    assert len(candidates) < 0.03 * exact_scores.size


def test_multi_block_search_matches_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    rows = [(n, rng.normal(size=6).tolist()) for n in range(60)] + [
        (n, [0.5] * 6) for n in range(60, 100)
    ]
    rows += [
        (100, None),
        (101, [nan] * 6),
        (102, [1.0, -inf]),
        (103, [None, 1.0]),
        (None, [1.0]),
    ]
    rows += [(110, []), (120, [9.0]), (121, [1e9, -1e9]), rows[1]]
    valid_rows = [
        (vec_id, [floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and isfinite(x) for x in vector)
    ]
    vectors_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    vectors_df = vectors_df.withColumns(
        {"score": F.lit("clash"), "row": F.lit("clash")}
    )
    for k in (5, 500):
        expected = [
            (query[0], rank, *neighbour)
            for query in valid_rows
            if query[0] % 10 == 0
            for rank, neighbour in enumerate(
                brute_force_top_k(*query, valid_rows, k), 1
            )
        ]
        assert_rows_equal(
            top_inner_products(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, block_values=20 * k
            ),
            expected,
        )
    assert_rows_equal(top_inner_products(vectors_df, vectors_df.limit(0)), [])
    assert_rows_equal(top_inner_products(vectors_df.limit(0), vectors_df), [])


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.nearest_vectors(spark, data_dir),
        run_sql(queries_sql.NEAREST_VECTORS, data_dir),
    )
