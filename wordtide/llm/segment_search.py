"""Exact top-k inner product search of a query block against a vector block, pruned by segment statistics.

Split two vectors into the same segments. On a segment of length l, their squared distance is at least
``l * ((mean - mean')**2 + (std - std')**2)`` (Hwang et al., "A Fast Nearest Neighbor Search Algorithm by
Nonlinear Embedding", 2012). Scaled by sqrt(l), the statistics preserve a vector's norm, so this lower bound on the
distance makes their inner product an upper bound on that of the vectors. Shorter segments give tighter bounds.
"""

import numpy as np

SEGMENT_LENGTHS = (32, 8, 2)
UNFILLED = -1

_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 2048
_MAX_VALUES_PER_BATCH = 1 << 17
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


class VectorBlock:
    """Integer vectors sorted by id, with their segment statistics from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        padded = np.pad(
            self.vectors, ((0, 0), (0, -vectors.shape[1] % SEGMENT_LENGTHS[0]))
        ).astype(np.float64)
        self.norms = np.linalg.norm(padded, axis=1)
        self.statistics = []
        for length in SEGMENT_LENGTHS:
            segments = padded.reshape(len(ids), padded.shape[1] // length, length)
            self.statistics.append(
                np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
            )


def search(
    queries: VectorBlock, block: VectorBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block indices of each query's top-k vectors, padded with ``UNFILLED``, and their scores."""
    indices = np.full((len(queries.ids), k), UNFILLED)
    scores = np.full((len(queries.ids), k), _LOWEST)
    score_bound = (
        1.01 * max(queries.norms.max(initial=1), 1) * max(block.norms.max(initial=1), 1)
    )
    exact_dtype = (
        np.float32
        if score_bound < 2**24
        else np.int64 if score_bound < 2**63 else object
    )
    left = queries.vectors.astype(exact_dtype)
    right = block.vectors.astype(exact_dtype)

    for query_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        rows = np.arange(
            query_start, min(query_start + _QUERY_BATCH_SIZE, len(queries.ids))
        )
        start = 0
        while start < len(block.ids):
            # Start with small batches to raise the pruning threshold before most vectors are checked.
            stop = min(start + min(start + k, _VECTOR_BATCH_SIZE), len(block.ids))
            query_idx, vector_idx = prune_candidates(
                queries, block, rows, np.arange(start, stop), scores[:, -1]
            )
            products = _inner_products(left, right, query_idx, vector_idx)
            is_better = (products > scores[query_idx, -1]) & (
                queries.ids[query_idx] != block.ids[vector_idx]
            )
            _update_top_k(
                indices,
                scores,
                query_idx[is_better],
                vector_idx[is_better],
                products[is_better],
            )
            start = stop
    return indices, scores


def prune_candidates(
    queries: VectorBlock,
    block: VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    kth_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs whose upper bound exceeds the k-th best score at every segment length.

    Ties are pruned too, because ids increase from batch to batch and the lower id wins a tie.
    """
    tolerance = 1e-12 * queries.norms * block.norms[columns].max()
    thresholds = np.where(kth_scores == _LOWEST, -np.inf, kth_scores + 0.5 - tolerance)
    mask = True
    for query_stats, block_stats in zip(queries.statistics, block.statistics):
        mask = mask & (
            query_stats[rows] @ block_stats[columns].T > thresholds[rows, None]
        )
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        mask = mask[row_mask].compress(column_mask, axis=1)
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), np.int64)
    batch_size = _MAX_VALUES_PER_BATCH // max(left.shape[1], 1) + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        exact_products = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
        products[batch] = (
            exact_products.clip(-_HIGHEST, _HIGHEST)
            if exact_products.dtype == object
            else exact_products
        )
    return products


def _update_top_k(
    indices: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    products: np.ndarray,
) -> None:
    k = indices.shape[1]
    updated_rows = np.unique(rows)
    rows = np.append(updated_rows.repeat(k), rows)
    columns = np.append(indices[updated_rows], columns)
    products = np.append(scores[updated_rows], products)
    order = np.lexsort((columns, ~products, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    indices[updated_rows], scores[updated_rows] = columns[top_k], products[top_k]
