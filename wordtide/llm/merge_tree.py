"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal node holds the minimum
of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates three leaves
and propagates each change up to the root, so a piece of n bytes takes O(n log n) steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from wordtide.llm.batches import counts_to_offsets, concat_ranges

_REMOVED = -1
_MIN_VECTORIZED_PIECES = 16
_MAX_LEAVES_PER_BATCH = 1 << 17


class Merges:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._never = len(merges)
        order = np.argsort(left << 32 | right, kind="stable")
        self._pairs = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._never)

    def apply(
        self, lengths: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to pieces given as lengths and concatenated symbols, and return them in the same format."""
        symbols = symbols.astype(np.int64)
        offsets = counts_to_offsets(lengths)
        for width, piece_ids in _group_by_tree_width(lengths):
            positions = concat_ranges(offsets[piece_ids], lengths[piece_ids])
            mask = np.arange(width) < lengths[piece_ids, None]
            rows = np.full(mask.shape, _REMOVED)
            rows[mask] = symbols[positions]
            merge_fn = (
                self._merge_in_step
                if len(piece_ids) >= _MIN_VECTORIZED_PIECES or width <= 256
                else self._merge_in_turn
            )
            symbols[positions] = merge_fn(rows, self._trees(rows))[mask]
        keep_mask = symbols != _REMOVED
        return np.diff(counts_to_offsets(keep_mask)[offsets]), symbols[keep_mask]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row, with the root at index 1 and the children of ``i`` at ``2i`` and ``2i + 1``."""
        width = rows.shape[1]
        levels = [
            self._rank(rows, np.roll(rows, -1, axis=1)) * width + np.arange(width)
        ]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        return np.hstack([levels[-1], *reversed(levels)])

    def _merge_in_step(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Apply one merge to every unfinished piece per iteration, vectorizing across pieces."""
        n_pieces, width = rows.shape
        symbols = rows.ravel()
        nodes = trees.ravel()
        active = np.arange(n_pieces) * width
        next_pos, prev_pos = (
            np.tile(np.roll(np.arange(width), shift), n_pieces) for shift in (-1, 1)
        )
        while len(active := active[nodes[2 * active + 1] < self._never * width]):
            rank, left = np.divmod(nodes[2 * active + 1], width)
            before = prev_pos[active + left]
            right = next_pos[active + left]
            after = next_pos[active + right]
            symbols[active + left], symbols[active + right] = (
                self._merged[rank],
                _REMOVED,
            )
            next_pos[active + left], prev_pos[active + after] = after, left

            leaves = np.stack([before, left, right])
            tree_offsets = 2 * active
            ranks = self._rank(
                symbols[active + leaves],
                symbols[active + np.stack([left, after, after])],
            )
            node_ids = leaves + width
            nodes[tree_offsets + node_ids] = ranks * width + leaves
            for _ in range(width.bit_length() - 1):
                parent_values = np.minimum(
                    nodes[tree_offsets + node_ids], nodes[tree_offsets + (node_ids ^ 1)]
                )
                node_ids >>= 1
                nodes[tree_offsets + node_ids] = parent_values
        return symbols.reshape(n_pieces, width)

    def _merge_in_turn(self, rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Merge pieces sequentially on Python lists, which is ten times faster for a few very long pieces."""
        width, pieces = rows.shape[1], rows.tolist()
        ranks = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        merged = self._merged.tolist()
        for symbols, nodes in zip(pieces, map(memoryview, trees)):
            next_pos, prev_pos = (
                memoryview(np.roll(np.arange(width), shift)) for shift in (-1, 1)
            )
            while nodes[1] < self._never * width:
                rank, left = divmod(nodes[1], width)
                right = next_pos[left]
                symbols[left], symbols[right] = merged[rank], _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for leaf in (prev_pos[left], left, right):
                    node = leaf + width
                    value = (
                        ranks.get(
                            symbols[leaf] << 32 | symbols[next_pos[leaf]], self._never
                        )
                        * width
                        + leaf
                    )
                    while node and nodes[node] != value:
                        nodes[node] = value
                        value = min(value, nodes[node ^ 1])
                        node = node >> 1
        return np.array(pieces)


def _group_by_tree_width(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, piece_ids)`` batches of bounded size, skipping pieces with fewer than two symbols.

    A tree is strictly wider than its piece, so both ends of the piece are adjacent to an unused sentinel leaf.
    """
    widths = 1 << np.frexp(lengths)[1]
    for width in np.unique(widths[lengths > 1]).tolist():
        piece_ids, batch_size = np.flatnonzero(widths == width), max(
            _MAX_LEAVES_PER_BATCH // width, 1
        )
        yield from (
            (width, piece_ids[start : start + batch_size])
            for start in range(0, len(piece_ids), batch_size)
        )
