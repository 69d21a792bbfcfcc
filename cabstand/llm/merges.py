"""Apply byte-pair merges using a segment tree over the ranks of adjacent pairs.

Each piece of text has a tree with one leaf per symbol. A leaf packs the rank of the pair starting at
that symbol together with its position, and an internal node holds the minimum of its children. The
root therefore identifies the lowest-ranked pair, with ties going to the leftmost. Each merge updates
three leaves, and each update propagates to the root in logarithmic time, so a piece of ``n`` symbols
takes ``O(n log n)`` time.

Trees of equal size are batched as rows of one array and merged with vectorized operations. Very long
pieces are too rare to benefit from batching, so they run the same algorithm on a Python list.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

from cabstand.llm.ragged import lengths_to_offsets

_NO_SYMBOL = -1
_LOW_32_BITS_MASK = (1 << 32) - 1
_NO_PAIR = np.iinfo(np.int64).max
# Maximum leaves per batch and maximum tree depth for vectorized merging.
_LEAVES_AT_ONCE, _DEEPEST_IN_STEP = 1 << 16, 8


class MergeTable:
    """BPE merge rules, given as rows of (left, right, merged) token ids in ascending rank order."""

    def __init__(self, rows: np.ndarray) -> None:
        pairs = pd.Index(rows[:, 0] << 32 | rows[:, 1])
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self.pairs = pairs[is_last_occurrence]
        self.merged = rows[is_last_occurrence, 2]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece until no rule applies. Return the tokens and their new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for piece in np.flatnonzero(depths > _DEEPEST_IN_STEP):
            piece_symbols = symbols[offsets[piece] : offsets[piece + 1]]
            piece_symbols[:] = self._merge_alone(piece_symbols.tolist())
        for depth in range(1, _DEEPEST_IN_STEP + 1):
            pieces = np.flatnonzero(depths == depth)
            batch_size = _LEAVES_AT_ONCE >> depth
            for start in range(0, len(pieces), batch_size):
                batch = pieces[start : start + batch_size, None]
                mask = np.arange(1 << depth) < lengths[batch]
                positions = (offsets[batch] + np.arange(1 << depth))[mask]
                leaves = np.full(mask.shape, _NO_SYMBOL)
                leaves[mask] = symbols[positions]
                symbols[positions] = self._merge_rows(leaves, depth)[mask]
        has_symbol = symbols != _NO_SYMBOL
        return symbols[has_symbol], lengths_to_offsets(has_symbol)[offsets]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_alone(self, piece: list[int]) -> list[int]:
        """Merge one piece. Each merged token replaces its left symbol; the right becomes ``_NO_SYMBOL``."""
        size = len(piece)
        symbols = [*piece, _NO_SYMBOL]
        ranks = self._ranks
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        tree = [_NO_PAIR] * (2 * size)

        def update_leaf(pos: int) -> None:
            rank = ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            node = size + pos
            value = _NO_PAIR if rank is None else rank << 32 | pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] != _NO_PAIR:
            left = tree[1] & _LOW_32_BITS_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.merged[tree[1] >> 32]), _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, prev_pos[left]):
                if pos >= 0:
                    update_leaf(pos)
        return symbols[:-1]

    def _merge_rows(self, leaves: np.ndarray, depth: int) -> np.ndarray:
        """Merge one piece per row. This is the vectorized equivalent of :meth:`_merge_alone`."""
        # Each row has its root at 1, the children of node i at 2i and 2i + 1, and its leaves in the second
        # half. Symbols and linked-list pointers use their leaf's index, with empty slots separating rows.
        n_rows, width = leaves.shape
        size = 2 * n_rows * width
        column_mask = 2 * width - 1
        symbols = np.append(
            np.hstack([np.full_like(leaves, _NO_SYMBOL), leaves]), _NO_SYMBOL
        )
        prev_pos = np.arange(-1, size)
        next_pos = np.arange(1, size + 2)

        def compute_leaf_values(positions: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            return np.where(ranks < 0, _NO_PAIR, ranks << 32 | positions)

        tree = np.full(size, _NO_PAIR)
        occupied = np.flatnonzero(symbols != _NO_SYMBOL)
        tree[occupied] = compute_leaf_values(occupied)
        tree_rows = tree.reshape(n_rows, -1)
        for level in reversed(range(depth)):
            children = tree_rows[:, 2 << level : 4 << level]
            tree_rows[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        roots = np.arange(1, size, 2 * width)
        while len(roots := roots[tree[roots] != _NO_PAIR]):
            best_pairs = tree[roots]
            left = best_pairs & _LOW_32_BITS_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = self.merged[best_pairs >> 32], _NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            previous = prev_pos[left]
            stale_leaves = np.concatenate(
                [left, previous[symbols[previous] != _NO_SYMBOL]]
            )
            tree[stale_leaves], tree[right] = (
                compute_leaf_values(stale_leaves),
                _NO_PAIR,
            )
            nodes = np.concatenate([stale_leaves, right])
            row_starts = nodes & ~column_mask
            for _ in range(depth):
                min_values = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes = (nodes + row_starts) >> 1
                tree[nodes] = min_values
        return symbols[:-1].reshape(n_rows, -1)[:, width:]
