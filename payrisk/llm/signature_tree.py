"""A signature tree for set-similarity self-joins using dual-tree traversal.

Each leaf stores one set's bitmap. Each internal node stores the bitwise OR of its descendants'
bitmaps and the range of their set sizes. For a pair of nodes, the overlap between their sets is
bounded by the number of common bits plus the tokens lost to bit collisions. If that bound is below
the required overlap for all sizes in their ranges, the pair and its descendants are pruned.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from payrisk.llm.arrays import group_indices

_MIXED = -1
_BITS_PER_TOKEN = 8
_WORD_BATCH_SIZE = 1 << 17


class SignatureTree:
    """An array-backed complete binary tree, where node `i` has children `2i` and `2i + 1`.

    Each set is a sorted array of distinct tokens. Pruning works best when similar sets are adjacent
    in the input. Two sets are linked if their Jaccard similarity is at least `percent` / 100.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self._sets, self._percent = sets, percent
        self._first_leaf = 1 << (len(sets) - 1).bit_length()
        self.compared = 0
        sizes = np.array([len(tokens) for tokens in sets])
        _, first_idx, token_ids, token_counts = np.unique(
            np.concatenate(sets), True, True, True
        )
        # Tokens unique to one set cannot contribute to an overlap. Shared tokens are assigned bits
        # in order of first occurrence, which keeps bit collisions within a set rare.
        is_shared = token_counts[token_ids] > 1
        is_first = is_shared & (first_idx[token_ids] == np.arange(len(token_ids)))
        bitmap_words = _BITS_PER_TOKEN * int(is_shared.sum()) // (64 * len(sets)) + 1
        bit_idx = np.cumsum(is_first)[first_idx[token_ids[is_shared]]] % (
            64 * bitmap_words
        )
        set_idx = group_indices(sizes)[is_shared]
        bits = np.zeros((len(sets), 64 * bitmap_words), bool)
        bits[set_idx, bit_idx] = True
        shared_counts = np.bincount(set_idx, minlength=len(sets))

        self._bitmaps = self._combined(
            np.packbits(bits, axis=1).view(np.uint64), np.bitwise_or
        )
        self._smallest = self._combined(sizes, np.minimum)
        self._largest = self._combined(sizes, np.maximum)
        self._most_shared = self._combined(shared_counts, np.maximum)
        self._most_lost = self._combined(shared_counts - bits.sum(axis=1), np.maximum)
        self._first_set = self._combined(np.arange(self._first_leaf), np.minimum)

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and intersection size of every linked pair of sets."""
        self._group = self._combined(np.arange(len(self._sets)), _common_or_mixed)
        for pairs in self._candidates():
            for left, right in pairs:
                if overlap := self._overlap_if_linked(left, right):
                    yield left, right, overlap

    def merge_groups(self, groups: np.ndarray) -> np.ndarray:
        """Merge linked groups and return the minimum group id in each set's connected component.

        Group ids must be non-negative. Node pairs entirely within one group are skipped, so large
        clusters of near-duplicates take roughly linear time.
        """
        groups = groups.copy()
        self._group = self._combined(groups, _common_or_mixed)
        for pairs in self._candidates():
            for left, right in pairs:
                if groups[left] != groups[right] and self._overlap_if_linked(
                    left, right
                ):
                    low, high = sorted((groups[left], groups[right]))
                    groups[groups == high] = low
            self._group = self._combined(groups, _common_or_mixed)
        return groups

    def _combined(self, leaves: np.ndarray, combine) -> np.ndarray:
        """Aggregate leaf values bottom-up into one value per node.

        Padding leaves repeat the last value, which does not affect their ancestors.
        """
        level = leaves[np.minimum(np.arange(self._first_leaf), len(leaves) - 1)]
        levels = [level]
        while len(level) > 1:
            level = combine(level[::2], level[1::2])
            levels.append(level)
        return np.concatenate([level, *reversed(levels)])

    def _candidates(self) -> Iterator[list[list[int]]]:
        """Yield candidate set pairs by depth-first traversal, batching same-level node pairs."""
        step = max(1, min(_WORD_BATCH_SIZE // self._bitmaps.shape[1], len(self._sets)))
        stack = [np.ones((2, 1), np.int64)]
        while stack:
            pairs = self._surviving(stack.pop())
            if not pairs.size:
                continue
            if pairs[0, 0] >= self._first_leaf:
                yield (pairs.T - self._first_leaf).tolist()
                continue
            children = (
                2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
            ).reshape(2, -1)
            children = children[
                :,
                (children[0] <= children[1])
                & (self._first_set[children[1]] < len(self._sets)),
            ]
            # Compare one set with all others first, to merge a cluster before its remaining pairs.
            children = children[:, np.argsort(children[0], kind="stable")]
            stack += [
                children[:, i : i + step]
                for i in reversed(range(0, children.shape[1], step))
            ]

    def _surviving(self, pairs: np.ndarray) -> np.ndarray:
        self.compared += pairs.shape[1]
        percent = self._percent
        min_sizes = self._smallest[pairs]
        group = self._group[pairs]
        min_overlap = np.maximum(
            -(-percent * min_sizes.sum(axis=0) // (100 + percent)),
            -(-percent * min_sizes.max(axis=0) // 100),
        )
        size_bound = np.minimum(self._largest[pairs], self._most_shared[pairs]).min(
            axis=0
        )
        is_candidate = (size_bound >= min_overlap) & (
            (group[0] != group[1]) | (group[0] == _MIXED)
        )
        pairs = pairs[:, is_candidate]
        min_overlap = min_overlap[is_candidate]
        common_bits = np.bitwise_count(
            self._bitmaps[pairs[0]] & self._bitmaps[pairs[1]]
        )
        bitmap_bound = common_bits.sum(axis=1, dtype=np.int64) + self._most_lost[
            pairs
        ].min(axis=0)
        return pairs[:, bitmap_bound >= min_overlap]

    def _overlap_if_linked(self, left: int, right: int) -> int:
        tokens = np.sort(np.concatenate([self._sets[left], self._sets[right]]))
        overlap = int(np.count_nonzero(tokens[1:] == tokens[:-1]))
        return (
            overlap if 100 * overlap >= self._percent * (len(tokens) - overlap) else 0
        )


def _common_or_mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left == right, left, _MIXED)
