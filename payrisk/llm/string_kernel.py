"""The gap-weighted subsequence kernel of Lodhi et al. (2002), between words and landmarks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    InvertedIndex,
    mix64,
    group_indices,
    run_starts,
    slices_by_weight,
)

_CHAR_BATCH_SIZE = 1 << 12
_FEATURE_BITS, _SPAN_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their subsequences of `length` characters, including boundary markers.

    Each skipped character multiplies an occurrence's weight by `decay`, so an insertion weakens a
    match without eliminating it. An occurrence spans at most `max_span` characters, which keeps the
    cost linear in word length. The cosine similarity is raised to `power` so that many weak
    similarities between unrelated words do not accumulate.
    """

    length: int = 4
    decay: float = 0.8
    max_span: int = 7
    power: int = 3

    def vectors(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors for up to 65,536 words as (word, feature, value) arrays."""
        text = "".join(f"\x02{word}\x03" for word in words)
        char_hashes = mix64(
            np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        )
        word_idx = group_indices([len(word) + 2 for word in words]).view(np.uint64)
        occurrences = []
        for offsets in combinations(
            range(1, min(self.max_span, len(text))), self.length - 1
        ):
            n_starts = len(text) - offsets[-1]
            feature = char_hashes[:n_starts] * GOLDEN_RATIO_64
            for offset in offsets:
                feature = (
                    feature + char_hashes[offset : n_starts + offset]
                ) * GOLDEN_RATIO_64
            keys = word_idx[:n_starts] << _FEATURE_BITS | feature >> (
                64 - _FEATURE_BITS
            )
            is_same_word = word_idx[:n_starts] == word_idx[offsets[-1] :]
            occurrences.append(keys[is_same_word] << _SPAN_BITS | offsets[-1])
        packed = np.sort(np.concatenate([np.zeros(0, np.uint64), *occurrences]))
        starts = run_starts(packed >> _SPAN_BITS)
        span_weights = self.decay ** np.arange(2**_SPAN_BITS)
        values = np.add.reduceat(
            span_weights[(packed % 2**_SPAN_BITS).view(np.int64)], starts
        )
        keys = packed[starts] >> _SPAN_BITS
        word = (keys >> _FEATURE_BITS).view(np.int64)
        norms = np.sqrt(np.bincount(word, values**2))
        return word, keys & (2**_FEATURE_BITS - 1), values / norms[word]


class Landmarks:
    """Reference words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        self._landmark, features, self._values = kernel.vectors(self.words)
        self._features = InvertedIndex(features)

    def compare(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks, in consecutive row blocks."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        for batch in slices_by_weight(sizes, _CHAR_BATCH_SIZE):
            word_idx, features, values = self.kernel.vectors(words[batch])
            query_idx, match_idx = self._features.matches(features)
            shape = (batch.stop - batch.start, len(self.words))
            flat_idx = word_idx[query_idx] * shape[1] + self._landmark[match_idx]
            cosines = np.bincount(
                flat_idx,
                values[query_idx] * self._values[match_idx],
                shape[0] * shape[1],
            )
            kernel_values = cosines = cosines.astype(np.float32).reshape(shape)
            for _ in range(self.kernel.power - 1):
                kernel_values = kernel_values * cosines
            yield kernel_values

    def matrix(self, words: Sequence[str], dtype: type = float) -> np.ndarray:
        """Return the full kernel matrix between `words` and the landmarks."""
        matrix = np.empty((len(words), len(self.words)), dtype)
        offset = 0
        for block in self.compare(words):
            matrix[offset : offset + len(block)] = block
            offset += len(block)
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the map from kernel values to Nyström features (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix(self.words))
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
