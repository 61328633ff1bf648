"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are compared as word shingles, ignoring case and punctuation, with each shingle weighted by
the total length of its words. Every document window gets a 64-bit SimHash. Multi-index hashing
over fingerprint blocks retrieves all items of that size within a Hamming radius, and candidates
are verified by exact weighted Jaccard similarity. A window is pruned before fingerprinting only if
it would provably fail verification, because too little of its weight occurs in items of its size.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from payrisk.llm.arrays import (
    InvertedIndex,
    SortedHashIndex,
    mix64,
    group_indices,
    concat_ranges,
    prefix_sums,
)
from payrisk.llm.frames import wrap_rows, identity, unwrap_rows, with_offsets
from payrisk.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    blank_non_ascii_punctuation,
    fold_case,
    text_chunks,
)

_BLOCKS = 8
_WINDOW_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 19
_PROBE_BATCH_SIZE = 1 << 18
_ITEM_BATCH_SIZE = 256
_ITEM_OVERHEAD = 400
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH_SCHEMA = (
    "item_id long, similarity double, distance int, first_word long, n_words long"
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and the size in bytes of each broadcast benchmark part.

    A larger benchmark is searched in parts, with one corpus scan per part. Fingerprints at a
    similarity of 0.25 differ in about 24 bits (standard deviation 3.9), so `radius` is set well
    above that. A window reaches that similarity with about 40% of an item's shingles.
    """

    shingle_words: int = 3
    radius: int = 35
    min_similarity: float = 0.25
    part_bytes: int = 8 << 20


def _covered_positions(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions covered by any window, and each window's start and end in that array."""
    edges, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    is_covered = (
        np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(starts))))[:-1] > 0
    )
    lengths = np.diff(edges) * is_covered
    return concat_ranges(edges[:-1], lengths), *prefix_sums(lengths)[inverse].reshape(
        2, -1
    )


def _hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with an integer tag, such as its item index."""
    return hashes ^ mix64(tags.astype(np.uint64))


class WeightedShingles(NamedTuple):
    """Concatenated shingles of several texts. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "WeightedShingles":
        words = Words.of(blank_non_ascii_punctuation(fold_case(texts)), LETTER_OR_DIGIT)
        hashes, counts = words.shingles(width)
        cum_lengths = prefix_sums(words.ends - words.starts)
        starts = concat_ranges(words.bounds[:-1], counts)
        return cls(
            hashes,
            cum_lengths[starts + width] - cum_lengths[starts],
            prefix_sums(counts),
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of the covered shingles' bit votes."""
        covered, start_idx, end_idx = _covered_positions(starts, ends)
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[covered, None].astype(np.int32),
            0,
            out=votes[1:],
        )
        return np.packbits(votes[end_idx] > votes[start_idx]).view(np.uint64)

    def weights_in(
        self,
        index: SortedHashIndex,
        starts: np.ndarray,
        ends: np.ndarray,
        tags: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of each window's shingles found in `index` under that window's tag."""
        if not len(starts):
            return np.zeros(0, np.int64)
        stride = len(self.hashes)
        covered, start_idx, end_idx = _covered_positions(
            tags * stride + starts, tags * stride + ends
        )
        tags, positions = np.divmod(covered, stride)
        is_known = index.find(_hash_with_tags(self.hashes[positions], tags)) >= 0
        cum_weights = prefix_sums(self.weights[positions] * is_known)
        return cum_weights[end_idx] - cum_weights[start_idx]

    def bag(self, start: int, end: int) -> Counter:
        """Return the multiset of (shingle hash, weight) pairs in a window."""
        return Counter(
            zip(self.hashes[start:end].tolist(), self.weights[start:end].tolist())
        )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weight of two multisets' intersection divided by the weight of their union."""
    intersection, left_weight, right_weight = (
        sum(weight * count for (_, weight), count in bag.items())
        for bag in (left & right, left, right)
    )
    return intersection / (left_weight + right_weight - intersection)


class HammingIndex:
    """Finds all fingerprints of the same class within `radius` bits (Norouzi et al., 2012).

    Two such fingerprints differ by at most `radius // 8` bits in one of their eight blocks, so
    each block is probed with every value within that Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray, classes: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.arange(256, dtype=np.uint64)
        self._flips = masks[np.bitwise_count(masks) <= radius // _BLOCKS]
        self._keys_each = _BLOCKS * len(self._flips)
        self._postings = InvertedIndex(self._keys(fingerprints, classes))

    @staticmethod
    def _keys(fingerprints: np.ndarray, classes: np.ndarray) -> np.ndarray:
        table_ids = (classes[:, None] * _BLOCKS + np.arange(_BLOCKS)).astype(np.uint64)
        return table_ids.ravel() << 8 | fingerprints.view(np.uint8)

    def near(
        self, fingerprints: np.ndarray, classes: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (query position, index position, distance) for each match within the radius."""
        matches = set()
        step = _PROBE_BATCH_SIZE // self._keys_each
        for start in range(0, len(fingerprints), step):
            keys = self._keys(
                fingerprints[start : start + step], classes[start : start + step]
            )
            query_idx, entry_idx = self._postings.matches(
                (keys[:, None] ^ self._flips).ravel()
            )
            query_idx = start + query_idx // self._keys_each
            entry_idx = entry_idx // _BLOCKS
            distances = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[entry_idx]
            )
            triples = np.stack([query_idx, entry_idx, distances])[
                :, distances <= self._radius
            ]
            matches.update(zip(*triples.tolist()))
        return matches


class BenchmarkIndex:
    """Search index over the fingerprints and shingles of one benchmark part."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self._settings = settings
        self._items = WeightedShingles.of(
            items["text"].combine_chunks(), settings.shingle_words
        )
        valid_idx = np.flatnonzero(np.diff(self._items.bounds))
        self._ids = items["item_id"].take(valid_idx).to_pylist()
        if not self._ids:
            return
        self._starts, self._ends = (
            self._items.bounds[valid_idx],
            self._items.bounds[valid_idx + 1],
        )
        self._sizes, classes = np.unique(self._ends - self._starts, return_inverse=True)
        self._lightest = np.full(len(self._sizes), np.inf)
        self._weights = np.add.reduceat(self._items.weights, self._starts)
        np.minimum.at(self._lightest, classes, self._weights)
        self._known = SortedHashIndex(np.unique(self._items.hashes))
        item_idx = group_indices(self._ends - self._starts)
        self._by_item = SortedHashIndex(
            np.unique(_hash_with_tags(self._items.hashes, item_idx))
        )
        self._by_size = SortedHashIndex(
            np.unique(_hash_with_tags(self._items.hashes, classes[item_idx]))
        )
        fingerprints = [
            self._items.fingerprints(self._starts[batch], self._ends[batch])
            for batch in np.array_split(
                np.arange(len(valid_idx)), len(valid_idx) // _ITEM_BATCH_SIZE + 1
            )
        ]
        self._index = HammingIndex(
            np.concatenate(fingerprints), classes, settings.radius
        )

    def search(self, texts: pa.Array) -> list[tuple]:
        """Return (text index, *match fields) for the best window of each matching text and item."""
        if not self._ids:
            return []
        width = self._settings.shingle_words
        shingles = WeightedShingles.of(texts, width)
        text_idx = group_indices(np.diff(shingles.bounds))
        cum_weights = prefix_sums(shingles.weights)
        best = {}
        min_score = (self._settings.min_similarity, -np.inf)
        for starts, ends, classes in self._windows(
            shingles, cum_weights, shingles.bounds[text_idx + 1]
        ):
            candidates = self._index.near(shingles.fingerprints(starts, ends), classes)
            windows, items, distances = (
                np.array(list(candidates), np.int64).reshape(-1, 3).T
            )
            starts = starts[windows]
            ends = ends[windows]
            weights = self._weights[items]
            item_overlap = shingles.weights_in(self._by_item, starts, ends, items)
            max_overlap = np.minimum(item_overlap, weights)
            upper_bounds = max_overlap / (
                cum_weights[ends] - cum_weights[starts] + weights - max_overlap
            )
            # Check the highest upper bound first, so that overlapping windows can be pruned.
            for i in np.lexsort((starts, -upper_bounds)):
                start, end, item, text = (
                    starts[i],
                    ends[i],
                    items[i],
                    text_idx[starts[i]],
                )
                best_score = best.get((text, item), min_score)[:2]
                if (upper_bounds[i], -start) > best_score:
                    item_bag = self._items.bag(self._starts[item], self._ends[item])
                    similarity = weighted_jaccard(shingles.bag(start, end), item_bag)
                    if similarity and (similarity, -start) > best_score:
                        word_span = (
                            start - shingles.bounds[text],
                            end - start + width - 1,
                        )
                        best[text, item] = (
                            similarity,
                            -start,
                            distances[i],
                            *word_span,
                        )
        return [
            (text, self._ids[item], similarity, *window)
            for (text, item), (similarity, _, *window) in best.items()
        ]

    def _windows(
        self, shingles: WeightedShingles, cum_weights: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of starts, ends and size classes for windows that could match an item.

        `cum_weights` is the total weight before each shingle, and `text_ends` the end of its text.
        """
        cum_known = prefix_sums(
            shingles.weights * (self._known.find(shingles.hashes) >= 0)
        )
        threshold = self._settings.min_similarity - 1e-9
        max_ends = np.minimum(np.arange(len(text_ends)) + self._sizes[-1], text_ends)
        candidates = np.flatnonzero(
            cum_known[max_ends] - cum_known[:-1] >= threshold * self._lightest.min()
        )
        starts_per_batch = max(1, _WINDOW_BATCH_SIZE // len(self._sizes))
        windows_per_batch = max(1, _PAIR_BATCH_SIZE // len(self._ids))
        for offset in range(0, len(candidates), starts_per_batch):
            starts = candidates[offset : offset + starts_per_batch, None]
            ends = np.minimum(starts + self._sizes, text_ends[starts])
            min_union = np.maximum(
                cum_weights[ends] - cum_weights[starts], self._lightest
            )
            rows, classes = np.nonzero(
                cum_known[ends] - cum_known[starts] >= threshold * min_union
            )
            starts = starts[rows, 0]
            ends = ends[rows, classes]
            min_union = min_union[rows, classes]
            class_overlap = shingles.weights_in(self._by_size, starts, ends, classes)
            eligible = np.flatnonzero(class_overlap >= threshold * min_union)
            for i in range(0, len(eligible), windows_per_batch):
                batch = eligible[i : i + windows_per_batch]
                yield starts[batch], ends[batch], classes[batch]


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a `leaks` column with the best window for each benchmark item found in the document.

    Each leak has the `item_id`, the `similarity`, the Hamming `distance`, and the window's
    `first_word` and `n_words`; ties go to the earliest window. Windows are truncated at the end of
    the text. Null texts, and texts or items shorter than a shingle, match nothing. All rows are
    preserved, and duplicate rows get the same leaks. An existing `leaks` column is replaced.
    """
    texts = documents.select(identity().alias("identity"), "text")
    match_dfs = (
        _find_benchmark_matches(texts, BenchmarkIndex(part, settings))
        for part in _parts(benchmark, settings)
    )
    leaks = sort_array(collect_set(struct(*_MATCH_ARROW_SCHEMA.names))).alias("leaks")
    leaks_df = reduce(DataFrame.unionByName, match_dfs).groupBy("identity").agg(leaks)
    flagged_df = wrap_rows(documents, identity=identity()).join(
        leaks_df, "identity", "left"
    )
    return unwrap_rows(
        flagged_df.withColumn("leaks", coalesce("leaks", array())), "leaks"
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the documents in which `flag_leaks` finds a leak, leaving the columns unchanged."""
    wrapped_df = wrap_rows(documents, doc_id=col("doc_id"), text=col("text"))
    return unwrap_rows(
        flag_leaks(wrapped_df, benchmark, settings).filter(size("leaks") == 0)
    )


def _parts(benchmark: DataFrame, settings: LeakSettings) -> Iterator[pa.Table]:
    """Yield the deduplicated items in tables that exceed `part_bytes` by at most one item."""
    items = benchmark.select("item_id", "text").filter(isnotnull("text")).distinct()
    item_bytes = octet_length("text") + _ITEM_OVERHEAD
    total_bytes = items.select(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= settings.part_bytes:
        yield items.toArrow()
        return
    hashed_df = items.withColumns({"all": lit(0), "draw": xxhash64("item_id", "text")})
    offsets_df = with_offsets(
        hashed_df, "offset", "all", shiftright("draw", 54), ["draw"], item_bytes
    )
    for start in range(0, total_bytes, settings.part_bytes):
        yield offsets_df.filter(
            col("offset").between(start, start + settings.part_bytes - 1)
        ).toArrow()


def _find_benchmark_matches(texts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            if results := index.search(chunk["text"]):
                row_idx, *fields = zip(*results)
                matches = pa.record_batch(fields, schema=_MATCH_ARROW_SCHEMA)
                yield matches.add_column(0, "identity", chunk["identity"].take(row_idx))

    key_type = texts.schema["identity"].dataType.simpleString()
    return texts.mapInArrow(search_partition, f"identity {key_type}, {_MATCH_SCHEMA}")
