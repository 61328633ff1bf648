"""Test leak detection against a brute-force comparison of every window with every benchmark item."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payrisk.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    LeakSettings,
    WeightedShingles,
    drop_leaks,
    flag_leaks,
    weighted_jaccard,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [generate_text(f"item {n}", 12 + 5 * n, 10**5) for n in range(8)]


def benchmark(spark, texts=BENCHMARK_ITEMS):
    edge_cases = [(50, None), (51, ""), (52, "ke li"), (0, texts[0])] if texts else []
    return spark.createDataFrame(
        [*enumerate(texts), *edge_cases], "item_id long, text string"
    )


@pytest.mark.parametrize("radius", [0, 7, 15, 20, 23, 31])
def test_hamming_index_returns_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(400)
    ]
    probes = [indexed[n % 40] ^ mask for n, mask in enumerate(masks)]
    index = HammingIndex(np.array(indexed, np.uint64), np.arange(40) % 3, radius)
    assert index.near(np.array(probes, np.uint64), np.arange(400) % 3) == {
        (i, j, (x ^ y).bit_count())
        for i, x in enumerate(probes)
        for j, y in enumerate(indexed)
        if (x ^ y).bit_count() <= radius and i % 3 == j % 3
    }


def test_weighted_jaccard_uses_shingle_weights_and_counts():
    left = Counter({("a", 2): 2, ("b", 5): 1})
    right = Counter({("a", 2): 1, ("c", 1): 1})
    assert weighted_jaccard(left, right) == 2 / 10


def test_search_matches_brute_force():
    settings = LeakSettings()
    texts = [
        f"{generate_text(n, n % 20)} {replace_random_words(BENCHMARK_ITEMS[n % 8], n, n % 5)} {generate_text(-n, n % 3 * 9)}"
        for n in range(40)
    ] + [
        BENCHMARK_ITEMS[7][:-30],
        BENCHMARK_ITEMS[1] + " " + BENCHMARK_ITEMS[2],
        generate_text("clean", 99),
    ]

    def compute_simhash(shingles, window):
        bits = np.unpackbits(shingles.hashes[window].view(np.uint8)).reshape(-1, 64)
        return shingles.weights[window] @ (2 * bits.astype(int) - 1) > 0

    expected = {}
    for doc_id, doc in enumerate(WeightedShingles.of(pa.array([x]), 3) for x in texts):
        for item_id, item in enumerate(
            WeightedShingles.of(pa.array([x]), 3) for x in BENCHMARK_ITEMS
        ):
            size = len(item.hashes)
            for pos in range(len(doc.hashes)):
                diff_bits = compute_simhash(
                    doc, slice(pos, pos + size)
                ) ^ compute_simhash(item, slice(size))
                similarity = weighted_jaccard(
                    doc.bag(pos, pos + size), item.bag(0, size)
                )
                if (
                    diff_bits.sum() <= settings.radius
                    and similarity >= settings.min_similarity
                ):
                    expected[doc_id, item_id] = max(
                        similarity, expected.get((doc_id, item_id), 0)
                    )
    index = BenchmarkIndex(
        pa.table({"item_id": range(8), "text": BENCHMARK_ITEMS}), settings
    )
    assert {match[:2]: match[2] for match in index.search(pa.array(texts))} == expected
    assert sum(similarity < 1 for similarity in expected.values()) > 10


@pytest.mark.parametrize("part_bytes", [1 << 20, 700], ids=["whole", "in parts"])
def test_leak_detection_ignores_case_and_punctuation(spark, part_bytes):
    rows = [
        (1, f"{generate_text('long', 40_000)} {BENCHMARK_ITEMS[0]}"),
        (
            2,
            "“"
            + BENCHMARK_ITEMS[3].upper().replace(" ", "!!\n")
            + "” "
            + BENCHMARK_ITEMS[6],
        ),
        (3, generate_text("clean", 500)),
    ]
    settings = LeakSettings(part_bytes=part_bytes)
    flagged_df = flag_leaks(documents(spark, rows), benchmark(spark), settings)
    actual = dict(flagged_df.select("doc_id", "leaks").collect())
    assert actual == {
        1: [(0, 1, 0, 40_000, 12)],
        2: [(3, 1, 0, 0, 27), (6, 1, 0, 27, 42)],
        3: [],
    }


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (904, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[2]),
        ],
    )
    clean_df = drop_leaks(docs_df.selectExpr("*", "1 AS leaks"), benchmark(spark))
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        row[:2] for row in edge_case_rows()
    )
    assert clean_df.columns == [*docs_df.columns, "leaks"] and preserves_other_columns(
        clean_df
    )
    assert drop_leaks(docs_df, benchmark(spark, [])).count() == docs_df.count()


def test_recall_on_edited_items_is_close_to_brute_force():
    items = [generate_text(f"item {n}", 18 + n % 20, 10**6) for n in range(300)]
    texts = [
        f"{generate_text(n, 5)} {replace_random_words(x, n, 2)} {generate_text(-n, 5)}"
        for n, x in enumerate(items)
    ]
    item_shingles, doc_shingles = (
        WeightedShingles.of(pa.array(strings), 3) for strings in (items, texts)
    )
    expected = set()
    for n in range(len(items)):
        item, (start, end) = (
            item_shingles.bag(*item_shingles.bounds[n : n + 2]),
            doc_shingles.bounds[n : n + 2],
        )
        windows = (
            doc_shingles.bag(pos, min(pos + item.total(), end))
            for pos in range(start, end)
        )
        similarities = [weighted_jaccard(window, item) for window in windows]
        if (max_similarity := max(similarities)) >= LeakSettings().min_similarity:
            expected.add((n, n, max_similarity, similarities.index(max_similarity)))
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakSettings()
    )
    actual = {(*match[:3], match[4]) for match in index.search(pa.array(texts))}
    assert (
        len(expected) > 100
        and actual <= expected
        and len(actual) >= 0.99 * len(expected)
    )


@pytest.mark.parametrize(
    "leaked",
    [
        lambda item, n: replace_random_words(item, n, 2),
        lambda item, n: item[: len(item) * 2 // 3],
    ],
    ids=["two words changed", "two thirds quoted"],
)
def test_detects_all_injected_items_without_false_positives(leaked):
    # The benchmark items and their modified copies are synthetic.
    items = [generate_text(f"item {n}", 18 + n % 20, 10**6) for n in range(300)]
    texts = [
        f"{generate_text(n, 30)} {leaked(x, n)} {generate_text(-n, 30)}"
        for n, x in enumerate(items)
    ]
    clean_texts = [generate_text(f"clean {n}", 200, 10**6) for n in range(300)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), LeakSettings()
    )
    actual = {match[:2] for match in index.search(pa.array(texts + clean_texts))}
    assert actual == {(n, n) for n in range(len(items))}
