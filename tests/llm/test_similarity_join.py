"""Tests for signature trees and the distributed similarity join against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from payrisk.llm.signature_tree import SignatureTree
from payrisk.llm.similarity_join import (
    JoinSettings,
    drop_near_copies,
    similar_pairs,
    similarity_groups,
)
from payrisk.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def shingles(text, width):
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def build_signature_tree(sets, threshold_percent):
    return SignatureTree(
        [np.array(sorted(tokens)) for tokens in sets], threshold_percent
    )


@pytest.mark.parametrize(
    "count, percent", [(1, 80), (2, 1), (37, 50), (64, 100), (200, 70)]
)
def test_signature_tree_matches_brute_force(count, percent):
    rng = random.Random(count)
    base_sets = [rng.sample(range(400), rng.randint(1, 30)) for _ in range(12)]
    sets = [
        {*rng.choice(base_sets)[rng.randrange(4) :], rng.randrange(4)}
        for _ in range(count)
    ]
    tree = build_signature_tree(sets, percent)
    expected_pairs = brute_force_similar_pairs(sets, percent)
    assert sorted(tree.links()) == sorted(
        (*pair, overlap) for pair, overlap in expected_pairs.items()
    )
    assert list(tree.merge_groups(np.arange(count))) == find_connected_components(
        count, expected_pairs
    )


def test_traversal_prunes_disjoint_sets_and_dense_clusters():
    sparse_tree = build_signature_tree(
        [range(n // 2 * 100, n // 2 * 100 + 50) for n in range(1000)], 80
    )
    assert len(list(sparse_tree.links())) == 500 and sparse_tree.compared < 100_000
    dense_tree = build_signature_tree([[*range(100), -n] for n in range(1, 1001)], 80)
    assert (
        not dense_tree.merge_groups(np.arange(1000)).any()
        and dense_tree.compared < 100_000
    )


def generate_near_duplicates():
    """Return clusters of varying similarity, a transitive chain, a large cluster, boilerplate and short texts."""
    texts = [
        replace_random_words(generate_text(n % 9, 40 + n % 9 * 9, 10**5), n, n % 4)
        for n in range(120)
    ]
    texts += [" ".join(f"w{x}" for x in range(n, n + 40)) for n in range(0, 75, 3)]
    texts += [
        replace_random_words(generate_text("crowd", 70, 10**5), n, 1 + n % 2)
        for n in range(120)
    ]
    texts += [
        f"{generate_text('licence', 50)} {generate_text(n, n, 10**5)}"
        for n in range(20)
    ]
    return texts + ["a b", "A \n B", "b a", "a b c", "É", "é", "", " ", None, None]


@pytest.mark.parametrize("tree_tokens", [200_000, 400], ids=["one tree", "a forest"])
def test_connected_components_match_brute_force(spark, tree_tokens):
    texts = generate_near_duplicates()
    sets = [shingles(text, 4) for text in texts]
    component_ids = find_connected_components(
        len(sets), brute_force_similar_pairs(sets, 85)
    )
    groups_df = similarity_groups(
        documents(spark, enumerate(texts)), JoinSettings(4, 85, tree_tokens)
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids.count(component_ids[doc_id]),
        )
        for doc_id, shingle_set in enumerate(sets)
    ]


def test_similar_pairs_match_brute_force(spark):
    texts = list(dict.fromkeys(generate_near_duplicates()))
    sets = [shingles(text, 5) for text in texts]
    pairs_df = similar_pairs(
        documents(spark, enumerate(texts + texts[:9])), JoinSettings(5, 80, 900)
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (i, j, overlap / len(sets[i] | sets[j]))
        for (i, j), overlap in brute_force_similar_pairs(sets, 80).items()
    ]


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates() + generate_near_duplicates()[::7]
    link_counts = Counter(
        node
        for pair in brute_force_similar_pairs([shingles(x, 5) for x in texts], 80)
        for node in pair
    )
    docs_df = documents(spark, enumerate(texts))
    groups_df = similarity_groups(docs_df, JoinSettings(5, 80, 900), count_links=True)
    assert sorted(groups_df.select("doc_id", "n_links").collect()) == [
        (doc_id, link_counts[doc_id]) for doc_id in range(len(texts))
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        (950, replace_random_words(generate_text("long", 30_000), 1, 50)),
        (None, generate_text("twice", 40)),
    ]
    deduplicated_df = drop_near_copies(documents(spark, rows + edge_case_rows()[:1]))
    expected = Counter({row[:2]: 1 for row in edge_case_rows()} | {(900, None): 2})
    assert Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == expected and preserves_other_columns(deduplicated_df)
