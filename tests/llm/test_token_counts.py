"""Tests for token attribution against brute force, and token spans against a reference tokenizer."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from payrisk.llm.token_counts import (
    BoundaryPolicy,
    allocate_tokens,
    count_by_field,
    count_by_section,
    count_by_span,
)
from payrisk.llm.token_spans import (
    DEFAULT_VOCABULARY,
    JsonEncoder,
    RankFileEncoder,
    get_encoder_class,
)
from tests.llm.corpus import documents, edge_case_rows

TEXTS = st.text("the quick.\n汉é😀", max_size=40)


@pytest.fixture(scope="module")
def encoder():
    return RankFileEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )


@pytest.fixture(scope="module")
def other_library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@settings(deadline=None)
@given(TEXTS)
def test_spans_match_reference_tokenizer_offsets(encoder, other_library, text):
    other_library.post_processor = None
    offsets = other_library.encode(text, add_special_tokens=False).offsets
    assert list(zip(*encoder.spans(text))) == offsets


@settings(deadline=None)
@given(TEXTS, st.lists(st.integers(0, 40), max_size=8), st.sampled_from(BoundaryPolicy))
def test_allocation_matches_brute_force(encoder, text, boundaries, policy):
    parts = list(zip(sorted(boundaries)[::2], sorted(boundaries)[1::2]))
    token_spans = encoder.spans(text)
    expected = np.zeros(len(parts))
    tokens_by_part_count = Counter()
    for start, end in zip(*token_spans):
        weights = {n: min(end, b) - max(start, a) for n, (a, b) in enumerate(parts)}
        weights = {part: weight for part, weight in weights.items() if weight > 0}
        tokens_by_part_count[min(len(weights), 2)] += 1
        if weights and policy is not BoundaryPolicy.SHARED:
            largest = max(weights, key=weights.get)
            weights = {
                {"first": min(weights), "last": max(weights)}.get(
                    policy.value, largest
                ): 1
            }
        for part, weight in weights.items():
            expected[part] += weight / sum(weights.values())
    actual, n_crossing, n_outside = allocate_tokens(
        token_spans, *np.array(parts, int).reshape(-1, 2).T, policy
    )
    assert np.allclose(actual, expected) and (n_crossing, n_outside) == (
        tokens_by_part_count[2],
        tokens_by_part_count[0],
    )


@pytest.mark.parametrize(
    "rule, expected",
    [
        ("first", [1, 0, 1]),
        ("last", [0, 0, 2]),
        ("largest", [0, 0, 2]),
        ("shared", [0.4, 0, 1.6]),
    ],
)
def test_token_spanning_two_fields_follows_boundary_policy(spark, rule, expected):
    schema = "doc_id int, a string, b int, c string"
    df = spark.createDataFrame([(1, "he", None, "llo world")], schema)
    result = count_by_field(df, ["a", "b", "c"], "", BoundaryPolicy(rule)).first()
    assert (result.n_tokens, result.n_crossing) == (2, 1)
    assert [part[:3] for part in result.parts] == [
        ("a", 0, 2),
        ("b", 2, 2),
        ("c", 2, 11),
    ]
    assert [part.tokens for part in result.parts] == pytest.approx(expected)


def test_section_counts_sum_to_total_for_edge_cases(spark, encoder):
    rows = [
        *edge_case_rows(),
        (1, "One. Two <|endoftext|>!\nThree"),
        (2, " " * 1_200_000 + "x"),
    ]
    results = count_by_section(documents(spark, rows)).collect()
    expected = Counter((row[0], len(encoder.spans(row[1] or "")[0])) for row in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in results) == expected
    assert all(
        sum(part.tokens for part in row.parts) == row.n_tokens for row in results
    )
    (sentences,) = [row.parts for row in results if row.doc_id == 1]
    assert [part[1:] for part in sentences] == [(0, 5, 2), (5, 24, 10), (24, 29, 1)]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def vocabulary(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def any_encoder(vocabulary):
    return get_encoder_class(vocabulary)(vocabulary.read_bytes())


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    if vocabulary.suffix == ".model":
        return SentencePieceProcessor(model_file=str(vocabulary)).encode
    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None)
@given(TEXTS | st.text(max_size=20))
def test_every_token_has_a_valid_ordered_span(any_encoder, plain_ids, text):
    starts, ends = any_encoder.spans(text)
    assert len(starts) == len(plain_ids(text))
    assert all(0 <= start < end <= len(text) for start, end in zip(starts, ends))
    assert list(starts) == sorted(starts) and list(ends) == sorted(ends)


def test_other_vocabularies_count_all_tokens_for_edge_cases(
    spark, vocabulary, plain_ids
):
    rows = [*edge_case_rows(), (1, "One. <s> Two <|endoftext|>!\nThree")]
    results = count_by_section(
        documents(spark, rows), vocabulary=str(vocabulary)
    ).collect()
    expected = Counter((row[0], len(plain_ids(row[1] or ""))) for row in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in results) == expected
    assert all(
        sum(part.tokens for part in row.parts) == row.n_tokens for row in results
    )


def test_saved_truncation_and_padding_are_ignored(other_library):
    tokenizer = Tokenizer.from_str(other_library.to_str())
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    starts, _ = JsonEncoder(tokenizer.to_str().encode()).spans("one two three four")
    assert list(starts) == [0, 3, 7, 13]


def test_handles_unordered_overlapping_and_invalid_spans(spark):
    spans = [
        ("tail", 13, 99),
        ("head", -5, 7),
        ("inner", 4, 6),
        ("back", 9, 2),
        ("x", 1, None),
    ]
    rows = [
        (1, "one two three four", [*spans, None]),
        (2, "one", None),
        (3, None, spans[:1]),
    ]
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    results = count_by_span(spark.createDataFrame(rows, schema), name="kind").collect()
    expected_parts = [
        ("head", 0, 7, 2),
        ("inner", 4, 6, 0),
        ("back", 9, 9, 0),
        ("tail", 13, 18, 1),
    ]
    null_text_parts = [("tail", 0, 0, 0)]
    assert sorted(results) == [
        (1, 4, 1, 1, expected_parts),
        (2, 1, 0, 1, []),
        (3, 0, 0, 0, null_text_parts),
    ]
