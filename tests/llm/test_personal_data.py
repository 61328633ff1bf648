"""Test PII patterns and CRF inference against brute force. All personal data here is synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.arrays import SortedHashIndex
from payrisk.llm.personal_data import find_personal_data, predict_spans, redact
from payrisk.llm.personal_data_training import train_personal_data
from payrisk.llm.personal_patterns import passes_luhn, pattern_spans
from payrisk.llm.semi_crf import Candidates, SemiMarkovCrf, forward_backward
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)

CARD = "4111111111111111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é0",
    "b.c",
    "255",
    "256",
    "1.2.",
    "0007",
    "+1 555 0100",
    CARD,
    "4111 ",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 20)} ann.{n}@mail.example.com {generate_text(-n, 20)}")
        for n in range(30)
    ]
    return train_personal_data(documents(spark, rows + edge_case_rows()))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    def is_valid(kind, matched_text):
        digits = re.sub(r"\D", "", matched_text)
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        is_card = 16 <= len(digits) <= 19 and passes_luhn(digits)
        return {"email": True, "card": is_card, "phone": 8 <= len(digits) <= 15}[kind]

    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_luhn_checksum_and_very_long_tokens():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert pattern_spans("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def enumerate_segmentations(num_tokens, start=0):
    """Yield every segmentation into non-entity tokens and entities (two types, up to two tokens)."""
    if start == num_tokens:
        yield []
    for length, label in [(1, 0), (1, 1), (1, 2), (2, 1), (2, 2)]:
        if start + length <= num_tokens:
            for rest in enumerate_segmentations(num_tokens, start + length):
                yield [(start, start + length, label), *rest]


@pytest.mark.parametrize("seed", range(25))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-seed / 8, 2, (5, 2, 1, 3))
    transition_scores = rng.normal(0, 1, (3, 3))
    scores[:, :, 0, 0], transition_scores[0, 0] = [0, -1e9], 0
    paths = list(enumerate_segmentations(5))
    path_scores = []
    for path in paths:
        transitions = pairwise([0, *(label for *_, label in path), 0])
        segment_scores = [
            scores[start, end - start - 1, 0, label] for start, end, label in path
        ]
        path_scores.append(
            sum(segment_scores) + sum(map(transition_scores.item, transitions))
        )
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transition_scores)
    for path, probability in zip(
        paths, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        for start, end, label in path:
            marginals[start, end - start - 1, 0, label] += probability
        for transition in pairwise([0, *(label for *_, label in path), 0]):
            transition_counts[transition] += probability
    assert all(
        map(
            np.allclose,
            forward_backward(scores, transition_scores),
            (marginals, transition_counts),
        )
    )

    features = np.arange(9, dtype=np.uint64)
    starts, lengths = np.divmod(np.arange(9), 2)
    crf = SemiMarkovCrf(
        SortedHashIndex(features), scores.reshape(10, 3)[:, 1:], transition_scores
    )
    best_segments = [segment for segment in paths[np.argmax(path_scores)] if segment[2]]
    assert (
        crf.decode([Candidates(starts, starts + lengths + 1, features[None])])
        == best_segments
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("“Grüße”, ring (212) 555-0187 today", [("phone", "(212) 555-0187")]),
        ("mail bob at example dot org.", [("email", "bob at example dot org")]),
        (
            f"use {CARD} 5500005555555559 now",
            [("card", CARD), ("card", "5500005555555559")],
        ),
        (
            'set token = "9f86d081884c7d659a2f" here',
            [("secret", "9f86d081884c7d659a2f")],
        ),
        ("seen at 192[.]0[.]2[.]17 twice", [("ip", "192[.]0[.]2[.]17")]),
        ("In 1987, version 2.14.1 cost $1,299.00 on 2021-03-15 at 10:35", []),
        ("order 4111111111111112 and polka dot dress", []),
    ],
)
def test_model_detects_spans_missed_by_patterns(model, text, expected):
    assert pattern_spans(text) == []
    (spans,) = predict_spans(pa.array([text]), model)
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_exact_span_precision_and_recall_on_held_out_data(model):
    rng = random.Random(1)
    sentences = [
        "Our records list {} for this customer.",
        "{} was given on the form",
        "Bitte notieren Sie {}, danke",
        "I found {} in an old message!",
    ]
    value_formats = {
        "phone": ["(###) 555 01##", "###-555-01##", "### 555 01##", "01 99 00 ## ##"],
        "email": ["jane.doe[at]example.com", "maria at example dot net"],
        "ip": [
            "2001:db8::#a#e:###:####",
            "2001:db8:#:#f:###:ab:c#:####",
            "192[.]0[.]2[.]1#",
        ],
        "iban": ["DE## #### #### #### #### ##", "GB## TEST #### #### #### ##"],
        "ssn": ["9##-##-####"],
        None: [
            "20##-11-2#",
            "v#.#.##",
            "##,### km",
            "0#:4#:1#",
            "page ###",
            "#.## EUR",
        ],
    }
    texts, expected = [], set()
    for kind, fmt in [
        (kind, fmt) for kind, formats in value_formats.items() for fmt in formats
    ] * 20:
        value = re.sub("#", lambda _: str(rng.randrange(10)), fmt)
        prefix, suffix = rng.choice(sentences).split("{}")
        if kind:
            expected.add((len(texts), kind, len(prefix), len(prefix + value)))
        texts.append(prefix + value + suffix)
    spans = predict_spans(pa.array(texts), model)
    actual = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_redaction_handles_edge_cases(spark, model):
    long_text = generate_text("long", 40_000)
    row = (
        1,
        f"é a@example.com, +1 555 010 0199 or 212-555-0187. {long_text} 192.0.2.1",
    )
    annotated_df = find_personal_data(documents(spark, [row, *edge_case_rows()]), model)
    spans = annotated_df.filter("doc_id = 1").first().spans
    expected_kinds = [("email", True), ("ip", True), ("phone", True), ("phone", False)]
    assert [(span.kind, span.by_pattern) for span in spans] == expected_kinds
    expected = [
        (1, f"é <EMAIL>, <PHONE> or <PHONE>. {long_text} <IP>"),
        *(x[:2] for x in edge_case_rows()),
    ]
    assert Counter(row[:2] for row in redact(annotated_df).collect()) == Counter(
        expected
    )
    assert preserves_other_columns(annotated_df)
