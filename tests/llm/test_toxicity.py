"""Tests for the string kernel against its definition, and the classifier on held-out synthetic texts."""

import random
import string
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm import toxicity_training
from payrisk.llm.sentences import Sentences
from payrisk.llm.string_kernel import Landmarks, SubsequenceKernel
from payrisk.llm.toxicity import THRESHOLD, TextScorer, drop_toxic
from payrisk.llm.toxicity_training import (
    TrainingSettings,
    fit,
    sample_labelled_texts,
    train_toxicity,
)
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)

INSULTS = ["nitwit", "dunderhead", "blockhead", "scoundrel"]
KERNEL = SubsequenceKernel()


def text_of(number):
    """Generate four sentences, adding an insult to one if `number` is a multiple of four."""
    sentences = [generate_text(f"{number} {i}", 9) for i in range(4)]
    if number % 4 == 0:
        rng = random.Random(number)
        sentences[rng.randrange(4)] += " " + rng.choice(INSULTS)
    return ". ".join(sentences)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(doc_id, text_of(doc_id)) for doc_id in range(800)] + edge_case_rows()
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    edge_case_labels = [(None, 1), (900, 1), (901, 0), (903, None), (0, 0), (4, 1)]
    return train_toxicity(docs_df, make_labels_df(spark, labels + edge_case_labels))


@settings(deadline=None)
@given(st.lists(st.text("abcé", min_size=2, max_size=12), min_size=1, max_size=4))
def test_kernel_matches_its_definition(words):
    def vectorize(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), KERNEL.length):
            if (span := indices[-1] - indices[0]) < KERNEL.max_span:
                weights["".join(padded[i] for i in indices)] += KERNEL.decay**span
        return {
            subseq: x / np.linalg.norm(list(weights.values()))
            for subseq, x in weights.items()
        }

    vectors = list(map(vectorize, words))
    cosines = [
        [sum(x * b.get(subseq, 0) for subseq, x in a.items()) for b in vectors]
        for a in vectors
    ]
    landmarks = Landmarks(words, KERNEL)
    assert np.allclose(
        landmarks.matrix(words), np.power(cosines, KERNEL.power), atol=1e-5
    )
    features = landmarks.matrix(words) @ landmarks.whitening()
    assert np.allclose(features @ features.T, landmarks.matrix(words), atol=1e-3)


def test_normalizes_obfuscated_words_and_splits_sentences():
    sentences = Sentences.of(
        pa.array(["You N.I.T-WIT!! a b\nn i t w i t ok", None, "…", "x"])
    )
    assert sentences.spell(np.arange(7)) == [
        "you",
        "nitwit",
        "a",
        "b",
        "nitwit",
        "ok",
        "x",
    ]
    assert list(sentences.sentence) == [0, 0, 1, 1, 2, 2, 3]
    assert list(sentences.text) == [0, 0, 0, 3]


def test_classifies_held_out_texts(model):
    doc_ids = np.arange(1000, 1400)
    scores = TextScorer(model).scores(pa.array(map(text_of, doc_ids.tolist())))
    assert list(scores >= THRESHOLD) == list(doc_ids % 4 == 0)


@pytest.mark.parametrize(
    "insult",
    ["n i t w i t", "B.L.O.C.K.H.E.A.D", "dunderrhead", "scouxndrel", "bloockhead"],
)
def test_detects_obfuscated_insults(model, insult):
    assert (
        TextScorer(model).scores(pa.array([f"{text_of(1)} {insult}"]))[0] >= THRESHOLD
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark, model):
    toxic_row = (1, generate_text("long", 50_000) + " nitwit scoundrel. blockhead")
    filtered_df = drop_toxic(documents(spark, [toxic_row, *edge_case_rows()]), model)
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert preserves_other_columns(filtered_df)


def test_sampling_respects_text_and_byte_limits(spark):
    docs_df = documents(spark, [(doc_id, "x" * 100) for doc_id in range(60)])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(60)]
    )
    for limits in (TrainingSettings(max_texts=5), TrainingSettings(max_bytes=500)):
        assert Counter(
            sample_labelled_texts(docs_df, labels_df, limits)["toxic"].to_pylist()
        ) == {0: 5, 1: 3}


def test_fit_peak_memory_is_a_small_multiple_of_sample_size():
    # Generate texts from random words. Every second text ends in an insult.
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20_000)]
    texts = pa.array(
        " ".join(rng.choices(words, k=119) + INSULTS[: n % 2]) for n in range(2000)
    )
    tracemalloc.start()
    try:
        fitted_model = fit(texts, np.arange(2000) % 2 == 1, TrainingSettings())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * texts.nbytes
    assert (
        list(TextScorer(fitted_model).scores(texts[-4:]) >= THRESHOLD)
        == [False, True] * 2
    )


def test_model_is_independent_of_batch_size(monkeypatch):
    texts = pa.array(
        [" " * 900, *map(text_of, range(1, 200)), "?! " * 300, "", text_of(4)]
    )
    is_toxic = np.arange(len(texts)) % 4 == 0
    baseline_model = fit(texts, is_toxic, TrainingSettings())
    monkeypatch.setattr(toxicity_training, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(toxicity_training, "_SENTENCES_AT_ONCE", 10)
    batched_model = fit(texts, is_toxic, TrainingSettings())
    assert batched_model.landmarks.words == baseline_model.landmarks.words
    assert np.allclose(
        [*batched_model.weights, batched_model.bias],
        [*baseline_model.weights, baseline_model.bias],
    )
    assert np.allclose(batched_model.calibration, baseline_model.calibration)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs_df = documents(spark, [(0, "you nitwit")])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
        ).count()
        == 1
    )
