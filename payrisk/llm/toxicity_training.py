"""Fit the toxicity model on sentences from a bounded sample of labelled texts.

Sentences inherit their text's label if the text is non-toxic or has only one sentence. For a longer
toxic text, the label doesn't identify the toxic sentences. Those containing a cue, a word whose
stem is significantly more common in toxic texts, are labelled toxic and the rest are dropped.
Augmenting with obfuscated copies of the toxic sentences trains the SVM to tolerate inexact matches.
"""

import ctypes
import platform
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from payrisk.llm.arrays import group_indices, run_starts
from payrisk.llm.sentences import Sentences
from payrisk.llm.string_kernel import Landmarks, SubsequenceKernel
from payrisk.llm.toxicity import TextScorer, ToxicityModel
from payrisk.llm.words import Words, text_chunks
from payrisk.scale.ranking import first_per_key

_STEM_LENGTHS = (4, 5, 6, None)
_MENTIONS_PER_TEXT = 3
_MIN_ODDS_RATIO = 20
_CALIBRATION_PRIOR = np.array([0.0, 4.0, 0.0, 0.0])
_BYTES_AT_ONCE = 1 << 18
_SENTENCES_AT_ONCE = 1 << 10


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters. `max_texts` and `max_bytes` apply per class.

    `cost` is the SVM penalty for margin violations. `disguises` is the number of obfuscated copies
    of each toxic sentence, made by inserting a letter into each cue word.
    """

    max_texts: int = 10_000
    max_bytes: int = 2_000_000
    landmarks: int = 256
    cost: float = 4.0
    disguises: int = 1
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the `text` of the documents that have a `toxic` label of 0 or 1.

    Null ids, texts and labels are ignored, and conflicting labels resolve to toxic.
    If either class has no examples, the model classifies everything as non-toxic.
    """
    sample = sample_labelled_texts(documents, labels, settings)
    model = fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, settings
    )
    _release_freed_memory()
    return model


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Sample deterministically, favouring short texts for their less noisy sentence labels."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(settings.seed)), 1).cast(
        "double"
    )
    doc_labels = labels_by_doc.agg(F.max("toxic").alias("toxic")).withColumn(
        "draw", sample_key
    )
    non_toxic, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy("draw", "doc_id")
        .limit(settings.max_texts)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    texts = documents.select("doc_id", "text").filter(
        text_bytes.between(1, settings.max_bytes)
    )
    candidates = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")
    priority_window = Window.partitionBy("toxic").orderBy(
        col("draw") * text_bytes, "doc_id"
    )
    return (
        first_per_key(candidates, ["doc_id"], ["text"])
        .withColumn("bytes", F.sum(text_bytes).over(priority_window))
        .filter(col("bytes") <= settings.max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Fit a model on in-memory texts.

    Splitting and comparing words needs many times the input size in memory, so it runs in chunks.
    """
    is_novel = _is_novel(texts)
    texts = texts.filter(is_novel)
    is_toxic = is_toxic[is_novel]
    examples = _label_sentences(texts, is_toxic, settings) if len(texts) else None
    if examples is None:
        return ToxicityModel(
            Landmarks([], settings.kernel), np.zeros(0), -1.0, _CALIBRATION_PRIOR
        )

    _release_freed_memory()
    model = _fit_sentence_model(*examples, settings.cost)
    text_features = np.concatenate(
        list(map(TextScorer(model).profiles, _iter_chunks(texts)))
    )
    return replace(model, calibration=_fit_calibration(text_features, is_toxic))


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise `|w|^2 / 2 + cost * sum(hinge^2)` by Newton steps (Keerthi and DeCoste, 2005)."""
    signs = np.where(is_positive, 1.0, -1.0)
    weights, outputs = np.zeros(features.shape[1]), np.zeros(len(features))

    def loss(weights: np.ndarray, outputs: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.square(np.maximum(1 - signs * outputs, 0)).sum()
        )

    for _ in range(100):
        active_set = np.flatnonzero(signs * outputs < 1)
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for batch_idx in np.array_split(active_set, len(active_set) // 4096 + 1):
            block = features[batch_idx].astype(float)
            hessian += block.T @ block
            rhs += signs[batch_idx] @ block
        direction = np.linalg.solve(hessian, rhs) - weights
        output_delta, previous_loss = features @ direction.astype(features.dtype), loss(
            weights, outputs
        )
        trials = (
            (weights + step * direction, outputs + step * output_delta)
            for step in 0.5 ** np.arange(12)
        )
        weights, outputs = min(trials, key=lambda trial: loss(*trial))
        if loss(weights, outputs) > previous_loss * (1 - 1e-6):
            break
    return weights


def _release_freed_memory() -> None:
    """Return freed memory to the OS. The Arrow and NumPy allocators would retain it until exit."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    batch = pa.record_batch({"text": texts})
    return (chunk["text"] for chunk in text_chunks([batch], _BYTES_AT_ONCE))


def _extract_word_occurrences(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, distinct (sentence id, word id) pairs and each sentence's text id."""
    chunk_arrays, chunk_vocabularies = [], []
    n_texts = n_sentences = n_words = 0
    for chunk in _iter_chunks(texts):
        sentences = Sentences.of(chunk)
        hashes, word_positions, inverse = np.unique(
            sentences.words.hashes(), True, True
        )
        sentence_ids, word_ids = sentences.memberships(inverse)
        global_ids = (
            sentence_ids + n_sentences,
            word_ids + n_words,
            sentences.text + n_texts,
        )
        chunk_arrays.append((hashes, *(ids.astype(np.int32) for ids in global_ids)))
        chunk_vocabularies.append(
            pa.array(sentences.spell(word_positions), pa.string())
        )
        n_texts += len(chunk)
        n_sentences += len(sentences.text)
        n_words += len(hashes)
    hashes, sentence_ids, word_ids, sentence_to_text = map(
        np.concatenate, zip(*chunk_arrays)
    )
    _, first_idx, inverse = np.unique(hashes, True, True)
    vocabulary = pa.chunked_array(chunk_vocabularies).take(first_idx).to_pylist()
    return (
        vocabulary,
        sentence_ids,
        inverse.astype(np.int32)[word_ids],
        sentence_to_text,
    )


def _label_sentences(
    texts: pa.Array, is_toxic: np.ndarray, settings: TrainingSettings
) -> tuple | None:
    """Return labelled word occurrences, vocabulary and landmarks, or None if a class is empty."""
    vocabulary, sentence_ids, word_ids, sentence_to_text = _extract_word_occurrences(
        texts
    )
    in_toxic_text = is_toxic[sentence_to_text]
    if in_toxic_text.all() or not in_toxic_text.any():
        return None

    word_llr = _word_log_likelihood_ratios(
        vocabulary, word_ids, sentence_to_text[sentence_ids], is_toxic
    )
    is_cue = word_llr >= min(
        np.log(len(vocabulary) * len(_STEM_LENGTHS)), word_llr.max()
    )
    is_only_sentence = np.bincount(sentence_to_text)[sentence_to_text] == 1
    is_positive = in_toxic_text & (
        is_only_sentence | (np.bincount(sentence_ids, is_cue[word_ids]) > 0)
    )
    is_labelled = (is_positive | ~in_toxic_text)[sentence_ids]
    sentence_ids = sentence_ids[is_labelled]
    word_ids = word_ids[is_labelled]
    toxic_mask = is_positive[sentence_ids]
    landmarks = _select_landmarks(
        vocabulary, word_llr, word_ids[toxic_mask], word_ids[~toxic_mask], settings
    )
    occurrences = _augment_with_obfuscations(
        (sentence_ids, word_ids, toxic_mask), vocabulary, is_cue, settings
    )
    return occurrences, pa.array(vocabulary), landmarks


def _fit_sentence_model(
    occurrences: list[np.ndarray],
    vocabulary: pa.Array,
    landmarks: Landmarks,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM on the labelled sentences, without text-level calibration."""
    (sentence_ids, _, is_toxic, _), whitening = occurrences, landmarks.whitening()
    features = _sentence_features(occurrences, vocabulary, landmarks, whitening)
    *weights, bias = fit_linear_svm(features, is_toxic[run_starts(sentence_ids)], cost)
    weights = (whitening @ weights).astype(np.float32)
    return ToxicityModel(landmarks, weights, float(bias), _CALIBRATION_PRIOR)


def _fit_calibration(text_features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularised towards using only the maximum sentence score."""
    weights = np.zeros(text_features.shape[1])
    for _ in range(20):
        probs = (1 + np.tanh(text_features @ weights / 2)) / 2
        gradient = (probs - is_toxic) @ text_features + weights - _CALIBRATION_PRIOR
        hessian = text_features.T * (probs * (1 - probs)) @ text_features + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _is_novel(texts: pa.Array) -> np.ndarray:
    """Flag texts with at least 50% unseen shingles, so near-duplicates don't inflate counts."""
    if not len(texts):
        return np.zeros(0, bool)
    shingles = (
        Words.of(chunk).shingles(5, keep_short=True) for chunk in _iter_chunks(texts)
    )
    hashes, counts = map(np.concatenate, zip(*shingles))
    first_seen = group_indices(counts)[np.unique(hashes, return_index=True)[1]]
    return 2 * np.bincount(first_seen, minlength=len(texts)) >= counts


def _word_log_likelihood_ratios(
    vocabulary: list[str], word_ids: np.ndarray, text: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's maximum log-likelihood ratio (LLR) over its toxicity-associated stems."""
    max_llr = np.zeros(len(vocabulary))
    for length in _STEM_LENGTHS:
        stems = pa.array([word[:length] for word in vocabulary]).dictionary_encode()
        word_to_stem = stems.indices.to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            word_to_stem[word_ids] << 32 | text, return_counts=True
        )
        counts, in_toxic = (
            np.minimum(counts, _MENTIONS_PER_TEXT),
            is_toxic[pairs % 2**32],
        )
        n_toxic, n_non_toxic, n_toxic_texts = (
            np.bincount(pairs >> 32, weights)
            for weights in (counts * in_toxic, counts * ~in_toxic, in_toxic)
        )
        base_rate = n_toxic.sum() / counts.sum()
        rate = np.clip(n_toxic / (n_toxic + n_non_toxic), 1e-9, 1 - 1e-9)
        llr = n_toxic * np.log(rate / base_rate) + n_non_toxic * np.log(
            (1 - rate) / (1 - base_rate)
        )
        has_high_odds = rate / (1 - rate) >= _MIN_ODDS_RATIO * base_rate / (
            1 - base_rate
        )
        max_llr = np.maximum(
            max_llr, np.where(has_high_odds & (n_toxic_texts > 1), llr, 0)[word_to_stem]
        )
    return max_llr


def _select_landmarks(
    vocabulary: list[str],
    word_llr: np.ndarray,
    toxic_word_ids: np.ndarray,
    non_toxic_word_ids: np.ndarray,
    settings: TrainingSettings,
) -> Landmarks:
    """Select the most discriminative toxic words and the non-toxic words most similar to them."""
    importance = (
        np.bincount(toxic_word_ids, minlength=len(vocabulary)) * (word_llr + 1e-9) ** 2
    )
    top_ids = np.argsort(-importance, kind="stable")[: settings.landmarks // 2]
    top_ids = top_ids[importance[top_ids] >= importance.max() * 1e-4]
    toxic_landmarks = Landmarks([vocabulary[i] for i in top_ids], settings.kernel)
    candidates = [vocabulary[i] for i in np.setdiff1d(non_toxic_word_ids, top_ids)]
    similarity = np.concatenate(
        [[], *(block.max(axis=1) for block in toxic_landmarks.compare(candidates))]
    )
    nearest = np.argsort(-similarity, kind="stable")[
        : settings.landmarks - len(top_ids)
    ]
    return Landmarks(
        [*toxic_landmarks.words, *(candidates[i] for i in nearest)], settings.kernel
    )


def _augment_with_obfuscations(
    occurrences: tuple,
    vocabulary: list[str],
    is_cue: np.ndarray,
    settings: TrainingSettings,
) -> list[np.ndarray]:
    """Add obfuscated copies of the toxic sentences to the sentence id, word id and label arrays.

    Appends the obfuscated words to `vocabulary` in place. A fourth array holds original word ids.
    """
    sentence_ids, word_ids, is_toxic = occurrences
    copies = [(*occurrences, word_ids)]
    rng = np.random.default_rng(settings.seed)
    for copy_idx in range(1, settings.disguises + 1):
        obfuscated_ids = word_ids[is_toxic]
        for i in np.flatnonzero(is_cue[obfuscated_ids]):
            cue = vocabulary[obfuscated_ids[i]]
            position = rng.integers(1, max(len(cue), 2))
            letter = chr(rng.integers(ord("a"), ord("z") + 1))
            obfuscated_ids[i] = len(vocabulary)
            vocabulary.append(cue[:position] + letter + cue[position:])
        new_sentence_ids = sentence_ids[is_toxic] + copy_idx * (sentence_ids[-1] + 1)
        copies.append(
            (
                new_sentence_ids,
                obfuscated_ids,
                np.ones(len(obfuscated_ids), bool),
                word_ids[is_toxic],
            )
        )
    return [np.concatenate(field) for field in zip(*copies)]


def _sentence_features(
    occurrences: list[np.ndarray],
    vocabulary: pa.Array,
    landmarks: Landmarks,
    whitening: np.ndarray,
) -> np.ndarray:
    """Sum the Nyström features of each sentence's words and append a bias column.

    Kernel values are accumulated per sentence, so the full kernel matrix is never materialised.
    Obfuscated words sort by original word id, so a sentence and its copies sum in the same order.
    """
    sentence_ids, word_ids, _, original_ids = occurrences
    sentence_starts = run_starts(sentence_ids)
    order = np.lexsort((word_ids, original_ids))
    sentence_ids = group_indices(np.diff(sentence_starts, append=len(word_ids)))[order]
    word_ids = word_ids[order]
    word_starts = run_starts(word_ids)
    blocks = landmarks.compare(vocabulary.take(word_ids[word_starts]).to_pylist())
    rows = (
        row for block in blocks for row in block.astype(np.float16).astype(np.float32)
    )
    sums = np.zeros((len(sentence_starts), len(whitening) + 1), np.float32)
    for (start, end), kernel_values in zip(
        pairwise(np.append(word_starts, len(word_ids))), rows
    ):
        sums[sentence_ids[start:end], :-1] += kernel_values
    n_components = whitening.shape[1]
    for batch in np.array_split(sums, len(sums) // _SENTENCES_AT_ONCE + 1):
        batch[:, :n_components] = batch[:, :-1] @ whitening
    sums[:, n_components] = 1
    return sums[:, : n_components + 1]
