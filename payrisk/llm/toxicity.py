"""Score texts for toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all pairs of their
words. Under the Nyström approximation, a sentence's decision value is therefore a sum of one
contribution per distinct word, which each task caches. A text's score is calibrated from its
highest-scoring sentence and from the total and density of its positive decision values.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from payrisk.llm.arrays import run_starts
from payrisk.llm.sentences import Sentences
from payrisk.llm.string_kernel import Landmarks
from payrisk.llm.words import text_chunks

THRESHOLD = 0.7
_WORD_CACHE_SIZE = 1 << 21


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence SVM whose decision value is `bias` plus the words' kernel values times `weights`.

    `calibration` holds the coefficients that map a text's aggregated decision values to log odds.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return a toxicity score from 0 to 1 for each text. Null or empty texts score near 0."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = TextScorer(self)
            chunks = text_chunks(
                (pa.record_batch({"text": texts}) for texts in batches), 1 << 21
            )
            return (pa.array(scorer.scores(chunk["text"])) for chunk in chunks)

        return toxicity(text_col)

    def word_values(self, words: list[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's decision value."""
        blocks = self.landmarks.compare(words)
        return np.concatenate([[], *(block @ self.weights for block in blocks)])


class TextScorer:
    """Applies a model within a task, using a bounded cache of word contributions."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._forget()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated toxicity score of each text."""
        return (1 + np.tanh(self.profiles(texts) @ self._model.calibration / 2)) / 2

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: intercept, max decision value, toxicity total and density."""
        sentences = Sentences.of(texts)
        hashes, word_ids = np.unique(sentences.words.hashes(), return_inverse=True)
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        contributions = self._values_of(hashes, word_positions, sentences)
        sentence_idx, word_idx = sentences.memberships(word_ids)
        decisions = (
            np.bincount(sentence_idx, contributions[word_idx]) + self._model.bias
        )
        max_decision = np.full(len(texts), self._model.bias)
        text_starts = run_starts(sentences.text)
        max_decision[sentences.text[text_starts]] = np.maximum.reduceat(
            decisions, text_starts
        )
        total = np.bincount(sentences.text, np.maximum(decisions, 0), len(texts))
        density = 100 * total / (sentences.words.counts() + 100)
        return np.stack(
            [np.ones(len(texts)), np.tanh(max_decision), *np.log1p([total, density])],
            axis=1,
        )

    def _values_of(
        self, hashes: np.ndarray, word_positions: np.ndarray, sentences: Sentences
    ) -> np.ndarray:
        if len(self._hashes) > _WORD_CACHE_SIZE:
            self._forget()
        cache_idx = np.searchsorted(self._hashes, hashes)
        values = self._values[cache_idx]
        misses = np.flatnonzero(self._hashes[cache_idx] != hashes)
        values[misses] = self._model.word_values(
            sentences.spell(word_positions[misses])
        )
        self._hashes = np.insert(self._hashes, cache_idx[misses], hashes[misses])
        self._values = np.insert(self._values, cache_idx[misses], values[misses])
        return values

    def _forget(self) -> None:
        self._hashes, self._values = np.array([2**64 - 1], np.uint64), np.zeros(1)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with the schema unchanged."""
    return documents.filter(model.score() < threshold)
