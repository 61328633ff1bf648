"""Split texts into sentences and words, normalizing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import group_indices, concat_ranges, run_starts, prefix_sums
from payrisk.llm.words import (
    LETTER_OR_DIGIT,
    NOT_SPACE,
    Words,
    blank_non_ascii_punctuation,
    fold_case,
    concat_text_bytes,
)

MAX_SENTENCE_WORDS = 24
MAX_WORD_BYTES = 64

_PUNCTUATION = bytes(
    NOT_SPACE[byte] and not LETTER_OR_DIGIT[byte] for byte in range(256)
)


class Sentences(NamedTuple):
    """Tokenized `words`, with each word's `sentence` index and each sentence's `text` index."""

    words: Words
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenize texts, folding case, stripping punctuation and joining spaced-out letters.

        A sentence ends at a line break or at one of `.!?` followed by whitespace. Overlong words
        and sentences are split rather than truncated, which preserves all content without
        diluting the signal of a single word.
        """
        codes, offsets = _strip_punctuation(fold_case(texts))
        data, starts, ends, _ = Words.of_bytes(codes.tobytes(), offsets, NOT_SPACE)
        starts, ends = _split_long_words(*_join_spaced_letters(codes, starts, ends))
        sentence_ends = np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))
        lengths = np.diff(sentence_ends, prepend=0)
        chunk_counts = -(-lengths // MAX_SENTENCE_WORDS)
        sentence_ids = concat_ranges(
            prefix_sums(chunk_counts)[:-1] * MAX_SENTENCE_WORDS, lengths
        )
        sentence_ids //= MAX_SENTENCE_WORDS
        words = Words(data, starts, ends, np.searchsorted(starts, offsets))
        return cls(words, sentence_ids, words.texts()[run_starts(sentence_ids)])

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the selected words to strings."""
        return [word.replace(" ", "") for word in self.words.spell(indices)]

    def memberships(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, word id) pairs, sorted by sentence."""
        pairs = np.sort(self.sentence << 32 | word_ids)
        pairs = pairs[run_starts(pairs)]
        return pairs >> 32, pairs & (2**32 - 1)


def _strip_punctuation(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated bytes and text offsets, without punctuation, one sentence per line."""
    data, offsets = concat_text_bytes(blank_non_ascii_punctuation(texts))
    codes = np.frombuffer(data, np.uint8).copy()
    punct_positions = np.flatnonzero(np.frombuffer(data.translate(_PUNCTUATION), bool))
    after_terminator = (
        punct_positions[np.isin(codes[punct_positions], list(b".!?"))] + 1
    )
    codes[after_terminator[codes[after_terminator] == ord(" ")]] = ord("\n")
    return np.delete(codes, punct_positions), offsets - np.searchsorted(
        punct_positions, offsets
    )


def _join_spaced_letters(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge three or more single letters separated by single spaces into one word."""
    is_letter = ends - starts == 1
    is_adjacent = (np.diff(starts) == 2) & (codes[ends[:-1]] == ord(" "))
    joins_previous = np.pad(is_letter[:-1] & is_letter[1:] & is_adjacent, 1)[
        : len(starts) + 1
    ]
    joins_previous &= np.roll(joins_previous, 1) | np.roll(joins_previous, -1)
    return starts[~joins_previous[:-1]], ends[~joins_previous[1:]]


def _split_long_words(starts: np.ndarray, ends: np.ndarray) -> tuple:
    n_chunks = (ends - starts - 1) // MAX_WORD_BYTES + 1
    if n_chunks.max(initial=1) == 1:
        return starts, ends
    word_idx = group_indices(n_chunks)
    starts = (
        starts[word_idx]
        + concat_ranges(np.zeros_like(n_chunks), n_chunks) * MAX_WORD_BYTES
    )
    return starts, np.minimum(starts + MAX_WORD_BYTES, ends[word_idx])
