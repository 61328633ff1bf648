"""Candidate span generation and span-level features for the PII detection model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import GOLDEN_RATIO_64, hash_columns, prefix_sums
from payrisk.llm.semi_crf import Candidates
from payrisk.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    blank_non_ascii_punctuation,
    concat_text_bytes,
)

MAX_ENTITY_TOKENS = 15
# Every entity contains an anchor: a digit, an at sign, a bracketed "at" or the word "dot".
ANCHOR_PATTERN = r"(?i)[0-9@]|[\[(]\s*at|(^|[^a-z])dot([^a-z]|$)"

_START_BATCH_SIZE = 1 << 13
_LUHN_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
_AT, _DOT = Words.of(pa.array(["at dot"])).hashes()
# Kinds of alphanumeric token. Punctuation tokens use their byte value as their kind.
_WORD, _NUMBER, _MIXED = 300, 400, 500


class Tokens:
    """Texts tokenized into alphanumeric runs, single punctuation characters and line breaks.

    Every text ends with a line break. `text` holds each token's text index, and `starts` and `ends`
    its code point offsets in that text. The tokens of text `i` are `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = concat_text_bytes(blank_non_ascii_punctuation(texts))
        codes = np.frombuffer(data, np.uint8)
        is_alnum = np.frombuffer(data.translate(LETTER_OR_DIGIT), bool)
        joins_next = np.append(is_alnum[:-1] & is_alnum[1:], False)
        in_token = (codes > ord(" ")) | (codes == ord("\n"))
        starts = np.flatnonzero(in_token & ~np.roll(joins_next, 1))
        ends = np.flatnonzero(in_token & ~joins_next) + 1
        words = Words(data.lower(), starts, ends, np.searchsorted(starts, offsets))
        self.bounds = words.bounds
        self.text = words.texts()

        continuation_bytes = np.flatnonzero(codes >> 6 == 2)
        text_starts, char_starts, char_ends = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (offsets, starts, ends)
        )
        self.starts, self.ends = (
            char_starts - text_starts[self.text],
            char_ends - text_starts[self.text],
        )
        self._sum_digits(codes, starts)
        self._classify(words, codes, is_alnum[starts])

    def candidates(self) -> Iterator[Candidates]:
        """Yield all single-line spans that contain an anchor, in batches ordered by start.

        Spans are limited to `MAX_ENTITY_TOKENS` tokens.
        """
        anchors = self._totals["anchors"]
        breaks = self._totals["breaks"]
        n_tokens = len(self.text)
        can_end = self._kind >= _WORD
        can_start = can_end | np.isin(self._kind, list(b"+("))
        max_ends = np.minimum(np.arange(n_tokens) + MAX_ENTITY_TOKENS, n_tokens)
        valid_starts = np.flatnonzero(can_start & (anchors[max_ends] > anchors[:-1]))
        for offset in range(0, len(valid_starts), _START_BATCH_SIZE):
            starts = valid_starts[offset : offset + _START_BATCH_SIZE, None]
            last_idx = np.minimum(starts + np.arange(MAX_ENTITY_TOKENS), n_tokens - 1)
            is_candidate = can_end[last_idx] & (anchors[last_idx + 1] > anchors[starts])
            rows, cols = np.nonzero(
                is_candidate & (breaks[last_idx + 1] == breaks[starts])
            )
            patterns = (
                self._outline(x, last_idx)[rows, cols]
                for x in (self._shape, self._kind)
            )
            start = starts[rows, 0]
            end = last_idx[rows, cols] + 1
            yield Candidates(start, end, self._features(start, end, *patterns))

    def _sum_digits(self, codes: np.ndarray, starts: np.ndarray) -> None:
        """Compute the digit count before each token, and Luhn prefix sums for both parities."""
        positions = np.flatnonzero(codes - np.uint8(ord("0")) < 10)
        self._digits = np.searchsorted(positions, np.append(starts, len(codes)))
        values = codes[positions] - ord("0")
        is_even = np.arange(len(positions)) % 2 == 0
        terms = np.where([is_even, ~is_even], _LUHN_DOUBLED[values], values)
        self._luhn = np.stack([prefix_sums(parity_terms) for parity_terms in terms])

    def _classify(self, words: Words, codes: np.ndarray, is_alnum: np.ndarray) -> None:
        """Compute token kinds, shapes (kind plus length bucket) and prefix sums of token flags."""
        first, second, third = (
            codes.take(words.starts + offset, mode="clip").astype(np.int64)
            for offset in range(3)
        )
        size = words.ends - words.starts
        digits = np.diff(self._digits)
        kind_masks = [digits == size, digits > 0, is_alnum]
        self._kind = np.select(kind_masks, [_NUMBER, _MIXED, _WORD], first)
        size_buckets = np.select(
            kind_masks, [np.minimum(size, 20), np.digitize(size, [8, 14]), 0]
        )
        self._shape = self._kind + size_buckets
        self._word = words.hashes()
        self._last_word = np.maximum.accumulate(
            np.arange(len(size)) * (self._kind == _WORD)
        )
        self._is_glued = words.starts == np.roll(words.ends, 1)
        leading_bytes = first << 16 | second << 8 | third
        is_over_255 = (size > 3) | (size == 3) & (
            leading_bytes > int.from_bytes(b"255")
        )
        is_bracketed_at = (self._word == _AT) & np.isin(np.roll(first, 1), list(b"[("))
        flags = {
            "anchors": (digits > 0)
            | (first == ord("@"))
            | is_bracketed_at
            | (self._word == _DOT),
            "breaks": first == ord("\n"),
            "ats": (first == ord("@")) | (self._word == _AT),
            "dots": (first == ord(".")) | (self._word == _DOT),
            "colons": first == ord(":"),
            "spaces": ~self._is_glued,
            "words": is_alnum & (digits < size),
            "large": (digits == size) & is_over_255,
        }
        self._totals = {name: prefix_sums(flag) for name, flag in flags.items()}

    def _outline(self, classes: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return prefix hashes of the token classes and spacing along each row of `token_idx`."""
        word = self._word[token_idx]
        adjacent = self._is_glued[token_idx] & (np.arange(MAX_ENTITY_TOKENS) > 0)
        hashes = hash_columns(
            [classes[token_idx] * 2 + adjacent, word * ((word == _AT) | (word == _DOT))]
        )
        return np.cumsum(
            hashes * np.cumprod(np.full(MAX_ENTITY_TOKENS, GOLDEN_RATIO_64, np.uint64)),
            axis=1,
        )

    def _features(
        self, start: np.ndarray, end: np.ndarray, shapes: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Return one hash per feature template (a combination of properties) and span."""

        def count(flag: str, skip: int = 0) -> np.ndarray:
            return np.minimum(
                self._totals[flag][end] - self._totals[flag][start + skip], 5
            )

        digit_start = self._digits[start]
        digit_end = self._digits[end]
        digits = np.minimum(digit_end - digit_start, 21)
        luhn_sum = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        )
        is_luhn = (luhn_sum % 10 == 0) & (digits > 12)
        words = count("words")
        ats = count("ats")
        dots = count("dots")
        spaces = count("spaces", 1)
        kind = self._kind
        word = self._word
        is_adjacent = self._is_glued
        span_templates = [
            [np.zeros_like(start)],
            [shapes, is_luhn, count("large") > 0],
            [kinds],
            [digits, is_luhn, words > 0],
            [ats, dots, spaces, words > 0],
            [count("colons"), dots, spaces],
            [dots, count("large"), words, end - start],
            [kind[start], kind[end - 1], spaces],
            [word[end - 1] * (kind[end - 1] == _WORD)],
        ]
        left = kind[start - 1] * is_adjacent[start]
        right = kind[end] * is_adjacent[end]
        lookahead = (end + 1) % len(kind)
        context_templates = [
            [left, kind[start - 2] * is_adjacent[start - 1] * is_adjacent[start]],
            [right, kind[lookahead] * is_adjacent[lookahead] * is_adjacent[end]],
            [word[start - 1], is_adjacent[start]],
            [word[end], is_adjacent[end]],
            [word[self._last_word[start - 1]] * (kind[start - 1] != ord("\n")), kinds],
        ]
        templates = enumerate([*span_templates, *context_templates])
        return np.stack(
            [hash_columns([np.full(len(start), i), *cols]) for i, cols in templates]
        )
