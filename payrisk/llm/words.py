"""Vectorised word splitting and hashing for Arrow batches of texts."""

import string
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    group_indices,
    concat_ranges,
    slices_by_weight,
    prefix_sums,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables that map word bytes to 1 and delimiter bytes to 0.
NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
LETTER_OR_DIGIT = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD = 64


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` bytes of `text`."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(lengths, chunk_bytes):
            yield batch[row_slice]


def blank_non_ascii_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII character that is not a letter, mark or digit with a space."""
    return pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " ")


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace the sharp s with "ss", so it matches its uppercase form SS."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), "ß", "ss")


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of the newline-terminated texts and their boundary offsets."""
    encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts))
    return b"\n".join([*encoded_texts, b""]), prefix_sums(lengths + 1)


class Words(NamedTuple):
    """Byte spans of the words in `data`. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split each text into maximal runs of `word_bytes`. A null text has no words."""
        return cls.of_bytes(*concat_text_bytes(texts), word_bytes)

    @classmethod
    def of_bytes(cls, data: bytes, offsets: np.ndarray, word_bytes: bytes) -> "Words":
        """Split already concatenated texts into maximal runs of `word_bytes`."""
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return group_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processing eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ first_block)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (blocks[self.starts[pending] + offset] & mask)
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(digest.digest())
        return hashes

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end].decode(errors="ignore") for start, end in spans]

    def shingles(self, width: int, keep_short: bool = False) -> "Shingles":
        """Hash all shingles of `width` words. With `keep_short`, a shorter text is one shingle."""
        word_counts = self.counts()
        shingle_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & keep_short
        )
        # Zero-pad between texts so a short text's shingle doesn't extend into the next text.
        padded = np.zeros(len(self.starts) + (len(word_counts) + 1) * width, np.uint64)
        text_starts = self.bounds[:-1] + np.arange(len(word_counts)) * width
        padded[concat_ranges(text_starts, word_counts)] = self.hashes()
        rolling_hashes = padded[:-width]
        for step in range(1, width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[step : step - width]
            )
        return Shingles(
            mix64(rolling_hashes[concat_ranges(text_starts, shingle_counts)]),
            shingle_counts,
        )


class Shingles(NamedTuple):
    """Word shingle hashes in text order, and the number of shingles per text."""

    hashes: np.ndarray
    counts: np.ndarray
