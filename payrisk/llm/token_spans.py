"""Tokenizers that return token offsets, for three vocabulary file formats.

Each imports its library lazily on construction, so only the one in use has to be installed.
"""

import base64
import os
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np

from payrisk.llm.arrays import prefix_sums

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Token start and end offsets in code points. Both arrays are non-decreasing, and no span is
# empty: when a character is split across tokens, each of their spans includes it.
TokenSpans = tuple[np.ndarray, np.ndarray]

_LONG_WHITESPACE_PATTERN = re.compile(r"\s{100000}")


class RankFileEncoder:
    """Byte-level BPE encoder loaded from a `tiktoken` rank file."""

    def __init__(self, vocabulary: bytes, split_pattern: str = BYTE_BPE_SPLIT):
        import tiktoken

        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: str) -> TokenSpans:
        """Return token spans derived from the tokens' byte lengths."""
        byte_offsets = prefix_sums(self._lengths[self._encode(text)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The split regex overflows its stack on a million consecutive spaces.
            offsets = [
                0,
                *(
                    match.start() + 1
                    for match in _LONG_WHITESPACE_PATTERN.finditer(text)
                ),
                len(text),
            ]
            encoded_chunks = (
                self._encoding.encode_ordinary(text[a:b]) for a, b in pairwise(offsets)
            )
            return np.concatenate(list(encoded_chunks))


class JsonEncoder:
    """Encoder for a `tokenizers` JSON file, with truncation, padding and special tokens off."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.encode_special_tokens = True

    def spans(self, text: str) -> TokenSpans:
        """Return token spans in the unnormalised text. No span covers dropped whitespace."""
        return _expand_empty_spans(
            self._tokenizer.encode(text, add_special_tokens=False).offsets, len(text)
        )


class SentencePieceEncoder:
    """Encoder for a `sentencepiece` model."""

    def __init__(self, vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=vocabulary)

    def spans(self, text: str) -> TokenSpans:
        """Return token spans. The model's dummy prefix space maps to the first character."""
        pieces = self._processor.encode(text, out_type="offset_mapping")
        return _expand_empty_spans(pieces["offsets"], len(text))


def vocabulary_path(vocabulary: str | None) -> Path:
    """Return the given vocabulary path, falling back to the default file in `$TOKENIZER_DIR`."""
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a vocabulary file, or set TOKENIZER_DIR to a folder of them"
        )
    return Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def get_encoder_class(
    path: Path,
) -> type[RankFileEncoder | JsonEncoder | SentencePieceEncoder]:
    """Return the encoder class for the file extension, defaulting to `RankFileEncoder`."""
    return {".json": JsonEncoder, ".model": SentencePieceEncoder}.get(
        path.suffix, RankFileEncoder
    )


def _expand_empty_spans(
    offsets: Sequence[tuple[int, int]], text_length: int
) -> TokenSpans:
    """Expand each empty span to the next character, or to the last one at the end of the text."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(np.maximum.accumulate(starts), text_length - 1)
    return starts, np.maximum.accumulate(np.maximum(ends, starts + 1))
