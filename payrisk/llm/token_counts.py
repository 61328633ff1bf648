"""Count tokens per section or field by tokenizing each document once.

Tokenizing the parts separately gives different tokens than a model will see, because tokens can
cross part boundaries. Instead, each token's character span is interval-joined with the part spans,
and an explicit policy allocates the tokens that cross a boundary. The per-part counts plus the
tokens outside all parts therefore always add up to the document total.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from payrisk.llm.arrays import group_indices, concat_ranges, run_starts, prefix_sums
from payrisk.llm.token_spans import TokenSpans, get_encoder_class, vocabulary_path
from payrisk.llm.words import text_chunks

# Section delimiter patterns.
LINE_END = r"\n+"
PARAGRAPH_END = r"\n\s*\n"
SENTENCE_END = r"[.!?]\s+|\n\s*"

_PART_TYPE = "struct<name: string, start: long, end: long, tokens: double>"
_COUNTS_SCHEMA = (
    f"n_tokens long, n_crossing long, outside double, parts array<{_PART_TYPE}>"
)


class BoundaryPolicy(Enum):
    """How to allocate a token that overlaps multiple parts."""

    FIRST = "first"
    LAST = "last"
    LARGEST = "largest"  # Largest character overlap; ties go to the first part
    SHARED = "shared"  # Split in proportion to character overlap


def allocate_tokens(
    token_spans: TokenSpans,
    starts: np.ndarray,
    ends: np.ndarray,
    policy: BoundaryPolicy,
) -> tuple[np.ndarray, int, int]:
    """Interval-join token spans with parts, which must be sorted by start offset.

    Returns the token count per part, and the numbers of tokens in multiple parts and in no part.
    """
    non_empty = np.flatnonzero(ends > starts)
    first_token = np.searchsorted(token_spans[1], starts[non_empty], "right")
    tokens_per_part = np.searchsorted(token_spans[0], ends[non_empty]) - first_token
    token = concat_ranges(first_token, tokens_per_part)
    part = non_empty[group_indices(tokens_per_part)]
    overlap = np.minimum(token_spans[1][token], ends[part]) - np.maximum(
        token_spans[0][token], starts[part]
    )
    parts_per_token = np.bincount(token, minlength=len(token_spans[0]))
    weights = np.ones(len(token))
    crossing = np.flatnonzero(parts_per_token[token] > 1)
    if policy is BoundaryPolicy.SHARED:
        weights = overlap / np.bincount(token, overlap)[token]
    else:
        sort_key = {
            BoundaryPolicy.FIRST: part,
            BoundaryPolicy.LAST: -part,
            BoundaryPolicy.LARGEST: -overlap,
        }[policy]
        ranked = crossing[np.lexsort((sort_key[crossing], token[crossing]))]
        weights[crossing] = 0
        weights[ranked[run_starts(token[ranked])]] = 1
    counts = np.bincount(part, weights, len(starts)).astype(float)
    return (
        counts,
        np.count_nonzero(parts_per_token > 1),
        np.count_nonzero(parts_per_token == 0),
    )


def count_by_section(
    documents: DataFrame,
    section_end: str = SENTENCE_END,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens per section of `text`, splitting after each match of the `section_end` regex.

    Returns one row per input row: `doc_id`, `n_tokens`, `n_crossing` (tokens in multiple parts),
    `outside` (tokens in none) and `parts`, with `name`, `start`, `end` (code points) and `tokens`.
    Section names are null. A null or empty text has no tokens and no sections. Strings that look
    like special tokens are treated as ordinary text.

    `vocabulary` is a file on the submitting machine: a `tiktoken` rank file, a `tokenizers` `.json`
    or a `sentencepiece` `.model`. The default vocabulary is read from `$TOKENIZER_DIR`.
    """
    pattern = re.compile(section_end)

    def find_sections(text: str, _: None) -> tuple:
        offsets = np.unique(
            [0, *(match.end() for match in pattern.finditer(text)), len(text)]
        )
        return [None] * (len(offsets) - 1), offsets[:-1], offsets[1:]

    return _count(
        documents, col("text"), lit(None).cast("int"), find_sections, policy, vocabulary
    )


def count_by_field(
    documents: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
    vocabulary: str | None = None,
) -> DataFrame:
    """Concatenate `fields` and count tokens per field. See `count_by_section` for the output.

    Parts are named after their fields. Null fields are treated as empty. Tokens that contain only
    separators count as `outside`.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]

    def get_field_spans(_: str, lengths: list[int]) -> tuple:
        starts = prefix_sums(np.add(lengths, len(separator)))[:-1]
        return fields, starts, starts + lengths

    text = concat_ws(separator, *values)
    lengths = array(*map(length, values))
    return _count(documents, text, lengths, get_field_spans, policy, vocabulary)


def count_by_span(
    documents: DataFrame,
    spans_col: str = "spans",
    name: str = "name",
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count tokens per precomputed span of `text`. See `count_by_section` for the output.

    `spans_col` is an array of structs with `start`, `end` and the field given by `name`. Spans are
    sorted by offset and clipped to the text. Null spans and spans with a null offset are dropped,
    and a span that ends before it starts is empty. `policy` also applies where spans overlap.
    """

    def normalise_span(span: Column) -> Column:
        offsets = (span[field].cast("long").alias(field) for field in ("start", "end"))
        return struct(*offsets, span[name].cast("string").alias("name"))

    def clip_spans(text: str, spans: list[dict] | None) -> tuple:
        spans = spans or []
        offsets = np.array([(span["start"], span["end"]) for span in spans], np.int64)
        starts, ends = offsets.reshape(-1, 2).clip(0, len(text)).T
        return [span["name"] for span in spans], starts, np.maximum(starts, ends)

    valid_spans = F.filter(
        spans_col, lambda span: isnotnull(span["start"]) & isnotnull(span["end"])
    )
    layout = sort_array(transform(valid_spans, normalise_span))
    return _count(documents, col("text"), layout, clip_spans, policy, vocabulary)


def _count(
    documents: DataFrame,
    text: Column,
    layout: Column,
    find_parts: Callable[[str, object], tuple],
    policy: BoundaryPolicy,
    vocabulary: str | None,
) -> DataFrame:
    path = vocabulary_path(vocabulary)
    encoder_class = get_encoder_class(path)
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_class(vocabulary_broadcast.value)
        for chunk in text_chunks(batches):
            totals, names, columns = [], [], []
            for doc_text, doc_layout in zip(
                chunk["text"].to_pylist(), chunk["layout"].to_pylist()
            ):
                token_spans = encoder.spans(doc_text)
                part_names, starts, ends = find_parts(doc_text, doc_layout)
                counts, n_crossing, n_outside = allocate_tokens(
                    token_spans, starts, ends, policy
                )
                totals.append(
                    (len(token_spans[0]), n_crossing, float(n_outside), len(counts))
                )
                names += part_names
                columns.append((starts, ends, counts))
            *totals, n_parts = map(np.array, zip(*totals))
            parts = pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), *map(np.concatenate, zip(*columns))],
                ["name", "start", "end", "tokens"],
            )
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    *totals,
                    pa.ListArray.from_arrays(prefix_sums(n_parts), parts),
                ],
                ["doc_id", "n_tokens", "n_crossing", "outside", "parts"],
            )

    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce(text, lit("")).alias("text"),
        layout.alias("layout"),
    )
    return texts.mapInArrow(count_tokens, f"doc_id long, {_COUNTS_SCHEMA}")
