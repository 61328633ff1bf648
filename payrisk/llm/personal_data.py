"""Detect and redact personal data (PII) with regexes and a semi-Markov conditional random field.

The regexes match standard formats. The model scores each bounded-length segment as a whole, using
its shape, digit count, check digit and context, and predicts boundaries and types jointly. It adds
coverage for national phone formats, IPv6 and spelled-out addresses, adjacent numbers, credentials,
and bank account and social security numbers.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, udf

from payrisk.llm.frames import wrap_rows, unwrap_rows
from payrisk.llm.personal_data_training import KINDS
from payrisk.llm.personal_patterns import Span, pattern_spans
from payrisk.llm.semi_crf import SemiMarkovCrf
from payrisk.llm.span_features import ANCHOR_PATTERN, Tokens
from payrisk.llm.words import text_chunks

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def predict_spans(texts: pa.Array, model: SemiMarkovCrf) -> list[list[Span]]:
    """Return the entity spans in each text's highest-scoring segmentation."""
    tokens = Tokens(texts)
    spans_by_text = [[] for _ in range(len(texts))]
    for start, end, label in model.decode(tokens.candidates()):
        span = Span(
            KINDS[label - 1], int(tokens.starts[start]), int(tokens.ends[end - 1])
        )
        spans_by_text[tokens.text[start]].append(span)
    return spans_by_text


def find_personal_data(documents: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Add the PII `spans` in each `text`: `kind`, `start`, `end` (code points) and `by_pattern`.

    Spans are sorted by kind in `KINDS` order, then by position. All regex spans are kept, and model
    spans are added unless contained in a regex span of the same kind. Null text has no spans.
    All rows are preserved, and an existing `spans` column is overwritten.
    """

    @arrow_udf(_SPANS_TYPE)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_chunks(
            (pa.record_batch({"text": texts}) for texts in batches)
        ):
            spans = [[] for _ in range(len(chunk))]
            candidate_indices = pc.indices_nonzero(
                pc.match_substring_regex(chunk["text"], ANCHOR_PATTERN)
            )
            texts = chunk["text"].take(candidate_indices)
            merged_spans = map(
                _merged,
                map(pattern_spans, texts.to_pylist()),
                predict_spans(texts, model),
            )
            for row_idx, row_spans in zip(candidate_indices.to_pylist(), merged_spans):
                spans[row_idx] = row_spans
            yield pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return unwrap_rows(wrap_rows(documents, spans=detect_spans("text")), "spans")


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span of `text` detected by `find_personal_data` with a tag like `<EMAIL>`.

    Overlapping spans are merged and use the first span's tag.
    """

    @udf("string", useArrow=True)
    def redact_text(text: str | None, spans: list) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return text and "".join(parts) + text[cursor:]

    return annotated_docs.withColumn("text", redact_text("text", "spans"))


def _merged(by_pattern: list[Span], by_model: list[Span]) -> list[tuple]:
    regex_spans = sorted(by_pattern)
    spans = [(*span, True) for span in by_pattern]
    for span in by_model:
        idx = bisect_right(regex_spans, (span.kind, span.start, math.inf))
        if (
            not idx
            or regex_spans[idx - 1].kind != span.kind
            or regex_spans[idx - 1].end < span.end
        ):
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))
