"""Filter documents using heuristic rules and per-language perplexity bounds.

Text above the upper bound is atypical for its language: noise, markup, all caps or a wrong language
label. Text below the lower bound is too predictable: boilerplate and mass-produced duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from payrisk.llm.arrays import group_indices, concat_ranges, prefix_sums
from payrisk.llm.frames import checkpoint_and_cleanup
from payrisk.llm.language_model import LanguageModel
from payrisk.llm.words import NOT_SPACE, Words, concat_text_bytes, text_chunks
from payrisk.scale.joins import join_null_safe

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_NON_SYMBOL_BYTES = bytes(byte for byte in range(256) if byte not in SYMBOLS)
_SPACE_OR_CONTINUATION_BYTES = bytes(
    byte for byte in range(256) if not NOT_SPACE[byte] or byte >> 6 == 2
)
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the heuristic rules, and Tukey fences on log perplexity.

    Each fence is a multiple of the interquartile range (IQR) beyond its quartile. Unlike percentile
    cutoffs, fences reject nothing from a language with no outliers. The IQR is floored at
    `min_spread` nats, so a language with few documents or many duplicates avoids a zero-width band.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lower_fence: float = 3.0
    upper_fence: float = 3.0
    min_spread: float = 0.25


def compute_text_metrics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `QUALITY_METRICS` for each text.

    `word_chars` counts the code points in words, and `n_dup_lines` the non-blank lines that
    duplicate an earlier line. `n_repeat_words` counts the words in shingles repeated in the text.
    """
    data, offsets = concat_text_bytes(texts)
    words = Words.of_bytes(data, offsets, NOT_SPACE)
    basic_metrics = []
    for start, end in zip(offsets, offsets[1:]):
        text = data[start:end]
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_chars = text.translate(None, _SPACE_OR_CONTINUATION_BYTES)
        symbols = word_chars.translate(None, _NON_SYMBOL_BYTES)
        basic_metrics.append(
            (len(word_chars), len(symbols), len(lines) - len(set(lines)))
        )

    hashes, counts = words.shingles(REPEAT_WINDOW)
    shingle_keys = hashes + group_indices(counts).view(np.uint64)
    order = np.argsort(shingle_keys)
    dup_indices = np.flatnonzero(np.diff(shingle_keys[order]) == 0)
    repeat_starts = concat_ranges(words.bounds[:-1], counts)[
        order[np.concatenate([dup_indices, dup_indices + 1])]
    ]
    is_repeat = np.zeros(len(words.starts), bool)
    is_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return [
        words.counts(),
        *np.array(basic_metrics).T,
        np.diff(prefix_sums(is_repeat)[words.bounds]),
    ]


def perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `lower` and `upper` bounds per `lang` from documents that pass the heuristic rules.

    Quartiles are estimated from a histogram with a bin width of 0.001 nats. Documents are
    deduplicated by perplexity, so identical texts count once.
    """
    bin_idx = floor(log("perplexity") * _BINS_PER_NAT).alias("step")
    valid_docs = scored.filter("NOT base_failed AND perplexity IS NOT NULL")
    histogram = (
        valid_docs.select("lang", "perplexity")
        .distinct()
        .groupBy("lang", bin_idx)
        .count()
    )
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    q1, q3 = (
        F.min(when(col("share") >= quartile, col("step"))) / _BINS_PER_NAT
        for quartile in (0.25, 0.75)
    )
    iqr = greatest(q3 - q1, lit(rules.min_spread))
    lower = q1 - rules.lower_fence * iqr
    upper = q3 + rules.upper_fence * iqr
    cdf_by_lang = histogram.withColumn("share", cdf).groupBy("lang")
    return cdf_by_lang.agg(exp(lower).alias("lower"), exp(upper).alias("upper"))


def evaluate_quality(
    documents: DataFrame, model: LanguageModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's `QUALITY_METRICS`, `base_failed`, `kept`, `perplexity` and bounds.

    Text with no words, or in a language the model doesn't cover, has null perplexity and is not
    kept. A null `lang` is treated as its own language. Rows with the same non-null `doc_id` are
    parts of one document and share a perplexity, so duplicating a row leaves it with the score it
    would have alone. Other columns are ignored.
    """

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            passthrough = chunk.drop_columns("text")
            columns = [*passthrough.columns, *compute_text_metrics(chunk["text"])]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *QUALITY_METRICS]
            )

    doc_id = col("doc_id").cast("long")
    join_key = coalesce(doc_id, xxhash64("lang", "text")).alias("id")
    texts = documents.select(join_key, doc_id, "lang", "text")
    schema = "id long, doc_id long, lang string, " + ", ".join(
        f"{x} long" for x in QUALITY_METRICS
    )
    metrics = checkpoint_and_cleanup(texts.mapInArrow(compute_batch_metrics, schema))
    token_counts = metrics.groupBy("id").agg(
        expr("sum(n_words + int(n_words > 0)) AS tokens")
    )
    log_probs = model.log_probabilities(texts).join(token_counts, "id")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = metrics.join(log_probs, "id", "left").select(
        "doc_id",
        "lang",
        *QUALITY_METRICS,
        ((col("n_words") < rules.min_words) | is_repetitive).alias("base_failed"),
        expr("if(n_words > 0, exp(-log_probability / tokens), NULL) AS perplexity"),
    )
    scored = checkpoint_and_cleanup(scored)
    return join_null_safe(
        scored, perplexity_bands(scored, rules), ["lang"], "left"
    ).selectExpr(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "NOT base_failed AND (perplexity BETWEEN lower AND upper) IS TRUE AS kept",
        "lang",
        "perplexity",
        "lower",
        "upper",
    )
