"""Tests for the language model against a reference implementation, and for the quality filters."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.language_model import LanguageModel, ModelSettings
from payrisk.llm.quality import evaluate_quality, compute_text_metrics
from payrisk.llm.words import WORD_PATTERN
from tests.llm.corpus import column_by_id, documents, edge_case_rows, generate_text


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, implemented directly from its recursive definition."""

    def __init__(self, texts, order, min_count):
        self.order = order
        self.seen = Counter()
        self.adjusted = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            self.seen.update(ngram[start:] for start in range(order))
            self.adjusted[ngram] += 1
        self.adjusted.update(ngram[1:] for ngram in self.seen if len(ngram) > 1)
        self.having = Counter(
            (len(ngram), count) for ngram, count in self.adjusted.items()
        )
        self.words = [ngram for ngram in self.seen if len(ngram) == 1]
        self.totals = Counter()
        self.masses = defaultdict(dict)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            if self.seen[ngram] >= min_count:
                self.masses[ngram[:-1]][ngram] = count - self.discount(
                    len(ngram), min(count, 3)
                )

    def ngrams(self, text):
        words = [0] * (self.order - 1) + text.lower().split() + [1]
        return zip(*(words[start:] for start in range(self.order)))

    def discount(self, length, count):
        n1, n2, n_count, n_next = (
            self.having[length, x] for x in (1, 2, count, count + 1)
        )
        estimate = (
            n_count
            and n1
            and count - (count + 1) * n1 / (n1 + 2 * n2) * n_next / n_count
        )
        return estimate if 0 < estimate < count else count / 2

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        masses = self.masses[ngram[:-1]]
        total = self.totals[ngram[:-1]] or 1
        return (
            masses.get(ngram, 0) / total
            + (1 - sum(masses.values()) / total) * lower_order_prob
        )


@pytest.mark.parametrize(
    "model_settings",
    [
        ModelSettings(order=2, min_count=1, passes=1),
        ModelSettings(
            order=4, min_count=2, passes=2, shard_bytes=3000, broadcast_rarity=100
        ),
    ],
    ids=["whole bigrams", "pruned and sharded 4-grams"],
)
def test_log_probabilities_match_reference_model(spark, model_settings):
    rows = [
        (n, generate_text(n, 1 + n % 50, 30 + 300 * (n % 2)), [None, "en"][n % 2])
        for n in range(160)
    ]
    eval_rows = [
        *rows[:40],
        (200, "Never SEEN ke KE", "en"),
        (201, generate_text("new", 80), None),
    ]
    model = LanguageModel.count(documents(spark, rows), model_settings)
    unscorable_rows = [(300, "ke li", "xx"), (301, " ", "en"), (302, None, "en")]
    eval_df = documents(spark, eval_rows + unscorable_rows).selectExpr(
        "doc_id AS id", "lang", "text"
    )
    actual = column_by_id(model.log_probabilities(eval_df), "log_probability", "id")
    order, expected = model_settings.order, {}
    for language in (None, "en"):
        train_texts = [text for _, text, lang in rows if lang == language]
        reference = ReferenceKneserNeyModel(
            train_texts, order, model_settings.min_count
        )
        context = ("ke",) * (order - 1)
        outcomes = [*reference.words, ("unknown",)]
        assert sum(
            reference.chance(context + word) for word in outcomes
        ) == pytest.approx(1)
        for doc_id, text, lang in eval_rows:
            if lang == language:
                expected[doc_id] = sum(
                    math.log(reference.chance(x)) for x in reference.ngrams(text)
                )
    assert actual == pytest.approx(expected, abs=1e-4)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aa   é#|\n\r\x1c\xa0", max_size=80), min_size=1, max_size=4
    )
)
def test_text_metrics_match_brute_force(texts):
    def brute_force_metrics(text):
        words = re.findall(WORD_PATTERN, text)
        lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
        windows = [words[start : start + 5] for start in range(len(words) - 4)]
        duplicate_starts = [
            start for start, window in enumerate(windows) if windows.count(window) > 1
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(5)
        }
        symbol_count = len(re.findall("[#*$%&|<>]", text))
        return (
            len(words),
            len("".join(words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(duplicate_positions),
        )

    texts = [*texts, "a b c d e f a b c d e", "a a a a a a"]
    actual = compute_text_metrics(pa.array(texts, pa.string()))
    assert list(zip(*actual)) == [brute_force_metrics(text or "") for text in texts]


def test_perplexity_bounds_reject_noise_and_boilerplate_per_language(spark):
    large_vocab_rows = [(n, generate_text(n, 150), "en") for n in range(200)]
    small_vocab_rows = [(n, generate_text(n, 150, 12), "tp") for n in range(200, 300)]
    noise = (300, " ".join(f"q{n}" for n in range(99)), "en")
    mislabelled = (301, generate_text("rich", 150, 10**6), "tp")
    boilerplate = [
        (n, " ".join(f"w{x}" for x in range(40)), "en") for n in range(400, 550)
    ]
    corpus_df = documents(
        spark,
        [
            *large_vocab_rows,
            *small_vocab_rows,
            noise,
            mislabelled,
            *boilerplate,
            *edge_case_rows(),
        ],
    )
    results = evaluate_quality(corpus_df, LanguageModel.count(corpus_df)).collect()
    assert len(results) == corpus_df.count()
    by_id = {row.doc_id: row for row in results}
    assert all(by_id[n].kept or by_id[n].base_failed for n in range(300))
    assert all(
        by_id[n].perplexity > by_id[n].upper and not by_id[n].kept for n in (300, 301)
    )
    assert by_id[400].perplexity < by_id[400].lower and not by_id[400].kept
    assert by_id[903].kept and by_id[None].kept
    for blank_id in (900, 901, 902):
        assert (
            by_id[blank_id][1:8] == (0, 0, 0, 0, 0, True, False)
            and not by_id[blank_id].perplexity
        )
