"""Modified Kneser-Ney n-gram models, one per language, trained on a whole corpus.

Smoothing follows Chen and Goodman (1998), with three discounts per order. An n-gram seen fewer
than `min_count` times is counted but pruned, and all its probability mass goes to the backoff; this
also prevents a document from scoring well just because it was in the training data.

An n-gram's probability and backoff are collapsed into one weight (Heafield et al., 2012), so a
text's log probability is the sum of the weights of its stored n-grams. The model is therefore a
table of sorted hash arrays, each of which can compute a partial score independently. Only a
bounded number of the most frequent n-grams are also broadcast.

Words are lowercased, whitespace-delimited tokens hashed to 32 bits; in the rare case of a hash
collision, words share their counts.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)

from payrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    SortedHashIndex,
    mix64,
    group_indices,
    concat_ranges,
    prefix_sums,
)
from payrisk.llm.exchange import BLOCK_SCHEMA, Exchange, stack_records, sum_by_key
from payrisk.llm.frames import scratch_space, checkpoint_and_cleanup, text_bytes
from payrisk.llm.words import Words, text_chunks

# Fixed-point unit in nats. Weights are integer multiples of it, so sums are order-independent.
WEIGHT_UNIT = 2.0**-24

_NO_WORD, _START, _END = range(3)
_ROUTING_MASK = 2**32 - 1
_TEXTS_PER_SHARD = 8192
_NGRAM, _CONTEXT, _COUNT_OF_COUNTS = range(3)
_NGRAM_COUNTS_SCHEMA = (
    "language long, kind long, length long, key long, context long, suffix long,"
    " last long, seen long, adjusted long"
)


@dataclass(frozen=True)
class ModelSettings:
    """Language model settings. Only `order` and `min_count` affect scores.

    Counting and scoring each scan the corpus `passes` times and shuffle 1/`passes` of the n-grams
    at a time, which bounds scratch disk usage. A task handles the n-grams of `shard_bytes` of text
    at once. N-grams with a relative frequency of at least 1/`broadcast_rarity` are broadcast.
    """

    order: int = 2
    min_count: int = 5
    passes: int = 3
    shard_bytes: int = 4 << 20
    broadcast_rarity: int = 1 << 22

    def __post_init__(self):
        if not 2 <= self.order <= 7:
            raise ValueError("The order must be from 2 to 7")


class Tokens(NamedTuple):
    """A tokenized chunk of texts, each padded with `order` start tokens and one end token."""

    words: np.ndarray
    text: np.ndarray
    language: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, order: int) -> "Tokens":
        tokenized = Words.of(pc.utf8_lower(chunk["text"]))
        counts = tokenized.counts()
        padded_counts = np.where(counts > 0, counts + order + 1, 0)
        starts = prefix_sums(padded_counts)[:-1] + order
        text_idx = group_indices(padded_counts)
        words = np.full(len(text_idx), _START, np.uint64)
        words[concat_ranges(starts, counts)] = np.maximum(
            tokenized.hashes() >> 32, _END + 1
        )
        words[(starts + counts)[counts > 0]] = _END
        lang_hashes = [
            zlib.crc32(repr(lang).encode()) for lang in chunk["lang"].to_pylist()
        ]
        language = np.repeat(np.array(lang_hashes, np.uint64), padded_counts)
        return cls(
            words, text_idx, language, np.arange(len(text_idx)) - starts[text_idx]
        )


def _key(language: np.ndarray, words: Iterable[np.ndarray]) -> np.ndarray:
    """Hash an n-gram with its language. Leading `_NO_WORD` padding does not affect the hash."""
    return mix64(
        reduce(lambda acc, word: (acc + word) * GOLDEN_RATIO_64, words, 0) + language
    )


def _pack_label(language: np.ndarray, kind: int, length: int) -> np.ndarray:
    return language << 5 | kind << 3 | length


@dataclass(frozen=True)
class _Counter:
    """Counts n-grams as records of a label, `order` words, a raw count and an adjusted count.

    N-grams are assigned to passes by their penultimate word. Their contexts and their suffixes down
    to bigrams contain that word too, so only unigrams need to be aggregated across passes.
    """

    settings: ModelSettings
    exchange: Exchange

    @classmethod
    def sized(cls, settings: ModelSettings, num_shards: int) -> "_Counter":
        def route(records: np.ndarray) -> np.ndarray:
            return _key(records[0], records[1:-2])

        def combine(records: np.ndarray) -> np.ndarray:
            return sum_by_key(records, route(records), 2)

        return cls(
            settings, Exchange(num_shards, route, combine, sorted_field=settings.order)
        )

    def tallies(self, texts: DataFrame, pass_idx: int) -> DataFrame:
        blocks = texts.mapInArrow(
            lambda batches: self.exchange.send(self._read(batches, pass_idx)),
            BLOCK_SCHEMA,
        )
        for length in range(self.settings.order, 1, -1):
            blocks = self.exchange.by_shard(blocks).applyInArrow(
                self._step_down(length), BLOCK_SCHEMA
            )
        return self.exchange.by_shard(blocks).applyInArrow(
            lambda group: self._rows(group), _NGRAM_COUNTS_SCHEMA
        )

    def _read(
        self, batches: Iterable[pa.RecordBatch], pass_idx: int
    ) -> Iterator[np.ndarray]:
        order = self.settings.order
        for chunk in text_chunks(batches):
            words, _, language, positions = Tokens.of(chunk, order)
            in_pass = (positions[1:] >= 0) & (
                words[:-1] * self.settings.passes >> 32 == pass_idx
            )
            ends = np.flatnonzero(in_pass) + 1
            ngram = (words[ends - lag] for lag in reversed(range(order)))
            yield stack_records(
                _pack_label(language[ends], _NGRAM, order), *ngram, 1, 1
            )

    def _step_down(self, length: int) -> Callable[[pa.Table], pa.Table]:
        """Build a UDF that derives suffixes and contexts from fully counted n-grams of `length`."""

        def derive_lower_order(records: np.ndarray) -> Iterator[np.ndarray]:
            yield self._worth_keeping(records)
            label, *words, raw_counts, adjusted = records.compress(
                records[0] & 31 == length, axis=1
            )
            language, ngram = label >> 5, words[-length:]
            padding = [_NO_WORD] * (len(words) - length + 1)
            yield stack_records(
                _pack_label(language, _NGRAM, length - 1),
                *padding,
                *ngram[1:],
                raw_counts,
                1,
            )
            context_label = _pack_label(language, _CONTEXT, length - 1)
            contexts = stack_records(
                context_label, *padding, *ngram[:-1], raw_counts, adjusted
            )
            # A highest-order context's total is its raw count, which the suffixes already provide.
            yield contexts.compress(
                (length < len(words)) | (ngram[-2] == _START), axis=1
            )
            bins, sizes = np.unique(
                language << 3 | np.minimum(adjusted, 5), return_counts=True
            )
            bin_label = _pack_label(bins >> 3, _COUNT_OF_COUNTS, length)
            yield stack_records(
                bin_label, *[_NO_WORD] * (len(words) - 1), bins & 7, sizes, 0
            )

        return lambda blocks: self.exchange.send_table(
            derive_lower_order(self.exchange.receive(blocks))
        )

    def _worth_keeping(self, records: np.ndarray) -> np.ndarray:
        is_partial = (records[0] & 31 == 1) | (records[0] >> 3 & 3 == _COUNT_OF_COUNTS)
        return records.compress(
            is_partial | (records[-2] >= self.settings.min_count), axis=1
        )

    def _rows(self, blocks: pa.Table) -> pa.Table:
        label, *words, raw_counts, adjusted = self._worth_keeping(
            self.exchange.receive(blocks)
        )
        language, length = label >> 5, label & 7
        suffix = [
            word * (len(words) - position < length)
            for position, word in enumerate(words)
        ]
        fields = {
            "language": language,
            "kind": label >> 3 & 3,
            "length": length,
            "key": _key(language, words),
            "context": _key(language, words[:-1]),
            "suffix": _key(language, suffix),
            "last": words[-1] * (label >> 3 & 3 == _COUNT_OF_COUNTS),
            "seen": raw_counts,
            "adjusted": adjusted,
        }
        return pa.table({name: field.view(np.int64) for name, field in fields.items()})


def _estimate_discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate three discounts per language and length, using 0.5, 1 and 1.5 for sparse data."""

    def count_ngrams(count: int) -> Column:
        return F.sum(when(col("adjusted") == count, col("ngrams")).otherwise(0))

    def estimate_discount(count: int) -> Column:
        scale = try_divide(count_ngrams(1), count_ngrams(1) + 2 * count_ngrams(2))
        estimate = count - (count + 1) * scale * try_divide(
            count_ngrams(count + 1), count_ngrams(count)
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    discounts = array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    return counts_of_counts.groupBy("language", "length").agg(discounts)


def _weights(
    counts: DataFrame, settings: ModelSettings, checkpoint: Callable
) -> DataFrame:
    """Compute each term's `key`, `weight` and `seen` count. A key may have two additive terms."""
    ngrams = counts.filter(col("kind") == _NGRAM)
    sum_exprs = [F.sum(name).alias(name) for name in ("seen", "adjusted")]
    group_cols = ["language", "length", "key", "context", "suffix"]
    unigrams = checkpoint(
        ngrams.filter("length = 1").groupBy(group_cols).agg(*sum_exprs)
    )
    discounts = _estimate_discounts(
        counts.filter(col("kind") == _COUNT_OF_COUNTS)
        .selectExpr("language", "length", "last AS adjusted", "seen AS ngrams")
        .unionByName(
            unigrams.selectExpr("language", "length", "adjusted", "1 AS ngrams")
        )
    )
    language_totals = unigrams.groupBy(col("context").alias("key")).agg(
        *sum_exprs, F.count("*").alias("words")
    )
    retained_unigrams = unigrams.filter(col("seen") >= settings.min_count)
    retained_ngrams = (
        ngrams.filter("length > 1").select(unigrams.columns).union(retained_unigrams)
    )
    context_cols = ["key", "seen", "adjusted"]
    contexts = (
        retained_ngrams.filter(col("length") == settings.order - 1)
        .selectExpr("key", "seen", "seen AS adjusted")
        .union(counts.filter(col("kind") == _CONTEXT).select(context_cols))
        .union(language_totals.select(context_cols))
    )
    discounted = retained_ngrams.join(discounts, ["language", "length"]).selectExpr(
        *group_cols[1:],
        "seen",
        "adjusted - discounts[int(least(adjusted, 3)) - 1] AS mass",
    )
    backoffs = (
        discounted.groupBy("context")
        .agg(F.sum(col("mass").cast("decimal(28,9)")).cast("double").alias("given"))
        .join(
            contexts.selectExpr("key AS context", "adjusted AS total", "seen AS used"),
            "context",
        )
        .selectExpr("context", "total", "used", "1 - given / total AS backoff")
    )
    backoffs = checkpoint(backoffs)
    probs = discounted.join(backoffs, "context").withColumn(
        "share", expr("mass / total")
    )
    probs = checkpoint(
        probs.select("length", "key", "suffix", "seen", "share", "backoff")
    )
    # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
    lower_order = language_totals.selectExpr("key", "seen", "1 / (words + 1) AS chance")
    terms = [
        lower_order.selectExpr("key", "ln(chance) AS weight", "seen"),
        backoffs.selectExpr("context AS key", "ln(backoff) AS weight", "used AS seen"),
    ]
    for length in range(1, settings.order + 1):
        lower_order = (
            probs.filter(col("length") == length)
            .join(lower_order.selectExpr("key AS suffix", "chance AS below"), "suffix")
            .selectExpr(
                "key", "seen", "backoff * below AS rest", "share + rest AS chance"
            )
        )
        terms.append(
            lower_order.selectExpr("key", "ln(chance / rest) AS weight", "seen")
        )
    return reduce(DataFrame.unionByName, terms)


def _build_shard_arrays(
    terms: DataFrame, num_shards: int, broadcast_threshold: int
) -> DataFrame:
    """Build each shard's keys and weights, plus pairs for counts above `broadcast_threshold`."""

    def serialize_shard(shard: tuple, group: pa.Table) -> pa.Table:
        records = stack_records(
            *(group[name].to_numpy() for name in ("key", "weight", "is_frequent"))
        )
        records = sum_by_key(records, records[0], 2)
        frequent = records[:2].T[records[2] > 0]
        arrays = {"keys": records[0], "weights": records[1], "frequent": frequent}
        return pa.table(
            {"shard": list(shard), **{n: [x.tobytes()] for n, x in arrays.items()}}
        )

    sharded_df = terms.select(
        (col("key").bitwiseAND(_ROUTING_MASK) % num_shards).alias("shard"),
        "key",
        rint(col("weight") / WEIGHT_UNIT).cast("long").alias("weight"),
        (col("seen") > broadcast_threshold).cast("long").alias("is_frequent"),
    )
    schema = "shard long, keys binary, weights binary, frequent binary"
    return sharded_df.groupBy("shard").applyInArrow(serialize_shard, schema)


@dataclass(frozen=True)
class LanguageModel:
    """Sharded n-gram model.

    `arrays` has one row per `shard`, with sorted 64-bit `keys` and their `weights` as bytes.
    """

    settings: ModelSettings
    shards: int
    arrays: DataFrame
    frequent: Broadcast

    @classmethod
    def count(
        cls, documents: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> Self:
        """Train a model on the `text` column for each `lang` value, including null."""
        texts = documents.select("lang", "text")
        num_shards = text_bytes(texts) // (settings.shard_bytes * settings.passes) + 1
        counter = _Counter.sized(settings, num_shards)
        with scratch_space(documents.sparkSession) as checkpoint:
            pass_counts = [
                checkpoint(counter.tallies(texts, i)) for i in range(settings.passes)
            ]
            counts = reduce(DataFrame.unionByName, pass_counts)
            token_total_df = counts.filter(f"kind = {_NGRAM} AND length = 1").select(
                F.sum("seen")
            )
            # Counts of each order sum to the token total, so few n-grams can exceed the threshold.
            threshold = (token_total_df.first()[0] or 0) // settings.broadcast_rarity
            arrays = checkpoint_and_cleanup(
                _build_shard_arrays(
                    _weights(counts, settings, checkpoint), num_shards, threshold
                )
            )
        frequent_bytes = b"".join(
            arrays.select("frequent").toArrow()["frequent"].to_pylist()
        )
        pairs = np.frombuffer(frequent_bytes, np.uint64).reshape(-1, 2)
        sorted_pairs = pairs[np.argsort(pairs[:, 0])].T.copy()
        frequent = documents.sparkSession.sparkContext.broadcast(sorted_pairs)
        return cls(settings, num_shards, arrays.drop("frequent"), frequent)

    def log_probabilities(self, documents: DataFrame) -> DataFrame:
        """Compute the natural `log_probability` per `id`, over all its texts' words and end tokens.

        `documents` has a non-null long `id`, `lang` and `text`. Ids with no words, or with texts
        only in languages missing from the model, are omitted.
        """
        texts = documents.select("id", "lang", "text")
        scorer = _Scorer.sized(
            self.settings.order, self.frequent, self.shards, texts.count()
        )
        assigned_pass = pmod(xxhash64("id"), lit(self.settings.passes))
        pass_scores = [
            checkpoint_and_cleanup(
                scorer.sums(texts.filter(assigned_pass == pass_idx), self.arrays)
            )
            for pass_idx in range(self.settings.passes)
        ]
        log_probability = (col("weight") * WEIGHT_UNIT).alias("log_probability")
        return reduce(DataFrame.unionByName, pass_scores).select("id", log_probability)


@dataclass(frozen=True)
class _Scorer:
    """Sends (key, text id) lookup requests to the model's shards and sums the returned weights."""

    order: int
    frequent: Broadcast
    questions: Exchange
    answers: Exchange

    @classmethod
    def sized(
        cls, order: int, frequent: Broadcast, num_shards: int, num_texts: int
    ) -> Self:
        requests = Exchange(
            num_shards,
            lambda records: records[0] & _ROUTING_MASK,
            lambda records: records,
        )
        num_groups = num_texts // _TEXTS_PER_SHARD + 1
        responses = Exchange(
            num_groups,
            lambda records: mix64(records[0]),
            lambda records: sum_by_key(records, records[0], 1),
        )
        return cls(order, frequent, requests, responses)

    def sums(self, texts: DataFrame, arrays: DataFrame) -> DataFrame:
        requests_df = texts.mapInArrow(
            lambda batches: self.questions.send(self._ask(batches)), BLOCK_SCHEMA
        )
        cogrouped = self.questions.by_shard(requests_df).cogroup(
            arrays.groupBy("shard")
        )
        responses_df = cogrouped.applyInArrow(
            lambda requests, shards: self._answer(requests, shards), BLOCK_SCHEMA
        )
        return self.answers.by_shard(responses_df).applyInArrow(
            lambda group: pa.table(
                [*self.answers.receive(group).view(np.int64)], ["id", "weight"]
            ),
            "id long, weight long",
        )

    def _ask(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield lookup requests as (key, id, weight already resolved from the broadcast)."""
        index = SortedHashIndex(self.frequent.value[0])
        weights = self.frequent.value[1]
        weights = np.append(weights.view(np.int64), 0)
        for chunk in text_chunks(batches):
            ids = chunk["id"].to_numpy().view(np.uint64)
            words, text_idx, language, positions = Tokens.of(chunk, self.order)
            resolved = np.zeros(len(words), np.int64)
            ngram = []
            for length in range(self.order + 1):
                # Start tokens are not predicted, but still contribute their backoff weights.
                is_scored = positions >= (-1 if length else 0)
                keys = _key(language, ngram)
                match_idx = index.find(keys)
                resolved += weights[match_idx] * is_scored
                misses = np.flatnonzero(is_scored & (match_idx < 0))
                yield stack_records(keys[misses], ids[text_idx[misses]], 0)
                ngram.insert(0, np.roll(words, length))
            # Forward the partial sums from the broadcast under a dummy key that matches no n-gram.
            sums = np.diff(
                prefix_sums(resolved)[
                    np.searchsorted(text_idx, np.arange(len(ids) + 1))
                ]
            )
            yield stack_records(mix64(ids) & _ROUTING_MASK, ids, sums)

    def _answer(self, requests: pa.Table, shards: pa.Table) -> pa.Table:
        if not len(requests):
            return self.answers.send_table([])
        keys, ids, sums = self.questions.receive(requests)
        for shard in shards.to_pylist():
            match_idx = SortedHashIndex(np.frombuffer(shard["keys"], np.uint64)).find(
                keys
            )
            sums += np.frombuffer(shard["weights"], np.uint64)[match_idx] * (
                match_idx >= 0
            )
        return self.answers.send_table(
            [stack_records(ids, sums).compress(sums != 0, axis=1)]
        )
