"""Tests for the invariants of rendezvous-hash sharding and golden-ratio data mixing."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payrisk.llm.frames import word_count
from payrisk.llm.mixing import DataMixture, capped_targets, source_sizes
from payrisk.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)


@pytest.fixture
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def test_shard_sizes_follow_weights_for_int_and_long_keys(keys):
    weights = {4: 1.0, 9: 3.0, 2: 6.0}
    counts = dict(keys.groupBy(shard_for_key("doc_id", weights)).count().collect())
    assert counts == pytest.approx({4: 2000, 9: 6000, 2: 12_000}, rel=0.06)
    int_keys_df = keys.select(col("doc_id").cast("int"))
    assert (
        dict(int_keys_df.groupBy(shard_for_key("doc_id", weights)).count().collect())
        == counts
    )


@pytest.mark.parametrize(
    "new, side, shard, share",
    [
        (equal_shard_weights(9), "to_shard", 8, 1 / 9),
        (equal_shard_weights(7), "from_shard", 7, 1 / 8),
        (equal_shard_weights(8) | {3: 2.0}, "to_shard", 3, 2 / 9 - 1 / 8),
    ],
)
def test_resharding_minimizes_data_movement(keys, new, side, shard, share):
    moved_counts = dict(
        find_moved_records(keys, equal_shard_weights(8), new)
        .groupBy(side)
        .count()
        .collect()
    )
    assert moved_counts == pytest.approx({shard: 20_000 * share}, rel=0.08)


def test_written_slots_are_contiguous_and_deterministic_with_edge_cases(
    spark, folder, capsys
):
    rows = [*edge_case_rows(), *((i % 150, f"text {i}") for i in range(300))]
    sharded_df = assign_shards(
        documents(spark, rows), equal_shard_weights(3), ties=["text"]
    )
    sharded_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )
    write_shards(sharded_df, folder, rows_per_file=40)
    stored_df = spark.read.parquet(folder)
    slots_by_shard = defaultdict(list)
    for row in stored_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert stored_df.count() == len(rows) and preserves_other_columns(stored_df)
    rerun_df = assign_shards(
        documents(spark, rows[::-1], 7), equal_shard_weights(3), ties=["text"]
    )
    assert stored_df.select(rerun_df.columns).exceptAll(rerun_df).isEmpty()


def test_rejects_invalid_weights():
    for weights in ({}, {0: 0.0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", weights)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 70, "c": 920, None: 0}
    targets = capped_targets(sizes, {"a": 5, "b": 2, "c": 3, None: 1}, 1000, 3)
    assert targets == {"a": 30, "b": 210, "c": 760, None: 0}
    assert capped_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        None: 0,
    }


def make_mix(spark, rows, num_partitions=3):
    corpus_df = documents(spark, rows, num_partitions)
    sizes = source_sizes(corpus_df, word_count())
    weights = {"web": 1, "books": 3, "code": 2, None: 9}
    return DataMixture(
        corpus_df, word_count(), sizes, capped_targets(sizes, weights, 9000, 3), 16
    )


ROWS = [
    (
        n,
        generate_text(n, n % 45),
        "en",
        [None, "code", "books", "books", *["web"] * 16][n % 20],
    )
    for n in range(400)
]


def test_blocks_are_full_and_every_prefix_matches_target_weights(spark):
    mix = make_mix(spark, ROWS)
    blocks = defaultdict(list)
    for segment in mix.pieces().sort("block_offset").collect():
        blocks[segment.slot].append(segment)
    assert sorted(blocks) == list(range(len(blocks)))
    tokens_by_source = Counter()
    token_occurrences = Counter()
    partial_block_counts = Counter()
    for slot, segments in sorted(blocks.items()):
        (source,) = {segment.source for segment in segments}
        *offsets, size = accumulate((segment.tokens for segment in segments), initial=0)
        assert offsets == [segment.block_offset for segment in segments] and size <= 16
        tokens_by_source[source] += size
        partial_block_counts[source] += size < 16
        for name, target in mix.targets.items():
            assert (
                abs(tokens_by_source[name] - target * (slot + 1) / len(blocks))
                <= 4 * 16
            )
        for row in segments:
            token_occurrences.update(
                (row.doc_id, row.epoch, row.first_token + n) for n in range(row.tokens)
            )
    assert tokens_by_source == {
        source: round(target) for source, target in mix.targets.items()
    }
    assert max(partial_block_counts.values()) == max(token_occurrences.values()) == 1
    assert all(
        epoch < 3 and token < doc_id % 45 for doc_id, epoch, token in token_occurrences
    )


def test_usage_and_whole_documents_handle_edge_cases(spark):
    rows = [row for row in ROWS + edge_case_rows() if row[0] != 906]
    mix = make_mix(spark, rows)
    usage_df = mix.usage().select("doc_id", "text", "source", "taken")
    assert Counter(usage_df.collect()) == Counter(
        make_mix(spark, rows[::-1], 5).usage().select(usage_df.columns).collect()
    )
    assert (
        usage_df.count() == len(rows)
        and usage_df.where(col("taken") > 3 * word_count()).isEmpty()
    )
    assert dict(usage_df.groupBy("source").sum("taken").collect()) == pytest.approx(
        mix.targets, abs=1
    )
    whole_docs_df = mix.whole_documents()
    for source, total_words in (
        whole_docs_df.groupBy("source").agg(F.sum(word_count())).collect()
    ):
        assert abs(total_words - mix.targets[source]) <= 23
    assert preserves_other_columns(mix.whole_documents(with_places=False))
