"""Tests for tokenization, hash lookups, packed shuffles and cumulative offsets."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from payrisk.llm.arrays import InvertedIndex, SortedHashIndex, mix64
from payrisk.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    pack,
    stack_records,
    sum_by_key,
    unpack,
)
from payrisk.llm.frames import with_offsets
from payrisk.llm.words import WORD_PATTERN, Words

NUMBERS = st.integers(0, 2**64 - 1) | st.integers(0, 3)
TEXTS = st.lists(
    st.none() | st.text("ab é\n\x0b\x00", max_size=90), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized = [re.findall(WORD_PATTERN, text or "") for text in texts]
    expected = [
        tuple(words[start : start + width])
        for words in tokenized
        if words
        for start in range(max(1, len(words) - width + 1))
    ]
    hashes, _ = Words.of(pa.array(texts, pa.string())).shingles(width, keep_short=True)
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * n + "b" + "a" * (length - n)
        for length in (62, 63, 200)
        for n in range(length)
    ]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)


@settings(deadline=None)
@given(st.lists(NUMBERS), st.lists(NUMBERS))
def test_index_lookups_return_exact_matches(indexed, probes):
    distinct = sorted(set(indexed))
    lookup_keys = np.array(probes + indexed, np.uint64)
    positions = SortedHashIndex(np.array(distinct, np.uint64)).find(lookup_keys)
    assert list(positions) == [
        distinct.index(x) if x in distinct else -1 for x in probes + indexed
    ]
    pairs = {
        (i, j)
        for i, x in enumerate(probes + indexed)
        for j, y in enumerate(indexed)
        if x == y
    }
    assert (
        set(zip(*InvertedIndex(np.array(indexed, np.uint64)).matches(lookup_keys)))
        == pairs
    )


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS), min_size=1), st.booleans())
def test_pack_unpack_round_trip(rows, sort_rows):
    records = np.array(sorted(rows) if sort_rows else rows, np.uint64).T.copy()
    assert (unpack(pack(records)) == records).all()


@pytest.mark.parametrize("fan_out", [64, 3], ids=["one hop", "three hops"])
def test_exchange_routes_each_key_to_one_shard(spark, fan_out):
    exchange = Exchange(
        20,
        lambda cols: mix64(cols[0]),
        lambda cols: sum_by_key(cols, cols[0], 1),
        fan_out,
    )
    keys_df = spark.range(3000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 7, id % 100) AS key"
    )
    blocks_df = keys_df.mapInArrow(
        lambda batches: exchange.send(
            stack_records(batch["key"].to_numpy(), 1) for batch in batches
        ),
        BLOCK_SCHEMA,
    )
    counts_df = exchange.by_shard(blocks_df).applyInArrow(
        lambda blocks: pa.table(
            [*exchange.receive(blocks).view(np.int64)], ["key", "n"]
        ),
        "key long, n long",
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        Counter(row.key for row in keys_df.collect()).items()
    )


def test_offsets_accumulate_across_cells(spark):
    df = spark.range(50).selectExpr("id", "id % 2 AS side")
    offsets_df = with_offsets(df, "before", "side", expr("id div 7"), ["id"], col("id"))
    assert {row.id: row.before for row in offsets_df.collect()} == {
        row_id: sum(range(row_id % 2, row_id, 2)) for row_id in range(50)
    }
