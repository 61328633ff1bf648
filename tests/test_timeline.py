"""Compare window aggregates with a brute-force reference, with and without key salting."""

import random
from collections import Counter, namedtuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from payrisk.scale.skew import (
    KeyOrdering,
    SplitPoint,
    SkewProfile,
    salted_lookup_join,
    measure_skew,
    with_key_aggregates,
)
from payrisk.scale.timeline import BEFORE_CURRENT, UP_TO_CURRENT, RangeFrame, Timeline

Event = namedtuple("Event", "key at id value tag")
SCHEMA = "key string, at bigint, id string, value bigint, tag string"
AXIS = KeyOrdering(("key",), "at", "id")
SPANS = {
    "closed": RangeFrame(0, 10),
    "open": RangeFrame(1, 8),
    "long": RangeFrame(0, 90),
}


def random_events(seed, count=400):
    """Generate events with a hot key, tied and negative timestamps, and null keys and values."""
    rng = random.Random(seed)
    return [
        Event(
            rng.choice(["hot"] * 6 + [None, "warm", f"cold{rng.randrange(30)}"]),
            rng.choice([7, rng.randint(-40, 160), rng.randint(-40, 160)]),
            f"{rng.choice('aZé😀')}{i}",
            rng.choice([None, rng.randint(-50, 50), rng.randint(-50, 50)]),
            rng.choice([None, "", *"abcdefgh"]),
        )
        for i in range(count)
    ]


def measures(timeline):
    columns = {
        "so_far": timeline.sum("value", UP_TO_CURRENT),
        "rows_so_far": timeline.sum(lit(1), UP_TO_CURRENT),
        "max_earlier": timeline.max("value", BEFORE_CURRENT),
        "earliest": timeline.earliest("value"),
        "previous": timeline.previous("value"),
        "sum_preceding": timeline.sum_preceding("value"),
        "min_later": timeline.min_later("value"),
        "total": timeline.total("value"),
        "tag_first": timeline.min_within("tag", col("at")),
    }
    for name, frame in SPANS.items():
        columns[f"sum_{name}"] = timeline.sum("value", frame)
        columns[f"min_{name}"] = timeline.min("value", frame)
        columns[f"max_{name}"] = timeline.max("value", frame)
        columns[f"latest_{name}"] = timeline.latest("value", frame)
        columns[f"tags_{name}"] = timeline.count_distinct("tag", frame)
    return columns


def brute_force_expected_row(event, events):
    key_events = sorted(
        (e for e in events if e.key == event.key), key=lambda e: (e.at, e.id)
    )

    def non_null_values(predicate):
        return [e.value for e in key_events if predicate(e) and e.value is not None]

    preceding_values = non_null_values(lambda e: (e.at, e.id) < (event.at, event.id))
    running_values = non_null_values(lambda e: e.at <= event.at)
    all_values = non_null_values(lambda e: True)
    expected = {
        "so_far": sum(running_values),
        "rows_so_far": sum(e.at <= event.at for e in key_events),
        "max_earlier": max(non_null_values(lambda e: e.at < event.at), default=None),
        "earliest": running_values[0] if running_values else None,
        "previous": preceding_values[-1] if preceding_values else None,
        "sum_preceding": sum(preceding_values),
        "min_later": min(non_null_values(lambda e: e.at > event.at), default=None),
        "total": sum(all_values) if all_values else None,
        "tag_first": min(e.at for e in key_events if e.tag == event.tag),
    }
    for name, frame in SPANS.items():
        frame_events = [
            e for e in key_events if frame.near <= event.at - e.at < frame.far
        ]
        frame_values = [e.value for e in frame_events if e.value is not None]
        expected[f"sum_{name}"] = sum(frame_values)
        expected[f"min_{name}"] = min(frame_values, default=None)
        expected[f"max_{name}"] = max(frame_values, default=None)
        expected[f"latest_{name}"] = frame_values[-1] if frame_values else None
        expected[f"tags_{name}"] = len({e.tag for e in frame_events} - {None})
    return {**event._asdict(), **expected}


def assert_matches_brute_force(df, skew, events):
    timeline = Timeline(df, skew)
    actual = timeline.with_columns(**measures(timeline)).collect()
    assert len(actual) == len(events)
    assert {row.id: row.asDict() for row in actual} == {
        e.id: brute_force_expected_row(e, events) for e in events
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_aggregates_match_brute_force(spark, either_path, seed):
    events = random_events(seed)
    df = spark.createDataFrame(events, SCHEMA)
    assert_matches_brute_force(df, measure_skew(df, AXIS), events)


def test_results_are_independent_of_split_points(spark):
    events = random_events(3)
    df = spark.createDataFrame(events, SCHEMA)
    hot_key_id = df.filter("key = 'hot'").select(AXIS.owner()).first()[0]
    boundaries = [
        (-500, ""),
        (6, "x"),
        (7, ""),
        (7, "Z5"),
        (7, "é"),
        (8, ""),
        (17, "a"),
        (900, ""),
    ]
    split_points = tuple(SplitPoint(hot_key_id, *boundary) for boundary in boundaries)
    assert_matches_brute_force(df, SkewProfile(AXIS, split_points), events)


def test_ordering_without_partition_keys_aggregates_whole_table(spark, either_path):
    events = [event._replace(key="all") for event in random_events(4, 150)]
    df = spark.createDataFrame(events, SCHEMA)
    assert_matches_brute_force(
        df, measure_skew(df, KeyOrdering((), "at", "id")), events
    )


def test_hot_key_is_salted_even_with_identical_timestamps(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'hot', cast(id % 50000 AS string)) AS key",
        "if(id % 3 = 0, 5, id) AS at",
        "cast(id AS string) AS id",
    )
    skew = measure_skew(df, AXIS)
    hot_df = df.filter(skew.is_hot())
    assert [row.key for row in hot_df.select("key").distinct().collect()] == ["hot"]
    assert hot_df.groupBy(skew.salt()).count().agg(F.max("count")).first()[0] < 40_000


def test_lookup_join_and_key_aggregates_preserve_all_rows(spark, either_path):
    events = random_events(5)
    df = spark.createDataFrame(events, SCHEMA)
    skew = measure_skew(df, AXIS)
    names = {"hot": "H", "warm": "W", "cold3": "C", "absent": "A"}
    lookup_df = spark.createDataFrame(names.items(), "key string, name string")
    joined_rows = salted_lookup_join(df, lookup_df, skew).select("id", "name").collect()
    assert sorted(map(tuple, joined_rows)) == sorted(
        (e.id, names.get(e.key)) for e in events
    )

    key_counts = Counter(event.key for event in events)
    counts_df = with_key_aggregates(df, skew, {"size": F.count("id")}).select(
        "id", "size"
    )
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (e.id, key_counts[e.key]) for e in events
    )
