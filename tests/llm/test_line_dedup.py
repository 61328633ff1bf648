"""Test the suffix array and line deduplication against brute-force implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from payrisk.llm.line_dedup import RepeatedRunRule, delete_repeated_runs
from payrisk.llm.suffix_array import SuffixArray
from tests.llm.corpus import column_by_id, documents, edge_case_rows


def test_suffix_array_ranks_lcp_and_earlier_matches_equal_brute_force(
    spark, either_path
):
    rng = random.Random(3)
    sequences = [rng.choices("aab", k=rng.randint(1, 7)) for _ in range(30)] + [
        ["a"] * 7
    ]
    suffixes = {
        10 * n + pos: seq[pos:]
        for n, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    symbols = sorted(suffix[0] for suffix in suffixes.values())
    rows = [
        (
            pos,
            pos // 10,
            len(sequences[pos // 10]),
            len(suffix),
            symbols.index(suffix[0]),
        )
        for pos, suffix in suffixes.items()
    ]
    schema = "position long, sequence long, length long, left long, rank long"
    suffix_array = SuffixArray.build(spark.createDataFrame(rows, schema))
    sorted_suffixes = sorted(suffixes.values())
    ranks = column_by_id(suffix_array.ranks, "rank", "position")
    assert ranks == {
        pos: sorted_suffixes.index(suffix) for pos, suffix in suffixes.items()
    }
    assert column_by_id(suffix_array.common_prefixes(), "lcp", "rank") == {
        rank: len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for rank in ranks.values()
    }
    longest_matches = {
        pos: max(
            (len(commonprefix([suffix, suffixes[x]])) for x in suffixes if x < pos),
            default=0,
        )
        for pos, suffix in suffixes.items()
    }
    actual = column_by_id(
        suffix_array.longest_earlier_matches(block=9), "matched", "position"
    )
    assert actual == {pos: length for pos, length in longest_matches.items() if length}


def test_delete_repeated_runs_matches_brute_force(spark):
    rng = random.Random(8)
    rule = RepeatedRunRule(min_lines=3, min_chars=12)
    shared_lines = ["a", "b", "c", "d", "middling", "a rather long line"]
    texts = [
        [
            rng.choice([*shared_lines, f"own {n} {pos}"])
            for pos in range(rng.randint(1, 12))
        ]
        for n in range(80)
    ]
    texts += [texts[5], texts[5] + texts[9], ["a"] * 20]
    seen, expected = set(), {}
    for doc_id, lines in enumerate(texts):
        deleted = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and rule.holds(len(run), len("".join(run))):
                    deleted.update(range(start, end))
                seen.add(run)
        expected[doc_id] = "\n".join(
            line for pos, line in enumerate(lines) if pos not in deleted
        )
    docs_df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    assert column_by_id(delete_repeated_runs(docs_df, rule), "text") == expected


def test_removes_isolated_short_duplicate_lines_regardless_of_frequency(
    spark, either_path
):
    shared_lines = ["footer"] * 12 + ["note"] * 2
    rows = [(n, f"top {n}\n{line}\nbottom {n}") for n, line in enumerate(shared_lines)]
    actual = delete_repeated_runs(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [
        (
            (n, text, 3, 0, [])
            if n in (0, 12)
            else (n, f"top {n}\nbottom {n}", 3, 1, [(1, 1)])
        )
        for n, text in rows
    ]


@pytest.mark.parametrize(
    "rule, expected",
    [
        (RepeatedRunRule(), (2, "new\n\nother", 5, 3, [(1, 3), (6, 6)])),
        (RepeatedRunRule(min_lines=2), (2, "new\n\nother\ntitle", 5, 2, [(1, 3)])),
    ],
    ids=["every repeat", "sparing single short lines"],
)
def test_handles_blank_lines_whitespace_and_edge_cases(spark, rule, expected):
    first_row = (1, "title\none\ntwo\nend")
    rows = [
        first_row,
        first_row,
        (2, "new\n one \r\n\ntwo\n\nother\ntitle"),
        *edge_case_rows(),
    ]
    actual = delete_repeated_runs(documents(spark, rows), rule).collect()
    (changed,) = [row for row in actual if row.deleted_runs]
    assert tuple(changed) == expected
    unchanged = Counter(
        (row.doc_id, row.text) for row in actual if not row.deleted_runs
    )
    assert unchanged == Counter(row[:2] for row in rows if row[0] != 2)
