"""Delete the later copies of repeated runs of lines, found with a suffix array over line ids.

Lines are compared without the white space at their ends, and blank lines are skipped. A line that
occurs only once can't be part of a repeat, so the suffix array is built over the stretches of
lines between those.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    collect_list,
    isnotnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from payrisk.llm.frames import (
    identity,
    join_skewed,
    map_rows,
    checkpoint_and_cleanup,
    with_offsets,
)
from payrisk.llm.suffix_array import SuffixArray
from payrisk.llm.words import WHITE_SPACE
from payrisk.scale.ranking import first_per_key

_RESULT_SCHEMA = (
    "doc_id long, text string, n_lines long, n_deleted_lines long,"
    " deleted_runs array<struct<first_line: long, last_line: long>>"
)


@dataclass(frozen=True)
class RepeatedRunRule:
    """A repeated run is deleted if it has `min_lines` lines or `min_chars` characters.

    By default that is every repeat, as boilerplate is mostly one short line amid a text's own.
    `min_lines=2` spares such lines, headings and boilerplate alike, however often they occur.
    """

    min_lines: int = 1
    min_chars: int = 100

    def holds(self, lines, chars):
        """Apply the rule to numbers or to columns."""
        return (lines >= self.min_lines) | (chars >= self.min_chars)


def delete_repeated_runs(
    documents: DataFrame, rule: RepeatedRunRule = RepeatedRunRule()
) -> DataFrame:
    """One row per document, with its `text` rid of the runs that occur earlier in the corpus.

    Earlier means in a document with a lesser `doc_id`, or further up in the same text. A null id
    comes first, and texts with one id are ordered by their hash. Rows equal in id and text are one
    document, and each gets its result. The first occurrence of every line survives. A null text
    stays null, and other columns are ignored.

    `n_lines` and `n_deleted_lines` count non-blank lines. `deleted_runs` has the maximal repeats
    that were deleted, by line number from 0; they may overlap, and take their blank lines along.
    """
    lines = _find_candidate_segments(_find_repeated_lines(documents), rule)
    matches = SuffixArray.build(_encode_line_ids(lines)).longest_earlier_matches()
    repeats = collect_list(struct("line", "matched")).alias("repeats")
    per_document = lines.join(matches, "position").groupBy("identity").agg(repeats)
    texts = documents.select(
        identity().alias("identity"), col("doc_id").cast("long"), "text"
    )

    def rewrite(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield {
                "doc_id": row["doc_id"],
                **_remove_runs_from_text(row["text"], row["repeats"], rule),
            }

    return map_rows(
        texts.join(per_document, "identity", "left").drop("identity"),
        rewrite,
        _RESULT_SCHEMA,
    )


def _find_repeated_lines(documents: DataFrame) -> DataFrame:
    """The places of the lines that occur twice or more, with their `digest` and `chars`."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    digests = transform(
        array_remove(trimmed, ""),
        lambda line: struct(
            unhex(md5(line)).alias("digest"), length(line).alias("chars")
        ),
    )
    listed = documents.select(identity().alias("identity"), digests.alias("digests"))
    lines = checkpoint_and_cleanup(
        first_per_key(listed, ["identity"], ["identity"])
        .select("identity", posexplode_outer("digests").alias("line", "content"))
        .filter(isnotnull("line"))
        .select("identity", "line", "content.*")
    )
    repeated = lines.groupBy("digest").count().filter("count > 1")
    return join_skewed(lines, repeated, "digest", "left_semi")


def _find_candidate_segments(lines: DataFrame, rule: RepeatedRunRule) -> DataFrame:
    """Lay the unbroken stretches that could hold a run at positions that follow corpus order."""
    in_document = Window.partitionBy("identity").orderBy("line")
    stretch = Window.partitionBy("identity", "gaps")
    # The checkpoint keeps the sampling for the ranges from computing all of this twice.
    long_enough = checkpoint_and_cleanup(
        lines.withColumn("gaps", col("line") - row_number().over(in_document))
        .select(
            "identity",
            "line",
            "digest",
            F.count("*").over(stretch).alias("length"),
            F.sum("chars").over(stretch).alias("chars"),
            (F.max("line").over(stretch) - col("line") + 1).alias("left"),
        )
        .filter(rule.holds(col("length"), col("chars")))
    )
    ends = long_enough.filter("left = 1").selectExpr("identity", "line + 1 AS line")
    spaced = long_enough.unionByName(ends, allowMissingColumns=True)
    laid = spaced.repartitionByRange("identity").sortWithinPartitions(
        "identity", "line"
    )
    numbered = checkpoint_and_cleanup(
        laid.withColumn("position", monotonically_increasing_id())
    )
    return numbered.filter(isnotnull("digest"))


def _encode_line_ids(lines: DataFrame) -> DataFrame:
    """The stretches as sequences of line ids. A line's id counts the lines with a lesser digest."""
    counted = lines.groupBy("digest").count().withColumn("all", lit(0))
    cell = substring("digest", 1, 1 + (lines.count() >= 1 << 24))
    ids = with_offsets(counted, "rank", "all", cell, ["digest"], col("count"))
    return join_skewed(lines, ids, "digest").selectExpr(
        "position", "position + left AS sequence", "length", "left", "rank"
    )


def _remove_runs_from_text(
    text: str | None, repeats: list[dict] | None, rule: RepeatedRunRule
) -> dict:
    lines = (text or "").split("\n")
    sizes = [len(line.strip(WHITE_SPACE)) for line in lines]
    filled = [number for number, size in enumerate(sizes) if size]
    chars = [0, *accumulate(sizes[number] for number in filled)]
    runs, kept, deleted, reached = [], [], 0, 0
    for start, count in sorted(
        (repeat["line"], repeat["matched"]) for repeat in repeats or []
    ):
        end = start + count
        if end > reached and rule.holds(count, chars[end] - chars[start]):
            kept += lines[runs[-1]["last_line"] + 1 if runs else 0 : filled[start]]
            runs.append({"first_line": filled[start], "last_line": filled[end - 1]})
            deleted = deleted + end - max(start, reached)
            reached = end
    if runs:
        text = "\n".join(kept + lines[runs[-1]["last_line"] + 1 :])
    return {
        "text": text,
        "n_lines": len(filled),
        "n_deleted_lines": deleted,
        "deleted_runs": runs,
    }
