"""Exact Jaccard similarity self-join on word shingles, using a forest of signature trees.

A single tree over the whole corpus would prune nothing, as the OR of many bitmaps is all ones. The
shingle sets are therefore partitioned into trees of bounded size and routed by two exact filters:

1. A set with too many shingles exclusive to its text cannot reach the threshold and is excluded.
2. Prefix filter: similar sets must share one of the rarest shingles of each. A set only probes
   trees whose root contains such a shingle and satisfies the size and overlap bounds.

Traversing the trees then finds every similar pair. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from payrisk.llm.arrays import run_starts, prefix_sums
from payrisk.llm.exchange import BLOCK_SCHEMA, Exchange, stack_records, sum_by_key
from payrisk.llm.frames import (
    wrap_rows,
    join_skewed,
    checkpoint_and_cleanup,
    text_bytes,
    unwrap_rows,
)
from payrisk.llm.signature_tree import SignatureTree
from payrisk.llm.words import WORD_PATTERN, Shingles, Words, text_chunks
from payrisk.scale.components import connected_components
from payrisk.scale.ranking import first_per_key

_MULTIPLE = 0
_SET_OVERHEAD = 32
_SCREEN_SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class JoinSettings:
    """Shingling, threshold and partition size settings for the similarity join.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    `percent` / 100. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer
    than `shingle_words` words forms a single shingle. Each tree holds about `tree_tokens` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    tree_tokens: int = 200_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Give a percent from 1 to 100, and shingles of at least one word"
            )

    def shingles(self, texts: pa.Array) -> Shingles:
        """Return the hashes of all word shingles and the shingle count of each text."""
        return Words.of(pc.ascii_lower(texts)).shingles(
            self.shingle_words, keep_short=True
        )


def similarity_groups(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components of the similarity graph.

    Returns one row per document, with `doc_id`, `n_shingles`, `component_id` and `component_size`.
    The component id is the minimum non-null `doc_id` in the component. Duplicate texts and rows are
    linked. Null texts and texts without words have no shingles and no links. Other input columns
    are ignored.

    `count_links` adds `n_links`, the number of other rows linked to each document. Exact duplicates
    only need to be counted, but near-duplicates must then be compared pairwise.
    """
    digests, sets = _build_shingle_sets(documents, settings)
    members = _with_components(digests, sets, settings)
    components = members.groupBy("component").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    if count_links:
        members = join_skewed(members, _count_links(digests, sets, settings), "digest")
    return join_skewed(members, components, "component").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, least, doc_id) AS component_id",
        "if(n_shingles > 0, size, 1) AS component_size",
        *(["if(n_shingles > 0, links, 0) AS n_links"] if count_links else []),
    )


def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `similarity` for every similar pair of distinct texts.

    Exact duplicates are represented by their minimum id. The output is quadratic in the number of
    near-duplicates; use `similarity_groups` if only cluster membership is needed.
    """
    digests, sets = _build_shingle_sets(documents, settings)
    pairs = _find_similar_set_pairs(sets, settings)
    canonical = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("name"))
        .join(sets, "digest")
    )
    return (
        pairs.join(canonical.select("id", "name", "size"), "id")
        .join(
            canonical.selectExpr(
                "id AS other", "name AS other_name", "size AS other_size"
            ),
            "other",
        )
        .selectExpr(
            "if(other_name < name, other_name, name) AS doc_id",
            "if(other_name < name, name, other_name) AS other_id",
            "overlap / (size + other_size - overlap) AS similarity",
        )
    )


def drop_near_copies(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping each component's lowest-id row and all texts without words."""
    members = _with_components(
        *_build_shingle_sets(documents, settings), settings
    ).filter("n_shingles > 0")
    canonical = first_per_key(
        members, ["component"], [asc_nulls_last("doc_id"), "digest"]
    )
    rows = wrap_rows(
        documents, key=struct(col("doc_id").cast("long").alias("doc_id"), _digest())
    )
    has_words = coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    deduplicated = first_per_key(rows.filter(has_words), ["key"], ["key"]).join(
        canonical.select(struct("doc_id", "digest").alias("key")), "key", "left_semi"
    )
    return unwrap_rows(deduplicated.unionByName(rows.filter(~has_words)))


def _find_similar_set_pairs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the distinct pairs of similar sets with their `overlap`."""

    def find_pairs(ids: np.ndarray, _: np.ndarray, tree: SignatureTree) -> dict:
        left, right, overlap = np.array(list(tree.links()), np.int64).reshape(-1, 3).T
        low, high = np.sort([ids[left], ids[right]], axis=0)
        return {"id": low, "other": high, "overlap": overlap}

    candidates = _build_candidate_groups(
        sets.selectExpr("*", "id AS group"), _build_prefixes(sets, settings), settings
    )
    return _traverse_trees(
        candidates, find_pairs, "id long, other long, overlap long", settings
    ).distinct()


def _count_links(
    digests: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """For each `digest`, count the `links` from one of its rows to exact and near-duplicates."""
    digest_counts = digests.groupBy("digest").agg(count("*").alias("copies"))
    set_counts = checkpoint_and_cleanup(
        sets.select("id", "digest").join(digest_counts, "digest")
    )
    edges = _find_similar_set_pairs(sets, settings).selectExpr(
        "stack(2, id, other, other, id) AS (own, id)"
    )
    neighbor_counts = (
        join_skewed(edges, set_counts.drop("digest"), "id")
        .groupBy(col("own").alias("id"))
        .agg(F.sum("copies").alias("partners"))
        .join(set_counts.drop("copies"), "id")
    )
    all_counts = digest_counts.join(neighbor_counts, "digest", "left")
    return all_counts.selectExpr(
        "digest", "copies - 1 + coalesce(partners, 0) AS links"
    )


def _with_components(
    digests: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add a `component` column identifying each document's connected component."""
    # First compare each set within its two MinHash partitions. This merges even very large clusters
    # of near-duplicates in linear time, so the exhaustive pass only compares unmerged groups.
    singletons = sets.selectExpr("*", "id AS group", "0 AS lane")
    assignments = singletons.withColumn(
        "tree", explode(array("tree", -1 - col("second_tree")))
    )
    groups = _merged(singletons.select("id", "group"), assignments, settings)
    candidates = _build_candidate_groups(
        sets.join(groups, "id"), _build_prefixes(sets, settings), settings
    )
    groups = _merged(groups, candidates, settings).join(
        sets.select("id", "digest"), "id"
    )
    component = struct("group", when(isnull("group"), col("digest")))
    return digests.join(groups, "digest", "left").withColumn("component", component)


def _digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _count_exclusive_shingles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """For each text `key`, return `own`, a lower bound on the number of shingles exclusive to it.

    Shingles are sampled by hash range, at twice the fraction of exclusive shingles that rules out
    any match. Each is shuffled with its text's key, or `_MULTIPLE` if it occurs in several texts.
    """
    max_hash = min(2 * (101 - settings.percent) * 2**64 // 100, 2**64 - 1)

    def merge_text_keys(records: np.ndarray) -> np.ndarray:
        shingles, keys = records.take(np.argsort(records[0]), axis=1)
        starts = run_starts(shingles)
        min_key = np.minimum.reduceat(keys, starts)
        max_key = np.maximum.reduceat(keys, starts)
        return stack_records(
            shingles[starts], np.where(min_key == max_key, min_key, _MULTIPLE)
        )

    num_shards = text_bytes(texts) // _SCREEN_SHARD_BYTES + 1
    by_shingle = Exchange(num_shards, lambda records: records[0], merge_text_keys)
    by_text = Exchange(
        num_shards, lambda records: records[0], lambda x: sum_by_key(x, x[0], 1)
    )

    def sample_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in text_chunks(batches):
            hashes, counts = settings.shingles(chunk["text"])
            sample = np.flatnonzero(hashes <= max_hash)
            yield stack_records(
                hashes[sample], np.repeat(chunk["key"].to_numpy(), counts)[sample]
            )

    def emit_partial_counts(blocks: pa.Table) -> pa.Table:
        keys = by_shingle.receive(blocks)[1]
        return by_text.send_table([stack_records(keys[keys != _MULTIPLE], 1)])

    def sum_counts(blocks: pa.Table) -> pa.Table:
        return pa.table([*by_text.receive(blocks).view(np.int64)], ["key", "own"])

    sampled = texts.drop("doc_id").mapInArrow(
        lambda batches: by_shingle.send(sample_shingles(batches)), BLOCK_SCHEMA
    )
    partial_counts = by_shingle.by_shard(sampled).applyInArrow(
        emit_partial_counts, BLOCK_SCHEMA
    )
    return checkpoint_and_cleanup(
        by_text.by_shard(partial_counts).applyInArrow(sum_counts, "key long, own long")
    )


def _build_shingle_sets(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `digest` and `n_shingles`, and the distinct candidate shingle sets."""
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("key")
    )

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, counts = settings.shingles(chunk["text"])
            sorted_hashes = map(
                np.sort, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1])
            )
            sets = [tokens[run_starts(tokens)] for tokens in sorted_hashes]
            sizes = np.array([len(tokens) for tokens in sets])
            is_candidate = (
                100 * (sizes - chunk["own"].to_numpy()) >= settings.percent * sizes
            )
            tokens = np.concatenate(sets)[np.repeat(is_candidate, sizes)]
            token_lists = pa.ListArray.from_arrays(
                prefix_sums(sizes * is_candidate), tokens
            )
            columns = [chunk["doc_id"], chunk["digest"], sizes, token_lists]
            yield pa.record_batch(columns, ["doc_id", "digest", "n_shingles", "tokens"])

    with_counts = texts.join(
        _count_exclusive_shingles(texts, settings), "key", "left"
    ).fillna(0, "own")
    shingled = checkpoint_and_cleanup(
        with_counts.select("doc_id", "text", "own", _digest()).mapInArrow(
            extract_shingles,
            "doc_id long, digest binary, n_shingles long, tokens array<long>",
        )
    )
    sets = first_per_key(shingled.filter(size("tokens") > 0), ["digest"], ["digest"])
    sets = checkpoint_and_cleanup(
        sets.select(
            monotonically_increasing_id().alias("id"),
            "digest",
            col("n_shingles").alias("size"),
            "tokens",
        )
    )
    return shingled.drop("tokens"), _partition_by_minhash(sets, settings)


def _partition_by_minhash(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Partition the sets into trees by each of two MinHash keys, salting oversized buckets."""
    weight = col("size") + _SET_OVERHEAD
    num_trees = (sets.select(F.sum(weight)).first()[0] or 0) // settings.tree_tokens + 1
    min_hashes = {"tree": array_min("tokens"), "second_tree": array_max("tokens")}
    assignments = sets.select(
        "id", weight.alias("weight"), *(x.alias(n) for n, x in min_hashes.items())
    )
    for name in min_hashes:
        num_salts = ceil(F.sum("weight") / settings.tree_tokens)
        buckets = assignments.groupBy(name).agg(num_salts.alias("lanes"))
        salt = pmod(xxhash64("id", lit(name)), "lanes")
        tree = pmod(xxhash64(name, salt), lit(num_trees))
        assignments = (
            join_skewed(assignments, buckets, name).withColumn(name, tree).drop("lanes")
        )
    return sets.join(checkpoint_and_cleanup(assignments.drop("weight")), "id")


def _build_prefixes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's rarest shared shingles, for prefix filtering.

    `room` is the maximum possible overlap from that shingle onward, in rarest-first order.
    """
    tokens = sets.select("id", "size", explode("tokens").alias("token"))
    shared_tokens = tokens.groupBy("token").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), desc("token"))
    return checkpoint_and_cleanup(
        join_skewed(tokens, shared_tokens, "token")
        .withColumn("room", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("room") >= settings.percent * col("size"))
        .select("id", "token", "room")
    )


def _build_candidate_groups(
    sets: DataFrame, prefixes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Partition sets by `tree` and `lane`, co-locating every similar pair from different groups.

    At least one set in such a pair is outside the most frequent group for their rarest common
    shingle, so that group does not need to probe other trees. A tree with many probes is
    replicated, with `lane` as the salt.
    """
    percent = settings.percent
    postings = prefixes.join(sets.select("id", "size", "tree", "group"), "id")
    group_counts = postings.groupBy("token", "group").count().groupBy("token")
    top_groups = group_counts.agg(
        expr("max(struct(count, group)).group leader"), expr("count(*) groups")
    )
    shared_postings = checkpoint_and_cleanup(
        join_skewed(postings, top_groups.filter("groups > 1"), "token")
    )
    tree_bounds = shared_postings.groupBy("token", "tree").agg(
        F.min("size").alias("smallest"),
        F.max("room").alias("most_room"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    probes = checkpoint_and_cleanup(
        join_skewed(
            shared_postings.filter("group != leader").drop("tree"), tree_bounds, "token"
        )
        .filter("NOT group <=> only_group")
        .filter(f"100 * least(room, most_room) >= {percent} * greatest(size, smallest)")
        .filter(
            f"{100 + percent} * least(room, most_room) >= {percent} * (size + smallest)"
        )
        .select("id", "size", "tree")
        .distinct()
    )
    num_salts = ceil(F.sum(col("size") + _SET_OVERHEAD) / settings.tree_tokens)
    salt_counts = probes.groupBy("tree").agg(num_salts.alias("lanes"))
    salt = pmod(xxhash64("id"), "lanes")
    salted_probes = join_skewed(probes, salt_counts, "tree").select("id", "tree", salt)
    replicas = sets.join(salt_counts, "tree").selectExpr(
        "id", "tree", "explode(sequence(0, lanes - 1))"
    )
    assignments = salted_probes.union(replicas).toDF("id", "tree", "lane").distinct()
    return assignments.join(sets.drop("tree"), "id")


def _merged(
    groups: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each set's `group` after merging groups linked within any candidate partition."""

    def find_merges(_: np.ndarray, group_ids: np.ndarray, tree: SignatureTree) -> dict:
        edges = np.unique([group_ids, tree.merge_groups(group_ids)], axis=1)
        return dict(zip(("group", "merged"), edges[:, edges[0] != edges[1]].copy()))

    edges = _traverse_trees(
        candidates, find_merges, "group long, merged long", settings
    )
    components = connected_components(checkpoint_and_cleanup(edges)).withColumnRenamed(
        "node", "group"
    )
    labeled = groups.join(components, "group", "left")
    return checkpoint_and_cleanup(
        labeled.selectExpr("id", "coalesce(component, group) AS group")
    )


def _traverse_trees(
    candidates: DataFrame, traverse: Callable, schema: str, settings: JoinSettings
) -> DataFrame:
    """Build and traverse a tree per partition, with leaves sorted by size bucket and MinHash."""

    def build_and_traverse(rows: pa.Table) -> pa.Table:
        tokens = rows["tokens"].combine_chunks()
        sizes = tokens.value_lengths().to_numpy()
        sets = np.split(tokens.flatten().to_numpy(), np.cumsum(sizes)[:-1])
        ids = rows["id"].to_numpy()
        groups = rows["group"].to_numpy()
        order = np.lexsort(
            (ids, groups, [s[0] for s in sets], np.floor(4 * np.log2(sizes)))
        )
        tree = SignatureTree([sets[i] for i in order], settings.percent)
        return pa.table(traverse(ids[order], groups[order], tree))

    grouped = candidates.select("tree", "lane", "id", "group", "tokens").groupBy(
        "tree", "lane"
    )
    return grouped.applyInArrow(build_and_traverse, schema)
