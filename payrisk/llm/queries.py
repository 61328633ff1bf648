"""Predefined queries that run each corpus operator on the tables in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from payrisk.llm.capture_index import lookup_captures, write_index
from payrisk.llm.decontamination import flag_leaks
from payrisk.llm.frames import word_count
from payrisk.llm.language_model import LanguageModel
from payrisk.llm.line_dedup import delete_repeated_runs
from payrisk.llm.mixing import DataMixture, capped_targets, source_sizes
from payrisk.llm.personal_data import find_personal_data
from payrisk.llm.personal_data_training import train_personal_data
from payrisk.llm.personal_patterns import PATTERN_KINDS
from payrisk.llm.quality import evaluate_quality
from payrisk.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from payrisk.llm.similarity_join import JoinSettings, similarity_groups
from payrisk.llm.tables import is_held_out, read_corpus
from payrisk.llm.token_counts import count_by_section
from payrisk.llm.toxicity import THRESHOLD, ToxicityModel
from payrisk.llm.toxicity_training import train_toxicity
from payrisk.llm.warc import read_records, write_warc
from payrisk.session import cut_lineage, work_folder

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and index all pages as WARC, then read each back by URL and return its metadata."""
    output_dir = work_folder(spark, "archive")
    captures = write_warc(read_corpus(spark, data_dir, "pages"), f"{output_dir}/warc")
    write_index(captures, f"{output_dir}/index")
    records = read_records(
        lookup_captures(captures.select("url"), f"{output_dir}/index"),
        f"{output_dir}/warc",
    )
    metadata = cut_lineage(
        records.withColumn("payload", octet_length("payload").cast("long"))
    )
    responses = metadata.filter("record_type = 'response'").selectExpr(
        "record_id AS response", "page_id AS response_page", "payload AS payload_bytes"
    )
    resolved = metadata.withColumn(
        "response", coalesce("refers_to_record", "record_id")
    )
    return resolved.join(responses, "response", "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = toxicity_model(spark, data_dir).score()
    documents = read_corpus(spark, data_dir, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines from each document that occur earlier in the corpus."""
    return delete_repeated_runs(read_corpus(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and perplexity under a model fit on the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    return evaluate_quality(documents, LanguageModel.count(documents))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in eight shards, and its shard after resharding to nine."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        records, equal_shard_weights(SHARDS), ties=["size", "text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", shard_for_key("doc_id", equal_shard_weights(SHARDS + 1))
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-sentence token counts."""
    return count_by_section(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    documents, benchmark = (
        read_corpus(spark, data_dir, x) for x in ("documents", "benchmark")
    )
    flagged = flag_leaks(documents, benchmark)
    return flagged.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def standard_mix(documents: DataFrame, size: Column) -> DataMixture:
    """Build a corpus-sized mixture, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    sizes = source_sizes(documents, size)
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    targets = capped_targets(sizes, weights, sum(sizes.values()), MAX_EPOCHS)
    return DataMixture(documents, size, sizes, targets)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document."""
    documents = read_corpus(spark, data_dir, "documents")
    doc_sizes = cut_lineage(
        documents.select("doc_id", word_count().alias("size"), "source")
    )
    usage = standard_mix(doc_sizes, col("size")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_regex_spans(kind: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    documents = read_corpus(spark, data_dir, "documents")
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(documents, train_personal_data(documents)).select(
        "doc_id",
        *(count_regex_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 85% four-word shingle similarity."""
    settings = JoinSettings(shingle_words=4, percent=85)
    return similarity_groups(read_corpus(spark, data_dir, "documents"), settings)
