"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. To run the full pipeline and write the shards:

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.decontamination import drop_leaks
from payrisk.llm.frames import word_count
from payrisk.llm.queries import SHARDS, standard_mix, toxicity_model
from payrisk.llm.sharding import assign_shards, equal_shard_weights, write_shards
from payrisk.llm.similarity_join import drop_near_copies
from payrisk.llm.tables import read_corpus
from payrisk.llm.toxicity import drop_toxic
from payrisk.session import build_session, work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a model trained on `sf_dir` labels. Keep empty and null texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times, excluding documents with no words."""
    return standard_mix(docs, word_count()).whole_documents(with_places=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` (position in the shard). Copies of a document share a shard."""
    return assign_shards(docs, equal_shard_weights(SHARDS), ties=["text"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `sf_dir` documents, materializing each in the shared work directory."""
    work_dir = work_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus"), args.data_dir), args.output)
