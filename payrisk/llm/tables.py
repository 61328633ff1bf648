"""Corpus table schemas, their Parquet reader, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return whether a document is in the deterministic one-third holdout; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
