"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from payrisk.llm import queries
from payrisk.llm.__main__ import main
from payrisk.llm.tables import CORPUS_SCHEMAS
from payrisk.plans.catalog import get_sql_statement
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_other_columns,
    edge_case_rows,
    generate_text,
)
from tests.losses import run_with_executor_losses

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.repeated_line_runs,
    queries.quality_verdicts,
    queries.document_shards,
    queries.sentence_token_counts,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.personal_data_spans,
    queries.near_copy_groups,
]
QUERIES = [queries.archive_pages, *PER_DOCUMENT_QUERIES, corpus_pipeline.run]
CASES = [(query, tables) for query in QUERIES for tables in ("sample", "odd", "empty")]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    edge_case_tables = {
        "documents": [(*row, None) for row in edge_case_rows()],
        "labels": [(903, None, 1), (906, 1, 0), (None, None, None)],
        "benchmark": [(None, generate_text("no id", 30)), (1, None)],
        "pages": [
            (None, None, None),
            (1, "", ""),
            (1, "", ""),
            (2, "http://example.com", "é"),
        ],
    }
    data_dirs = {"sample": f"{data_root}/sf0.001"}
    for dataset, tables in {"odd": edge_case_tables, "empty": {}}.items():
        data_dirs[dataset] = str(tmp_path_factory.mktemp(dataset))
        for name, schema in CORPUS_SCHEMAS.items():
            df = spark.createDataFrame(tables.get(name, []), schema)
            pq.write_table(df.toArrow(), Path(data_dirs[dataset], f"{name}.parquet"))
    return data_dirs


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run the queries concurrently, since planning dominates their runtime on small inputs."""

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, tables", CASES, ids=lambda x: getattr(x, "__name__", x)
)
def test_query_returns_expected_rows(results, folders, query, tables):
    actual = results[query, tables].result()
    name, key = (
        ("pages", "page_id")
        if query is queries.archive_pages
        else ("documents", "doc_id")
    )
    input_table = table(folders[tables], name)
    if query is corpus_pipeline.run:
        assert actual.column_names == [*input_table.column_names, "shard", "slot"]
        assert set(actual[key].to_pylist()) <= set(input_table[key].to_pylist())
        assert bool(len(actual)) == bool(len(input_table))
        return
    assert Counter(actual[key].to_pylist()) == Counter(input_table[key].to_pylist())
    if statement := get_sql_statement(query):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{folders[tables]}/{name}.parquet").create_view(
                name
            )
            expected = connection.sql(statement).to_arrow_table()
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def disturbed(spark, folders):
    return run_with_executor_losses(spark, QUERIES, folders["sample"])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_executor_loss_does_not_change_results(results, disturbed, query):
    assert_same_rows(
        disturbed[query].result(), results[query, "sample"].result().to_pylist()
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, data_root, folder):
    arguments = ["document_shards", f"{data_root}/sf0.001", folder]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    expected_df = queries.document_shards(spark, arguments[1])
    assert sorted(spark.read.parquet(folder).collect()) == sorted(expected_df.collect())


def test_toxicity_is_accurate_on_held_out_labels(spark, data_root):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labeled_df = scores_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    confusion = Counter(map(tuple, labeled_df.select("toxic", "predicted").collect()))
    assert (
        confusion[1, 1] > 7 * confusion[1, 0]
        and confusion[0, 0] > 100 * confusion[0, 1]
    )


def test_each_stage_removes_expected_documents(spark, data_root, folder):
    data_dir = f"{data_root}/sf0.01"
    benchmark_text = table(data_dir, "benchmark")["text"][0].as_py()
    clean_rows = [
        (n, generate_text(n, 200, 10**5), "en", f"source {n % 3}") for n in range(30)
    ]
    bad_rows = [
        (50, "You stupid idiot. Pathetic worthless scum, moron and clown."),
        (51, clean_rows[0][1]),
        (52, replace_random_words(clean_rows[1][1], 0, 2)),
        (
            53,
            f"{generate_text('before', 80)} {benchmark_text} {generate_text('after', 80)}",
        ),
    ]
    docs_df, removed_ids = (
        documents(spark, [*clean_rows, *bad_rows, (60, None, None, None)]),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        input_ids = {row.doc_id for row in docs_df.collect()}
        stage(spark, docs_df, data_dir).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        removed_ids[name] = input_ids - {row.doc_id for row in docs_df.collect()}
    assert 60 in removed_ids.pop("mixing")
    assert list(removed_ids.values()) == [{50}, {51, 52}, {53}, set()]
    counts = Counter(row.source for row in docs_df.collect())
    assert counts == {
        "source 0": 19,
        "source 1": 7,
        "source 2": 4,
    } and preserves_other_columns(docs_df)
