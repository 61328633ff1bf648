"""Run a corpus operator on a data directory and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from payrisk.llm import queries
from payrisk.session import build_session

JOBS = (
    queries.archive_pages,
    queries.toxicity_scores,
    queries.repeated_line_runs,
    queries.quality_verdicts,
    queries.document_shards,
    queries.sentence_token_counts,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.personal_data_spans,
    queries.near_copy_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line. Fails if the output directory already exists."""
    parser = ArgumentParser("python -m payrisk.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        summary = job.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__, help=summary)
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job.__name__)
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
