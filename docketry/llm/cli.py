"""Command-line interface: ``python -m docketry.llm JOB --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.llm import queries
from docketry.storage import SharedPath, scratch_scope

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.nearest_embeddings,
    queries.document_languages,
    queries.archived_pages,
    queries.document_fingerprints,
    queries.documents_without_repeated_lines,
    queries.repeated_passages,
    queries.piece_round_trip,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.packing_plan,
    queries.embedding_codes,
    queries.top_phrases,
    queries.byte_round_trip,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run the selected job, write its result to a new Parquet directory and clean up its scratch space."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--data",
            metavar="DIR",
            required=True,
            help="folder of the inputs, as <table>.parquet",
        )
        subparser.add_argument(
            "--output", metavar="DIR", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"docketry {args.name}").getOrCreate()
    if SharedPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        args.job(spark, args.data).write.parquet(args.output)
