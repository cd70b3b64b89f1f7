"""Apply one operator to a whole corpus, and save its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deskpulse.llm import queries
from deskpulse.session import build_session, configure_shuffle_partitions
from deskpulse.sources.workspace import temporary_scratch

_QUERIES = {
    query.__name__: query
    for query in (
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.nearest_neighbours,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.document_licenses,
        queries.document_shards,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m deskpulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in _QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "corpus_dir", help="folder of documents.parquet and the other tables"
        )
        subparser.add_argument("result", help="where to write; must not exist yet")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"deskpulse {args.query}")
    configure_shuffle_partitions(spark, [args.corpus_dir])
    with temporary_scratch(spark):
        _QUERIES[args.query](spark, args.corpus_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
