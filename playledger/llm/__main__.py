"""CLI entry point: ``python -m playledger.llm <query> <data folder> [--output <folder>]``."""

import argparse
from collections.abc import Sequence

from playledger.llm import queries
from playledger.settings import session_builder
from playledger.sources.store import Store

QUERIES = (
    queries.contamination,
    queries.exact_duplicates,
    queries.near_duplicate_classes,
    queries.texts_without_repeats,
    queries.secret_findings,
    queries.predicted_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.source_divergences,
    queries.vector_codes,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show or publish its result."""
    parser = argparse.ArgumentParser(prog="playledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument(
            "--output", help="publish all rows here instead of showing the first"
        )
    args = parser.parse_args(argv)

    spark = session_builder("playledger-corpus").getOrCreate()
    result = args.query(spark, args.data_dir)
    if args.output is None:
        result.show(truncate=60)
        return
    with Store(spark, args.output).publish() as version:
        version.write("report", result)
    print(version.folder)


if __name__ == "__main__":
    main()
