"""The command line of the corpus reports: `python -m gammatlas.llm REPORT TABLES OUTPUT`."""

import argparse
from collections.abc import Sequence

from gammatlas.llm import queries
from gammatlas.session import build_session

REPORTS = (
    queries.language_model_scores,
    queries.packed_sequences,
    queries.near_duplicate_components,
    queries.secret_findings,
    queries.predicted_languages,
    queries.token_counts,
    queries.token_file_digests,
    queries.source_mix,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write it as a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="gammatlas.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="the folder of documents.parquet or embeddings.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"gammatlas {args.report.__name__}", args.local_cores)
    args.report(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
