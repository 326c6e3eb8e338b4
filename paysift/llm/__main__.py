"""Command-line interface: ``python -m paysift.llm <query> --data <dir> --save <new dir>``."""

import argparse
import inspect
from collections.abc import Sequence

from paysift.llm import queries
from paysift.session import build_session

QUERIES = (
    queries.warc_archive,
    queries.main_text,
    queries.license_scan,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.embedding_neighbors,
    queries.domain_mix,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and show its result or save it under ``result``."""
    parser = argparse.ArgumentParser(
        "paysift.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the Parquet tables"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result and for any files"
        )
    args = parser.parse_args(argv)
    writes_files = args.save and "output" in inspect.signature(args.query).parameters
    kwargs = {"output": f"{args.save}/files"} if writes_files else {}
    result = args.query(build_session(), args.data, **kwargs)
    if args.save:
        result.write.parquet(f"{args.save}/result")
    else:
        result.show()


if __name__ == "__main__":
    main()
