"""Command-line interface: run ``python -m paysift <command>``, or ``spark-submit`` this file."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysift.plans.end_to_end import Workflow
from paysift.plans.ingest import payments_table, write_summary
from paysift.plans.train import read_training_runs
from paysift.queries.catalog import QUERIES
from paysift.session import build_session
from paysift.sources.lines import read_lines
from paysift.sources.requests import read_request_files
from paysift.sources.tables import REQUESTS
from paysift.streaming.ingest import ExportStream
from paysift.streaming.json_lines import JsonLinesStream
from paysift.streaming.runner import parquet_stream
from paysift.streaming.scoring import ScoringStream

Arguments = argparse.Namespace

OPTIONS = {
    "--output": {"required": True, "help": "the folder that the stages share"},
    "--csv": {
        "required": True,
        "help": "a file, folder or pattern of headered CSV exports",
    },
    "--requests": {"required": True, "help": "where the scoring requests are"},
    "--json-lines": {
        "action": "store_true",
        "help": "the requests are text files with one JSON body per line, not a Parquet table",
    },
    "--recall": {
        "type": float,
        "default": 1.0,
        "help": "below 1, oversample from approximate neighbours; 0.96 suits millions of frauds",
    },
    "--restart": {
        "action": "store_true",
        "help": "do not resume a run that was cut short",
    },
    "--interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "--data": {"required": True, "help": "the folder of the Parquet tables"},
    "--save": {
        "help": "keep what the query stores in this folder, and its result under 'result'"
    },
}


def load(args: Arguments) -> None:
    """Load CSV exports into the payments table, quarantining invalid lines."""
    spark = build_session()
    Workflow(spark, args.output).load(read_lines(spark, args.csv))


def watch(args: Arguments) -> None:
    """Stream new CSV exports from a directory into the payments table, exactly once."""
    ExportStream(build_session(), args.output, args.interval).watch(
        args.csv
    ).awaitTermination()


def summarize(args: Arguments) -> None:
    """Write and print the summary of the loaded payments."""
    payments = payments_table(build_session(), args.output).accepted()
    print(json.dumps(write_summary(payments, args.output).first().asDict(), indent=2))


def prepare(args: Arguments) -> None:
    """Split, scale and balance the loaded payments."""
    Workflow(build_session(), args.output, recall=args.recall).prepare()


def train(args: Arguments) -> None:
    """Train the three candidate models on the prepared splits and save the best."""
    Workflow(build_session(), args.output).train()


def runs(args: Arguments) -> None:
    """List the candidate models of all training runs, with their parameters and test metrics."""
    runs_df = read_training_runs(build_session(), args.output).orderBy(
        "training_no", "model_name"
    )
    for row in runs_df.toLocalIterator():
        print(json.dumps(row.asDict()))


def tune(args: Arguments) -> None:
    """Tune the saved model's decision threshold on the test split."""
    Workflow(build_session(), args.output).tune()


def status(args: Arguments) -> None:
    """Print the saved model's name, threshold and metrics; fail if it cannot be loaded."""
    bundle = Workflow(build_session(), args.output).bundle()
    print(json.dumps({**bundle.meta, "threshold": bundle.threshold}, indent=2))


def score(args: Arguments) -> None:
    """Score a batch of requests with the saved model."""
    spark = build_session()
    Workflow(spark, args.output).score(_read_requests(spark, args))


def serve(args: Arguments) -> None:
    """Score new requests in a directory exactly once; JSON Lines input gets JSON responses."""
    spark = build_session()
    bundle = Workflow(spark, args.output).bundle()
    if args.json_lines:
        job = JsonLinesStream(spark, f"{args.output}/json_stream", args.interval)
        job.watch(args.requests, bundle).awaitTermination()
    else:
        job = ScoringStream(spark, f"{args.output}/stream", args.interval)
        job.start(
            parquet_stream(spark, args.requests, REQUESTS.schema), bundle
        ).awaitTermination()


def run(args: Arguments) -> None:
    """Load, prepare, train, tune and score, resuming after the last completed stage."""
    spark = build_session()
    workflow = Workflow(spark, args.output, recall=args.recall)
    workflow.run(
        read_lines(spark, args.csv), _read_requests(spark, args), not args.restart
    ).show()


def queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:32}{query_fn.__doc__}")


def query(args: Arguments) -> None:
    """Run a built-in query on a data directory, and show or save its result."""
    query_fn = QUERIES[args.name]
    kwargs = (
        {"output": args.save}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    result = query_fn(build_session(), args.data, **kwargs)
    if args.save:
        result.write.parquet(f"{args.save}/result", mode="overwrite")
    else:
        result.show(truncate=False)


COMMANDS: dict[Callable[[Arguments], None], Sequence[str]] = {
    run: ("--csv", "--requests", "--json-lines", "--output", "--recall", "--restart"),
    load: ("--csv", "--output"),
    watch: ("--csv", "--output", "--interval"),
    summarize: ("--output",),
    prepare: ("--output", "--recall"),
    train: ("--output",),
    runs: ("--output",),
    tune: ("--output",),
    status: ("--output",),
    score: ("--requests", "--json-lines", "--output"),
    serve: ("--requests", "--json-lines", "--output", "--interval"),
    queries: (),
    query: ("name", "--data", "--save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="paysift", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.description = command.__doc__
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paysift").setLevel(logging.INFO)
    args.command(args)


def _read_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.json_lines:
        return read_request_files(spark, args.requests)
    return spark.read.schema(REQUESTS.schema).parquet(args.requests)


if __name__ == "__main__":
    main()
