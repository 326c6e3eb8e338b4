"""End-to-end tests from CSV files to query results, using the library and the CLI."""

import json
from pathlib import Path

import pytest

from paysift import cli
from paysift.queries.catalog import QUERIES
from paysift.sources.tables import EXPORT_LINES, REQUESTS
from paysift.streaming.scoring import ScoringStream
from tests import samples
from tests.compare import collect_sorted_rows

# Synthetic exports and requests, each with one malformed record.
LINES = [
    ",".join(samples.HEADER),
    *[samples.make_csv_line(i, label=int(i % 8 == 0)) for i in range(320)],
    "cut,off",
]
LABELS = [int(i % 4 == 0) for i in range(80)]
BODIES = [*[samples.make_request_body(i, label) for i, label in enumerate(LABELS)], "{"]


@pytest.fixture
def requests(spark):
    records = [samples.make_request(i, body) for i, body in enumerate(BODIES)]
    return samples.as_frame(spark, REQUESTS, records)


@pytest.fixture
def lines(spark):
    return samples.as_frame(spark, EXPORT_LINES, samples.make_export("a.csv", LINES))


@pytest.fixture
def stages_run(caplog):
    """Return a function that lists the stages started since its previous call."""
    caplog.set_level("INFO", "paysift.plans.end_to_end")

    def pop_started_stages():
        names = [
            record.args[0]
            for record in caplog.records
            if record.msg.startswith("stage")
        ]
        caplog.clear()
        return names

    return pop_started_stages


def test_cli_lists_queries_and_saves_results(spark, odd_dir, output, capsys):
    cli.main(["queries"])
    cli.main(["query", "model_leaderboard", "--data", odd_dir, "--save", output])

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    comparison_df = spark.read.csv(
        f"{output}/comparison", header=True, inferSchema=True
    )
    positions = [(row.position,) for row in comparison_df.collect()]
    assert positions == collect_sorted_rows(
        spark.read.parquet(f"{output}/result"), "position"
    )
