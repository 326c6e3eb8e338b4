"""Queries that load payments and requests into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from paysift.plans import ingest, score
from paysift.queries import inputs
from paysift.sources.exports import export_shapes
from paysift.sources.requests import REQUEST_COLUMNS, parse_requests
from paysift.sources.tables import EXPORT_LINES


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV export's row count, column count and missing headers as a pre-load check."""
    return export_shapes(EXPORT_LINES.read(spark, data_dir))


def read_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed table with IDs, quarantining invalid lines."""
    lines = inputs.read_export_lines(spark, data_dir)
    return ingest.load_exports(lines, inputs.folder(spark, output)).accepted()


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's JSON body into typed columns, with null for unparseable values."""
    parsed = parse_requests(inputs.requests(spark, data_dir))
    typed = parsed.selectExpr("request_id", "well_formed", *REQUEST_COLUMNS)
    return typed.dropDuplicates(["request_id"])


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid requests separately, and list all reasons for each rejection."""
    table = score.validate_requests(
        inputs.requests(spark, data_dir), inputs.folder(spark, output)
    )
    accepted = table.accepted().selectExpr(
        "request_id", "true AS is_valid", "0 AS n_errors", "'' AS reasons"
    )
    rejected = table.rejected().selectExpr(
        "request_id",
        "false AS is_valid",
        "size(split(reasons, ',')) AS n_errors",
        "reasons",
    )
    return accepted.unionByName(rejected)
