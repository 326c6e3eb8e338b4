"""Load CSV exports into the payments table, and summarise what was loaded."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.features import filter_usable_payments
from paysift.operators.profiling import dataset_summary
from paysift.sources import files
from paysift.sources.exports import ACCEPTED_SCHEMA, REJECTED_SCHEMA, parse_exports
from paysift.sources.sinks import QuarantinedTable


def payments_table(spark: SparkSession, output_dir: str) -> QuarantinedTable:
    """Return the table of loaded payments and quarantined lines under ``output_dir``."""
    return QuarantinedTable(
        spark, f"{output_dir}/payments", ACCEPTED_SCHEMA, REJECTED_SCHEMA
    )


def load_exports(lines: DataFrame, output_dir: str) -> QuarantinedTable:
    """Parse valid lines and assign ids; quarantine invalid lines with their raw text and a reason.

    The load is idempotent: a rerun overwrites the table and assigns each line the same id.
    """
    table = payments_table(lines.sparkSession, output_dir)
    table.replace(parse_exports(lines), is_accepted="reason IS NULL")
    return table


def write_summary(payments: DataFrame, output_dir: str) -> DataFrame:
    """Store the one-record summary of the usable payments as ``summary.json``, and read it back."""
    spark = payments.sparkSession
    summary = dataset_summary(filter_usable_payments(payments))
    files.write_json(spark, f"{output_dir}/summary.json", summary.first().asDict())
    return spark.read.json(f"{output_dir}/summary.json", summary.schema)
