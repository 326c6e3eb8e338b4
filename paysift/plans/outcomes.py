"""Maintain a table of each request's latest ground-truth label as reports arrive."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.outcomes import combine_outcomes, get_latest_outcomes
from paysift.sources.sinks import MergedTable

# Request IDs are assigned on arrival and most reports concern recent requests. Sharding by ID range
# means a batch rewrites only a few shards, and the modulus caps the shard count for any set of IDs.
IDS_PER_RUN = 1 << 24
NUM_SHARDS = 1024

_SCHEMA = (
    "request_id bigint, report_id bigint, reported_at timestamp_ntz, class_label int,"
    " first_reported_at timestamp_ntz, disputed boolean, shard int"
)


def merge_reports(reports: DataFrame, output: str) -> None:
    """Upsert a batch of reports into ``outcomes``. Idempotent and independent of batch order."""
    _outcomes_table(reports.sparkSession, output).merge(
        _add_shard_column(get_latest_outcomes(reports)),
        lambda existing, updates: _add_shard_column(
            combine_outcomes(existing.unionByName(updates))
        ),
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcomes merged so far."""
    return _outcomes_table(spark, output).read().drop("shard")


def _outcomes_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(spark, f"{output}/outcomes", _SCHEMA, partition="shard")


def _add_shard_column(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "*", f"int(pmod(request_id div {IDS_PER_RUN}, {NUM_SHARDS})) AS shard"
    )
