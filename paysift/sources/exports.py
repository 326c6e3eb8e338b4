"""Parse CSV exports of labelled payments, where each file's header defines its column order.

Spark's CSV reader applies one schema by position to all files and does not report why a line is
malformed. This module joins each line to its file's layout, then accepts it or rejects it with a
reason. Each record is one line; fields are comma-separated and may be double-quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import evaluate_once, let
from paysift.functions.numeric import parse_decimal
from paysift.operators.joins import salted_join
from paysift.operators.ranking import block_offsets
from paysift.runtime import fits_broadcast, materialize
from paysift.schema import INPUTS, LABEL, double_columns_ddl, external_name

REQUIRED_HEADERS = [external_name(column) for column in (*INPUTS, LABEL)]

ACCEPTED_SCHEMA = (
    f"txn_id bigint, file_name string, {double_columns_ddl(INPUTS)}, {LABEL} int"
)
REJECTED_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"

_IS_RECORD = "line_no <> 1 AND trim(line_text) <> ''"
_LABEL_SQL = f"numbers[{len(INPUTS)}]"

_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
# Matches a field and its comma: quoted, unterminated (runs to the end of the line), or unquoted.
_FIELD_PATTERN = rf'(?s)({_QUOTED_PREFIX_PATTERN}"[^,]*+|".*|[^,]*+),'
# Allows only decimal-number characters, optionally quoted, so a cast can accept only decimals.
_PLAIN_LINE = r'\A(?:(?:[0-9.eE+-]++|"[0-9.eE+-]++")(?:,|\z))++\z'


def export_shapes(lines: DataFrame) -> DataFrame:
    """Return each file's non-blank record count, column count and missing required columns."""
    missing = F.array_except(F.lit(REQUIRED_HEADERS), "header")
    return _parse_file_headers(lines).select(
        "file_name",
        "n_rows",
        F.size("header").alias("n_columns"),
        F.array_join(missing, ",").alias("missing_columns"),
    )


def parse_exports(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Parse each non-blank data line into typed values or a rejection ``reason``.

    Columns are matched by exact name and extras are ignored. Empty and ``NaN`` values become null.
    ``txn_id`` is unique, at least ``first_id``, and derived from the file names and line numbers,
    so IDs are stable across retries and reruns.
    """
    raw_values = F.transform(
        "places", lambda index: _unquote_field(F.get("fields", index))
    )
    slow_path = F.col("plain").isNull()
    label_error = F.when(
        F.expr(f"{_LABEL_SQL} <> 0 AND {_LABEL_SQL} <> 1"), "Class:not_binary"
    )
    return (
        _records_with_layouts(lines, first_id)
        .withColumn("plain", evaluate_once(_parse_numeric_line(F.col("line_text"))))
        .withColumn(
            "fields",
            evaluate_once(F.when(slow_path, _split_fields(F.col("line_text")))),
        )
        .withColumn(
            "numbers",
            evaluate_once(F.coalesce("plain", F.transform(raw_values, _number))),
        )
        .withColumn(
            "reason",
            evaluate_once(
                F.coalesce(F.when(slow_path, _rejection_reason()), label_error)
            ),
        )
        .selectExpr(
            "id_shift + line_no AS txn_id",
            "file_name",
            "line_no",
            "line_text",
            "reason",
            *[f"numbers[{i}] AS {name}" for i, name in enumerate(INPUTS)],
            f"if(reason IS NULL, int({_LABEL_SQL}), NULL) AS {LABEL}",
        )
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` names, empty if line 1 is missing or blank."""
    first_line = F.col("first_text")
    header = F.when(
        F.trim(first_line) != "", F.transform(_split_fields(first_line), _unquote_field)
    )
    return (
        lines.groupBy("file_name")
        .agg(
            F.expr(f"count_if({_IS_RECORD}) AS n_rows"),
            F.expr("min(line_no) AS first_no"),
            F.expr("max(line_no) - min(line_no) + 1 AS n_ids"),
            F.expr(
                "get(collect_list(if(line_no = 1, line_text, NULL)), 0) AS first_text"
            ),
        )
        .withColumn("header", header.otherwise(F.array()))
        .drop("first_text")
    )


def _records_with_layouts(lines: DataFrame, first_id: int) -> DataFrame:
    """Join each data line to its file's column positions and ID offset."""
    file_headers = materialize(_parse_file_headers(lines))
    n_files = file_headers.count()

    def get_column_index(name: Column) -> Column:
        return F.array_position("header", name).cast("int") - 1

    def appears_once(name: Column) -> Column:
        return F.size(F.array_remove("header", name)) == F.size("header") - 1

    layouts = block_offsets(file_headers, "file_name", "n_ids", at_most=n_files).select(
        "file_name",
        F.expr(f"{first_id}L + n_ids_before - first_no AS id_shift"),
        F.size("header").alias("width"),
        F.transform(F.lit(REQUIRED_HEADERS), get_column_index).alias("places"),
        F.forall(F.lit(REQUIRED_HEADERS), appears_once).alias("header_ok"),
    )
    records = lines.filter(_IS_RECORD)
    if fits_broadcast(n_files, row_bytes=600):
        return records.join(F.broadcast(layouts), "file_name")
    return salted_join(records, layouts, ["file_name"], "inner", like=lines)


def _parse_numeric_line(line: Column) -> Column:
    """Parse the required values of a well-formed numeric line in one cast; otherwise return null.

    Most lines take this fast path and skip per-field validation.
    """

    def select_required(values: Column) -> Column:
        all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
        is_valid = F.col("header_ok") & (F.size(values) == F.col("width")) & all_finite
        return F.when(
            is_valid, F.transform("places", lambda index: F.get(values, index))
        )

    values = F.split(F.replace(line, F.lit('"')), ",").try_cast("array<double>")
    return F.when(line.rlike(_PLAIN_LINE), let(values, select_required))


def _split_fields(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'(?s)\A"(.*)"( *)\z', "$1$2")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _number(text: Column) -> Column:
    """Parse a number, returning null if it is missing and a non-finite value if it is invalid."""
    return F.when(~F.trim(text).isin("", "NaN"), parse_decimal(text))


def _rejection_reason() -> Column:
    """Return a line's first parse error, or null if it has none."""
    finite_mask = F.expr("transform(numbers, x -> abs(x) < double('inf'))")
    first_invalid_pos = F.array_position(finite_mask, False).cast("int")
    invalid_column = F.element_at(F.lit(REQUIRED_HEADERS), first_invalid_pos)
    return (
        F.when(F.col("width") == 0, "header:missing")
        .when(~F.col("header_ok"), "header:bad_columns")
        .when(
            F.element_at("fields", -1).rlike(rf"\A{_QUOTED_PREFIX_PATTERN}\z"),
            "line:open_quote",
        )
        .when(F.size("fields") != F.col("width"), "line:field_count")
        .when(first_invalid_pos > 0, F.concat(invalid_column, F.lit(":not_number")))
    )
