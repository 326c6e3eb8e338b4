"""Tests for CSV export ingestion. All lines are synthetic, and many are deliberately malformed."""

import json
from pathlib import Path

from paysift.plans.ingest import load_exports, write_summary
from paysift.schema import INPUTS
from paysift.sources.lines import read_lines
from paysift.sources.tables import EXPORT_LINES, PAYMENTS
from tests import samples


def test_every_line_is_accepted_or_quarantined_with_reason(spark, odd_dir, output):
    table = load_exports(EXPORT_LINES.read(spark, odd_dir), output)

    rejected = {
        (row.file_name, row.line_text): row.reason for row in table.rejected().collect()
    }
    for line, reason in samples.EDGE_CASE_LINES:
        assert rejected.get(("dir/noted [1].csv", line)) == reason
    assert {
        name: reason for (name, _), reason in rejected.items() if "header" in reason
    } == {
        "lacking.csv": "header:bad_columns",
        "doubled.csv": "header:bad_columns",
        "headless.csv": "header:missing",
        "blank_header.csv": "header:missing",
    }
    records = [
        x
        for x in samples.edge_case_exports()
        if x["line_no"] > 1 and x["line_text"].strip(" ")
    ]
    assert table.accepted().count() + table.rejected().count() == len(records)


def test_values_are_mapped_by_header_unquoted_and_trimmed(spark, odd_dir, output):
    accepted_df = load_exports(EXPORT_LINES.read(spark, odd_dir), output).accepted()

    actual = accepted_df.filter("file_name LIKE 'dir/%'").orderBy("txn_id").collect()
    expected = [
        samples.make_payment(9_001, 0, v3=15.0, class_label=1),
        samples.make_payment(9_002, 0, v4=None, v5=None, v6=None, amount=-3.0),
        samples.make_payment(9_003, 0, class_label=None),
    ]
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            row[column] == expected_row[column] for column in (*INPUTS, "class_label")
        )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": ["x" * (i % 9) for i in range(400)] + ["end"],
        "b c.csv": ["one", "", "3"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")

    rows = read_lines(session, str(tmp_path)).orderBy("line_id").collect()

    assert [row.line_id for row in rows] == list(range(404))
    expected = [
        numbered
        for lines in lines_by_file.values()
        for numbered in enumerate(lines, start=1)
    ]
    assert [(row.line_no, row.line_text) for row in rows] == expected


def test_summary_is_single_json_record_overwritten_on_rerun(spark, output):
    for n_legitimate in (20, 7):
        payments_df = samples.as_frame(
            spark, PAYMENTS, samples.make_clean_payments(n_legitimate, 3)
        )
        returned = write_summary(payments_df, output).collect()

    stored = json.loads(Path(output, "summary.json").read_text())
    assert [row.asDict() for row in returned] == [stored]
    assert (stored["total_transactions"], stored["fraud_rate_pct"]) == (10, 30.0)
