"""Fuzz the request and export parsers against Python's json and csv modules on synthetic records."""

import csv
import json
import math
import random
import re

from pyspark.sql import functions as F

from paysift.schema import INPUTS, LABEL
from paysift.sources import exports
from paysift.sources.exports import REQUIRED_HEADERS, parse_exports
from paysift.sources.requests import FIELDS, REQUEST_COLUMNS, parse_requests
from paysift.sources.tables import EXPORT_LINES, REQUESTS
from tests import samples

NUM_FUZZ_CASES = 20_000

FUZZ_TOKENS = [
    *'""",,,{}[]:\\\' \t.-+eE019xé\0',
    *("", '""', "NaN", "Infinity", "INF", "null", "true", "1e400"),
    *('"V1":', ',"V2":"7"', ',"a":[{}]'),
]


def fuzz_records(seed_records: list[str]) -> list[str]:
    """Return sampled records with up to three fuzz tokens spliced in, mostly near delimiters."""
    rng = random.Random(0)
    records = []
    for text in rng.choices(seed_records, k=NUM_FUZZ_CASES):
        for _ in range(rng.randint(1, 3)):
            boundaries = [
                0,
                len(text),
                *[match.end() for match in re.finditer("[,:]", text)],
            ]
            pos = max(0, rng.choice(boundaries) + rng.choice([-1, -1, 0, 0, 1, 3]))
            text = (
                text[:pos]
                + rng.choice(FUZZ_TOKENS)
                + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        records.append(text)
    return records


def as_number(value) -> float | None:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    if type(value) is str and re.fullmatch(pattern, value):
        value = float(value)
    return value if type(value) is float and math.isfinite(value) else None


def reference_parse_body(body: str) -> tuple:
    try:
        document = json.loads(body, parse_int=float)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, *[None] * len(FIELDS)
    return True, *[as_number(document.get(field)) for field in FIELDS]


def reference_parse_line(line: str) -> tuple | None:
    # An unterminated quote consumes the sentinel line, leaving no remaining rows.
    fields, *remaining_rows = csv.reader([line, "next line"])
    if not remaining_rows or len(fields) != len(samples.HEADER_WITH_NOTE):
        return None
    raw_values = [
        fields[samples.HEADER_WITH_NOTE.index(name)].strip(" ")
        for name in REQUIRED_HEADERS
    ]
    if any(
        value not in ("", "NaN") and as_number(value) is None for value in raw_values
    ):
        return None
    return (
        tuple(map(as_number, raw_values))
        if as_number(raw_values[-1]) in (0, 1, None)
        else None
    )


def test_parse_requests_matches_reference_on_fuzzed_bodies(spark):
    bodies = fuzz_records(
        [
            samples.make_request_body(1),
            samples.make_request_body(2, V3='"1.5"', more='{"V1":[1,"x"]}'),
        ]
    )
    records = [samples.make_request(i, body) for i, body in enumerate(bodies)]

    parsed_df = parse_requests(samples.as_frame(spark, REQUESTS, records))

    for request_id, *values in parsed_df.select(
        "request_id", "well_formed", *REQUEST_COLUMNS
    ).collect():
        assert tuple(values) == reference_parse_body(bodies[request_id]), bodies[
            request_id
        ]


def test_parse_exports_matches_reference_on_fuzzed_lines(spark):
    plain_line = samples.make_csv_line(1, samples.HEADER_WITH_NOTE, Note="note")
    quoted_line = samples.make_csv_line(
        2, samples.HEADER_WITH_NOTE, Note='"a,""b"""', V3='"1.5"', Time='"7"'
    )
    lines = fuzz_records([plain_line, quoted_line])
    export = samples.make_export(
        "noise.csv", [",".join(samples.HEADER_WITH_NOTE), *lines]
    )

    parsed_df = parse_exports(samples.as_frame(spark, EXPORT_LINES, export))

    rows = parsed_df.select("line_text", "reason", *INPUTS, LABEL).collect()
    assert len(rows) == NUM_FUZZ_CASES
    for line, reason, *values in rows:
        # Python's csv module reads "1"2 as 12; our parser rejects it as non-numeric.
        is_known_mismatch = (
            reason and reason.endswith(":not_number") and has_text_after_a_quote(line)
        )
        assert is_known_mismatch or (
            None if reason else tuple(values)
        ) == reference_parse_line(line), line


def test_numeric_fast_path_skips_field_validation_and_matches_slow_path(
    spark, monkeypatch
):
    variants = [{}, {"V3": '"-.5E+1"', "Class": '"1"'}, {"Class": "2"}]
    plain_lines = [
        samples.make_csv_line(1, REQUIRED_HEADERS, **overrides)
        for overrides in variants
    ]
    export = samples.make_export(
        "plain.csv",
        [",".join(REQUIRED_HEADERS), *plain_lines, *fuzz_records(plain_lines)],
    )
    lines_df = samples.as_frame(spark, EXPORT_LINES, export)

    def parse_to_pandas():
        return parse_exports(lines_df).toPandas().set_index("line_no").sort_index()

    fast_path_result = parse_to_pandas()
    with monkeypatch.context() as patch:
        patch.setattr(exports, "_PLAIN_LINE", "(?!)")
        assert fast_path_result.equals(parse_to_pandas())
    monkeypatch.setattr(exports, "_number", lambda text: F.lit(math.nan))
    assert parse_to_pandas()["reason"].fillna("").tolist()[:3] == [
        "",
        "",
        "Class:not_binary",
    ]


def has_text_after_a_quote(line: str) -> bool:
    try:
        next(csv.reader([line], strict=True))
    except csv.Error as error:
        return "expected after" in str(error)
    return False
