"""Small synthetic test tables with edge cases and deliberately corrupted rows."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.schema import COMPONENTS, INPUTS, external_name
from paysift.sources import tables
from paysift.sources.tables import Table

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 1)
HEADER = [*map(external_name, INPUTS), "Class"]
SCALER = {
    "amount_center": 20.0,
    "amount_scale": 50.0,
    "hour_center": 12.0,
    "hour_scale": 8.0,
}


def as_arrow(table: Table, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(table.schema))
    )


def as_frame(spark: SparkSession, table: Table, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, records), table.schema)


def write_folder(folder: Path, contents: dict[Table, list[dict]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, records in contents.items():
        pq.write_table(as_arrow(table, records), table.path(str(folder)))
    return str(folder)


def make_payment(txn_id: int, label: int | None = 0, **overrides) -> dict:
    """Build a random payment seeded by its ID. Fraud rows have their first components shifted."""
    rng = np.random.default_rng(abs(txn_id))
    components = rng.normal(size=len(COMPONENTS))
    components[:4] += (label == 1) * np.array([2.5, -2.0, 1.5, -1.0])
    return {
        "txn_id": txn_id,
        "merchant_id": 7 if txn_id % 3 == 0 else int(rng.integers(20)),
        "time_s": float(rng.integers(28 * 86_400)),
        **dict(zip(COMPONENTS, components.round(2).tolist(), strict=True)),
        "amount": round(float(rng.lognormal(3, 1)), 2),
        "class_label": label,
        **overrides,
    }


def make_clean_payments(n_legitimate: int, n_fraud: int) -> list[dict]:
    return [make_payment(i, int(i < n_fraud)) for i in range(n_legitimate + n_fraud)]


def edge_case_payments() -> list[dict]:
    overrides = [
        *[
            {column: invalid}
            for column in ("time_s", "v7", "amount")
            for invalid in (None, NAN, INF, -INF)
        ],
        *[{"class_label": invalid_label} for invalid_label in (None, -1, 2)],
        *[{"time_s": seconds} for seconds in (-1.0, -3600.0, -700_000.0, 3599.9, 1e13)],
        *[{"amount": amount} for amount in (0.0, -0.0, -12.5, 1e7)],
        *[{"v1": value} for value in (0.0, -0.0, 0.5, -0.5, 250.0)],
        {"merchant_id": None},
    ]
    edge_cases = [
        make_payment(-1 - i, i % 2, **override) for i, override in enumerate(overrides)
    ]
    duplicates = [{**make_payment(0, 1), "txn_id": 2**40 + i} for i in range(9)]
    return [
        {**row, "v28": 0.1}
        for row in make_clean_payments(260, 30) + edge_cases + duplicates
    ]


def edge_case_scores() -> list[dict]:
    rng = np.random.default_rng(1)
    records = []
    for row in edge_case_payments()[::2] + [
        make_payment(10**6 + i, i % 2) for i in range(4)
    ]:
        label = row["class_label"]
        base_score = 1 / (1 + math.exp(2 - 3 * (label == 1) - rng.normal()))
        scores_by_model = {
            "logistic_regression": base_score,
            "random_forest": round(base_score, 2),
            "Random_Forest": round(base_score, 2),
            "boosted_trees": base_score**40,
            "constant": 0.5,
            "größer": rng.choice([0.0, -0.0, 0.29, 0.4, 0.57, 0.58, 0.7, 0.12345, 1.0]),
            "broken": [None, NAN, -0.1, 1.1][row["txn_id"] % 4],
            "only_frauds" if label == 1 else "": base_score,
        }
        records += [
            {
                "txn_id": row["txn_id"],
                "model_name": name,
                "probability": p,
                "class_label": label,
            }
            for name, p in scores_by_model.items()
        ]
    return records


def make_request_body(seed: int = 0, label: int = 0, **raw_values: str | None) -> str:
    """Build a valid request body, then apply raw JSON overrides. None omits the field."""
    row = make_payment(5_000 + seed, label)
    fields = {
        external_name(column): json.dumps(row[column]) for column in INPUTS
    } | raw_values
    return (
        "{"
        + ",".join(f'"{key}":{raw}' for key, raw in fields.items() if raw is not None)
        + "}"
    )


# (body, expected rejection reasons) pairs. An empty reason string means the body is valid.
EDGE_CASE_BODIES = [
    (make_request_body(Amount="0", Time="-5"), ""),
    (make_request_body(Amount="-0.0"), ""),
    (
        make_request_body(Amount='" +1.5E+02 "', V1='".5"', V2='"1."', V3=r'"\u0031"'),
        "",
    ),
    (make_request_body(V9="123456789012345678901234567890"), ""),
    (
        make_request_body(
            extra='{"V1":"x","list":[NaN,-Infinity,"INF",",}"]}',
            seal="[1]",
            corrupt='"x"',
        ),
        "",
    ),
    (make_request_body(memo=json.dumps("größe 🧾 " * 3000, ensure_ascii=False)), ""),
    (" \n" + make_request_body().replace(",", " ,\r\n\t") + "\n", ""),
    (make_request_body(V1='"x"')[:-1] + ',"V1":2}', ""),
    (make_request_body()[:-1] + ',"V1":"x"}', "V1:not_number"),
    (make_request_body()[:-1] + ',"V1":null}', "V1:missing"),
    (make_request_body(Amount="-0.01"), "Amount:negative"),
    (make_request_body(Amount="-Infinity"), "Amount:not_number"),
    (make_request_body(Amount=None, amount="1"), "Amount:missing"),
    (
        make_request_body(V10=None, V2="true", Amount='"-1"'),
        "Amount:negative,V2:not_number,V10:missing",
    ),
    *[
        (make_request_body(V7=raw), "V7:not_number")
        for raw in (
            "NaN",
            "1e999",
            '"NaN"',
            '""',
            '"1.5f"',
            '"0x10"',
            r'"1\n"',
            '"１"',
            "[1]",
            "{}",
        )
    ],
    *[
        (text, "body:malformed")
        for text in (
            *(None, "", " ", "null", "7", '""', "[]"),
            *(
                make_request_body()[:-9],
                make_request_body()[:-1] + ",}",
                make_request_body().replace('"', "'"),
                f"[{make_request_body()}]",
            ),
            *(
                make_request_body() + suffix
                for suffix in (
                    " x",
                    "}",
                    "]}",
                    ",{}",
                    make_request_body(),
                    ',{"seal":"0"}]}',
                )
            ),
            *(
                make_request_body(V7=raw)
                for raw in ("01", ".5", "+1", "+Infinity", "-INF", "nan", '"a\tb"')
            ),
        )
    ],
]


def make_request(
    request_id: int, text: str | None, hours: float = 0.0, **overrides
) -> dict:
    received_at = START + timedelta(hours=hours)
    return {
        "request_id": request_id,
        "merchant_id": [7, 7, 8, None][request_id % 4],
        "sent_at": received_at - timedelta(seconds=2),
        "received_at": received_at,
        "body": text,
        **overrides,
    }


def edge_case_requests() -> list[dict]:
    regular = [
        make_request(i, make_request_body(i, int(i % 4 == 0)), hours=i * 3.0)
        for i in range(90)
    ]
    burst = [
        make_request(100 + i, make_request_body(i % 5), hours=30.5) for i in range(60)
    ]
    edge_cases = [
        make_request(200 + i, text, hours=i * 6.5)
        for i, (text, _) in enumerate(EDGE_CASE_BODIES)
    ]
    late = [
        make_request(-1, make_request_body(1), hours=100, sent_at=None),
        make_request(
            2**50, make_request_body(2), hours=100, sent_at=START - timedelta(days=400)
        ),
    ]
    return (
        regular
        + burst
        + edge_cases
        + late
        + regular[:7]
        + edge_cases[-9:]
        + [regular[4]] * 80
    )


def make_report(
    report_id: int, request_id: int, hours: float, label: int | None
) -> dict:
    return {
        "report_id": report_id,
        "request_id": request_id,
        "reported_at": START + timedelta(hours=hours),
        "class_label": label,
    }


def edge_case_reports() -> list[dict]:
    regular = [
        make_report(i, i, i * 3.0 + i % 11 * 20, int(i % 4 == 0)) for i in range(80)
    ]
    edge_cases = [
        make_report(500, 1, 3.0, 1),
        make_report(501, 1, 3.0 + 168, 0),
        make_report(502, 1, 3.0 + 168, 1),
        make_report(503, 1, 3.0 + 168 + 1e-6, None),
        make_report(504, 2, 6.0 + 168 + 1e-6, 1),
        make_report(505, 3, 9.0 - 1e-6, 1),
        make_report(506, 85, 300, None),
        make_report(507, 86, 300, 2),
        make_report(508, 210, 90, 1),
        make_report(509, 2**50, 101, 1),
        make_report(510, -(2**45), 5, 0),
    ]
    hot_key_reports = [make_report(600 + i, 8, 30 + i % 7, i % 2) for i in range(45)]
    return regular + edge_cases + hot_key_reports + regular[:5]


def make_csv_line(
    seed: int = 0, header: list[str] = HEADER, label: int = 0, **raw_values: str
) -> str:
    row = {
        external_name(key): str(value)
        for key, value in make_payment(9_000 + seed, label).items()
    }
    return ",".join((row | raw_values).get(name, "") for name in header)


def make_export(file_name: str, lines: list[str], first_line: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=first_line)
    ]


HEADER_WITH_NOTE = ["Class", "Note", *reversed(HEADER[:-1])]

# (line, expected rejection reason) pairs for HEADER_WITH_NOTE. None means the line is valid.
EDGE_CASE_LINES = [
    (
        make_csv_line(
            1, HEADER_WITH_NOTE, Note='"a, ""b"", ü"', V3='" 1.5e1 "', Class='"1.0"'
        ),
        None,
    ),
    (
        make_csv_line(
            2, HEADER_WITH_NOTE, Note='5" disk', V4="", V5=" NaN ", V6='""', Amount="-3"
        ),
        None,
    ),
    (
        make_csv_line(
            3, HEADER_WITH_NOTE, Note='"' + 'long, "" ' * 4000 + '"', Class=""
        ),
        None,
    ),
    (make_csv_line(4, HEADER_WITH_NOTE, Note='"never closed'), "line:open_quote"),
    (make_csv_line(5, HEADER_WITH_NOTE, Time='"1""'), "line:open_quote"),
    (make_csv_line(6, HEADER_WITH_NOTE) + ",", "line:field_count"),
    ("0,1,2", "line:field_count"),
    ("\t", "line:field_count"),
    (",".join(HEADER_WITH_NOTE), "Time:not_number"),
    *[
        (make_csv_line(7, HEADER_WITH_NOTE, V9=raw), "V9:not_number")
        for raw in ("inf", "nan", "1e999", "1d", '"1,5"', "1 2", "-")
    ],
    (make_csv_line(8, HEADER_WITH_NOTE, Class="yes"), "Class:not_number"),
    *[
        (make_csv_line(9, HEADER_WITH_NOTE, Class=raw), "Class:not_binary")
        for raw in ("2", "0.5", "1e30")
    ],
]


def edge_case_exports() -> list[dict]:
    header = ",".join(HEADER)
    misspelled_header = header.replace("V2,", "v2,").replace(",Class", ", Class")
    valid_lines = [make_csv_line(i, label=int(i % 4 == 0)) for i in range(12)]
    return [
        *make_export("plain.csv", [header, *valid_lines, "", "   ", valid_lines[0]]),
        *make_export(
            "quoted.csv", [",".join(f'"{name}"' for name in HEADER), *valid_lines[:2]]
        ),
        *make_export(
            "dir/noted [1].csv",
            [",".join(HEADER_WITH_NOTE), *[line for line, _ in EDGE_CASE_LINES]],
        ),
        *make_export("header_only.csv", [header]),
        *make_export("lacking.csv", [misspelled_header, valid_lines[0]]),
        *make_export("doubled.csv", [header + ",V1", valid_lines[0] + ",1"]),
        *make_export("headless.csv", valid_lines[:2], first_line=2),
        *make_export("blank_header.csv", [" ", valid_lines[0]]),
        *make_export("blank.csv", [""]),
    ]


def make_linear_classifier(intercept: float = -2.0) -> dict:
    weights = [1.0, -0.8, 0.6, -0.4, *[0.0] * 24, 0.01, 0.1]
    return {"kind": "logistic_regression", "intercept": intercept, "weights": weights}


def make_tree_classifier(kind: str) -> dict:
    """Build random unbalanced trees (one a single leaf) with unordered, non-contiguous IDs."""
    rng = np.random.default_rng(len(kind))
    nodes = []

    def build_subtree(tree_no: int, node_no: int, depth: int) -> int:
        node = {"tree_no": tree_no, "node_no": node_no}
        if depth == 0 or (node_no and rng.random() < 0.25):
            value = rng.random()
            nodes.append(
                node | {"leaf": value if kind == "random_forest" else 2 * value - 1}
            )
        else:
            left, right = (
                build_subtree(tree_no, 3 * node_no + offset, depth - 1)
                for offset in (2, 1)
            )
            feature_no = rng.choice([0, 1, 2, 28, 29])
            split_value = round(rng.normal(), 1)
            nodes.append(
                node
                | {
                    "feature_no": feature_no,
                    "cut": split_value,
                    "left_no": left,
                    "right_no": right,
                }
            )
        return node_no

    for tree_no, depth in ((40, 4), (-3, 3), (7, 0), (8, 5), (21, 2)):
        build_subtree(tree_no, 0, depth)
    return {
        "kind": kind,
        "intercept": None if kind == "random_forest" else -0.3,
        "nodes": nodes,
    }


def bundle(
    name: str, day: int, classifier: dict | None, threshold: float | None, **overrides
) -> dict:
    tuned_metrics = {"f1": 0.8, "precision": 0.9, "recall": 0.7} if threshold else None
    metrics = {"f1": 0.6, "precision": 0.7, "recall": 0.5, "roc_auc": 0.9}
    return {
        "bundle_name": name,
        "saved_at": START - timedelta(days=30 - day),
        "scaler": SCALER | {"amount_center": 20.0 + day},
        "classifier": classifier,
        "meta": {
            "model_name": classifier and classifier["kind"],
            "metrics": metrics,
            "best_threshold": threshold,
            "tuned_metrics": tuned_metrics,
        },
        **overrides,
    }


def edge_case_bundles() -> list[dict]:
    """Return sample bundles. "forest" is live because ties on saved_at are broken by name."""
    return [
        bundle("../it's linear", 1, make_linear_classifier(), None),
        bundle("boosted", 5, make_tree_classifier("boosted_trees"), 0.36),
        bundle("forest", 5, make_tree_classifier("random_forest"), 0.55),
        bundle("no scaler", 6, make_linear_classifier(), 0.4, scaler=None),
        bundle("only a scaler", 7, None, None, meta=None),
    ]


def edge_case_costs() -> list[dict]:
    costs = [None, NAN, INF, -1.0, 0.0, 2.5, 40.0, 0.25]
    return [
        {"merchant_id": i, "review_cost": costs[i % 8], "chargeback_fee": costs[i // 2]}
        for i in range(16)
    ]


def edge_case_tables() -> dict[Table, list[dict]]:
    return {
        tables.PAYMENTS: edge_case_payments(),
        tables.SCORES: edge_case_scores(),
        tables.REQUESTS: edge_case_requests(),
        tables.REPORTS: edge_case_reports(),
        tables.EXPORT_LINES: edge_case_exports(),
        tables.BUNDLES: edge_case_bundles(),
        tables.COSTS: edge_case_costs(),
    }
