"""Plain DuckDB SQL reference queries, used to independently verify the Spark plans.

Each ``<query>.sql`` runs against views named after the tables and favors clear correctness on
small data over performance. A ``-- uses:`` line lists the other statements it depends on. Each is
included as a CTE under its own name, or under the alias given after ``AS``.
"""

import re
from importlib import resources
from string import Template

from paysift.schema import COMPONENTS, FEATURES


def _round_sql(expr: str) -> str:
    return f"round_even(round(1e4 * ({expr}), 8), 0) / 1e4"


_F1_SQL = _round_sql("coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)")

_SQL_FRAGMENTS = {
    "components": ", ".join(COMPONENTS),
    "features": ", ".join(FEATURES),
    "feature_names": str(list(FEATURES)),
    "cells": (
        "count(*) FILTER (flagged AND class_label = 1) AS tp,"
        " count(*) FILTER (flagged AND class_label = 0) AS fp,"
        " count(*) FILTER (NOT flagged AND class_label = 1) AS fn,"
        " count(*) FILTER (NOT flagged AND class_label = 0) AS tn"
    ),
    "f1": _F1_SQL,
    "metrics": (
        f"{_round_sql('coalesce(tp / nullif(tp + fp, 0), 0)')} AS precision,"
        f" {_round_sql('coalesce(tp / nullif(tp + fn, 0), 0)')} AS recall, {_F1_SQL} AS f1"
    ),
    "response": (
        f"probability >= threshold AS is_fraud, {_round_sql('probability')} AS fraud_probability,"
        " threshold AS threshold_used, CASE WHEN probability < 0.4e0 THEN 'LOW'"
        " WHEN probability < 0.7e0 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level"
    ),
}
"""Substitutions for the ``$name`` placeholders in the SQL templates."""


def duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    ctes: dict[str, str] = {}

    def collect_ctes(reference: str) -> None:
        template_name, _, alias = reference.partition(" AS ")
        sql = _read_sql_template(template_name)
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(alias or template_name, sql)

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return Template(f"WITH {definitions}\nSELECT * FROM {name}").substitute(
        _SQL_FRAGMENTS
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _read_sql_template(name: str) -> str:
    sql_dir = resources.files(__name__)
    query_file = sql_dir / f"{name}.sql"
    return (
        query_file if query_file.is_file() else sql_dir / "shared" / f"{name}.sql"
    ).read_text()
