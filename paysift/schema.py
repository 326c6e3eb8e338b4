"""Column names and constants shared by all jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
"""Anonymized payment components, computed upstream."""

INPUTS = ("time_s", *COMPONENTS, "amount")
"""Raw numeric input columns of a payment."""

FEATURES = (*COMPONENTS, "amount", "hour")
"""Classifier feature columns, in training order."""

LABEL = "class_label"
LEGITIMATE, FRAUD = CLASSES = (0, 1)

ClassSizes = Mapping[int, int]
"""Row count per class label."""

SEED = 42


def external_name(column: str) -> str:
    """Return the name used for a column in CSV headers and JSON requests."""
    return {"time_s": "Time", LABEL: "Class"}.get(column, column.capitalize())


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from the DataFrame."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
