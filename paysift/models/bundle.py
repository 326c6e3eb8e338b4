"""Model bundles: the classifier, fitted scaler and metadata required for scoring.

Storing them together ensures that a model is never used with another model's scaler or threshold.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.decisions import DEFAULT_THRESHOLD
from paysift.models.classifiers import Classifier, classifier_from_json
from paysift.operators.scaling import Scaler
from paysift.runtime import materialize
from paysift.sources import files

ARTIFACTS = ("classifier", "scaler", "meta")

BUNDLES_PER_GROUP = 32
"""Maximum number of bundles processed at once, since models are held in memory for scoring."""


class IncompleteBundleError(LookupError):
    """Raised when a stored bundle is missing one or more artifacts."""

    def __init__(self, folder: str, missing: Sequence[str]):
        super().__init__(f"the bundle in {folder} has no {' and no '.join(missing)}")
        self.missing = tuple(missing)


@dataclass(frozen=True)
class Bundle:
    """A named classifier with its scaler and metadata.

    ``meta`` holds ``model_name`` and ``metrics`` and, once the threshold has been tuned,
    ``best_threshold`` and ``tuned_metrics``. Only :func:`map_bundle_groups` loads incomplete
    bundles, with missing artifacts set to None.
    """

    name: str
    classifier: Classifier
    scaler: Scaler
    meta: Mapping[str, Any]

    @classmethod
    def untuned(
        cls, name: str, classifier: Classifier, scaler: Scaler, **meta: Any
    ) -> "Bundle":
        """Create a bundle for a newly trained model."""
        return cls(name, classifier, scaler, {"model_name": name, **meta})

    @property
    def threshold(self) -> float:
        """The tuned decision threshold, or 0.5 if untuned."""
        best_threshold = self.meta.get("best_threshold")
        return DEFAULT_THRESHOLD if best_threshold is None else best_threshold

    def recorded(self, section: str, metric: str) -> float | None:
        """Return a metric from ``metrics`` or ``tuned_metrics``, or None if it is missing."""
        return (self.meta.get(section) or {}).get(metric)

    def named(self, name: str) -> "Bundle":
        """Return a copy with a new name."""
        return replace(self, name=name)

    def tuned(self, threshold: float, metrics: Mapping[str, float]) -> "Bundle":
        """Return a copy with a new threshold and tuned metrics, preserving other metadata."""
        meta = {
            **self.meta,
            "best_threshold": threshold,
            "tuned_metrics": dict(metrics),
        }
        return replace(self, meta=meta)

    def probability(self) -> Column:
        """Build the fraud ``probability`` column from unscaled feature columns."""
        return self.classifier.probability_column(self.scaler.features_sql()).alias(
            "probability"
        )


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    """Save a scaler as ``scaler.json`` in ``folder``."""
    files.write_json(spark, f"{folder}/scaler.json", asdict(scaler))


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load a scaler written by :func:`save_scaler`."""
    return Scaler(**files.read_json(spark, f"{folder}/scaler.json"))


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Save a bundle as one JSON file per artifact, overwriting any existing bundle in ``folder``.

    The metadata is cleared first and written last, so an interrupted save leaves an incomplete
    bundle that is rejected on load, never a new model with a stale threshold.
    """
    files.write_json(spark, f"{folder}/meta.json", None)
    documents = {
        "classifier": bundle.classifier and bundle.classifier.to_json(),
        "scaler": bundle.scaler and asdict(bundle.scaler),
        "meta": bundle.meta,
    }
    for artifact in ARTIFACTS:
        files.write_json(spark, f"{folder}/{artifact}.json", documents[artifact])


def save_meta(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Overwrite only the metadata of a stored bundle."""
    files.write_json(spark, f"{folder}/meta.json", bundle.meta)


def load_bundle(spark: SparkSession, folder: str, name: str | None = None) -> Bundle:
    """Load a bundle, by default named after its folder, or raise :class:`IncompleteBundleError`."""
    paths = {artifact: f"{folder}/{artifact}.json" for artifact in ARTIFACTS}
    documents = {
        artifact: files.read_json(spark, path) if files.exists(spark, path) else None
        for artifact, path in paths.items()
    }
    missing = [artifact for artifact in ARTIFACTS if documents[artifact] is None]
    if missing:
        raise IncompleteBundleError(folder, missing)
    return Bundle(
        folder.rstrip("/").rpartition("/")[2] if name is None else name,
        classifier_from_json(documents["classifier"]),
        Scaler(**documents["scaler"]),
        documents["meta"],
    )


def map_bundle_groups(
    bundles_df: DataFrame, func: Callable[[list[Bundle]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to all bundles in bounded groups, newest first, and union the results.

    Each result is materialized before the next group is loaded, so its models can be freed.
    """
    names = (
        row[0]
        for row in _newest_first(bundles_df).select("bundle_name").toLocalIterator()
    )
    results: list[DataFrame] = []
    while group := list(islice(names, BUNDLES_PER_GROUP)):
        if results:
            results[-1] = materialize(results[-1])
        results.append(
            func(
                _collect_latest(
                    bundles_df.filter(F.col("bundle_name").isin(group)), len(group)
                )
            )
        )
    return reduce(DataFrame.union, results) if results else func([])


def filter_complete_bundles(bundles_df: DataFrame) -> DataFrame:
    """Filter a bundles table to rows with no missing artifacts."""
    return bundles_df.filter(
        " AND ".join(f"{artifact} IS NOT NULL" for artifact in ARTIFACTS)
    )


def load_latest_bundles(bundles_df: DataFrame, limit: int) -> list[Bundle]:
    """Load up to ``limit`` complete bundles, newest first, starting with the live bundle."""
    bundles = _collect_latest(filter_complete_bundles(bundles_df), limit)
    if not bundles:
        raise LookupError("there is no complete bundle to score with")
    return bundles


def load_live_bundle(bundles_df: DataFrame) -> Bundle:
    """Load the bundle used for serving, which is the latest complete one."""
    return load_latest_bundles(bundles_df, 1)[0]


def _newest_first(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.orderBy(F.desc("saved_at"), F.desc("bundle_name"))


def _collect_latest(bundles_df: DataFrame, limit: int) -> list[Bundle]:
    table = _newest_first(bundles_df).limit(limit).toArrow()
    return [
        _from_row(row)
        for batch in table.to_batches()
        for row in batch.to_struct_array()
    ]


def _from_row(row: pa.StructScalar) -> Bundle:
    serialized, classifier = row["classifier"], None
    if serialized.is_valid:
        document = {
            name: serialized[name].as_py() for name in ("kind", "intercept", "weights")
        }
        if serialized["nodes"].is_valid:
            document["nodes"] = pa.Table.from_struct_array(serialized["nodes"].values)
        classifier = classifier_from_json(document)
    scaler = row["scaler"].as_py()
    return Bundle(
        row["bundle_name"].as_py(),
        classifier,
        scaler and Scaler(**scaler),
        row["meta"].as_py(),
    )
