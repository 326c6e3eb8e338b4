"""Train candidate classifiers, compare them on held-out payments and select the best."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysift.functions.decisions import METRICS, default_flag
from paysift.models.bundle import Bundle, load_scaler, save_bundle
from paysift.models.training import CANDIDATES, Examples, Learner, examples_of, fit_all
from paysift.operators.metrics import (
    CONFUSION_CELLS,
    class_report,
    rank_models,
    scorecard,
)
from paysift.operators.prediction import predictions
from paysift.operators.scaling import FeatureValueCounts, Scaler
from paysift.operators.splitting import class_sizes
from paysift.plans.prepare import Holdout
from paysift.runtime import materialize
from paysift.schema import LABEL
from paysift.sources import files
from paysift.sources.splits import read_split

logger = logging.getLogger(__name__)

Candidates = Mapping[str, Learner] | Sequence[Learner]
"""A mapping of custom names to learners, or a sequence of learners named by model type."""


def model_folder(output: str) -> str:
    """Return the folder where a training job saves its selected bundle."""
    return f"{output}/model"


def fit_bundle(
    learner: Learner, examples: Examples, scaler: Scaler, name: str | None = None
) -> Bundle:
    """Fit one learner and return an untuned bundle with its scaler and hyperparameters."""
    name = learner.name if name is None else name
    return Bundle.untuned(name, learner.fit(examples), scaler, params=asdict(learner))


def train_on_all(payments: DataFrame, learner: Learner, output: str) -> Bundle:
    """Fit the scaler and one learner on the full dataset, and save the bundle."""
    value_counts = FeatureValueCounts(payments)
    scaler = value_counts.scaler()
    with examples_of(scaler.apply(payments), value_counts.sizes()) as examples:
        bundle = fit_bundle(learner, examples, scaler)
    save_bundle(payments.sparkSession, bundle, model_folder(output))
    return bundle


def train_and_predict(holdout: Holdout, learner: Learner, output: str) -> DataFrame:
    """Fit one learner on the training set, save the bundle and score the test set with it."""
    with examples_of(
        holdout.scaled_train, holdout.train_sizes, fixed_layout=True
    ) as examples:
        bundle = fit_bundle(learner, examples, holdout.scaler)
    save_bundle(holdout.train.sparkSession, bundle, model_folder(output))
    scored = holdout.test.select("txn_id", LABEL, bundle.probability())
    return scored.withColumn("predicted", default_flag().cast("int"))


def train_and_select(
    spark: SparkSession,
    prepared_dir: str,
    output: str,
    candidates: Candidates = CANDIDATES,
) -> DataFrame:
    """Fit every candidate on the training set in ``prepared_dir`` and compare them on the test set.

    Each run adds a folder under ``runs``, with every candidate's bundle and
    ``evaluation.json``. The comparison is written to ``comparison`` as CSV, and the bundle with the
    highest rounded F1 to ``model``; ties go to the earlier candidate. That bundle is untuned and
    does not inherit the previous model's threshold.
    """
    learners = _index_by_name(candidates)
    names = list(learners)
    scaler = load_scaler(spark, prepared_dir)
    train = read_split(spark, prepared_dir, "train")
    sizes = class_sizes(train)
    with examples_of(train, sizes, fixed_layout=True) as examples:
        classifiers = fit_all(list(learners.values()), examples)
    bundles = [
        Bundle.untuned(name, classifier, scaler, params=asdict(learners[name]))
        for name, classifier in zip(names, classifiers, strict=True)
    ]

    def lookup_by_model(values: list[str]) -> Column:
        return F.map_from_arrays(F.lit(names), F.lit(values))[F.col("model_name")]

    identity_scaler_bundles = [replace(bundle, scaler=Scaler()) for bundle in bundles]
    scores = predictions(
        read_split(spark, prepared_dir, "test"), identity_scaler_bundles, [LABEL]
    )
    scorecards = scorecard(scores.withColumnRenamed("bundle_name", "model_name"))
    scorecards = materialize(rank_models(scorecards, names))
    comparison = scorecards.orderBy("position").select(
        "model_name",
        lookup_by_model([bundle.classifier.kind for bundle in bundles]).alias("kind"),
        F.lit(sum(sizes.values())).cast("bigint").alias("train_rows"),
        F.expr("tp + fp + fn + tn AS test_rows"),
        F.expr("tp + fn AS test_frauds"),
        *CONFUSION_CELLS,
        *METRICS,
        "roc_auc",
        "position",
        "is_best",
        lookup_by_model(
            [json.dumps(bundle.meta["params"]) for bundle in bundles]
        ).alias("params"),
    )
    write_comparison(comparison, output)

    previous_runs = [
        int(name)
        for name in files.list_names(spark, f"{output}/runs")
        if name.isdecimal()
    ]
    training_no = max(previous_runs, default=0) + 1
    report_rows = class_report(scorecards).collect()
    best = None
    for result in scorecards.collect():
        candidate = bundles[names.index(result.model_name)]
        saved_bundle = _record_candidate(
            spark, candidate, result, report_rows, output, training_no
        )
        if result.is_best:
            best = saved_bundle
    if best is None:
        raise ValueError(
            "no candidate caught a single fraud on the test side, so none was kept"
        )
    save_bundle(spark, best, model_folder(output))
    logger.info("kept %s: %s", best.name, best.meta["metrics"])
    return comparison


def read_training_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read the hyperparameters and results under ``output``, one row per run and candidate."""
    schema = (
        "training_no int, model_name string, kind string, params string,"
        " metrics map<string, double>, confusion_matrix array<array<bigint>>"
    )
    return spark.read.json(
        f"{files.escape_glob(output)}/runs/*/*/evaluation.json", schema
    )


def publish_leaderboard(scores: DataFrame, output: str) -> DataFrame:
    """Rank models by F1 on their held-out scores and write the ranking to ``comparison``."""
    ranking = (
        materialize(rank_models(scorecard(scores)))
        .orderBy("position")
        .select(
            "model_name", "position", "f1", "precision", "recall", "roc_auc", "is_best"
        )
    )
    write_comparison(ranking, output)
    return ranking


def write_comparison(sorted_df: DataFrame, output: str) -> None:
    """Write sorted rows, one per model, to a single CSV file with a header."""
    sorted_df.coalesce(1).write.csv(
        f"{output}/comparison", mode="overwrite", header=True, escape='"'
    )


def _index_by_name(candidates: Candidates) -> Mapping[str, Learner]:
    if isinstance(candidates, Mapping):
        return candidates
    learners_by_name = {learner.name: learner for learner in candidates}
    if len(learners_by_name) < len(candidates):
        raise ValueError(
            "candidates of one kind need names; pass a mapping of names to learners"
        )
    return learners_by_name


def _record_candidate(
    spark: SparkSession,
    bundle: Bundle,
    result: Row,
    report_rows: Sequence[Row],
    output: str,
    training_no: int,
) -> Bundle:
    """Save a candidate and its test results, and return the bundle with metrics in its metadata."""
    folder = f"{output}/runs/{training_no:04d}/{files.safe_folder_name(bundle.name)}"
    metrics = {metric: result[metric] for metric in (*METRICS, "roc_auc")}
    bundle = replace(bundle, meta={**bundle.meta, "metrics": metrics})
    save_bundle(spark, bundle, folder)
    evaluation = {
        "training_no": training_no,
        "kind": bundle.classifier.kind,
        **bundle.meta,
        "confusion_matrix": [[result.tn, result.fp], [result.fn, result.tp]],
        "class_report": [
            row.asDict() for row in report_rows if row.model_name == bundle.name
        ],
    }
    files.write_json(spark, f"{folder}/evaluation.json", evaluation)
    return bundle
