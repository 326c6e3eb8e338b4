"""Classification metrics for fraud scores at the default decision threshold.

Score DataFrames have ``class_label`` and ``probability`` columns. Most operators accept grouping
``keys``, such as the model name, that identify each set of scores.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.decisions import (
    DEFAULT_THRESHOLD,
    METRICS,
    confusion_counts,
    default_flag,
    exact_metrics,
    log_loss,
    rounded_metrics,
)
from paysift.functions.numeric import round_half_even
from paysift.functions.payments import class_counts
from paysift.models.classifiers import KINDS
from paysift.operators.ranking import RANGE_COLUMN, assign_range_buckets, sum_before
from paysift.schema import LABEL, SEED

BY_MODEL = ("model_name",)
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
BOOTSTRAP_RESAMPLES = 1000


def confusion(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, flagging probabilities above 0.5."""
    return scores.groupBy(*keys).agg(*confusion_counts(default_flag()))


def confusion_cells(counts: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Unpivot confusion counts into four (``actual``, ``predicted``, ``n``) rows, keeping zeros."""
    return counts.selectExpr(
        *keys,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)",
    )


def class_report(counts: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages from confusion counts."""
    fraud = exact_metrics()
    legitimate = exact_metrics(tp="tn", fp="fn", fn="fp")
    n_fraud = F.expr("tp + fn")
    n_legitimate = F.expr("tn + fp")
    total = n_fraud + n_legitimate
    null_metric = F.lit(None).cast("double")
    accuracy = {
        "precision": null_metric,
        "recall": null_metric,
        "f1": F.expr("tp + tn") / total,
    }
    macro = {name: (legitimate[name] + fraud[name]) / 2 for name in METRICS}
    weighted = {
        name: (legitimate[name] * n_legitimate + fraud[name] * n_fraud) / total
        for name in METRICS
    }
    report_rows = [
        F.struct(
            F.lit(row_name).alias("line"),
            *[round_half_even(metrics[name]).alias(name) for name in METRICS],
            support.alias("support"),
        )
        for row_name, metrics, support in (
            ("Legitimate", legitimate, n_legitimate),
            ("Fraud", fraud, n_fraud),
            ("accuracy", accuracy, total),
            ("macro avg", macro, total),
            ("weighted avg", weighted, total),
        )
    ]
    return counts.select(*keys, F.inline(F.array(*report_rows)))


def ranged_class_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``n_fraud`` and ``n_legitimate`` per group and value, then assign range buckets."""
    return assign_range_buckets(
        df.groupBy(*keys, value_col).agg(*class_counts()), value_col
    )


def evaluate(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute class sizes, confusion counts, mean ``log_loss`` and exact ``roc_auc`` per group.

    AUC is the fraction of fraud-legitimate pairs in which the fraud scores higher, counting ties as
    0.5. It is null if either class is missing. The input scores are computed only once.
    """
    return evaluate_counts(ranged_class_counts(scores, keys, "probability"), keys)


def evaluate_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :func:`evaluate` metrics from the output of :func:`ranged_class_counts`.

    Pairs within a score bucket are counted locally and pairs across buckets are derived from bucket
    totals, which avoids sorting a whole group in a single task.
    """
    is_flagged = f"probability > {DEFAULT_THRESHOLD}d"
    sums = [
        F.sum(name).alias(name)
        for name in ("n_fraud", "n_legitimate", "tp", "fp", "loss")
    ]
    bucket_totals = (
        counts.withColumns(
            {
                "lower": sum_before(
                    "n_legitimate", [*keys, RANGE_COLUMN], "probability"
                ),
                "tp": F.expr(f"if({is_flagged}, n_fraud, 0)"),
                "fp": F.expr(f"if({is_flagged}, n_legitimate, 0)"),
                "loss": log_loss("n_fraud", "n_legitimate"),
            }
        )
        .groupBy(*keys, RANGE_COLUMN)
        .agg(*sums, F.expr("sum(n_fraud * (lower + n_legitimate / 2)) AS wins"))
    )
    return (
        bucket_totals.withColumn(
            "lower", sum_before("n_legitimate", keys, RANGE_COLUMN)
        )
        .groupBy(*keys)
        .agg(*sums, F.expr("sum(wins + n_fraud * double(lower)) AS wins"))
        .selectExpr(
            *keys,
            "n_fraud",
            "n_legitimate",
            "tp",
            "fp",
            "n_fraud - tp AS fn",
            "n_legitimate - fp AS tn",
            "loss / (n_fraud + n_legitimate) AS log_loss",
            "try_divide(wins, double(n_fraud) * n_legitimate) AS roc_auc",
        )
    )


def scorecard(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return confusion counts per group, with precision, recall, F1 and AUC to 4 decimal places."""
    metrics = evaluate(scores, keys).withColumns(rounded_metrics())
    return metrics.select(
        *keys, *CONFUSION_CELLS, *METRICS, round_half_even("roc_auc").alias("roc_auc")
    )


def rank_models(scorecards: DataFrame, preference: Sequence[str] = KINDS) -> DataFrame:
    """Rank scorecards (one per model) by rounded F1, adding ``position`` and ``is_best``.

    Ties are broken by ``preference`` order, then model name. The best model must have F1 above 0.
    """
    preference_rank = F.array_position(F.lit(list(preference)), F.col("model_name"))
    window = Window.orderBy(
        F.desc("f1"), F.nullif(preference_rank, F.lit(0)).asc_nulls_last(), "model_name"
    )
    ranked = scorecards.withColumn("position", F.row_number().over(window))
    return ranked.withColumn("is_best", F.expr("position = 1 AND f1 > 0"))


def standard_errors(
    counts: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute ``estimate`` and bootstrap ``std_error`` per model and metric from confusion counts.

    The metrics depend only on a resample's confusion counts, which are multinomial. Sampling the
    counts directly is equivalent to resampling the rows, at a cost independent of the row count.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, cells in zip(
                batch["model_name"],
                batch[list(CONFUSION_CELLS)].to_numpy(),
                strict=True,
            ):
                rng = np.random.default_rng([seed, zlib.crc32(name.encode())])
                samples = rng.multinomial(cells.sum(), cells / cells.sum(), resamples)
                pdf = pd.DataFrame(
                    np.vstack([cells, samples]), columns=list(CONFUSION_CELLS)
                )
                yield pdf.assign(model_name=name, is_original=pdf.index == 0)

    schema = "tp bigint, fp bigint, fn bigint, tn bigint, model_name string, is_original boolean"
    return (
        counts.mapInPandas(resample, schema)
        .withColumns(exact_metrics())
        .unpivot(["model_name", "is_original"], list(METRICS), "metric", "value")
        .groupBy("model_name", "metric")
        .agg(
            round_half_even(F.expr("max(value) FILTER (WHERE is_original)")).alias(
                "estimate"
            ),
            F.expr("stddev(value) FILTER (WHERE NOT is_original) AS std_error"),
        )
    )


def pairwise_agreement(scores: DataFrame) -> DataFrame:
    """Compute each model pair's contingency table and McNemar's statistic on payments both scored.

    Payments are first aggregated by which models classified them correctly, so pairs are generated
    for the few distinct patterns rather than for every payment.
    """
    is_correct = default_flag() == (F.col(LABEL) == 1)
    model_result = F.struct("model_name", is_correct.alias("is_right"))
    pattern_counts = (
        scores.groupBy("txn_id")
        .agg(F.sort_array(F.collect_list(model_result)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("n"))
    )
    pairs = pattern_counts.selectExpr(
        "*", "posexplode(verdicts) AS (at, a)"
    ).selectExpr("n", "a", "explode(slice(verdicts, at + 2, size(verdicts))) AS b")
    return (
        pairs.groupBy(
            F.expr("a.model_name AS model_a"), F.expr("b.model_name AS model_b")
        )
        .agg(
            F.expr("sum(if(a.is_right AND b.is_right, n, 0)) AS both_right"),
            F.expr("sum(if(a.is_right AND NOT b.is_right, n, 0)) AS only_a_right"),
            F.expr("sum(if(NOT a.is_right AND b.is_right, n, 0)) AS only_b_right"),
            F.expr("sum(if(NOT a.is_right AND NOT b.is_right, n, 0)) AS both_wrong"),
        )
        .withColumn(
            "mcnemar",
            F.expr(
                "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)"
            ),
        )
    )
