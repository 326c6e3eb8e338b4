"""Exploratory statistics for labelled payments.

Every operator except :func:`column_profile` expects usable payments (labelled, with finite inputs)
and unscaled features.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.arrays import stack_columns
from paysift.functions.numeric import all_finite, round_aggregate
from paysift.functions.payments import (
    DAY_SECONDS,
    class_counts,
    explode_features,
    elapsed_periods,
    feature_name,
    fraud_rate_pct,
)
from paysift.operators.curves import cumulative_class_counts
from paysift.operators.quantiles import (
    interpolated_quantile,
    quantile_sketch,
    add_cumulative_counts,
    value_counts,
)
from paysift.operators.ranking import running_totals
from paysift.runtime import fits_broadcast
from paysift.schema import COMPONENTS, FEATURES, FRAUD, INPUTS, LABEL

TOP_FEATURES = 5
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
BIN_WIDTH = 0.5


def column_profile(
    payments: DataFrame, columns: Sequence[str] = (*INPUTS, LABEL)
) -> DataFrame:
    """Count null, NaN, infinite and finite values per column, and summarize the finite values."""
    profile = (
        payments.select(explode_features(columns))
        .withColumn("finite", F.when(all_finite("value"), F.col("value")))
        .groupBy("feature_no")
        .agg(
            F.expr("count_if(value IS NULL) AS n_null"),
            F.expr("count_if(isnan(value)) AS n_nan"),
            F.expr("count_if(abs(value) = double('inf')) AS n_infinite"),
            F.expr("count(finite) AS n_finite"),
            *_summary_stats("finite"),
        )
    )
    return (
        _with_all_features(columns, profile)
        .fillna(0, ["n_null", "n_nan", "n_infinite", "n_finite"])
        .withColumnRenamed("feature", "column_name")
    )


def class_profile(payments: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and stddev per feature and class. Supports streaming."""
    return (
        payments.select(LABEL, explode_features())
        .groupBy(LABEL, "feature_no")
        .agg(F.count("*").alias("n_rows"), *_summary_stats("value"))
        .select(
            LABEL,
            feature_name(),
            "n_rows",
            "min_value",
            "max_value",
            "mean_value",
            "std_dev",
        )
    )


def class_balance(payments: DataFrame) -> DataFrame:
    """Compute class counts and fraud rate overall and per hour, day and merchant in one scan."""
    buckets = payments.withColumn("day", elapsed_periods(DAY_SECONDS)).selectExpr(
        LABEL,
        "stack(4, 'all', bigint(NULL), 'hour', bigint(hour), 'day', day, 'merchant', merchant_id)"
        " AS (dimension, bucket)",
    )
    return (
        buckets.groupBy("dimension", "bucket")
        .agg(*class_counts())
        .select("dimension", "bucket", *_class_balance_columns())
    )


def amount_by_class(payments: DataFrame) -> DataFrame:
    """Compute the mean, min, max and exact quantiles of raw amounts for each class."""
    counts = value_counts(payments.selectExpr(LABEL, "amount AS value"), [LABEL])
    return (
        add_cumulative_counts(counts, [LABEL])
        .groupBy(LABEL)
        .agg(
            F.sum("n").alias("n_rows"),
            round_aggregate(F.expr("sum(value * n) / sum(n)"), 2).alias("avg_amount"),
            F.min("value").alias("min_amount"),
            interpolated_quantile(0.25).alias("q1"),
            interpolated_quantile(0.5).alias("median_amount"),
            interpolated_quantile(0.75).alias("q3"),
            interpolated_quantile(0.99).alias("p99"),
            F.max("value").alias("max_amount"),
        )
    )


def feature_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles per feature and class; each class gets its own sketch."""
    sketch = quantile_sketch([percentile / 100 for percentile in percentiles])
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        payments.select(LABEL, explode_features())
        .groupBy("feature_no", LABEL)
        .agg(F.count("*").alias("n_values"), sketch.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select(feature_name(), LABEL, "percent", "n_values", "estimate")
    )


def component_histograms(payments: DataFrame) -> DataFrame:
    """Compute each class's count and relative frequency per component and non-empty 0.5-wide bin."""
    # Spark's floor returns a 64-bit integer; beyond 2**52 every double is a bin edge anyway.
    bin_start = (
        f"if(abs(value) < {2**52}d, floor(value / {BIN_WIDTH}d) * {BIN_WIDTH}d, value)"
    )
    bins = (
        payments.select(LABEL, explode_features(COMPONENTS))
        .groupBy("feature_no", F.expr(f"{bin_start} AS bin_start"))
        .agg(*class_counts())
    )
    totals = bins.groupBy("feature_no").agg(
        F.sum("n_fraud").alias("frauds"), F.sum("n_legitimate").alias("legitimate")
    )
    return bins.join(F.broadcast(totals), "feature_no").select(
        feature_name(columns=COMPONENTS),
        "bin_start",
        "n_fraud",
        "n_legitimate",
        F.expr("try_divide(n_fraud, frauds) AS fraud_share"),
        F.expr("try_divide(n_legitimate, legitimate) AS legitimate_share"),
    )


def feature_separation(payments: DataFrame) -> DataFrame:
    """Compute each feature's exact AUC and Kolmogorov-Smirnov distance between the two classes.

    Both only need evaluating at values found in fraud rows: the gap between the class CDFs peaks
    at or just before such a value. Each task therefore counts its rows at and between those values.
    If the fraud rows are too large to broadcast, counts are computed for all distinct values.
    """
    frauds = payments.filter(F.col(LABEL) == FRAUD).select(*FEATURES)
    if fits_broadcast(frauds.count(), row_bytes=8 * len(FEATURES)):
        counts = _binned_cumulative_counts(
            np.sort(stack_columns(frauds.toArrow().columns)), payments
        )
    else:
        counts = cumulative_class_counts(
            payments.select(LABEL, explode_features()), ["feature_no"], "value"
        )
    metric_terms = counts.filter("n_fraud > 0 AND n_legitimate_total > 0").selectExpr(
        "feature_no",
        "n_fraud * (n_legitimate_before + n_legitimate / 2) AS wins",
        "double(n_fraud_total) * n_legitimate_total AS pairs",
        "n_fraud_before / n_fraud_total - n_legitimate_before / n_legitimate_total AS gap_before",
        "(n_fraud_before + n_fraud) / n_fraud_total"
        " - (n_legitimate_before + n_legitimate) / n_legitimate_total AS gap_at",
    )
    separation = metric_terms.groupBy("feature_no").agg(
        F.expr("sum(wins) / max(pairs) AS auc"),
        F.expr("max(greatest(abs(gap_before), abs(gap_at))) AS ks"),
    )
    return _with_all_features(FEATURES, separation)


def label_correlation(payments: DataFrame) -> DataFrame:
    """Rank features by ascending Pearson correlation with fraud and flag the lowest and highest."""
    return _ranked_features(payments).select(
        "feature", "correlation", "position", "top_negative", "top_positive"
    )


def dataset_summary(payments: DataFrame) -> DataFrame:
    """Return one row with class balance, mean amounts and the features most correlated with fraud.

    Both feature lists are sorted by ascending correlation, so the strongest negative comes first
    and the strongest positive comes last.
    """

    def collect_feature_names(flag_col: str) -> Column:
        array_sql = f"sort_array(collect_list(struct(position, feature)) FILTER (WHERE {flag_col}))"
        return F.expr(f"{array_sql}.feature AS {flag_col}_features")

    def get_mean_amount(mean_col: str, name: str) -> Column:
        return round_aggregate(
            F.expr(f"max({mean_col}) FILTER (WHERE feature = 'amount')"), 2
        ).alias(name)

    summary = _ranked_features(payments).agg(
        F.expr("coalesce(max(n_fraud), 0) AS n_fraud"),
        F.expr("coalesce(max(n_legitimate), 0) AS n_legitimate"),
        get_mean_amount("fraud_mean", "avg_fraud_amount"),
        get_mean_amount("legitimate_mean", "avg_legit_amount"),
        collect_feature_names("top_positive"),
        collect_feature_names("top_negative"),
    )
    return summary.select(
        *_class_balance_columns(), F.expr("* EXCEPT (n_fraud, n_legitimate)")
    )


def feature_correlations(payments: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every feature pair; null if either feature is constant.

    Each task reduces its rows to one centred co-moment matrix. The matrices are combined around the
    overall means (Chan, Golub and LeVeque, 1979), which avoids subtracting large sums of squares.
    """
    schema = (
        "a bigint, b bigint, n bigint, mean_a double, mean_b double,"
        " aa double, ab double, bb double"
    )
    pair_window = "OVER (PARTITION BY a, b)"
    moments = (
        payments.select(*FEATURES)
        .mapInArrow(_co_moments, schema)
        # Subtract the minimum mean first so that a constant feature is exactly 0.
        .withColumns(
            {m: F.expr(f"{m} - min({m}) {pair_window}") for m in ("mean_a", "mean_b")}
        )
        .selectExpr(
            "*",
            f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window} AS off_a",
            f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window} AS off_b",
        )
        .groupBy("a", "b")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(ab + n * off_a * off_b) AS together"),
            F.expr("sum(aa + n * off_a * off_a) AS squares_a"),
            F.expr("sum(bb + n * off_b * off_b) AS squares_b"),
        )
        .withColumn("apart", F.sqrt("squares_a") * F.sqrt("squares_b"))
    )
    pairs = payments.sparkSession.range(
        0, len(FEATURES) - 1, numPartitions=1
    ).selectExpr("id AS a", f"explode(sequence(id + 1, {len(FEATURES) - 1})) AS b")
    return pairs.join(F.broadcast(moments), ["a", "b"], "left").select(
        feature_name("a").alias("feature_a"),
        feature_name("b").alias("feature_b"),
        F.expr("coalesce(n_rows, 0) AS n_rows"),
        F.expr(
            "if(apart > 0, greatest(-1d, least(1d, together / apart)), NULL) AS correlation"
        ),
    )


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's means and centred co-moments, with one row per feature pair."""
    n_rows = 0
    origin = None
    means = 0.0
    co_moments = 0.0
    for batch in batches:
        values = stack_columns(batch.columns)
        origin = values[:, 0].copy() if origin is None else origin
        values -= origin[:, None]
        batch_means = values.mean(axis=1)
        values -= batch_means[:, None]
        delta = batch_means - means
        weight = batch.num_rows / (n_rows + batch.num_rows)
        co_moments = (
            co_moments + values @ values.T + np.outer(delta, delta) * (n_rows * weight)
        )
        means = means + delta * weight
        n_rows += batch.num_rows
    if n_rows:
        a, b = np.triu_indices(len(FEATURES), 1)
        means = means + origin
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": np.full(len(a), n_rows),
                "mean_a": means[a],
                "mean_b": means[b],
                "aa": co_moments[a, a],
                "ab": co_moments[a, b],
                "bb": co_moments[b, b],
            }
        )


def _ranked_features(payments: DataFrame) -> DataFrame:
    """Compute each feature's class means and label correlation, ranked by correlation."""
    correlation = f"try_divide(covar_pop(value, {LABEL}), stddev_pop(value) * stddev_pop({LABEL}))"
    feature_stats = (
        payments.select(LABEL, explode_features())
        .groupBy("feature_no")
        .agg(
            *class_counts(),
            F.expr(f"avg(value) FILTER (WHERE {LABEL} = 1) AS fraud_mean"),
            F.expr(f"avg(value) FILTER (WHERE {LABEL} = 0) AS legitimate_mean"),
            F.expr(
                f"if(min(value) < max(value) AND min({LABEL}) < max({LABEL}), {correlation}, NULL)"
                " AS correlation"
            ),
        )
    )
    order_by = (
        "round(correlation, 12) NULLS LAST, feature"  # Float error must not break ties.
    )
    return (
        _with_all_features(FEATURES, feature_stats)
        .selectExpr(
            "*",
            f"if(correlation IS NULL, NULL, row_number() OVER (ORDER BY {order_by})) AS position",
            "count(correlation) OVER () AS n_ranked",
        )
        .selectExpr(
            "*",
            f"(position <= {TOP_FEATURES}) IS TRUE AS top_negative",
            f"(position > n_ranked - {TOP_FEATURES}) IS TRUE AS top_positive",
        )
    )


def _binned_cumulative_counts(edges: np.ndarray, payments: DataFrame) -> DataFrame:
    """Compute ``cumulative_class_counts`` per feature, binning values between adjacent edges."""
    edges = np.column_stack([edges, np.full(len(edges), np.inf)])

    def count_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(edges), 2 * edges.shape[1], 2), np.int64)
        for batch in batches:
            labels = batch[LABEL].to_numpy()
            for feature_idx, values in enumerate(
                stack_columns(batch.select(FEATURES).columns)
            ):
                edge_idx = np.searchsorted(edges[feature_idx], values)
                bin_idx = 2 * edge_idx + (edges[feature_idx, edge_idx] == values)
                np.add.at(counts[feature_idx].ravel(), 2 * bin_idx + labels, 1)
        features, bins = counts.any(axis=2).nonzero()
        columns = [features.astype(np.int32), bins, *counts[features, bins].T]
        yield pa.record_batch(
            columns, names=["feature_no", "slot", "n_legitimate", "n_fraud"]
        )

    count_cols = ["n_fraud", "n_legitimate"]
    bin_counts = (
        payments.select(*FEATURES, LABEL)
        .mapInArrow(
            count_by_bin,
            "feature_no int, slot bigint, n_legitimate bigint, n_fraud bigint",
        )
        .groupBy("feature_no", "slot")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    return running_totals(
        bin_counts, ["feature_no"], "slot", count_cols, at_most=2 * edges.size
    )


def _with_all_features(columns: Sequence[str], feature_stats: DataFrame) -> DataFrame:
    """Replace ``feature_no`` with the feature name, adding null rows for missing features."""
    feature_indices = feature_stats.sparkSession.range(0, len(columns), numPartitions=1)
    return (
        feature_indices.selectExpr("int(id) AS feature_no")
        .join(F.broadcast(feature_stats), "feature_no", "left")
        .select(feature_name(columns=columns), "*")
        .drop("feature_no")
    )


def _summary_stats(value_col: str) -> list[Column]:
    return [
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("std_dev"),
    ]


def _class_balance_columns() -> list[Column]:
    return [
        F.expr("n_fraud + n_legitimate AS total_transactions"),
        F.expr("n_fraud AS fraud_count"),
        F.expr("n_legitimate AS legitimate_count"),
        fraud_rate_pct("n_fraud", "n_fraud + n_legitimate"),
    ]
