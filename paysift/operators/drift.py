"""Feature drift between incoming requests and the labelled historical baseline."""

from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.payments import explode_features, feature_name
from paysift.operators.quantiles import equal_frequency_bin_edges
from paysift.runtime import create_small_dataframe
from paysift.schema import FEATURES

BINS = 10

SMOOTHING = 0.5
"""Pseudocount added to every bin so that an empty bin does not make the PSI infinite."""


def population_stability(baseline_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Compute the population stability index (``psi``) of valid requests per feature and day.

    Requests are grouped by received date. Bin edges are the baseline's distinct deciles; a value
    equal to an edge falls in the lower bin.
    """
    bins_df = F.broadcast(_baseline_bins(baseline_df))  # One row per feature.
    requests_df = valid_df.selectExpr(
        "request_id", "date(received_at) AS received_on", *FEATURES
    )
    bin_sql = " + ".join(f"if(get(edges, {i}) < value, 1, 0)" for i in range(BINS - 1))
    daily_counts_df = (
        requests_df.distinct()
        .select("received_on", explode_features())
        .join(bins_df, "feature_no")
        .groupBy("feature_no", "received_on", F.expr(f"{bin_sql} AS bin"))
        .agg(F.count("*").alias("n"))
        .groupBy("feature_no", "received_on")
        .agg(
            F.expr("sum(n) AS n_requests"),
            F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"),
        )
    )
    observed = f"""transform(expected, (share, bin) ->
        (coalesce(counts[bin], 0) + {SMOOTHING}d) / (n_requests + {SMOOTHING}d * size(expected)))"""
    terms = f"zip_with({observed}, expected, (a, b) -> (a - b) * ln(a / b))"
    return daily_counts_df.join(bins_df, "feature_no").select(
        feature_name(),
        "received_on",
        "n_requests",
        F.expr(f"aggregate({terms}, 0d, (total, term) -> total + term) AS psi"),
    )


def _baseline_bins(baseline_df: DataFrame) -> DataFrame:
    """Compute each feature's bin ``edges`` (at most nine) and ``expected`` bin proportions."""
    deciles = equal_frequency_bin_edges(
        baseline_df.select(explode_features()), "feature_no", BINS
    ).collect()
    deciles.sort(key=lambda row: (row.feature_no, row.value))
    records = []
    for feature_no, group in groupby(deciles, key=lambda row: row.feature_no):
        edges = list(group)
        cum_counts = [0, *[edge.n_before + edge.n for edge in edges], edges[0].n_total]
        counts = [end - start + SMOOTHING for start, end in pairwise(cum_counts)]
        proportions = [count / sum(counts) for count in counts]
        records.append((feature_no, [edge.value for edge in edges], proportions))
    schema = "feature_no int, edges array<double>, expected array<double>"
    return create_small_dataframe(baseline_df.sparkSession, records, schema)
