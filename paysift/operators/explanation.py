"""Model explainability: per-alert feature ablation and permutation feature importance."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from paysift.functions.arrays import (
    compress_array,
    decompress_array,
    stack_columns,
    stack_lists,
)
from paysift.functions.columns import evaluate_once
from paysift.functions.payments import feature_name
from paysift.models.bundle import Bundle
from paysift.models.classifiers import Classifier
from paysift.operators.metrics import evaluate
from paysift.operators.oversampling import minority_label
from paysift.operators.ranking import block_offsets
from paysift.operators.splitting import class_sizes
from paysift.runtime import fits_broadcast, materialize, create_small_dataframe
from paysift.schema import CLASSES, FEATURES, FRAUD, LABEL, SEED, ClassSizes

PERMUTATIONS = 5
ROWS_PER_BLOCK = 16_384

MAX_UNPACKED_ROWS = 200_000
"""Tables above this row count are shuffled as compressed chunks instead of individual rows."""
ROWS_PER_MAP_TASK = 250_000
ROWS_PER_RECEIVER = 50_000

MAX_RARE_PASSES = 16
"""The majority class is scored once per minority block; above this limit, ranking is cheaper."""


def explain_alerts(valid: DataFrame, bundle: Bundle) -> DataFrame:
    """Rescore each flagged request with one scaled feature at a time set to 0.

    A feature is ``decisive`` if zeroing it drops the probability below the threshold.
    """
    classifier = bundle.classifier

    def ablate_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = stack_lists(batch["features"]).T.copy()
            ablated_scores = classifier.swapped_probabilities(
                features, np.zeros_like(features)
            )
            yield pa.record_batch(
                {
                    "request_id": np.tile(batch["request_id"], len(FEATURES)),
                    "feature_no": np.arange(len(FEATURES)).repeat(batch.num_rows),
                    "feature_value": features.ravel(),
                    "probability": np.tile(
                        classifier.probabilities(features), len(FEATURES)
                    ),
                    "probability_without": ablated_scores.ravel(),
                }
            )

    scored = valid.withColumn("probability", evaluate_once(bundle.probability()))
    alerts = scored.filter(F.col("probability") >= bundle.threshold).selectExpr(
        "request_id", f"array({', '.join(bundle.scaler.features_sql())}) AS features"
    )
    explanations = alerts.distinct().mapInArrow(
        ablate_features,
        "request_id bigint, feature_no bigint, feature_value double, probability double,"
        " probability_without double",
    )
    return explanations.select(
        "request_id",
        feature_name(),
        "feature_value",
        "probability",
        "probability_without",
        (F.col("probability_without") < bundle.threshold).alias("decisive"),
    )


def permutation_importance(
    payments: DataFrame,
    bundle: Bundle,
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean drop in exact AUC on usable payments when each feature is permuted.

    Permutations and AUCs are global across all rows, and all permutations share one shuffle.
    """
    sizes = class_sizes(payments)
    if not all(sizes.values()):
        return create_small_dataframe(
            payments.sparkSession,
            [(feature, None, None, None) for feature in FEATURES],
            "feature string, base_auc double, shuffled_auc double, importance double",
        )
    trials = _Trials(bundle.classifier, permutations)
    compute_aucs = (
        _aucs_by_blocks if sum(sizes.values()) > MAX_UNPACKED_ROWS else _aucs_by_rows
    )
    aucs = compute_aucs(bundle.scaler.apply(payments), sizes, trials, seed)
    return (
        aucs.selectExpr("*", "max(if(trial = 0, roc_auc, NULL)) OVER () AS base_auc")
        .filter("trial > 0")
        .groupBy(feature_name(f"(trial - 1) % {len(FEATURES)}"), "base_auc")
        .agg(
            F.expr("avg(roc_auc) AS shuffled_auc"),
            F.expr("avg(base_auc - roc_auc) AS importance"),
        )
    )


def _blocks_with_donors(
    scaled: DataFrame, sizes: ClassSizes, permutations: int, seed: int
) -> dict[int, GroupedData]:
    """Group each class's rows into blocks, along with the donor rows that supply permuted values.

    Original rows have ``turn`` 0; donor rows have their permutation number, starting at 1. Rows
    are indexed in a seeded random order, minority class first. A permutation maps row ``i`` to row
    ``(a * i + b) mod n``, with a random ``b`` and a random ``a`` coprime to ``n``.
    """
    minority = minority_label(sizes)
    total = sum(sizes.values())
    sort_key = f"struct({LABEL} != {minority}, xxhash64({seed}L, 'order', txn_id), txn_id) AS draw"
    keyed = scaled.selectExpr(sort_key, "1L AS place", *FEATURES)
    indexed = block_offsets(keyed, "draw", "place", at_most=total)
    target_exprs = [
        f"bigint((CAST(place_before AS decimal(19)) * {a} + {b}) % {total})"
        for a, b in _affine_maps(total, permutations, seed)
    ]
    permuted = materialize(indexed.select("place_before", *FEATURES)).selectExpr(
        f"posexplode(array({', '.join(target_exprs)})) AS (turn, receiver)", *FEATURES
    )
    permuted = permuted.withColumn("block", F.expr(f"receiver DIV {ROWS_PER_BLOCK}"))
    is_minority = F.col("receiver") < sizes[minority]
    by_class = {
        minority: permuted.filter(is_minority),
        1 - minority: permuted.filter(~is_minority),
    }
    return {label: df.groupBy("block") for label, df in by_class.items()}


def _affine_maps(total: int, permutations: int, seed: int) -> list[tuple[int, int]]:
    """Return the ``(a, b)`` coefficients of each affine permutation, starting with the identity."""
    rng, maps = np.random.default_rng(seed), [(1, 0)]
    while len(maps) <= permutations:
        a, b = rng.integers(total, size=2).tolist()
        if math.gcd(a, total) == 1:
            maps.append((a, b))
    return maps


@dataclass(frozen=True)
class _Trials:
    """Scoring trials: the baseline (trial 0), then one trial per permutation and feature."""

    classifier: Classifier
    permutations: int

    @property
    def count(self) -> int:
        return 1 + self.permutations * len(FEATURES)

    def scores(self, block: pa.Table) -> np.ndarray:
        """Score a block's rows for every trial."""
        block = block.sort_by([("turn", "ascending"), ("receiver", "ascending")])
        matrices = np.hsplit(
            stack_columns(block.select(FEATURES).columns), 1 + self.permutations
        )
        features, *donors = map(np.ascontiguousarray, matrices)
        permuted = [
            self.classifier.swapped_probabilities(features, donor) for donor in donors
        ]
        return np.vstack([self.classifier.probabilities(features), *permuted])

    def parcel_scores(
        self, chunks: Iterable[tuple[int, tuple]]
    ) -> Iterator[np.ndarray]:
        """Yield each trial's scores for one block of chunks from :func:`_shuffle_blocks`."""
        offsets, payloads = zip(*[chunk for _, chunk in chunks], strict=True)
        rows = np.empty((sum(map(len, offsets)), len(FEATURES)))
        for chunk_offsets, payload in zip(offsets, payloads, strict=True):
            rows[chunk_offsets] = decompress_array(payload)
        base, *donors = rows.reshape(
            -1, 1 + self.permutations, len(FEATURES)
        ).transpose(1, 2, 0)
        features = base.copy()
        yield self.classifier.probabilities(features)
        for donor in donors:
            yield from self.classifier.swapped_probabilities(features, donor.copy())


def _aucs_by_rows(
    scaled: DataFrame, sizes: ClassSizes, trials: _Trials, seed: int
) -> DataFrame:
    """Compute each trial's ``roc_auc`` using a row-level shuffle."""
    blocks = _blocks_with_donors(scaled, sizes, trials.permutations, seed)
    if fits_broadcast(min(sizes.values()), row_bytes=8 * trials.count):
        return _aucs_against_rare_class(blocks, trials, sizes)
    scores = [_trial_scores(blocks[label], trials, label) for label in CLASSES]
    return evaluate(scores[0].union(scores[1]), ["trial"])


def _aucs_by_blocks(
    scaled: DataFrame, sizes: ClassSizes, trials: _Trials, seed: int
) -> DataFrame:
    """Compute each trial's ``roc_auc``, comparing each minority block with all majority blocks."""
    spark = scaled.sparkSession
    minority = minority_label(sizes)
    block_size = max(
        ROWS_PER_RECEIVER * PERMUTATIONS // max(trials.permutations, PERMUTATIONS), 1
    )
    minority_starts = range(0, sizes[minority], block_size)
    starts = np.array(
        [*minority_starts, *range(sizes[minority], sum(sizes.values()), block_size)]
    )
    blocks = _shuffle_blocks(scaled, sizes, starts, trials.permutations, seed)

    def score_block(block_id: int, chunks: Iterator) -> Iterator[tuple]:
        label = minority if block_id < len(minority_starts) else 1 - minority
        for trial, scores in enumerate(trials.parcel_scores(chunks)):
            yield trial, label, scores.tolist()

    if len(minority_starts) > MAX_RARE_PASSES:
        schema = f"trial bigint, {LABEL} bigint, scores array<double>"
        df = spark.createDataFrame(
            blocks.mapPartitionsWithIndex(score_block), schema, None, False
        )
        scores = df.select("trial", LABEL, F.explode("scores").alias("probability"))
        return evaluate(scores, ["trial"])

    def score_and_sort(chunks: Iterator) -> Iterator[np.ndarray]:
        return map(np.sort, trials.parcel_scores(chunks))

    def compute_u_stats(block_id: int) -> np.ndarray:
        sc = spark.sparkContext
        bc_scores = sc.broadcast(sc.runJob(blocks, score_and_sort, [block_id]))
        try:
            u_stats = sc.runJob(
                blocks,
                lambda chunks: [
                    list(map(_mann_whitney_u, bc_scores.value, score_and_sort(chunks)))
                ],
                list(range(len(minority_starts), len(starts))),
            )
        finally:
            bc_scores.destroy()
        return np.sum(u_stats, axis=0)

    minority_aucs = sum(map(compute_u_stats, range(len(minority_starts)))) / float(
        math.prod(sizes.values())
    )
    aucs = minority_aucs if minority == FRAUD else 1 - minority_aucs
    return create_small_dataframe(
        spark, enumerate(aucs.tolist()), "trial bigint, roc_auc double"
    )


def _shuffle_blocks(
    scaled: DataFrame,
    sizes: ClassSizes,
    starts: np.ndarray,
    permutations: int,
    seed: int,
) -> RDD:
    """Shuffle the rows and donors of :func:`_blocks_with_donors` into one partition per block.

    Each ``sender`` bucket covers a range of the random order, so cumulative bucket counts give its
    first row index. A bucket emits one chunk per target block, containing the row offsets within
    that block and the compressed feature values.
    """
    minority = minority_label(sizes)
    total = sum(sizes.values())
    maps = _affine_maps(total, permutations, seed)
    bits = max(math.ceil(math.log2(total / ROWS_PER_MAP_TASK)), 3)
    bucketed = scaled.selectExpr(
        f"xxhash64({seed}L, 'order', txn_id) AS draw",
        f"shiftright(draw, {64 - bits}) + if({LABEL} = {minority}, 0, {1 << bits}) AS sender",
        *FEATURES,
    )
    bucket_ids, counts = zip(
        *sorted(bucketed.groupBy("sender").count().collect()), strict=True
    )
    bucket_starts = dict(zip(bucket_ids, accumulate(counts, initial=0), strict=False))

    def pack_chunks(bucket: pa.Table) -> pa.Table:
        start = bucket_starts[bucket["sender"][0].as_py()]
        values = stack_columns(bucket.select(FEATURES).columns).T[
            np.argsort(bucket["draw"])
        ]
        indices = np.arange(len(values))
        targets = np.concatenate(
            [(a * indices + (a * start + b) % total) % total for a, b in maps]
        )
        order = np.argsort(targets)
        chunks = []
        for block_id, idx in enumerate(
            np.split(order, targets[order].searchsorted(starts[1:]))
        ):
            if len(idx):
                permutation_idx, row_idx = np.divmod(idx, len(values))
                offsets = (targets[idx] - starts[block_id]) * len(
                    maps
                ) + permutation_idx
                payload = compress_array(np.asfortranarray(values[row_idx]))
                chunks.append((block_id, offsets.astype(np.int32).tobytes(), payload))
        return pa.table(
            list(zip(*chunks, strict=True)), names=["block", "cells", "packed"]
        )

    return (
        bucketed.repartition(2 << bits, "sender")
        .groupBy("sender")
        .applyInArrow(pack_chunks, "block bigint, cells binary, packed binary")
        .rdd.map(
            lambda row: (row.block, (np.frombuffer(row.cells, np.int32), row.packed))
        )
        .partitionBy(len(starts), int)
    )


def _mann_whitney_u(own: np.ndarray, others: np.ndarray) -> float:
    """Count pairs where ``own`` exceeds ``others``, with ties as 0.5. Expects sorted arrays."""
    return (
        others.searchsorted(own, "left") + others.searchsorted(own, "right")
    ).sum() / 2


def _trial_scores(blocks: GroupedData, trials: _Trials, label: int) -> DataFrame:
    """Score one class's blocks, returning one row per trial and payment."""

    def score_block(block: pa.Table) -> pa.Table:
        scores = trials.scores(block)
        trial_ids = np.arange(trials.count).repeat(scores.shape[1])
        columns = [trial_ids, np.full(scores.size, label), scores.ravel()]
        return pa.table(columns, names=["trial", LABEL, "probability"])

    return blocks.applyInArrow(
        score_block, f"trial bigint, {LABEL} bigint, probability double"
    )


def _aucs_against_rare_class(
    blocks: dict[int, GroupedData], trials: _Trials, sizes: ClassSizes
) -> DataFrame:
    """Compute AUCs by broadcasting minority scores, which avoids shuffling majority scores."""
    minority = minority_label(sizes)
    table = (
        _trial_scores(blocks[minority], trials, minority)
        .drop(LABEL)
        .toArrow()
        .sort_by("trial")
    )
    minority_scores = np.sort(table["probability"].to_numpy().reshape(trials.count, -1))

    def compute_u_stats(block: pa.Table) -> pa.Table:
        u_stats = list(
            map(_mann_whitney_u, minority_scores, np.sort(trials.scores(block)))
        )
        return pa.table({"trial": np.arange(trials.count), "wins": u_stats})

    auc = F.sum("wins") / float(math.prod(sizes.values()))
    u_stats = blocks[1 - minority].applyInArrow(
        compute_u_stats, "trial bigint, wins double"
    )
    return u_stats.groupBy("trial").agg(
        (auc if minority == FRAUD else 1 - auc).alias("roc_auc")
    )
