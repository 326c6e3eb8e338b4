"""Queries for feature engineering, scaling, train/test splitting and class balancing."""

from pyspark.sql import DataFrame, SparkSession

from paysift.models.bundle import save_scaler
from paysift.operators import oversampling, splitting
from paysift.operators.features import with_hour
from paysift.operators.oversampling import APPROXIMATE_RECALL
from paysift.operators.scaling import Scaler, scaling_quartiles
from paysift.plans import prepare
from paysift.queries import inputs
from paysift.runtime import cached
from paysift.schema import COMPONENTS, FEATURES, LABEL
from paysift.sources.splits import SIDES, read_split
from paysift.sources.tables import PAYMENTS


def derive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each payment's elapsed seconds with the hour in the 24-hour cycle."""
    payments = with_hour(PAYMENTS.read(spark, data_dir))
    return payments.selectExpr("txn_id", *COMPONENTS, "amount", LABEL, "hour")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable payment's label and unscaled feature array, in training order."""
    features = f"array({', '.join(FEATURES)}) AS features"
    return inputs.read_usable_payments(spark, data_dir).selectExpr(
        "txn_id", features, LABEL
    )


def robust_scale_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler using the exact median and interquartile range of amount and hour."""
    quartiles = scaling_quartiles(with_hour(PAYMENTS.read(spark, data_dir)))
    save_scaler(
        spark, Scaler.from_quartiles(quartiles.collect()), inputs.folder(spark, output)
    )
    return quartiles


def robust_scale_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scaler's parameters in one pass, with at most 0.1% rank error per quartile."""
    return scaling_quartiles(with_hour(PAYMENTS.read(spark, data_dir)), exact=False)


def robust_scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the live bundle's scaler to all payments; features in training order, label last."""
    scaled = inputs.live(spark, data_dir).scaler.apply(
        with_hour(PAYMENTS.read(spark, data_dir))
    )
    return scaled.selectExpr("txn_id", *FEATURES, LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the usable payments, with exact sizes per class."""
    payments = inputs.read_usable_payments(spark, data_dir)
    with cached(payments.select("txn_id", LABEL)) as ids:
        split = splitting.stratified_split(ids)
    return payments.select("txn_id", LABEL, split.side)


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and fraud rate before splitting, per split, and after oversampling."""
    return splitting.split_profile(inputs.read_usable_payments(spark, data_dir))


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class payment's exact five nearest neighbours within that class."""
    return oversampling.minority_neighbors(
        *inputs.read_scaled_payments(spark, data_dir)
    )


def minority_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate neighbours per minority payment, comparing far fewer pairs at scale."""
    scaled, sizes = inputs.read_scaled_payments(spark, data_dir)
    return oversampling.minority_neighbors(scaled, sizes, recall=APPROXIMATE_RECALL)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled payments plus enough synthetic SMOTE rows to balance the classes."""
    return oversampling.oversample(*inputs.read_scaled_payments(spark, data_dir))


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the synthetic SMOTE rows, generated from approximate nearest neighbours."""
    return oversampling.synthetic_rows(
        *inputs.read_scaled_payments(spark, data_dir), recall=APPROXIMATE_RECALL
    )


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a scaled, balanced training set, a scaled test set and their scaler; return the rows."""
    # Read without the declared schema, which would silently fill a missing column with nulls.
    payments = spark.read.parquet(PAYMENTS.path(data_dir))
    return prepare.prepare_features(payments, inputs.folder(spark, output))


def write_and_read_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scaled splits as CSV with headers, and read them back as downstream jobs do."""
    output = inputs.folder(spark, output)
    holdout = inputs.load_holdout(spark, data_dir)
    prepare.write_splits(
        holdout.scaled_train, holdout.scaled_test, holdout.scaler, output
    )
    train, test = (
        read_split(spark, output, split).selectExpr(f"'{split}' AS split", "*")
        for split in SIDES
    )
    return train.unionByName(test)
